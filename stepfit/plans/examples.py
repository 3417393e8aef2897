"""The examples table every trainer reads.

Columns: ``grp`` (string: the model the row trains; one model per value),
``key`` (long: visiting order inside a block), ``block`` (int),
``features`` (array<double>, all of one length within a group) and
``label`` (double).  Trainers that resample add per-row draw counts
themselves.  Builders here turn the project's tables into that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.operators.blocks import block_of


def from_observations(clean: DataFrame, grp=None, n_blocks=10) -> DataFrame:
    """Examples from clean observations: ``x = [v1, v2]``, ``y = w``, ``block = obs_id mod n_blocks``."""
    g = F.lit("all") if grp is None else (F.col(grp) if isinstance(grp, str) else grp)
    return clean.select(g.cast("string").alias("grp"), F.col("obs_id").alias("key"),
                        block_of("obs_id", n_blocks).alias("block"),
                        F.array("v1", "v2").alias("features"), F.col("w").alias("label"))


def from_example_pairs(valid: DataFrame, n_blocks=10) -> DataFrame:
    """Examples from valid example pairs, one model per task, ``block = example_id mod n_blocks``."""
    return valid.select(F.col("task").alias("grp"), F.col("example_id").alias("key"),
                        block_of("example_id", n_blocks).alias("block"), "features", "label")
