"""Synthetic linear examples, generated on executors.

``x = (i, i + offset)``, ``y = 5i + 2`` for ``i = 1..n``: the noise-free
two-feature training set used to demonstrate the descent methods.  With offset 1
the exact weights are (3, 2); with offset 5 they are (4.6, 0.4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def linear_examples(spark: SparkSession, n: int = 1000, offset: float = 1.0, n_blocks: int = 10) -> DataFrame:
    """Examples table ``grp, key, features, label, block`` with ``block = (i - 1) mod n_blocks``."""
    i = F.col("id")
    return spark.range(1, n + 1).select(
        F.lit("all").alias("grp"), i.alias("key"),
        F.array(i.cast("double"), (i + F.lit(offset)).cast("double")).alias("features"),
        (i * 5 + 2).cast("double").alias("label"),
        F.pmod(i - 1, F.lit(n_blocks)).cast("int").alias("block"),
    )
