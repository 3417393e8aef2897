"""Operators over example pairs (``features`` vectors with a label, one model per task).

Per-task, per-coordinate statistics explode each vector into ``(feature_index,
value)`` rows and aggregate them by ``(task, feature_index)`` with partial
aggregation; a task holding most of the rows is split across tasks by the map
side of the aggregate like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.functions.sampling import md5_bucket
from stepfit.operators.approx import quantiles


def coordinates(valid: DataFrame) -> DataFrame:
    """Long form ``example_id, task, feature_index, x``."""
    return valid.select("example_id", "task", F.posexplode("features").alias("feature_index", "x")).withColumn(
        "feature_index", F.col("feature_index").cast("int"))


def feature_summary(valid: DataFrame) -> DataFrame:
    """Per task and coordinate: count, mean, population sd, min and max."""
    return (coordinates(valid).groupBy("task", "feature_index")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"),
                 F.min("x").alias("min"), F.max("x").alias("max")))


def scaling_table(valid: DataFrame) -> DataFrame:
    """Per task: arrays of coordinate means and population standard deviations.

    Kept as a table so new rows can be scaled the same way later.
    """
    fs = feature_summary(valid)
    return fs.groupBy("task").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "mean", "sd"))).alias("s")).select(
        "task", F.transform("s", lambda e: e["mean"]).alias("means"),
        F.transform("s", lambda e: e["sd"]).alias("sds"))


def standardize(valid: DataFrame, scaling: DataFrame) -> DataFrame:
    """``(x_j − mean_j) / sd_j`` per task coordinate, or 0 where sd_j is 0."""
    j = valid.join(scaling, "task")
    z = F.zip_with(F.col("features"), F.arrays_zip("means", "sds"),
                   lambda x, ms: F.when(ms["sds"] == 0, F.lit(0.0)).otherwise((x - ms["means"]) / ms["sds"]))
    return j.select("example_id", "task", z.alias("features"), "label")


def split(valid: DataFrame, test_mod: int = 5) -> DataFrame:
    """Train/test split from the md5 of the example id: bucket 0 of ``test_mod`` is test."""
    test = md5_bucket(F.col("example_id").cast("string"), test_mod) == 0
    return valid.withColumn("split", F.when(test, "test").otherwise("train"))


def feature_quantiles(valid: DataFrame) -> DataFrame:
    q = quantiles(coordinates(valid), ["task", "feature_index"], "x", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return q.select("task", "feature_index", "n", "q25", "q50", "q75")
