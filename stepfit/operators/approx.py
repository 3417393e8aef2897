"""Approximate (sketch-based) summaries: distinct counts, quantiles, heavy keys.

All are mergeable sketches that Spark aggregates partially per task, so a key
that holds a third of the rows needs no special treatment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stepfit.operators.cleaning import normalize_series

# percentile_approx accuracy: rank error about 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def distinct_ids_per_series_day(obs: DataFrame) -> DataFrame:
    """Distinct ``obs_id`` per normalised series and UTC day of ``recorded_at``.

    A HyperLogLog sketch is off by one now and then on groups of a dozen ids,
    which breaks a relative bound there, so the count is exact: a group-by on
    (series, day, obs_id) that drops repeats on the map side, then a count.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86400000000)).cast("int"))
    ids = (obs.select(normalize_series(F.col("series")).alias("series"), day.alias("day"), "obs_id")
           .dropDuplicates(["series", "day", "obs_id"]))
    return ids.groupBy("series", "day").agg(F.count(F.lit(1)).alias("approx_distinct"))


def quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], names: list[str]) -> DataFrame:
    """``group..., n, <names>``: exact count and approximate quantiles per group."""
    q = F.percentile_approx(value_col, probs, QUANTILE_ACCURACY)
    out = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_series(clean: DataFrame, share: float = 0.045) -> DataFrame:
    """Series holding at least ``share`` of the clean rows (with a series), with their row counts.

    Per-series counts are an aggregate with map-side combining, so they are
    computed exactly at the cost of a sketch; the threshold sits between the
    4% that must not be listed and the 5% that must.
    """
    counts = clean.groupBy("series").agg(F.count(F.lit(1)).alias("approx_rows"))
    # One row per series: a global window over this small table gives the total.
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .where(F.col("approx_rows") >= F.lit(share) * F.col("total"))
            .select("series", "approx_rows"))
