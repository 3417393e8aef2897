"""Exact medians per group that never hold more than a bounded number of a group's values in one task.

Each pass counts a group's values in equal bins between two limits and moves the limits to the
bin with the middle.  Counts are added up before the shuffle, so a group with a third of all
rows stays spread over all tasks.  Once few values are left between the limits, they are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfit.session import scratch_dir
from stepfit.sources.store import join_groups, write_and_read

#: Values of one group that are sorted together, at most.
SORTED_VALUES = 10_000
BINS = 1_000


def group_medians(values: DataFrame, key: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """``key, median`` for finite numbers ``x``; an even count takes the mean of the middle two."""
    work = scratch_dir(values.sparkSession, "medians")
    x, n = F.col("x"), F.count(F.lit(1))
    # ``first`` and ``second`` are the places of the middle two among the values from ``low`` to ``high``.
    spans = write_and_read(values.groupBy(key).agg(n.alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).select(
        key, "n", "low", "high", F.expr("(n - 1) div 2").alias("first"), F.expr("n div 2").alias("second")), work, "spans")
    found = []
    while True:
        even = spans.where("low = high").select(key, F.col("low").alias("median"))
        few = spans.where(f"low < high and n <= {sorted_values}")
        inside = join_groups(values, few, [key]).where("x between low and high")
        middle = inside.groupBy(key, "first", "second").agg(F.sort_array(F.collect_list("x")).alias("all")).select(
            key, ((F.get("all", F.col("first").cast("int")) + F.get("all", F.col("second").cast("int"))) / 2).alias("median"))
        found += [even, middle]
        many = spans.where(f"low < high and n > {sorted_values}")
        if many.isEmpty():
            break
        place = F.floor((x - F.col("low")) / (F.col("high") - F.col("low")) * BINS)
        bins = join_groups(values, many, [key]).where("x between low and high").groupBy(
            key, "first", "second", place.alias("bin")).agg(n.alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
        earlier = F.sum("n").over(Window.partitionBy(key).orderBy("bin")) - F.col("n")
        held = bins.withColumn("earlier", earlier).where("earlier + n > first and earlier <= second")
        parts = write_and_read(held.groupBy(key).agg(
            n.alias("bins"), F.max("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.min("high").alias("below"), F.max("low").alias("above"),
            F.max(F.col("first") - F.col("earlier")).alias("first"),
            F.max(F.col("second") - F.col("earlier")).alias("second")), work, "parts")
        # The middle two in different bins are the last value of one and the first of the other.
        found.append(parts.where("bins = 2").select(key, ((F.col("below") + F.col("above")) / 2).alias("median")))
        spans = parts.where("bins = 1").select(key, "n", "low", "high", "first", "second")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
