"""Validation and de-duplication of the raw input tables.

Observations: a row is trainable when v1, v2 and w are all non-null and finite.
Among trainable rows sharing an ``obs_id`` the one with the earliest
``ingested_at`` wins, ties to the smallest (v1, v2, w, series, recorded_at) with
nulls last.  The choice is a ``min`` over a struct, which Spark aggregates partially on the map side, so the
only shuffle is one hash exchange on ``obs_id`` (whose groups are tiny: a key
repeats only when a row was copied or re-sent).

Example pairs: a row is trainable when task, features and label are present,
the label and every element are finite, and the length equals the task's
dimension ``d`` (the most common non-null length in the task, ties to the
smaller).  Copies share an ``example_id`` and are identical, so one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfit.functions.vectors import all_finite, is_finite


def normalize_series(c: Column) -> Column:
    """Series key as used everywhere: spaces trimmed, lower-cased (null stays null)."""
    return F.lower(F.trim(c))


def valid_observation() -> Column:
    return is_finite(F.col("v1")) & is_finite(F.col("v2")) & is_finite(F.col("w"))


def clean_observations(obs: DataFrame, extra: tuple[str, ...] = ("series", "recorded_at")) -> DataFrame:
    """One trainable row per obs_id: ``obs_id, v1, v2, w, ingested_at`` plus ``extra`` columns.

    ``series`` (when kept) is normalised with :func:`normalize_series`.
    """
    fields = ["ingested_at", "v1", "v2", "w"] + [c for c in extra if c not in ("ingested_at", "v1", "v2", "w")]
    # Structs sort nulls first, so a flag before each column that can be null puts those last.
    keys = [k for f in fields for k in ([F.col(f).isNull().alias(f"no_{f}"), f] if f in extra else [f])]
    if "series" in extra:
        obs = obs.withColumn("series", normalize_series(F.col("series")))
    best = (obs.where(valid_observation())
            .groupBy("obs_id")
            .agg(F.min(F.struct(*keys)).alias("r")))
    cols = [F.col("obs_id")]
    for f in ("v1", "v2", "w"):
        cols.append(F.col(f"r.{f}").alias(f))
    for f in fields:
        if f in ("v1", "v2", "w"):
            continue
        cols.append(F.col(f"r.{f}").alias(f))
    return best.select(*cols)


def clean_with_series(obs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows that belong to a series (null series left out)."""
    return clean_observations(obs, ("series",) + tuple(extra)).where(F.col("series").isNotNull())


def rejected_observations(obs: DataFrame) -> DataFrame:
    """Every raw row (copies included) that cannot be trained on, with its reason."""
    any_null = F.col("v1").isNull() | F.col("v2").isNull() | F.col("w").isNull()
    return (obs.where(~valid_observation())
            .select("obs_id", "series",
                    F.when(any_null, F.lit("null_value")).otherwise(F.lit("not_finite")).alias("reason")))


def validation_summary(obs: DataFrame) -> DataFrame:
    """Per normalised series: raw, null, non-finite, repeated and clean row counts."""
    any_null = F.col("v1").isNull() | F.col("v2").isNull() | F.col("w").isNull()
    raw = (obs.withColumn("series", normalize_series(F.col("series")))
           .groupBy("series")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(any_null, 1)).alias("null_rows"),
                F.count(F.when(~any_null & ~valid_observation(), 1)).alias("nonfinite_rows"),
                F.count_distinct("obs_id").alias("n_ids")))
    clean = clean_observations(obs, ("series",)).groupBy("series").agg(F.count(F.lit(1)).alias("clean_rows"))
    return (raw.join(clean, raw["series"].eqNullSafe(clean["series"]), "left")
            .select(raw["series"], "n_rows", "null_rows", "nonfinite_rows",
                    (F.col("n_rows") - F.col("n_ids")).alias("repeat_rows"),
                    F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows")))


def task_dimensions(pairs: DataFrame) -> DataFrame:
    """``task, d``: the most common non-null features length per task, ties to the smaller."""
    lengths = (pairs.where(F.col("task").isNotNull() & F.col("features").isNotNull())
               .groupBy("task", F.size("features").alias("len"))
               .count())
    return lengths.groupBy("task").agg(
        F.max_by(F.col("len"), F.struct(F.col("count"), -F.col("len"))).cast("int").alias("d"))


def valid_examples(pairs: DataFrame, dims: DataFrame | None = None) -> DataFrame:
    """Trainable example pairs, one per example_id: ``example_id, task, features, label, d``."""
    dims = task_dimensions(pairs) if dims is None else dims
    ok = (pairs.where(F.col("task").isNotNull() & F.col("label").isNotNull()
                      & is_finite(F.col("label")) & all_finite(F.col("features")))
          .select("example_id", "task", "features", "label"))
    ok = ok.join(dims, "task").where(F.size("features") == F.col("d"))
    return ok.dropDuplicates(["example_id"]).select("example_id", "task", "features", "label", "d")


def rejected_examples(pairs: DataFrame, dims: DataFrame | None = None) -> DataFrame:
    """Example rows that cannot be trained on, with the first failing check as reason."""
    dims = task_dimensions(pairs) if dims is None else dims
    j = pairs.join(dims, "task", "left")
    reason = (F.when(F.col("task").isNull(), "null_task")
              .when(F.col("features").isNull(), "null_features")
              .when(F.col("label").isNull() | ~is_finite(F.col("label")), "bad_label")
              .when(~all_finite(F.col("features")), "bad_element")
              .when(F.size("features") != F.col("d"), "wrong_length"))
    return j.select("example_id", "task", reason.alias("reason")).where(F.col("reason").isNotNull())
