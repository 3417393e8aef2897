"""The model registry: versions, current models, and scoring with them.

``models`` holds every version of every (scope, method) model.  The current
version is the latest ``trained_at``, ties to the largest ``model_id``; for
scoring only usable versions count (status ok, weights present and finite).
Picking it is a ``max_by`` aggregate, so no window sort over the registry is
needed.  Scoring joins the small current-model table to the observations; AQE
broadcasts it when its measured size allows (and otherwise uses a
skew-splitting shuffle join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfit.functions.vectors import all_finite


def _latest(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    pick = F.max_by(F.struct(*cols), F.struct("trained_at", "model_id")).alias("cur")
    return df.groupBy(*keys).agg(pick, F.count(F.lit(1)).alias("versions")).select(
        *keys, *[F.col(f"cur.{c}").alias(c) for c in cols], "versions")


def current_versions(models: DataFrame) -> DataFrame:
    """One row per (scope, method) as stored: the latest version whatever its status."""
    return _latest(models, ["scope", "method"], ["model_id", "status", "trained_at"]).select(
        "scope", "method", "model_id", "status", "trained_at", "versions")


def usable(models: DataFrame, length: int | None = None) -> DataFrame:
    ok = (F.col("status") == "ok") & all_finite(F.col("weights"))
    if length is not None:
        ok = ok & (F.size("weights") == length)
    return models.where(ok)


def current_series_models(models: DataFrame) -> DataFrame:
    """Current usable two-weight model per scope, any method: ``scope, model_id, weights``."""
    return _latest(usable(models, 2), ["scope"], ["model_id", "weights", "trained_at", "method"]).select(
        "scope", "model_id", "weights")


def models_in_force(models: DataFrame) -> DataFrame:
    """Usable two-weight versions with their time in force: ``scope, model_id, weights, since, until``.

    A version is in force from its ``trained_at`` until the next version of its scope, of any
    method; ``until`` is null for the last one.  Of versions trained at the same moment, the
    largest ``model_id`` counts.
    """
    picked = usable(models, 2).groupBy("scope", F.col("trained_at").alias("since")).agg(
        F.max_by(F.struct("model_id", "weights"), "model_id").alias("m"))
    following = F.lead("since").over(Window.partitionBy("scope").orderBy("since"))
    return picked.select("scope", "m.model_id", "m.weights", "since", following.alias("until"))


def current_usable_per_method(models: DataFrame) -> DataFrame:
    return _latest(usable(models), ["scope", "method"], ["model_id", "weights", "trained_at"]).select(
        "scope", "method", "model_id", "weights")


def model_distances(models: DataFrame) -> DataFrame:
    """Per scope, Euclidean distance between the current usable models of each pair of methods.

    The pairs are the output itself; a scope has one current model per method,
    so its pairs are bounded by the square of the method vocabulary.
    """
    cur = current_usable_per_method(models)
    a = cur.select("scope", F.col("method").alias("method_a"), F.col("model_id").alias("model_a"),
                   F.col("weights").alias("wa"))
    b = cur.select("scope", F.col("method").alias("method_b"), F.col("model_id").alias("model_b"),
                   F.col("weights").alias("wb"))
    j = a.join(b, "scope").where((F.col("method_a") < F.col("method_b")) & (F.size("wa") == F.size("wb")))
    diff = F.zip_with("wa", "wb", lambda p, q: (p - q) * (p - q))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return j.select("scope", "method_a", "method_b", "model_a", "model_b", dist.alias("distance"))


def score_with_models(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Clean rows that have a current model of their series: prediction and residual."""
    j = clean.join(current.withColumnRenamed("scope", "series"), "series")
    pred = F.col("v1") * F.col("weights")[0] + F.col("v2") * F.col("weights")[1]
    return j.select("series", "obs_id", "model_id", "v1", "v2", "w", pred.alias("prediction"),
                    (pred - F.col("w")).alias("residual"))
