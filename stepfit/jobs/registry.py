"""Jobs over the model registry: current versions, distances and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.jobs.common import clean_obs, publish, upsert_models
from stepfit.operators import registry as reg
from stepfit.operators.approx import quantiles
from stepfit.sources.store import join_groups
from stepfit.sources.tables import read_table


def _models(spark, data_dir):
    return read_table(spark, data_dir, "models")


def current_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per (scope, method), upserted into the registry table."""
    current = publish(reg.current_versions(_models(spark, data_dir)), "current_models")
    upsert_models(current, "model_registry")
    return current


def model_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.model_distances(_models(spark, data_dir))


def _scored(spark, data_dir):
    clean = clean_obs(spark, data_dir, extra=("series",)).where(F.col("series").isNotNull())
    return reg.score_with_models(clean, reg.current_series_models(_models(spark, data_dir)))


def score_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every clean row under its series' current model; published."""
    out = _scored(spark, data_dir).select("obs_id", "model_id", "prediction", "residual")
    return publish(out, "registry_predictions")


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = F.col("residual")
    return _scored(spark, data_dir).groupBy("series").agg(
        F.first("model_id").alias("model_id"), F.count(F.lit(1)).alias("n_rows"),
        F.avg(r).alias("mean_residual"), F.avg(r * r).alias("mse"), F.max(F.abs(r)).alias("max_abs_residual"))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir).withColumn("a", F.abs("residual"))
    q = quantiles(s, ["series"], "a", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])
    return q.select("series", F.col("n").alias("n_rows"), "q50", "q90", "q99")


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each model version on the rows recorded while it was in force.

    No version is judged on rows older than itself, and each row counts for one version at
    most.  The versions are a small table joined by series; the time condition is part of
    that join, so a row never multiplies by the versions of its series.
    """
    clean = clean_obs(spark, data_dir).where("series is not null and recorded_at is not null")
    versions = reg.models_in_force(_models(spark, data_dir)).withColumnRenamed("scope", "series")
    judged = join_groups(clean, versions, ["series"]).where(
        "recorded_at >= since and (until is null or recorded_at < until)")
    r = F.col("v1") * F.col("weights")[0] + F.col("v2") * F.col("weights")[1] - F.col("w")
    return judged.select("model_id", "series", r.alias("r")).groupBy("model_id", "series").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("r").alias("mean_residual"), F.avg(F.col("r") * F.col("r")).alias("mse"))
