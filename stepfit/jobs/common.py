"""Helpers shared by the jobs: table output and the usual inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfit.operators.cleaning import clean_observations, valid_examples
from stepfit.session import table_root
from stepfit.sources.store import read_latest, upsert, write_and_read
from stepfit.sources.tables import read_example_pairs, read_observations


def publish(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Writes ``df`` as a new version of table ``name`` and returns what was written."""
    return write_and_read(df, root or table_root(df.sparkSession), name)


def upsert_rows(df: DataFrame, name: str, keys: list[str], root: str | None = None) -> DataFrame:
    """Replaces the rows of table ``name`` that share their ``keys`` with ``df``; keeps all others."""
    return upsert(df, root or table_root(df.sparkSession), name, keys)


def upsert_models(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Upserts model rows keyed by (scope, method) into table ``name``."""
    return upsert(df, root or table_root(df.sparkSession), name, ["scope", "method"])


def add_model_versions(new: DataFrame, models: DataFrame) -> DataFrame:
    """Adds fitted models to the registry as new versions and returns the table of added versions.

    ``new`` has ``scope, method, weights, n_rows, status`` and may have ``trained_at``; else
    that is now.  Versions get ids in order of that time, above those of
    ``models`` and of all versions added before; every earlier version stays as it is.  There
    is about one row per scope, so one task can number them.
    """
    spark = new.sparkSession
    ids, earlier = models.select("model_id"), read_latest(spark, table_root(spark), "model_versions")
    if earlier is not None:
        ids = ids.unionByName(earlier.select("model_id"))
    last = ids.agg(F.coalesce(F.max("model_id"), F.lit(0))).first()[0]
    if "trained_at" not in new.columns:
        new = new.withColumn("trained_at", F.current_timestamp())
    number = F.row_number().over(Window.orderBy("trained_at", "scope", "method"))
    return upsert_rows(new.select(
        (F.lit(last) + number).cast("bigint").alias("model_id"), "scope", "method", "weights",
        F.col("n_rows").cast("bigint").alias("n_rows"), "status", "trained_at"),
        "model_versions", ["model_id"])


def clean_obs(spark: SparkSession, data_dir: str, extra=("series", "recorded_at")) -> DataFrame:
    return clean_observations(read_observations(spark, data_dir), tuple(extra))


def valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_examples(read_example_pairs(spark, data_dir))
