"""Fixed schemas and readers for the workload's Parquet tables.

Reading with a declared schema (rather than inferring it) keeps every job's
input types stable and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("v1", T.DoubleType()),
    T.StructField("v2", T.DoubleType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXAMPLE_PAIRS = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

VECTOR_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("left", T.ArrayType(T.DoubleType())),
    T.StructField("right", T.ArrayType(T.DoubleType())),
    T.StructField("factor", T.DoubleType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("n_blocks", T.IntegerType()),
    T.StructField("fraction", T.DoubleType()),
    T.StructField("seed", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

CHECKPOINTS = T.StructType([
    T.StructField("checkpoint_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("velocity", T.ArrayType(T.DoubleType())),
    T.StructField("accum", T.ArrayType(T.DoubleType())),
    T.StructField("saved_at", T.TimestampType()),
])

MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS,
    "example_pairs": EXAMPLE_PAIRS,
    "vector_pairs": VECTOR_PAIRS,
    "training_runs": TRAINING_RUNS,
    "checkpoints": CHECKPOINTS,
    "models": MODELS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def read_example_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "example_pairs")
