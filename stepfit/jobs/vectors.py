"""Jobs applying the vector functions to every pair of ``vector_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepfit.functions import vectors as V
from stepfit.sources.tables import read_table


def _pairs(spark, data_dir):
    return read_table(spark, data_dir, "vector_pairs")


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", V.vec_add("left", "right").alias("result"))


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", V.vec_sub("left", "right").alias("result"))


def vector_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", V.vec_scale("left", "factor").alias("result"))


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", V.vec_dot("left", "right").alias("dot"))


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select("pair_id", V.vec_normalize("left").alias("result"))
