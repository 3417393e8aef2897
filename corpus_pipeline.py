"""Prepares a text corpus for training: from raw documents to packed sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns a
DataFrame, which is written and read back before the next step, so a lost executor or a
stopped job repeats one step at most.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepfit.llm import decontamination, near_duplicates, packing, repeated_spans, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, spark, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each_class(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long word sequences that an earlier document has."""
    return repeated_spans.without_repeated_spans(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, tables.read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``<data_dir>/documents.parquet`` and returns the packed sequences."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
