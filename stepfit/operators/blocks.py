"""Blocks: numbered groups of rows that the descent methods visit in order.

A block is a pure function of the row's id (``id mod k``), never of physical
partitioning, so block membership and visiting order are reproducible and a
block filter is an ordinary predicate Spark can push into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stepfit.functions.sampling import poisson_draws

DEFAULT_BLOCKS = 10


def block_of(key, n_blocks=DEFAULT_BLOCKS) -> Column:
    """``key mod n_blocks`` as a non-negative int (n_blocks may be a column)."""
    k = F.col(key) if isinstance(key, str) else key
    nb = n_blocks if isinstance(n_blocks, Column) else F.lit(int(n_blocks))
    return F.pmod(k, nb).cast("int")

#: Examples on a page of a packed block, at most.
PAGE_ROWS = 10_000


def assign_blocks(df: DataFrame, key: str, n_blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    return df.withColumn("block", block_of(key, n_blocks))


def select_block(df: DataFrame, key: str, block: int, n_blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Rows of one block; written on the key column so Parquet row-group stats can help."""
    return df.where(block_of(key, n_blocks) == F.lit(int(block)))


def assemble_examples(df: DataFrame, feature_cols: list[str], label_col: str, keep: list[str] = ()) -> DataFrame:
    """Pack feature columns into an ``array<double>`` ``features`` column and name the label."""
    feats = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return df.select(*keep, feats.alias("features"), F.col(label_col).cast("double").alias("label"))


def pack_pages(examples: DataFrame, group_cols: list[str], key: str, struct_cols: list[str],
               n_blocks: int = DEFAULT_BLOCKS, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The examples of each (group, block) on numbered pages of at most ``page_rows`` structs, sorted by ``key``.

    ``key`` is a unique whole number and a block holds every ``n_blocks``-th, so a range of keys
    bounds a page's rows.  Pages need no ranking, and no value grows with the table.  Empty
    pages are left out.
    """
    page = F.floor(F.col(key) / F.lit(n_blocks * page_rows))
    return (examples.groupBy(*group_cols, "block", page.alias("page"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in [key] + struct_cols]))).alias("examples")))


def join_pages(pages: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per (group, block) with all its pages in order, for blocks that fit into one value."""
    ordered = F.array_sort(F.collect_list(F.struct("page", "examples")))
    return (pages.groupBy(*group_cols, "block").agg(F.sum("n_rows").alias("n_rows"), ordered.alias("pages"))
            .select(*group_cols, "block", "n_rows", F.flatten("pages.examples").alias("examples")))


def resample_draws(df: DataFrame, key: str, seed: int, epoch: int, fraction: float) -> DataFrame:
    """Adds ``draws``: how often each row is drawn in ``epoch`` of Poisson(fraction) resampling."""
    return df.withColumn("draws", poisson_draws(seed, epoch, F.col(key), fraction))


def block_profile(df: DataFrame) -> DataFrame:
    """Row count per non-empty block, a grand-total row (block null), and the number of blocks."""
    counts = df.rollup("block").agg(F.count(F.lit(1)).alias("n_rows"), F.grouping("block").alias("_total"))
    # The rollup output has at most k + 1 rows, so an unpartitioned window is cheap here.
    n_blocks = F.count(F.when(F.col("_total") == 0, 1)).over(Window.partitionBy())
    return counts.select(F.when(F.col("_total") == 0, F.col("block")).alias("block"), "n_rows",
                         n_blocks.cast("int").alias("n_blocks"))
