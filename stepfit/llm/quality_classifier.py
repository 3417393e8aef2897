"""Quality scores from gradient-boosted trees over document statistics.

Features are cut into histogram bins, and every tree level picks its splits from sums of
gradients per bin.  Trees are complete and flattened into arrays, so scoring a batch takes
one vectorised step per level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import read
from stepfit.llm.text_stats import TEXT_FEATURES, TextStats
from stepfit.llm.words import Texts, passes

#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 8000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2


class BoostedTrees:
    """``feature`` and ``limit`` per inner node, ``leaf`` per leaf: one row per tree, level by level."""

    def __init__(self, start: float, feature: np.ndarray, limit: np.ndarray, leaf: np.ndarray):
        self.start, self.feature, self.limit, self.leaf = start, feature, limit, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        total, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS,
              rate: float = RATE, penalty: float = 1.0) -> BoostedTrees:
    """Trees for the log-odds of ``y`` (0 or 1); with one label or no rows, a constant score."""
    inner = 2**depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return BoostedTrees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    total, out = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node, feature, limit = np.zeros(len(y), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            begin, width = 2**level - 1, 2**level
            key = ((node - begin)[:, None] * x.shape[1] + np.arange(x.shape[1])) * bins + binned
            size = width * x.shape[1] * bins
            g, h = (np.bincount(key.ravel(), np.repeat(v, x.shape[1]), size).reshape(width, x.shape[1], bins).cumsum(axis=2)
                    for v in (slope, bend))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[:, :, -1] = 0
            gain[(h < 0.5) | (all_h - h < 0.5)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, b in enumerate(best):
                f, cut = divmod(int(b), bins)
                if gain[i, f, cut] > 1e-6:
                    feature[begin + i], limit[begin + i] = f, edges[cut, f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
        leaf = rate * g / (h + penalty)
        total += leaf[node - inner]
        out.append((feature, limit, leaf))
    return BoostedTrees(start, *(np.stack(part) for part in zip(*out, strict=True)))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Fits trees on at most ``sample`` rows of ``labelled`` (doc_id, text, quality), chosen by a hash of doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            x = TextStats(Texts(batch.column("text"))).texts
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array(c) for c in x.T)],
                                             ["quality", *(f"x{i}" for i in range(TEXT_FEATURES))])

    schema = ", ".join(["quality int", *(f"x{i} double" for i in range(TEXT_FEATURES))])
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = chosen.selectExpr("text", "int(quality) as quality").mapInArrow(run, schema).toPandas().to_numpy(float)
    return fit_trees(rows[:, 1:], rows[:, 0])


def quality_scores(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); a null text is scored as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            score = model.score(TextStats(Texts(batch.column("text"))).texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    labels = (read(spark, data_dir, "labels").where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
