"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Every distinct run of five words of a text is a shingle, and all have the same weight
however often they occur.  Each shingle sends out a Poisson process of arrivals whose
rate is its weight, every arrival hits one of the signature's registers, and a register
keeps the shingle that hit it first.  Two texts then agree in a register with the
probability of their shingle sets' Jaccard similarity, which is what links are verified by.  A shingle stops as soon
as its next arrival is later than every register's first one.

Texts that agree in a whole band of registers share a bucket.  A pair is a link if the
plain Jaccard similarity of its shingle sets reaches the threshold, and connected links
form a class.  Buckets are not turned into all their pairs: members first meet the most
central one, and where a bucket still holds several classes, its members meet those with
which they share one of their rarest shingles, as two similar sets must.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfit.llm.components import connected_components
from stepfit.llm.tables import keep, read
from stepfit.llm.words import Texts, mix, passes, rolling, span_hash, windows

SHINGLE = 5
SIMILARITY = 0.8
#: 30 bands of 6 registers miss a pair of similarity 0.8 once in 9,000 times.
BANDS, ROWS = 30, 6
#: Rounds in which a bucket compares its members with one leader only.
LEADER_ROUNDS = 2
#: Sets within this factor of each other's size share a size class.
SIZE_STEP = 1.05

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their text's number and a 40-bit code.

    A text of fewer than ``size`` words, but at least one, is one shingle.
    """
    hashes = texts.hashes()
    start, codes = windows(hashes, texts.first, size)
    owner = texts.text_of_word[start]
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < size))
    if len(short):
        whole = span_hash(rolling(hashes, "word"), texts.first[short], texts.first[short + 1], "word")
        owner, codes = np.concatenate([owner, short]), np.concatenate([codes, whole])
    packed = (owner.astype(np.uint64) << np.uint64(40)) | (codes >> np.uint64(24))
    packed.sort()
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    packed = packed[new]
    return (packed >> np.uint64(40)).astype(np.int64), packed & np.uint64((1 << 40) - 1)


def signatures(owner: np.ndarray, code: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signature of each text; a text without shingles keeps zeros."""
    first = np.full(n_texts * registers, np.inf)
    found = np.zeros(n_texts * registers, np.uint64)
    latest = np.full(n_texts, np.inf)
    clock = np.zeros(len(code))
    seed, drawn, block = mix(code + np.uint64(1)), 0, 1
    while len(code):
        # The next `block` arrivals of every shingle that is still running.
        draw = mix(seed[:, None] + (np.arange(drawn, drawn + block, dtype=np.uint64) + np.uint64(1)) * _STEP)
        gap = -np.log(((draw >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0**32) / weight[:, None]
        time = clock[:, None] + np.cumsum(gap, axis=1)
        hit = owner[:, None] * registers + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        early = time < first[hit]
        at, when = hit[early], time[early]
        np.minimum.at(first, at, when)
        won = when == first[at]
        found[at[won]] = np.broadcast_to(code[:, None], hit.shape)[early][won]
        texts = np.unique(owner)
        latest[texts] = first.reshape(n_texts, registers)[texts].max(axis=1)
        clock = time[:, -1]
        on = clock < latest[owner]
        owner, code, weight, seed, clock = owner[on], code[on], weight[on], seed[on], clock[on]
        drawn += block
        if drawn >= 2:
            block = max(1, min(drawn, 200_000 // max(1, len(code))))
    return found.reshape(n_texts, registers)


def _nodes(texts: Texts) -> pa.Array:
    """A 16-byte name for each text's sequence of words."""
    hashes, ends = texts.hashes(), (texts.first[:-1], texts.first[1:])
    name = np.stack([span_hash(rolling(h, "word"), *ends, "word") for h in (hashes, mix(hashes ^ _STEP))], axis=1)
    data = pa.py_buffer(name.astype(">u8").tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(texts), [None, data]).cast(pa.binary())


def _sketch(shingle: int, bands: int, rows: int):
    def run(batches):
        for batch in passes(batches):
            texts = Texts(batch.column("text"))
            owner, code = shingles(texts, shingle)
            found = signatures(owner, code, np.ones(len(code)), len(texts), bands * rows)
            band = found.reshape(len(texts), bands, rows)
            key = np.zeros((len(texts), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for r in range(rows):
                key = mix(key * _STEP + band[:, :, r])
            key[texts.n_words == 0] = 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                _nodes(texts),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * bands, pa.int32()),
                                         pa.array(key.ravel().view(np.int64))),
            ], ["doc_id", "node", "bands"])
    return run


def _shingle_sets(shingle: int):
    def run(batches):
        for batch in passes(batches):
            texts = Texts(batch.column("text"))
            owner, code = shingles(texts, shingle)
            cut = np.searchsorted(owner, np.arange(len(texts) + 1))
            low = (code & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            sets = [np.unique(low[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([_nodes(texts), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def _similar(least: float):
    def run(batches):
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(shared >= least * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_similar(similarity), "a binary, b binary"))


def _spread(batches):
    for batch in batches:
        sets = [np.frombuffer(v.as_buffer(), np.int32) for v in batch.column("shingles")]
        size = np.array([len(x) for x in sets], np.int32)
        row = pa.array(np.repeat(np.arange(len(sets)), size))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(row), batch.column("part").take(row), pa.array(np.repeat(size, size)),
             pa.array(np.concatenate([*sets, np.zeros(0, np.int32)]))], ["node", "part", "size", "shingle"])


def _rare_pairs(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, part) in different parts that can reach the similarity.

    With every set in the same order, rarest shingle first, two sets that share at least
    ``need`` shingles share one among the first ``size - need + 1`` of each.  The larger
    set looks up smaller ones by size class, because ``need`` depends on both sizes.
    """
    share = similarity / (1 + similarity)
    rows = keep(nodes.join(sets, "node").select("node", "part", "shingles")
                .mapInArrow(_spread, "node binary, part binary, size int, shingle int"), "spread")
    often = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    order = Window.partitionBy("node").orderBy("n", "shingle")
    rows = rows.join(often, "shingle").withColumn("place", F.row_number().over(order)).where("n > 1")
    rows = keep(rows.where(F.col("place") <= F.col("size") * (1 - similarity) + 1.001), "spread")

    def size_class(size):
        return F.floor(F.log(size) / math.log(SIZE_STEP) + 1e-6)

    small = (rows.where(F.col("place") <= F.col("size") * (1 - 2 * share) + 1.001)
             .select("shingle", size_class(F.col("size")).alias("class"), F.col("node").alias("b"),
                     F.col("part").alias("b_part"), F.col("size").alias("b_size")))
    least = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("class")) - 0.001, F.col("size") * similarity)
    large = (rows.withColumn("class", F.explode(F.sequence(
                size_class(F.greatest(F.lit(1.0), F.col("size") * similarity)), size_class(F.col("size")))))
             .where(F.col("place") <= F.col("size") - share * (F.col("size") + least) + 1.001)
             .select("shingle", "class", F.col("node").alias("a"), "part", "size"))
    met = large.join(small, ["shingle", "class"]).where("part <> b_part and b_size <= size")
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def near_duplicate_classes(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``class_id`` is the smallest doc_id of its class.

    Texts with the same words are one class, and so are all texts without words (null,
    empty or white space).  Exact copies are put together before banding, so a group of
    many copies counts once.  A repeated doc_id gives repeated rows; a null doc_id stays null and names
    no class unless its whole class has none.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = keep(docs.mapInArrow(_sketch(shingle, bands, rows), "doc_id bigint, node binary, bands array<bigint>"),
                    "sketches")
    nodes = sketches.where(F.size("bands") > 0).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    entries = nodes.select("node", F.explode("bands").alias("bucket")).where("bucket <> 0")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = keep(entries.join(shared, "bucket"), "buckets")
    # An original shares buckets with more of its copies than they do with each other.
    weight = buckets.groupBy("node").agg(F.sum("members").alias("weight"))
    buckets = keep(buckets.join(weight, "node").select("bucket", "node", "weight"), "buckets")

    # Shingle sets of the texts that have a candidate, one text per node.
    wanted = (sketches.select("doc_id", "node").join(buckets.select("node").distinct(), "node")
              .groupBy("node").agg(F.min("doc_id").alias("wanted")).select("wanted").distinct())
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = keep(texts.mapInArrow(_shingle_sets(shingle), "node binary, shingles binary")
                .groupBy("node").agg(F.any_value("shingles").alias("shingles")), "shingles")

    links, parts = None, None
    for turn in range(LEADER_ROUNDS + 1):
        if parts is None:
            open_ = buckets.withColumn("part", F.col("node"))
        else:
            known = buckets.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
            split = known.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
            open_ = keep(known.join(split.where("low < high").select("bucket"), "bucket"), "open")
            if open_.isEmpty():
                break
        if turn < LEADER_ROUNDS:
            leader = open_.groupBy("bucket").agg(F.max(F.struct("weight", "node", "part")).alias("top"))
            met = open_.join(leader, "bucket")
            pairs = met.where("part <> top.part").select(F.col("node").alias("a"), F.col("top.node").alias("b"))
            # A leader has met everyone else in its bucket and leaves it.
            buckets = keep(met.where("node <> top.node").select("bucket", "node", "weight"), "buckets")
        else:
            pairs = _rare_pairs(open_.select("node", "part").distinct(), sets, similarity)
        found = keep(_links(pairs.distinct(), sets, similarity), "links")
        links = found if links is None else links.union(found)
        parts = connected_components(links)

    named = sketches.select("doc_id", "node").join(parts, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("part"))
    classes = named.groupBy("part").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "part").select("doc_id", "class_id", "class_size")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each class, the smallest doc_id stays.

    Of rows that repeat a doc_id, one stays.  Rows without a doc_id cannot be told
    apart by it and all stay.
    """
    classes = near_duplicate_classes(docs)
    stay = classes.where("doc_id = class_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)
