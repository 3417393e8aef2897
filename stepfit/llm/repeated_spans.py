"""Removal of long word sequences that an earlier document already has.

The token graph has a node for every distinct run of ``KMER`` words that is the
smallest, by hash, of some window: any two equal windows choose the same one.  Each
document is a path over these nodes, and consecutive nodes are joined by an edge that
stands for the exact words from the first to the second.  A node whose occurrences all
continue along the same edge does not branch, so such nodes compact into one path, and
every window inside it occurs in exactly the documents that have the node.  Only
windows that reach over a branching point are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read
from stepfit.llm.words import Texts, passes, rolling, span_hash, windows

WINDOW = 50
KMER = 20

_MARK = "array<struct<node:bigint,first_doc:bigint,onward:boolean,backward:boolean>>"


class Path:
    """The windows of a run of texts and the graph nodes that they choose.

    ``window`` has the start of each window, ``chosen`` the number of its node;
    ``place``, ``node`` and ``owner`` describe the nodes in text order.
    """

    def __init__(self, texts: Texts, size: int, kmer: int):
        self.hashes = texts.hashes()
        start, codes = windows(self.hashes, texts.first, kmer)
        # The smallest hash of a window's k-mers, the leftmost on ties.
        packed = (codes & ~np.uint64(0xFFFFFF)) | (start.astype(np.uint64) & np.uint64(0xFFFFFF))
        all_ = np.full(len(self.hashes) + 1, np.iinfo(np.uint64).max, np.uint64)
        all_[start] = packed
        span, width = size - kmer + 1, 1
        while width * 2 <= span:
            all_ = np.minimum(all_, np.append(all_[width:], all_[-1:].repeat(width)))
            width *= 2
        least = np.minimum(all_, np.append(all_[span - width:], all_[-1:].repeat(span - width)))
        last = np.repeat(texts.first[1:], texts.n_words)
        self.window = np.flatnonzero(np.arange(len(self.hashes)) + size <= last)
        back = (self.window.astype(np.uint64) & np.uint64(0xFFFFFF))
        offset = ((least[self.window] & np.uint64(0xFFFFFF)) - back) & np.uint64(0xFFFFFF)
        at = self.window + offset.astype(np.int64)
        self.place, self.chosen = np.unique(at, return_inverse=True)
        self.node = codes[np.searchsorted(start, self.place)].view(np.int64)
        self.owner = texts.text_of_word[self.place] if len(self.place) else self.place
        self.sums = rolling(self.hashes, "word")
        self.size, self.kmer = size, kmer

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the edges to the next and from the previous node; 0 at a text's ends."""
        onward = np.zeros(len(self.place), np.int32)
        if len(self.place) > 1:
            code = span_hash(self.sums, self.place[:-1], self.place[1:] + self.kmer, "word")
            code = ((code >> np.uint64(33)).astype(np.int32) | 1)
            onward[:-1] = np.where(self.owner[1:] == self.owner[:-1], code, 0)
        backward = np.zeros_like(onward)
        backward[1:] = onward[:-1]
        return onward, backward

    def window_codes(self, which: np.ndarray) -> np.ndarray:
        start = self.window[which]
        return span_hash(self.sums, start, start + self.size, "word").view(np.int64)


def _nodes(size: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            path = Path(Texts(batch.column("text")), size, kmer)
            onward, backward = path.edges()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(path.owner)), pa.array(path.node), pa.array(onward), pa.array(backward)],
                ["doc_id", "node", "onward", "backward"])
    return run


def _settle(path: Path, doc_ids: np.ndarray, marks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows an earlier document has for sure, and which must be looked up."""
    n = len(path.place)
    flat = marks.flatten()
    owner = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))

    def key(owner, node):
        return node.view(np.uint64) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    known = np.zeros(n, bool)
    first, onward, backward = np.zeros(n, np.int64), np.zeros(n, bool), np.zeros(n, bool)
    if len(flat) and n:
        field = {f: flat.field(f).to_numpy(zero_copy_only=False) for f in ("node", "first_doc", "onward", "backward")}
        keys = key(owner, field["node"])
        order = np.argsort(keys)
        mine = key(path.owner, path.node)
        at = order[np.minimum(np.searchsorted(keys, mine, sorter=order), len(keys) - 1)]
        known = keys[at] == mine
        first, onward, backward = (np.where(known, field[f][at], 0) for f in ("first_doc", "onward", "backward"))
    index = np.arange(n)
    border = np.append(path.owner[1:] != path.owner[:-1], True) if n else known
    stops = np.flatnonzero(~onward.astype(bool) | border)
    reach_right = path.place[stops[np.searchsorted(stops, index)]] + path.kmer if n else index
    border = np.append(True, path.owner[1:] != path.owner[:-1]) if n else known
    stops = np.flatnonzero(~backward.astype(bool) | border)
    reach_left = path.place[stops[np.searchsorted(stops, index, side="right") - 1]] if n else index
    node = path.chosen
    inside = (path.window >= reach_left[node]) & (path.window + path.size <= reach_right[node])
    earlier = first[node] < doc_ids[path.owner[node]] if n else np.zeros(0, bool)
    return known[node] & inside & earlier, known[node] & ~inside


def _open_windows(size: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            path = Path(Texts(batch.column("text")), size, kmer)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            _, open_ = _settle(path, ids, batch.column("marks"))
            which = np.flatnonzero(open_)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[path.owner[path.chosen[which]]], pa.int64()), pa.array(path.window_codes(which))], ["doc_id", "code"])
    return run


def _cut(size: int, kmer: int, joined: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            texts = Texts(batch.column("text"))
            path = Path(texts, size, kmer)
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            gone, open_ = _settle(path, ids, batch.column("marks"))
            which = np.flatnonzero(open_)
            lists = batch.column("codes")
            if len(which) and len(lists.flatten()):
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                step = np.uint64(0x9E3779B97F4A7C15)
                found = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + owner.astype(np.uint64) * step
                mine = path.window_codes(which).view(np.uint64) + path.owner[path.chosen[which]].astype(np.uint64) * step
                gone[which] = np.isin(mine, found)
            change = np.zeros(len(path.hashes) + 1, np.int64)
            np.add.at(change, path.window[gone], 1)
            np.add.at(change, path.window[gone] + size, -1)
            covered = np.cumsum(change[:-1]) > 0
            removed = np.add.reduceat(np.append(covered, False).astype(np.int64), texts.first[:-1]) * (texts.n_words > 0)
            data, out = texts.data.tobytes(), []
            for i in range(len(texts)):
                a, b = texts.first[i], texts.first[i + 1]
                text = data[texts.at[i]:texts.at[i + 1]]
                if removed[i]:
                    # Runs of kept words, each with the white space inside it.
                    flag = np.concatenate([[False], ~covered[a:b], [False]])
                    turn = np.flatnonzero(flag[1:] != flag[:-1]) + a
                    text = b" ".join(data[texts.start[x]:texts.end[y - 1]] for x, y in zip(turn[::2], turn[1::2], strict=True))
                out.append(hashlib.sha256(b" ".join(text.split())).hexdigest() if joined else text.decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in ("text", "marks", "codes")),
                 pa.array(texts.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.string())],
                [*(c for c in batch.schema.names if c not in ("text", "marks", "codes")), "n_words", "n_removed", "kept"])
    return run


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, kmer: int = KMER, digest: bool = False) -> DataFrame:
    """Removes every word that lies in a ``window`` which a document with a smaller doc_id has too.

    Returns the columns of ``docs`` but ``text``, and n_words, n_removed and ``kept``: the
    text that is left, or with ``digest`` the SHA-256 of its words joined by one space.
    Windows are judged on the input, so a chain of copies keeps only its first.  A null text
    has no words; a document without doc_id loses none and takes none from others; rows that
    repeat a doc_id count as one document.  Other columns pass
    through unchanged, but for those that the result itself names.
    """
    named = docs.where("doc_id is not null").select("doc_id", "text")
    rows = keep(named.mapInArrow(_nodes(window, kmer), "doc_id bigint, node bigint, onward int, backward int"), "nodes")
    graph = rows.groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        *(F.expr(f"min({c}) = max({c}) and min({c}) <> 0").alias(c) for c in ("onward", "backward")))
    # Written before the join, so that Spark can split a node that very many documents have.
    graph = keep(graph.where("first_doc < last_doc").drop("last_doc"), "graph")
    marks = keep(rows.select("doc_id", "node").join(graph, "node").groupBy("doc_id").agg(
        F.collect_set(F.struct("node", "first_doc", "onward", "backward")).alias("marks")), "marks")
    codes = keep(named.join(marks, "doc_id").mapInArrow(_open_windows(window, kmer), "doc_id bigint, code bigint"), "windows")
    first = codes.groupBy("code").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    first = keep(first.where("first_doc < last_doc").drop("last_doc"), "first-windows")
    again = (codes.join(first, "code").where("first_doc < doc_id")
             .groupBy("doc_id").agg(F.collect_set("code").alias("codes")))
    found = keep(marks.join(again, "doc_id", "left"), "marks").withColumnRenamed("doc_id", "marked")
    # All other columns travel as one, whatever their names.
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "kept")]
    packed = docs.select("doc_id", "text", F.struct(*rest).alias("rest"))
    all_ = packed.join(found, F.col("doc_id") == F.col("marked"), "left").drop("marked")
    schema = f"doc_id bigint, rest {packed.schema['rest'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string"
    return all_.mapInArrow(_cut(window, kmer, digest), schema).select("rest.*", "n_words", "n_removed", "kept")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat earlier documents and a digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, digest=True).withColumnRenamed("kept", "kept_sha256")


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated spans cut out of ``text`` and ``n_chars``, if there, set anew.

    Every row stays, also one without a word left; null texts become empty.  Extra columns
    keep their names and values.
    """
    cut = remove_repeated_spans(docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cut.select(*(new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns))
