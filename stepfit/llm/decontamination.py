"""Training documents that contain benchmark items.

The items form a BM25 index and every passage of the corpus is a query against it.  An
entry's scores are divided by the score of its own text, so 1 means that a passage has
all of its words.  As in block-max WAND, each block of entries keeps, for every word, the
largest weight of any entry in it; a block whose bound stays below the threshold is
skipped for that passage, and only the others are scored exactly.  What is retrieved
counts as a leak if the text also repeats the word sequences of the item's question and
those of its answer.  No sequence crosses from one to the other, so words may stand between
them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import read
from stepfit.llm.words import Texts, passes, windows

#: Longer items are indexed in parts of at most so many words; passages are twice as long and overlap by half.
PART_WORDS = 64
#: Share of its own BM25 score that an entry needs to be retrieved.
RETRIEVE = 0.6
#: Share of the five-word sequences of an item's question, and of its answer, that a text must repeat.
OVERLAP, SHINGLE = 0.8, 5
#: Items of one index, which is broadcast; more items make more indexes, queried one after another.
INDEX_ITEMS = 5000
BLOCK = 4
K1, B = 1.2, 0.75

#: Everything but digits, letters and bytes of other characters separates words here.
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _split_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: the last sentence is the answer if there are several."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+", text.strip()) if s]
    return (" ".join(sentences[:-1]), sentences[-1]) if len(sentences) > 1 else (text, "")


def _words(column: pa.Array) -> Texts:
    return Texts(pc.utf8_lower(column), _SEPARATOR)


def _codes(text: str) -> np.ndarray:
    return _words(pa.array([text])).hashes()


class ItemIndex:
    """An inverted index over benchmark items with block bounds."""

    def __init__(self, items: list[tuple[int, str]]):
        parts = []
        # Items are told apart by their place, since rows can share an id.
        self.id = [item for item, _ in items]
        for item, (_, text) in enumerate(items):
            codes = _codes(text or "")
            parts += [(item, codes[i:i + PART_WORDS]) for i in range(0, len(codes), PART_WORDS)]
        parts.sort(key=lambda part: len(part[1]))
        self.item = [item for item, _ in parts]
        counts = [Counter(codes.tolist()) for _, codes in parts]
        held = Counter(code for count in counts for code in count)
        mean = sum(len(codes) for _, codes in parts) / max(1, len(parts))
        self.entries: list[list[tuple[int, float]]] = []
        bound: dict[tuple[int, int], float] = {}
        self.rest = np.zeros(-(-len(parts) // BLOCK))
        for i, count in enumerate(counts):
            code = np.array(list(count), np.uint64)
            n, df = np.array(list(count.values()), float), np.array([held[c] for c in count], float)
            weight = np.log(1 + (len(parts) - df + 0.5) / (df + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * n.sum() / mean))
            weight /= weight.sum()
            self.entries.append(list(zip(code.tolist(), weight.tolist(), strict=True)))
            # The heaviest words, up to 0.9 of the score, drive the search; the rest is added to the bound.
            order = np.argsort(-weight)
            heavy = order[:int(np.searchsorted(np.cumsum(weight[order]), 0.9)) + 1]
            self.rest[i // BLOCK] = max(self.rest[i // BLOCK], 1 - weight[heavy].sum())
            for c, w in zip(code[heavy].tolist(), weight[heavy].tolist(), strict=True):
                bound[c, i // BLOCK] = max(w, bound.get((c, i // BLOCK), 0.0))
        rows = sorted(bound)
        code = np.array([c for c, _ in rows], np.uint64)
        self.block = np.array([b for _, b in rows], np.int64)
        self.bound = np.array([bound[r] for r in rows])
        self.codes, self.begin = np.unique(code, return_index=True)
        self.begin = np.append(self.begin, len(code))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.codes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.check = {}
        for item, (_, text) in enumerate(items):
            sides = [codes for side in _split_answer(text or "") if len(codes := _codes(side))]
            # A side of fewer words is one shorter sequence.
            sizes = [min(SHINGLE, len(codes)) for codes in sides]
            if sides:
                self.check[item] = [(size, windows(codes, np.array([0, len(codes)]), size)[1]) for size, codes in zip(sizes, sides, strict=True)]

    def candidates(self, texts: Texts, hashes: np.ndarray) -> np.ndarray:
        """Pairs of a passage and a block whose bound reaches the threshold.

        Passage p of text i covers ``2 * PART_WORDS`` words from ``p * PART_WORDS`` on.
        """
        hit = np.flatnonzero(self.seen[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.codes, hashes[hit]), max(0, len(self.codes) - 1))
        good = self.codes[at] == hashes[hit] if len(self.codes) else np.zeros(0, bool)
        hit, at = hit[good], at[good]
        owner = texts.text_of_word[hit]
        passage = (hit - texts.first[owner]) // PART_WORDS
        owner, passage, at = (np.concatenate(x) for x in ((owner, owner), (passage, np.maximum(passage - 1, 0)), (at, at)))
        # Passages are numbered through all texts, and each of a passage's words counts once.
        before = np.append(0, np.cumsum(texts.n_words // PART_WORDS + 1))
        row = (before[owner] + passage) * len(self.begin) + at
        row.sort()
        row = row[np.append(True, row[1:] != row[:-1])] if len(row) else row
        passage, at = np.divmod(row, len(self.begin))
        size = self.begin[at + 1] - self.begin[at]
        entry = np.repeat(self.begin[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        key = np.repeat(passage, size) * len(self.rest) + self.block[entry]
        order = np.argsort(key)
        key = key[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
        bound = np.add.reduceat(self.bound[entry[order]], start) if len(key) else self.bound[:0]
        passage, block = np.divmod(key[start], max(1, len(self.rest)))
        near = bound + self.rest[block] >= RETRIEVE - 1e-9
        passage, block = passage[near], block[near]
        owner = np.searchsorted(before, passage, side="right") - 1
        return np.stack([owner, passage - before[owner], block], axis=1)

    def leaks(self, texts: Texts) -> list[tuple[int, int, float, float]]:
        """Text number, item id, BM25 share and repeated share of each leak found."""
        hashes, found = texts.hashes(), {}
        for owner, passage, block in self.candidates(texts, hashes).tolist():
            first, last = texts.first[owner], texts.first[owner + 1]
            words = set(hashes[first + passage * PART_WORDS:min(last, first + (passage + 2) * PART_WORDS)].tolist())
            for i in range(block * BLOCK, min(len(self.entries), (block + 1) * BLOCK)):
                score = sum(weight for code, weight in self.entries[i] if code in words)
                if score >= RETRIEVE and score > found.get((owner, self.item[i]), (0.0, 0.0))[0]:
                    share = self._repeated(self.item[i], hashes[first:last])
                    if share >= OVERLAP:
                        found[owner, self.item[i]] = (score, share)
        best: dict = {}
        for (owner, item), shares in found.items():
            best[owner, self.id[item]] = max(shares, best.get((owner, self.id[item]), shares))
        return [(owner, item, *shares) for (owner, item), shares in sorted(best.items())]

    def _repeated(self, item: int, words: np.ndarray) -> float:
        """The smaller of the shares of the question's and the answer's sequences that occur in ``words``.

        An answer of a few words can stand anywhere by chance, so it counts only within
        ``PART_WORDS`` words of a sequence of the question.
        """
        shares, question = [], None
        for size, side in self.check[item]:
            start, there = windows(words, np.array([0, len(words)]), size)
            if question is not None and size < SHINGLE:
                near = np.searchsorted(question, start + PART_WORDS, side="right") > np.searchsorted(question, start - PART_WORDS)
                there = there[near]
            shares.append(float(np.isin(side, there).mean()))
            question = start[np.isin(there, side)] if question is None else question
        return min(shares)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and item of ``items`` (item_id, text) that it contains.

    Returns doc_id, item_id, ``score`` (share of the item's BM25 score) and ``overlap``
    (share of its word sequences found).  Words are compared in lower case without
    punctuation.  Null and empty texts contain nothing and items without words match
    nothing; repeated rows of a document give repeated rows.  The items are read in groups
    of about ``INDEX_ITEMS``, so each broadcast index is bounded whatever their number.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    groups = max(1, -(-items.count() // INDEX_ITEMS))
    schema, out = "doc_id bigint, item_id bigint, score double, overlap double", None
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows]))

        def query(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in passes(batches):
                found = index.value.leaks(_words(batch.column("text")))
                owner, item, score, share = zip(*found, strict=True) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(score, pa.float64()), pa.array(share, pa.float64())], ["doc_id", "item_id", "score", "overlap"])

        found = docs.select("doc_id", "text").mapInArrow(query, schema)
        out = found if out is None else out.unionByName(found)
    return out


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without doc_id are told apart by their text."""
    row = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    leaks = benchmark_leaks(docs.select(row.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, row == F.col("leaked"), "left_anti")
