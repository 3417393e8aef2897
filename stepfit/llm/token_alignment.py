"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes, and where both cut at the same byte, everything before
and after can be aligned separately.  So alignment divides and conquers: it looks for a shared
cut near the middle of an interval by bisecting the other tokenizer's cuts, and goes on with
both halves.  An interval without a shared cut inside is a group of tokens that belong together.
The intervals of all texts in a batch are halved side by side with numpy.

Tokens whose bytes overlap are linked.  Counting in how many texts each pair of token ids is
linked tells which id of one vocabulary stands for which id of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read
from stepfit.llm.words import passes

#: Single probes around the middle before an interval's cuts are all looked up at once.
PROBES = 6
#: Linked pairs of ids that one broadcast holds; more pairs take more passes over the links.
BROADCAST_PAIRS = 2_000_000
#: How a byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LINKS_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"


def shared_cuts(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of ``a`` and of ``b``, whether a group ends with it.

    ``a`` and ``b`` are the tokens' byte ends over all texts; text i has the tokens
    ``first_a[i]`` to ``first_a[i + 1]`` and ends at the same byte in both.
    """
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    some = first_a[1:] > first_a[:-1]
    part = np.stack([first_a[:-1], first_a[1:], first_b[:-1], first_b[1:]])[:, some]
    last_a[part[1] - 1] = last_b[part[3] - 1] = True
    while part.shape[1]:
        # Only an interval with two tokens on either side can have a cut inside.
        part = part[:, (part[1] - part[0] > 1) & (part[3] - part[2] > 1)]
        halves = []
        rest = part
        for k in range(PROBES):
            at = (rest[0] + rest[1] - 1) // 2 + (k + 1) // 2 * (-1) ** k
            inside = (at >= rest[0]) & (at < rest[1] - 1)
            at = np.where(inside, at, rest[0])
            to = np.searchsorted(b, a[at])
            found = inside & (b[to] == a[at])
            halves.append(_split(rest[:, found], at[found], to[found]))
            rest = rest[:, ~found & (rest[1] - rest[0] - 1 > k + 1)]
        if rest.shape[1]:
            # What is left has no cut close to its middle: look up all its ends and take the nearest.
            n = rest[1] - rest[0] - 1
            owner = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + rest[0][owner]
            to = np.searchsorted(b, a[at])
            hit = b[to] == a[at]
            owner, at, to = owner[hit], at[hit], to[hit]
            order = np.lexsort((np.abs(2 * at - rest[0][owner] - rest[1][owner] + 1), owner))
            owner, first = np.unique(owner[order], return_index=True)
            halves.append(_split(rest[:, owner], at[order][first], to[order][first]))
        part = np.concatenate(halves, axis=1)
        last_a[part[1] - 1] = last_b[part[3] - 1] = True
    return last_a, last_b


def _split(part: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    left = np.stack([part[0], at + 1, part[2], to + 1])
    right = np.stack([at + 1, part[1], to + 1, part[3]])
    return np.concatenate([left, right], axis=1)


class Vocabulary:
    """The bytes of every token id, their lengths, and the ids as decimals followed by a separator."""

    def __init__(self, tokens: list[bytes], end: str):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.decimals = [f"{i}{mark}" for mark in (",", end) for i in range(len(tokens))]

    def same_bytes(self, ids: np.ndarray, first: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether each text's tokens joined give its bytes again."""
        _, offsets, data = self.bytes.take(pa.array(ids)).buffers()
        at = np.frombuffer(offsets, np.int64)[first]
        data = memoryview(data or b"").cast("B")
        return np.array([data[s:e] == text for s, e, text in zip(at[:-1], at[1:], texts, strict=True)], bool)


class Tokenizers:
    """A byte-level BPE tokenizer and a piece tokenizer, from the contents of their files.

    A text is put behind a space for the first; the second does that itself.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(byte_level)
        # Byte-level files write each byte as a printable character: its own, or one from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["content"] for t in spec["added_tokens"]}
        # Tokens are numbered in the order of their merges, which is all that encoding needs.
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a_model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        token = {i: t for t, i in ranks.items()}
        self.a = Vocabulary([token.get(i, b"") for i in range(max(spec["model"]["vocab"].values()) + 1)], "|")
        self.b_model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b = Vocabulary([
            bytes([int(self.b_model.id_to_piece(i)[3:5], 16)]) if self.b_model.is_byte(i)
            else self.b_model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b_model.get_piece_size())], ";")

    def encode(self, texts: list[str]) -> Iterator[list[list[int]]]:
        yield [self.a_model.encode_ordinary(" " + text) if text else [] for text in texts]
        yield self.b_model.encode(texts, num_threads=1) if texts else []


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(ids), np.int64, int(first[-1])), first


def align(texts: list[str], tokenizers: Tokenizers) -> dict[str, pa.Array]:
    """The columns of ``LINKS_SCHEMA`` for a batch of texts."""
    ids_a, ids_b = tokenizers.encode(texts)
    (a, first_a), (b, first_b) = _flat(ids_a), _flat(ids_b)
    source = [(" " + text).encode() if text else b"" for text in texts]
    good = tokenizers.a.same_bytes(a, first_a, source) & tokenizers.b.same_bytes(b, first_b, source)
    if not good.all():
        (a, first_a), (b, first_b) = (_flat([x if ok else [] for x, ok in zip(ids, good, strict=True)]) for ids in (ids_a, ids_b))
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    end_a, end_b = np.cumsum(tokenizers.a.sizes[a]), np.cumsum(tokenizers.b.sizes[b])
    last_a, last_b = shared_cuts(end_a, end_b, first_a, first_b)

    # Groups in writing: the ids of a, then those of b; each token moves behind the other side's tokens before it.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(a) + len(b), np.int64)
    behind_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
    behind_a = np.flatnonzero(last_a) + 1
    written[np.arange(len(a)) + behind_b[group_a]] = a + last_a * len(tokenizers.a.sizes)
    written[np.arange(len(b)) + behind_a[group_b]] = b + last_b * len(tokenizers.b.sizes) + len(tokenizers.a.decimals)
    decimals = pa.array([*tokenizers.a.decimals, *tokenizers.b.decimals], pa.large_string()).take(pa.array(written))
    _, offsets, data = decimals.buffers()
    at = np.frombuffer(offsets, np.int64)[first_a + first_b]
    data = memoryview(data or b"")
    groups = [bytes(data[s:max(s, e - 1)]) for s, e in zip(at[:-1], at[1:], strict=True)]

    # One link ends at every end of a token: with the token of the other side that covers its last byte.
    over_b, over_a = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    alone = ~last_b
    text_a, text_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    size_b = len(tokenizers.b.sizes)
    code = np.concatenate([a * size_b + b[over_b], a[over_a[alone]] * size_b + b[alone]])
    owner = np.concatenate([text_a, text_b[alone]])
    all_codes = len(tokenizers.a.sizes) * size_b
    keys, times = np.unique(owner * all_codes + code, return_counts=True)
    first = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * all_codes), pa.int32())
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(text_a[last_a], minlength=len(texts))),
        "n_links": pa.array(np.bincount(owner, minlength=len(texts))),
        "groups": pa.array(groups, pa.string()),
        "pairs": pa.ListArray.from_arrays(first, pa.array(keys % all_codes)),
        "times": pa.ListArray.from_arrays(first, pa.array(times, pa.int32())),
    }


def _file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """doc_id, the aligned token groups and the linked id pairs of every row of ``docs`` (doc_id, text).

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: decimal ids in order.  ``pairs`` holds each linked pair
    once as id_a * (size of vocabulary b) + id_b, and ``times`` how often it is linked.  Texts that
    are null or empty, or that a tokenizer does not give back byte for byte, have no tokens: zeros,
    an empty string and empty arrays.  Other columns of ``docs`` are left out.  The files are read
    by the driver and sent along, so executors need no copy.
    """
    sent = docs.sparkSession.sparkContext.broadcast((_file(byte_level_path), _file(pieces_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*sent.value)
        for batch in passes(batches):
            found = align([text or "" for text in batch.column("text").to_pylist()], tokenizers)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | found)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, {LINKS_SCHEMA}")


def pair_counts(links: DataFrame, size_b: int) -> DataFrame:
    """For each linked pair of ids the number of rows of ``links`` that hold it, and whether id_a has none above (pair, docs, best)."""
    counts = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # One id of a has at most as many pairs as vocabulary b has ids.
    highest = F.max("docs").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    return counts.select("pair", "docs", (F.col("docs") == highest).alias("best"))


def score_links(links: DataFrame, size_b: int, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Adds n_best and count_sum to ``links`` (row, pairs, times, ...): links with their id's most frequent partner, and the sum of counts.

    The counts are broadcast in slices of about ``broadcast_pairs`` pairs, one pass over the
    links for each, so links are never shuffled.
    """
    counts = keep(pair_counts(links, size_b), "pair-counts")
    slices = max(1, -(-counts.count() // broadcast_pairs))
    one = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    scores = None
    for i in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i)
        found = one.join(F.broadcast(part), one.pairs == part.pair).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
        scores = found if scores is None else scores.unionByName(found)
    if slices > 1:
        scores = scores.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return links.drop("pairs", "times").join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document between the byte-level and the piece tokenizer in ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR.  Groups are given by their SHA-256.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    links = align_tokens(read(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    links = keep(links.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest,
                              "pairs", "times"), "links")
    size_b = len(Tokenizers(*map(_file, paths)).b.sizes)
    return score_links(links, size_b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
