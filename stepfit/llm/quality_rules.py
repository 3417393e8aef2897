"""Quality rules: fixed limits on repetition and length, and a labelling of every line.

A linear-chain conditional random field marks each line as content or boilerplate from
its share of symbols, capitals, repeats and the like, and from the line before.  Viterbi
decoding finds the likeliest labelling of a whole document, which is kept if enough of its
words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import read
from stepfit.llm.text_stats import LINE_FEATURES, TextStats
from stepfit.llm.words import Texts, passes

#: Labelled documents that the field is fitted on, and runs of neighbouring lines from anywhere in them, at most.
SAMPLE, SAMPLE_RUNS = 1000, 4000
#: Lines in a run, at most.
RUN_LINES = 32
#: Share of a document's words that must stand in content lines.
CONTENT = 0.5
#: A document with fewer words, or with a larger percentage of repeated words, fails.
LEAST_WORDS, MOST_REPEATED = 10, 20


class LineField:
    """Weights of a line's features for "content", and of two neighbours having the same label."""

    def __init__(self, weights: np.ndarray, bond: float):
        self.weights, self.bond = weights, bond

    def label(self, lines: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels (1 is content) of all lines; ties go to content."""
        gain = lines @ self.weights
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        first, size = first[:-1][order], size[order]
        back = np.zeros((2, len(gain)), np.int8)
        best = np.zeros((2, len(size)))
        for t in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -t))
            at, before = first[:live] + t, best[:, :live].copy()
            if t:
                for label in (0, 1):
                    stay, switch = before[label] + self.bond, before[1 - label]
                    change = switch > stay if label else switch >= stay
                    back[label, at] = np.where(change, 1 - label, label)
                    best[label, :live] = np.where(change, switch, stay)
            best[1, :live] += gain[at]
        out = np.zeros(len(gain), np.int8)
        state = (best[1] >= best[0]).astype(np.int8)
        for t in range(int(size[0]) - 1 if len(size) else -1, -1, -1):
            live = int(np.searchsorted(-size, -t))
            at = first[:live] + t
            out[at] = state[:live]
            state[:live] = back[state[:live], at]
        return out


def fit_line_field(texts: list[np.ndarray], content: np.ndarray) -> LineField:
    """Fits the field on runs of lines whose documents are labelled, though their lines are not.

    ``texts`` has the line features of each run and ``content`` the label of its document.  All lines of
    good documents are content.  Bad documents hold ordinary lines too: a first fit, which
    takes all their lines for boilerplate, tells by each line's own features which ones these are,
    and the second fit learns from lines so labelled how often the label changes from line
    to line.  Without both labels every line counts as content.
    """
    if not len(texts) or content.min() == content.max():
        return LineField(np.eye(LINE_FEATURES)[0], 0.0)
    first = _fit_on_lines(texts, [np.full(len(x), c) for x, c in zip(texts, content, strict=True)])
    return _fit_on_lines(texts, [np.ones(len(x)) if c else (x @ first.weights > 0).astype(float)
                                 for x, c in zip(texts, content, strict=True)])


def _fit_on_lines(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 100, penalty: float = 1.0) -> LineField:
    """Maximum-likelihood weights for labelled lines, by forward-backward passes over all runs at once."""
    longest = max(map(len, texts))
    x, there = np.zeros((len(texts), longest, LINE_FEATURES)), np.zeros((len(texts), longest), bool)
    content = np.zeros(there.shape)
    for i, lines in enumerate(texts):
        x[i, :len(lines)], there[i, :len(lines)], content[i, :len(lines)] = lines, True, labels[i]
    pairs, equal = there[:, 1:], content[:, 1:] == content[:, :-1]
    theta, speed, scale = np.zeros(LINE_FEATURES + 1), np.zeros(LINE_FEATURES + 1), np.zeros(LINE_FEATURES + 1)
    for step in range(1, steps + 1):
        gain, bond = x @ theta[:-1], theta[-1]
        unary = np.stack([np.zeros_like(gain), gain], axis=2) * there[:, :, None]
        edge = np.array([[bond, 0.0], [0.0, bond]])
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + edge * pairs[:, t - 1, None, None], axis=1)
            u = longest - 1 - t
            behind[:, u] = np.logaddexp.reduce(edge * pairs[:, u, None, None] + (unary + behind)[:, u + 1, None, :], axis=2)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - np.logaddexp.reduce(ahead + behind, axis=2))
        same = np.zeros_like(pairs, dtype=float)
        if longest > 1:
            both = ahead[:, :-1, :, None] + edge + (unary + behind)[:, 1:, None, :]
            norm = np.logaddexp.reduce(both.reshape(*both.shape[:2], 4), axis=2)
            same = np.exp(both[:, :, 0, 0] - norm) + np.exp(both[:, :, 1, 1] - norm)
        slope = np.append(np.einsum("ij,ijk->k", (content - chance) * there, x), ((equal - same) * pairs).sum())
        slope = (slope - penalty * theta) / len(texts)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-1], theta[-1])


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in passes(batches):
        stats = TextStats(Texts(batch.column("text")))
        runs = [(quality, stats.lines[at:min(b, at + RUN_LINES)].tobytes())
                for quality, a, b in zip(batch.column("quality").to_pylist(), stats.first_line[:-1], stats.first_line[1:], strict=True)
                for at in range(a, b, RUN_LINES)]
        yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in runs], pa.int32()), pa.array([r for _, r in runs], pa.binary())],
                                         ["quality", "lines"])


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fits the field on at most ``sample`` labelled documents, chosen by a hash of doc_id.

    Of the runs of lines in their whole texts, at most ``SAMPLE_RUNS`` are used, chosen by a hash.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").selectExpr("text", "int(quality) as quality")
            .mapInArrow(_line_rows, "quality int, lines binary")
            .orderBy(F.xxhash64("lines"), "lines", "quality").limit(SAMPLE_RUNS).collect())
    lines = [np.frombuffer(bytes(r["lines"])).reshape(-1, LINE_FEATURES) for r in rows]
    return fit_line_field(lines, np.array([float(r["quality"]) for r in rows]))


def apply_quality_rules(docs: DataFrame, field: LineField, content: float = CONTENT) -> DataFrame:
    """Rule figures and verdict of every row of ``docs`` (doc_id, text), one row each.

    A null text is an empty one and fails for its length.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            s = TextStats(Texts(batch.column("text")))
            inside = np.add.reduceat(s.line_words * field.label(s.lines, s.first_line), s.first_line[:-1]) if len(s.n_words) else s.n_words
            share = inside / np.maximum(s.n_words, 1)
            failed = (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)
            columns = [s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed),
                 pa.array(~failed & (share >= content)), pa.array(share)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules applied to every document."""
    docs = read(spark, data_dir, "documents")
    return apply_quality_rules(docs, fit_on_labels(docs, read(spark, data_dir, "labels")))
