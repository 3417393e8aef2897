"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs ("st0p"), spacing ("s t o p") and repetition
("stooop").  This is a noisy channel: the signs seen were written for letters meant.  A
disguised token becomes a lattice of possible letters, and Viterbi decoding under a
character trigram model picks the likeliest word.  Documents are then scored on their
plain and restored words.  The words that mark toxic text, the letter model and the final
weights are all learned from every labelled document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read
from stepfit.llm.words import LOWER, Texts, passes, span_hash

#: A mark occurs in at least this share of the toxic documents that it is learned from, and in three of them.
SUPPORT = 0.005
#: Letters that a sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "*": "aeiou"}
#: Signs that can be put between letters without a meaning.
FILLERS = ".-_*~'"

PREFIXES = (3, 4, 5, 6, 8)
STRONG = 2.0
#: Stands for every letter other than a to z in the letter model, whose size is thereby fixed.
OTHER = "?"
#: Bits that mark which documents have a label: 8 MB.
ID_BITS = 1 << 26

_WORD = re.compile(r"[^\W\d_]+")
_COUNTS = ["good0", "bad0", "good1", "bad1"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in {*LOOKALIKES, *FILLERS}]] = True
_LOOKALIKE = np.zeros(256, bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES if c != "*"]] = True
#: What can stand alone for a letter of a spaced word.
_SPACED = _LETTER.copy()
_SPACED[[ord(c) for c in LOOKALIKES]] = True


def _letter(sign: str) -> str:
    return sign if sign.isascii() else OTHER


def letter_triples(words: Iterable[tuple[str, int]]) -> Counter:
    """How often each letter follows each two before it, in words with their counts."""
    found: Counter = Counter()
    for word, n in words:
        chars = f"^^{word if word.isascii() else ''.join(map(_letter, word))}$"
        for i in range(2, len(chars)):
            found[chars[i - 2:i + 1]] += n
    return found


class LetterModel:
    """Interpolated character trigrams of words, and the decoder that uses them."""

    def __init__(self, words: dict[str, int], triples: dict[str, int] | None = None):
        """Learns from counts of words and from ``letter_triples`` that were counted before."""
        self.tri = letter_triples(words.items())
        self.tri.update(triples or {})
        self.two, self.one, self.pair, self.single = Counter(), Counter(), Counter(), Counter()
        for gram, n in self.tri.items():
            self.two[gram[1:]] += n
            self.one[gram[2]] += n
            self.pair[gram[:2]] += n
        for gram, n in self.two.items():
            self.single[gram[0]] += n
        self.total = sum(self.one.values())
        self.known: dict[str, str] = {}

    def cost(self, before: str, char: str) -> float:
        p = 0.9 * self.tri[before + char] / (self.pair[before] or 1)
        p += 0.09 * self.two[before[1] + char] / (self.single[before[1]] or 1)
        p += 0.01 * (self.one[char] + 0.1) / (self.total + 10)
        return -math.log(p)

    def restore(self, token: str) -> str:
        """The likeliest word behind a lower-case token, or the likeliest words if it has spaces between its signs."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= 200_000:
                self.known.clear()
            found = self.known[token] = self._decode(token)
        return found

    def _decode(self, token: str) -> str:
        paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
        spaced = " " in token
        token = token.replace(" ", "")
        for i, sign in enumerate(token):
            ends = [(cost + self.cost(state, "$"), n, path) for n, (state, (cost, path)) in enumerate(paths.items()) if state != "^^"]
            if spaced and ends:
                # A word may end here and the next one begin.
                cost, _, path = min(ends)
                if "^^" not in paths or cost < paths["^^"][0]:
                    paths["^^"] = (cost, (" ", path))
            options = [(sign, 0.0)] if sign not in LOOKALIKES and sign not in FILLERS else []
            options += [(letter, 1.0) for letter in LOOKALIKES.get(sign, "")]
            skip = 0.5 if sign in FILLERS else 0.7 if i and sign == token[i - 1] else 6.0 if sign in LOOKALIKES else None
            longer: dict[str, tuple[float, tuple | None]] = {}
            for state, (cost, path) in paths.items():
                if skip is not None and (state not in longer or cost + skip < longer[state][0]):
                    longer[state] = (cost + skip, path)
                for letter, price in options:
                    total = cost + price + self.cost(state, _letter(letter))
                    after = state[1] + _letter(letter)
                    if after not in longer or total < longer[after][0]:
                        longer[after] = (total, (letter, path))
            paths = longer
        _, path = min((cost + self.cost(state, "$"), i, path) for i, (state, (cost, path)) in enumerate(paths.items()))[1:]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))


def disguised(texts: Texts) -> tuple[list[int], list[str]]:
    """Tokens of ``texts`` (lower case, cut at white space) that may hide a word: text number and token.

    These are tokens with look-alike signs before or between letters, tokens with a letter
    three times in a row, and runs of three or more single letters or look-alike signs, taken
    as one token with spaces.
    """
    data, start, end = texts.data, texts.start, texts.end
    if not len(start):
        return [], []
    letter, place = _LETTER[data], np.arange(len(data))
    count = np.append(0, np.cumsum(letter))
    signs = np.append(0, np.cumsum(_SIGN[data]))
    last = np.maximum.accumulate(np.where(letter, place, -1))[end - 1]
    first = np.minimum.accumulate(np.where(letter, place, len(data))[::-1])[::-1][start]
    n_letters = count[end] - count[start]
    some = n_letters > 1
    first, last = np.where(some, first, start), np.where(some, last, start)
    between = last + 1 - first - n_letters
    mixed = some & (between > 0) & (signs[last + 1] - signs[first] == between)
    lead = some & (first > start) & _LOOKALIKE[data[np.maximum(first - 1, 0)]] & (signs[last + 1] - signs[start] == last + 1 - start - n_letters)
    triple = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        triple[3:] = np.cumsum(letter[2:] & (data[2:] < 0x80) & (data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    triple = some & (triple[end] - triple[np.minimum(start + 2, end)] > 0)
    owner = texts.text_of_word
    raw = data.tobytes()
    which = np.flatnonzero(mixed | lead | triple)
    begin = np.where(lead, start, first)
    owners = owner[which].tolist()
    tokens = [raw[a:b + 1].decode(errors="ignore") for a, b in zip(begin[which].tolist(), last[which].tolist(), strict=True)]
    lone = (end - start == 1) & _SPACED[data[start]]
    link = lone[1:] & lone[:-1] & (owner[1:] == owner[:-1])
    edge = np.diff(np.concatenate([[False], link, [False]]).astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
        if b - a >= 2 and letter[start[a:b + 1]].any():
            owners.append(int(owner[a]))
            tokens.append(" ".join(bytes(data[start[a:b + 1]]).decode()))
    return owners, tokens


def word_features(texts: Texts, words: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A code for the beginnings of each of ``words`` and for the whole word, one column each; 0 if too short."""
    sums, start, end = texts.byte_sums, texts.start[words], texts.end[words]
    size = end - start
    columns = [span_hash(sums, start, end, "byte")]
    for n in PREFIXES:
        fits = np.flatnonzero(size > n)
        column = np.zeros(len(size), np.uint64)
        column[fits] = span_hash(sums, start[fits], start[fits] + n, "byte")
        columns.append(column)
    return np.stack(columns, axis=1)


class Marks:
    """Codes of word beginnings that mark toxic text, with their weights."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.weights = codes[order], weights[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(codes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def of(self, texts: Texts) -> np.ndarray:
        """The largest weight of each word's marks; 0 without one."""
        out = np.zeros(len(texts.start))
        if len(self.codes):
            codes = word_features(texts)
            row, column = np.nonzero(self.seen[(codes & np.uint64((1 << 20) - 1)).astype(np.int64)])
            code = codes[row, column]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            hit = self.codes[at] == code
            np.maximum.at(out, row[hit], self.weights[at[hit]])
        return out


def _evidence(column: pa.Array, marks: Marks, letters: LetterModel) -> np.ndarray:
    """For each text: the largest mark, the marked words and their share of all words."""
    words = Texts(column, ~(_LETTER | _LETTER[LOWER]), lower=True)
    weight, owner = marks.of(words), words.text_of_word
    owners, tokens = disguised(Texts(column, lower=True))
    if tokens:
        restored = Texts(pa.array([letters.restore(t) for t in tokens], pa.string()))
        weight = np.concatenate([weight, marks.of(restored)])
        owner = np.concatenate([owner, np.array(owners)[restored.text_of_word]])
    top = np.zeros(len(words))
    np.maximum.at(top, owner, weight)
    strong = np.bincount(owner[weight > STRONG], minlength=len(words))
    return np.stack([np.ones(len(words)), top, np.log1p(strong), np.sqrt(strong / np.maximum(words.n_words, 1))], axis=1)


def _code_counts(known: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts of each half and label every code occurs, or each of the ``known`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            texts = Texts(batch.column("text"), ~(_LETTER | _LETTER[LOWER]), lower=True)
            _, first, word = np.unique(texts.hashes(), return_index=True, return_inverse=True)
            features = word_features(texts, first)
            code, column = np.unique(features, return_inverse=True)
            text, word = np.divmod(np.unique(texts.text_of_word * len(first) + word), max(len(first), 1))
            text, at = np.divmod(np.unique(text[:, None] * len(code) + column.reshape(features.shape)[word]), max(len(code), 1))
            kind = batch.column("half").to_numpy() * 2 + batch.column("toxic").to_numpy()
            use = code != 0 if known is None else np.isin(code, known)
            n = np.bincount(at * 4 + kind[text], minlength=4 * len(code)).reshape(-1, 4)[use]
            yield pa.RecordBatch.from_arrays([pa.array(code[use].view(np.int64)), *(pa.array(c) for c in n.T)], ["code", *_COUNTS])
    return run


def _text_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``letter_triples`` of all words of the texts."""
    found: Counter = Counter()
    for batch in passes(batches):
        texts = Texts(batch.column("text"), ~(_LETTER | _LETTER[LOWER]), lower=True)
        _, first, count = np.unique(texts.hashes(), return_index=True, return_counts=True)
        raw = texts.data.tobytes()
        words = zip((raw[a:b].decode() for a, b in zip(texts.start[first], texts.end[first], strict=True)), count.tolist(), strict=True)
        found.update(letter_triples((part, n) for word, n in words for part in ([word] if word.isascii() else _WORD.findall(word))))
    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["triple", "n"])


def _marks(counts: pd.DataFrame, halves: tuple[int, ...], sizes: dict[tuple[int, int], int]) -> Marks:
    """The marks that the given halves of the texts show."""
    toxic, clean = (sum(sizes.get((half, kind), 0) for half in halves) for kind in (1, 0))
    bad = sum(counts[f"bad{h}"] for h in halves).to_numpy(float)
    good = sum(counts[f"good{h}"] for h in halves).to_numpy(float)
    weight = np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1))
    code = counts["code"].to_numpy(np.int64).view(np.uint64)
    use = (bad >= max(3, SUPPORT * toxic)) & (weight > STRONG)
    return Marks(code[use], weight[use])


def _logistic(rows: DataFrame, inputs: list[str], penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression of ``toxic`` on ``inputs``, by Newton steps; a row stands for ``count`` texts."""
    size = len(inputs)
    w = np.zeros(size)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(25):
        margin = sum(F.col(name) * float(v) for name, v in zip(inputs, w, strict=True))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin))))
        steps = rows.select(*inputs, ((p - F.col("toxic")) * F.col("count")).alias("slope"), (p * (1 - p) * F.col("count")).alias("bend"))
        sums = steps.agg(*(F.sum(F.col("slope") * F.col(name)) for name in inputs),
                         *(F.sum(F.col("bend") * F.col(inputs[i]) * F.col(inputs[j])) for i, j in pairs)).first()
        slope, bend = np.array(sums[:size]) + penalty * w, np.zeros((size, size))
        for (i, j), v in zip(pairs, sums[size:], strict=True):
            bend[i, j] = bend[j, i] = v
        step = np.linalg.solve(bend + penalty * np.eye(size), slope)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w


class ToxicityModel:
    def __init__(self, marks: Marks, letters: LetterModel, weights: np.ndarray):
        self.marks, self.letters, self.weights = marks, letters, weights

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(column, self.marks, self.letters) @ self.weights, -30, 30)))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fits a model on all rows of ``labelled`` (doc_id, text, toxic).

    Copies of a text count once, with the label of the smallest doc_id.  The final weights are fitted
    on evidence from marks that the other half of the texts gave; a hash of doc_id halves them.
    Without toxic or without clean rows every text gets 1 or 0; without rows, 0.
    """
    label = (F.col("toxic").cast("int") != 0).cast("int")
    texts = keep(labelled.where("toxic is not null").groupBy("text")
                 .agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.min_by(label, "doc_id"), F.min(label)).alias("toxic"))
                 .select("text", "toxic", F.xxhash64("doc_id").bitwiseAND(1).cast("int").alias("half")), "toxic-texts")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in texts.groupBy("half", "toxic").count().collect()}
    triples = texts.select("text").mapInArrow(_text_triples, "triple string, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    letters = LetterModel({}, {r["triple"]: r["n"] for r in triples})

    def counted(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
        found = rows.mapInArrow(_code_counts(known), ", ".join(["code bigint", *(f"{n} bigint" for n in _COUNTS)]))
        return found.groupBy("code").agg(*(F.sum(n).alias(n) for n in _COUNTS))

    # A mark takes its share of the toxic texts of a half, so the codes that can be marks do not grow with the texts.
    least = max(3, SUPPORT * min(sizes.get((half, 1), 0) for half in (0, 1)))
    known = counted(texts.where("toxic = 1")).where(F.expr("bad0 + bad1") >= least).select("code").toPandas()
    # A word beginning is a mark only if more than a sixth of its texts are toxic.
    counts = counted(texts, known["code"].to_numpy(np.int64).view(np.uint64)).where("(bad0 + bad1) * 5 > good0 + good1").toPandas()
    other = {half: _marks(counts, (1 - half,), sizes) for half in (0, 1)}

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            for half, marks in other.items():
                part = batch.filter(pc.equal(batch.column("half"), half))
                x = _evidence(part.column("text"), marks, letters)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), *(pa.array(c) for c in x.T)], ["toxic", *inputs])

    inputs = ["a", "b", "c", "d"]
    toxic = sum(n for (_, kind), n in sizes.items() if kind)
    if 0 < toxic < sum(sizes.values()):
        rows = texts.mapInArrow(evidence, ", ".join(["toxic int", *(f"{name} double" for name in inputs)]))
        weights = _logistic(keep(rows.groupBy("toxic", *inputs).count(), "toxic-evidence"), inputs)
    else:
        weights = np.array([30.0 if toxic else -30.0, 0, 0, 0])
    return ToxicityModel(_marks(counts, (0, 1), sizes), letters, weights)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without ``text`` and with ``score``, 0 to 1; null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in docs.schema.fields if f.name not in ("text", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            score = pa.array(shared.value.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), score], [*(f.name for f in rest), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "score double"])
    return docs.select(*(f"`{f.name}`" for f in rest), "text").mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels the scored model never learns from, so that they can measure it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, and a few others: a bitmap of hashes of fixed size tells them apart."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    bits = (ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
            .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    found = docs.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_bit", F.bitmap_bit_position(place))
    held = F.expr("(cast(conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10) as int) & shiftleft(1, int(_bit % 8))) <> 0")
    return found.join(F.broadcast(bits), "_bucket").where(held).select(*docs.columns)


def labelled_documents(spark: SparkSession, data_dir: str, docs: DataFrame, hold_out: bool = True) -> DataFrame:
    """Text and label of every labelled document, without those held out to measure a model unless ``hold_out`` is false."""
    labels = read(spark, data_dir, "labels").where("doc_id is not null and toxic is not null")
    if hold_out:
        labels = labels.where(~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", "toxic").dropDuplicates(["doc_id"])
    # Texts without a label are left out before the join moves texts.
    return _perhaps_in(docs.select("doc_id", "text"), labels).join(labels.hint("merge"), "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(labelled_documents(spark, data_dir, docs))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``limit``, by a model learned from every labelled document."""
    model = fit_toxicity(labelled_documents(spark, data_dir, docs, hold_out=False))
    text = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity_scores(text, model).where(F.col("score") < limit).select("row.*")
