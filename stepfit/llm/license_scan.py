"""License notices, found by voting on diagonals; DataFrame operations only.

Every run of two words is joined to its places in known notices.  A match at word p of a
document and word t of a notice votes for the diagonal p - t: a notice that stands in the
text whole puts all of its votes on one diagonal, and one with a few words added or left
out spreads them over neighbouring diagonals, which are merged into a place.  A place is
verified by its words: each vote compares the two words themselves, and what counts is how
many different pairs of the notice stand there, so a repeated pair counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfit.llm.tables import read

#: Short phrases that count wherever they stand whole, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]
#: Names and usual wordings of licences, with their labels.  A long one may be slightly changed.
NOTICES = [
    ("apache license version 2 0", "apache-2.0"),
    ("apache license 2 0", "apache-2.0"),
    ("apache 2 0 license", "apache-2.0"),
    ("mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("bsd license", "bsd"),
    ("2 clause bsd", "bsd"),
    ("3 clause bsd", "bsd"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("gnu gpl", "gpl"),
    ("lesser general public license", "lgpl"),
    ("affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("boost software license", "boost"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("cc0 1 0 universal", "cc0"),
    ("creative commons attribution 4 0", "cc-by"),
    ("creative commons attribution 3 0", "cc-by"),
    ("creative commons attribution license", "cc-by"),
    ("cc by sa", "cc-by-sa"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("creative commons attribution noderivatives", "cc-by-nd"),
    ("cc by nc", "cc-by-nc"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
]
#: Diagonals at most this far apart belong to one place.
NEAR = 3
#: One of so many word pairs of a notice may be missing.
SPARE = 6
#: Word pairs of a notice, at most: each has a bit of a number.
MOST_PAIRS = 63

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pairs(words):
    """A code for each word and the next; the last word has none."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _notice_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    rows = [(i, text.split(), label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])]
    if any(not 2 <= len(words) <= MOST_PAIRS + 1 for _, words, _, _ in rows):
        raise ValueError(f"a notice has 2 to {MOST_PAIRS + 1} words; give a longer one in parts")
    table = spark.createDataFrame(rows, "notice int, known array<string>, label string, exact boolean")
    return (table.select("notice", "label", "exact", "known", (F.size("known") - 1).alias("pairs"), F.posexplode(_pairs(F.col("known"))).alias("t", "code"))
            .withColumns({"first": F.get("known", F.col("t")), "second": F.get("known", F.col("t") + 1)}).drop("known"))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the license notices in it.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are the
    smallest and largest start among them (null without one), ``base_labels`` and ``labels``
    are sorted and joined by commas, and ``score`` is the best covered share of any notice or
    phrase.  A null or empty text has no words and no labels.  Only A-Z are put in lower case.
    The notices are a parameter of fixed size, so they are broadcast.
    """
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    rows = rows.select("row", "doc_id", "words", F.size("words").cast("bigint").alias("n_words"), F.posexplode_outer(_pairs(F.col("words"))).alias("p", "code"))
    known = F.broadcast(_notice_pairs(docs.sparkSession, phrases, notices))
    same = (F.get("words", F.col("p")) == F.col("first")) & (F.get("words", F.col("p") + 1) == F.col("second"))
    votes = (rows.join(known, "code", "left").withColumn("diagonal", F.col("p") - F.col("t"))
             .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "pairs", "diagonal").agg(F.bit_or(F.when(same, F.expr("shiftleft(1L, t)"))).alias("votes")))

    # Neighbouring diagonals of one notice form a place.
    line = Window.partitionBy("row", "notice").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > F.when(F.col("exact"), 0).otherwise(NEAR), F.lit(True))
    places = (votes.withColumn("place", F.sum(far.cast("int")).over(line))
              .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "pairs", "place")
              .agg(F.bit_count(F.bit_or("votes")).alias("votes"), F.min("diagonal").alias("start")))
    share = F.col("votes") / F.col("pairs")
    whole = F.col("exact") & (F.col("votes") == F.col("pairs"))
    found = whole | (~F.col("exact") & (F.col("pairs") - F.col("votes") <= F.floor(F.col("pairs") / SPARE)))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return places.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(F.coalesce(whole, F.lit(False))).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("bigint").alias("last_word"),
        joined(whole).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(read(spark, data_dir, "documents"))
