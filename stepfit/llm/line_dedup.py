"""Lines that many documents share stay in one document; DataFrame operations only.

Lines become hashes, which are range-partitioned and sorted by document and position within
each hash.  Streaming over that order, the first document of a hash keeps its lines and the
others lose them.  What comes back per document is a bitmap of the lines to keep, in words of
64 lines without those that keep all, so texts are read where they are and never travel
through the sort.  A hash with a large share of all lines would fill one range: there are few
such hashes, so their first documents are counted out ahead and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read

#: A key shorter than this, in code points, is never dropped.
LEAST_CHARS = 20
#: A key in fewer documents than this is never dropped.
LEAST_DOCS = 3
#: A hash with over 1/HOT of all lines is hot; there are fewer than HOT of them.
HOT = 10_000
#: Hashes are first counted in so many buckets to find the hot ones.
BUCKETS = 1 << 16

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["hash", "check"]


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _row_key() -> list[Column]:
    """Tells rows apart that share a doc_id but not their text; a null doc_id counts as the smallest."""
    return [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64(_text()).alias("version")]


def line_hashes(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The hashes of all lines with a long enough key: doc, version, line (from 0), hash, check."""
    # Two steps, or each line would hash its whole text again.
    texts = docs.select(*_row_key(), F.split(_text(), "\n", -1).alias("lines"))
    lines = texts.select("doc", "version", F.posexplode("lines").alias("line", "words"))
    # The number of bytes is at least that of characters, and much cheaper to get.
    key = lines.where(F.octet_length("words") >= least_chars).withColumn("key", F.btrim("words", F.lit(_SPACE)))
    key = key.where(F.char_length("key") >= least_chars)
    ascii_only = F.octet_length("key") == F.char_length("key")
    key = key.withColumn("key", F.when(ascii_only, F.lower("key")).otherwise(F.translate("key", _UPPER, _LOWER)))
    return key.select("doc", "version", "line", F.xxhash64("key").alias("hash"), F.hash("key").alias("check"))


def hot_hashes(lines: DataFrame, hot: int = HOT) -> DataFrame:
    """The fewer than ``hot`` hashes with over 1/hot of all lines: hash, check, keeper (largest doc), docs."""
    limit = lines.count() / hot
    bucket = F.pmod("hash", F.lit(BUCKETS))
    full = lines.groupBy(bucket.alias("bucket")).count().where(F.col("count") > limit).select("bucket")
    return (lines.withColumn("bucket", bucket).join(F.broadcast(full), "bucket", "left_semi").groupBy(*_HASH)
            .agg(F.count("*").alias("n"), F.max("doc").alias("keeper"), F.countDistinct("doc").alias("docs"))
            .where(F.col("n") > limit).drop("n"))


def repeated_lines(lines: DataFrame, least_docs: int = LEAST_DOCS, hot: int = HOT) -> DataFrame:
    """The lines to drop (doc, version, line): their hash is in ``least_docs`` documents and a larger doc has it."""
    known = F.broadcast(keep(hot_hashes(lines, hot), "hot-lines"))
    marked = lines.join(known, _HASH, "left")
    counted = marked.where((F.col("docs") >= least_docs) & (F.col("doc") < F.col("keeper"))).select("doc", "version", "line")

    rest = marked.where(F.col("docs").isNull()).select("doc", "version", "line", *_HASH)
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy(*_HASH).orderBy(F.desc("doc"))
    # The window finds its rows partitioned and sorted already; all lines of the first document are first.
    first = (rest.repartitionByRange(parts, "hash").sortWithinPartitions(*_HASH, F.desc("doc"), "line")
             .withColumn("nth", F.dense_rank().over(order))
             .withColumn("docs", F.max("nth").over(Window.partitionBy(*_HASH))))
    return counted.unionByName(first.where((F.col("nth") > 1) & (F.col("docs") >= least_docs)).select("doc", "version", "line"))


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS, hot: int = HOT) -> DataFrame:
    """Which lines each document keeps: doc, version, keep; documents that keep all lines have no row.

    ``keep`` lists words of 64 lines in order (word, bits): bit i says whether line 64 * word + i
    stays.  Words that keep all their lines are left out.
    """
    lines = keep(line_hashes(docs, least_chars), "line-hashes")
    gone = repeated_lines(lines, least_docs, hot).select(
        "doc", "version", F.expr("line div 64").cast("int").alias("word"), F.expr("shiftleft(1L, line % 64)").alias("bit"))
    words = gone.groupBy("doc", "version", "word").agg(F.bitwise_not(F.bit_or("bit")).alias("bits"))
    return words.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


#: All words of a bitmap up to its last, with those that keep all their lines.
_ALL_WORDS = """flatten(transform(keep, (e, k) -> concat(
    array_repeat(-1L, e.word - if(k = 0, 0, keep[k - 1].word + 1)), array(e.bits))))"""
#: The words stand in an array of one, so that they are laid out once and not for every line.
_KEPT_LINES = rf"""flatten(transform(array({_ALL_WORDS}), words -> filter(split(text, '\n', -1),
    (x, i) -> (shiftright(coalesce(get(words, i div 64), -1L), i % 64) & 1) = 1)))"""


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS,
                           hot: int = HOT) -> DataFrame:
    """doc_id, kept (the text without lines that other documents keep), n_lines and n_dropped of every row of ``docs``.

    Lines are compared without white space at their ends and with A-Z in lower case.  A line of
    at least ``least_chars`` code points that ``least_docs`` documents have stays only in the one
    with the largest doc_id, there wherever it stands.  A null or empty text is one empty line.
    Rows that share a doc_id count as one document; null ids count as one below all others.
    Other columns of ``docs`` are left out.
    """
    bitmaps = keep_bitmaps(docs, least_chars, least_docs, hot)
    rows = docs.select("doc_id", _text().alias("text"), *_row_key()).join(bitmaps, ["doc", "version"], "left")
    rows = rows.withColumn("lines", F.when(F.col("keep").isNotNull(), F.expr(_KEPT_LINES)))
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return rows.select("doc_id", F.coalesce(F.array_join("lines", "\n"), "text").alias("kept"), n_lines.cast("bigint").alias("n_lines"),
                       F.coalesce(n_lines - F.size("lines"), F.lit(0)).cast("bigint").alias("n_dropped"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of lines, of dropped lines, and the SHA-256 of what is left."""
    kept = without_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
