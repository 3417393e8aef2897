"""Best-fit packing of documents into training sequences of several lengths.

A document longer than the longest sequence is cut into full sequences and a rest.  The
pieces are then packed in descending length: each goes into the open bin that it fills
best.  If none has room, the bin length that costs least for the piece is opened, where a
longer bin is charged for the room that later pieces are unlikely to fill.  At the end each
bin shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import read
from stepfit.llm.words import Texts, passes

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096)
#: Pieces that are packed together in one task, about.
GROUP = 20_000
#: What one more sequence costs, in words of padding.
OVERHEAD = 16


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray]:
    """A bin number for each piece and the length of each bin.

    ``sizes`` are from 1 to the largest length.  Ties go to the earlier piece and bin.
    """
    lengths = tuple(sorted(lengths))
    order = np.lexsort([np.arange(len(sizes)), -sizes])
    ordered = sizes[order]
    below = np.concatenate([np.cumsum(ordered[::-1])[::-1], [0]])
    bins, used = np.zeros(len(sizes), np.int64), []
    rooms: list[tuple[int, int]] = []
    for i, (piece, size) in enumerate(zip(order.tolist(), ordered.tolist(), strict=True)):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, bin_ = rooms.pop(at)
        else:
            # Pieces still to come can fill a longer bin only as far as there are enough of them.
            def cost(length: int, left: int = int(below[i + 1]), size: int = size) -> float:
                return (overhead + max(0, length - size - left)) / min(length, size + left)

            room = min((n for n in lengths if n >= size), key=lambda n: (cost(n), n))
            bin_ = len(used)
            used.append(0)
        bins[piece] = bin_
        used[bin_] += size
        if room > size:
            insort(rooms, (room - size, bin_))
    return bins, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def _pieces(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in passes(batches):
            texts = Texts(batch.column("text"))
            count = -(-texts.n_words // longest)
            row = np.repeat(np.arange(len(texts)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = piece * longest
            size = np.minimum(texts.n_words[row] - first, longest)
            # A piece reaches to the start of the next one, so the pieces of a text join to the whole of it.
            begin = np.where(piece == 0, texts.at[row], texts.start[np.minimum(texts.first[row] + first, max(0, len(texts.start) - 1))])
            end = np.where(piece + 1 == count[row], texts.at[row + 1], np.append(begin[1:], 0))
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(size, pa.int32()),
                 pa.array([data[a:b].decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.string())],
                ["doc_id", "piece", "n_words", "text"])
    return run


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, group: int = GROUP) -> DataFrame:
    """Packs all words of ``docs`` (doc_id, text) into sequences of the permitted ``lengths``.

    One row per piece: ``sequence`` names its sequence, ``length`` is that sequence's
    length, ``place`` the piece's first word in it, ``piece`` its number within the document
    and ``text`` its text; the pieces of a document joined in order give its text back.
    Texts without words (null, empty or white space) take no room and have no row.  Rows that
    repeat a doc_id are packed each for itself.  Pieces are dealt to groups of about ``group``
    by hash, and each group is packed on its own, so no task grows with the corpus.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(max(lengths)), "doc_id bigint, piece int, n_words int, text string")
    n_groups = max(1, -(-docs.count() // group))
    pieces = pieces.withColumn("batch", F.pmod(F.xxhash64("doc_id", "piece", F.xxhash64("text")), F.lit(n_groups)))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "text"], kind="stable", ignore_index=True)
        bins, length = pack(rows["n_words"].to_numpy(np.int64), lengths)
        rows["sequence"] = rows["batch"].astype(str) + "-" + pd.Series(bins, dtype="int64").astype(str)
        rows["length"] = length[bins]
        rows["place"] = rows.groupby(bins)["n_words"].cumsum() - rows["n_words"]
        return rows[["sequence", "length", "place", "doc_id", "piece", "n_words", "text"]]

    return pieces.groupBy("batch").applyInPandas(
        run, "sequence string, length int, place int, doc_id bigint, piece int, n_words int, text string")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read(spark, data_dir, "documents"))
