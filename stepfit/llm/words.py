"""Words, lines and rolling hashes of whole texts, computed on Arrow buffers with numpy.

A column of texts arrives as one UTF-8 buffer with offsets.  White space and the
other separators used here are ASCII bytes, which never occur inside a multi-byte
character, so words can be cut on bytes.  Hashes are polynomials modulo 2**64 over
random byte codes: with prefix sums, the hash of any span costs one subtraction
and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Bytes of text that one numpy pass handles; a longer single text is a pass of its own.
PASS_BYTES = 2 << 20

_BASE = {"byte": 0x9E3779B97F4A7C15 | 1, "word": 0xD6E8FEB86659FD93 | 1}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the kind's base and of its inverse, for exponents 0 to at least n."""
    known = _POWERS.get(kind)
    if known is None or len(known[0]) <= n:
        size = max(n + 1, PASS_BYTES + 1)
        out = []
        for base in (_BASE[kind], pow(_BASE[kind], -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        known = _POWERS[kind] = (out[0], out[1])
    return known


def rolling(codes: np.ndarray, kind: str) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of ``codes``."""
    p, _ = _powers(kind, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * p[:len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, kind: str) -> np.ndarray:
    """Hash of each span ``start`` to ``end``: equal contents give equal hashes."""
    _, inverse = _powers(kind, len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


class Texts:
    """A run of texts: their bytes and the places of their words.

    ``first[i]`` to ``first[i + 1]`` are the numbers of text i's words, whose bytes
    are ``start`` to ``end`` of ``data``; ``at`` holds the texts' own byte offsets.
    A null text counts as an empty one.
    """

    def __init__(self, column: pa.Array, separator: np.ndarray = SPACE, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
        self.at = at - at[0]
        self.data = LOWER[data] if lower else data
        inside = ~separator[self.data]
        edges = self.at[:-1][self.at[:-1] < len(data)]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[edges] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.at)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.at) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @property
    def byte_sums(self) -> np.ndarray:
        if self._sums is None:
            self._sums = rolling(_CODES[self.data], "byte")
        return self._sums

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hash(self.byte_sums, self.start, self.end, "byte")


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``size`` consecutive words that lie in one text."""
    last = np.repeat(first[1:], np.diff(first))
    start = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    return start, span_hash(rolling(hashes, "word"), start, start + size, "word")


def passes(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``PASS_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        row = 0
        while row < batch.num_rows:
            limit = (ends[row - 1] if row else 0) + PASS_BYTES
            stop = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
