"""Reproducible hash-derived uniforms and Poisson draws.

``df.sample`` depends on how the table is partitioned, so resampling here derives
every random number from the data instead: a row's uniform is taken from the
md5 of the text ``"<seed>:<epoch>:<row id>"`` and its draw count is the inverse
Poisson CDF at that uniform.  The same seed gives the same draws whatever the
partitioning, order or engine.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_uniform(text: Column) -> Column:
    """``(int(first 8 hex digits of md5(text)) + 0.5) / 2^32``, strictly inside (0, 1)."""
    head = F.substring(F.md5(text), 1, 8)
    as_int = F.conv(head, 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(TWO_POW_32)


def md5_bucket(text: Column, modulus: int) -> Column:
    """``int(first 8 hex digits of md5(text)) mod modulus``."""
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(modulus))


def seeded_uniform(seed, epoch, row_id) -> Column:
    """Uniform for a (seed, epoch, row id) triple, from the text ``seed:epoch:row_id``."""
    def txt(x):
        return (x if isinstance(x, Column) else F.lit(x)).cast("string")
    return md5_uniform(F.concat_ws(":", txt(seed), txt(epoch), txt(row_id)))


def poisson_cdf_table(lam: float) -> list[float]:
    """CDF values P(X <= k) for k = 0..K, up to where the CDF reaches the largest possible uniform."""
    if not (lam > 0 and math.isfinite(lam)):
        raise ValueError(f"Poisson mean must be positive and finite, got {lam}")
    u_max = (TWO_POW_32 - 1 + 0.5) / TWO_POW_32
    cdf, out, k = 0.0, [], 0
    log_lam = math.log(lam)
    while True:
        cdf += math.exp(-lam + k * log_lam - math.lgamma(k + 1))
        out.append(cdf)
        # The CDF tail is monotone; stop once every representable uniform is covered.
        if cdf >= u_max or (k > lam and out[-1] == out[-2]):
            break
        k += 1
    return out


def _search(u: Column, cdf: list[float], lo: int, hi: int) -> Column:
    """Least k in [lo, hi] with cdf[k] >= u (hi when none is), as a balanced CASE tree."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(u <= F.lit(float(cdf[mid])), _search(u, cdf, lo, mid)).otherwise(_search(u, cdf, mid + 1, hi))


def poisson_inverse(u: Column, cdf_values) -> Column:
    """Least k >= 0 with CDF(k) >= u.

    For a literal CDF the search is a balanced CASE tree (log2(K) comparisons a
    row, compiled by whole-stage codegen); an array column falls back to counting
    the CDF values below u.
    """
    if isinstance(cdf_values, Column):
        return F.size(F.filter(cdf_values, lambda c: c < u)).cast("int")
    cdf = [float(c) for c in cdf_values]
    return _search(u, cdf, 0, len(cdf) - 1).cast("int")


def poisson_inverse_by_mean(u: Column, mean: Column, means: list[float]) -> Column:
    """Poisson inverse where each row names its mean (one of a known, small set of values)."""
    expr = None
    for m in sorted(set(float(x) for x in means)):
        branch = poisson_inverse(u, poisson_cdf_table(m))
        expr = F.when(mean == F.lit(m), branch) if expr is None else expr.when(mean == F.lit(m), branch)
    return expr


def poisson_draws(seed, epoch, row_id, lam: float) -> Column:
    """Number of times a row is drawn in one epoch of Poisson resampling with mean ``lam``."""
    return poisson_inverse(seeded_uniform(seed, epoch, row_id), poisson_cdf_table(lam))


_MD5_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_MD5_ADD = [int(abs(math.sin(i + 1)) * TWO_POW_32) for i in range(64)]
_MD5_TURN = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_MD5_WORD = ((1, 0), (5, 1), (3, 5), (7, 0))


def _md5_head(words: list) -> np.ndarray:
    """First 32 bits of the MD5 of one-block messages, given as 16 words: an array each, or None if all are 0."""
    a, b, c, d = (np.full(len(words[0]), v, np.uint32) for v in _MD5_START)
    x, y = np.empty_like(a), np.empty_like(a)
    # The last three steps leave these bits alone.
    for i in range(61):
        part = i // 16
        if part == 0:
            np.bitwise_xor(c, d, out=x), np.bitwise_and(x, b, out=x), np.bitwise_xor(x, d, out=x)
        elif part == 1:
            np.bitwise_xor(b, c, out=x), np.bitwise_and(x, d, out=x), np.bitwise_xor(x, c, out=x)
        elif part == 2:
            np.bitwise_xor(b, c, out=x), np.bitwise_xor(x, d, out=x)
        else:
            np.invert(d, out=x), np.bitwise_or(x, b, out=x), np.bitwise_xor(x, c, out=x)
        x += a
        x += np.uint32(_MD5_ADD[i])
        step, first = _MD5_WORD[part]
        word = words[(step * i + first) % 16]
        if word is not None:
            x += word
        turn = _MD5_TURN[part][i % 4]
        np.right_shift(x, np.uint32(32 - turn), out=y), np.left_shift(x, np.uint32(turn), out=x)
        x |= y
        x += b
        a, b, c, d, x = d, x, b, c, a
    return (b + np.uint32(_MD5_START[0])).byteswap()


def seeded_uniforms(seed: int, epochs: range, row_ids: np.ndarray):
    """``seeded_uniform`` of all rows for one of ``epochs`` after the other, for use on batches of many rows."""
    digits = row_ids.astype("S20")
    size = np.char.str_len(digits)
    digits = digits.view(np.uint8).reshape(len(row_ids), 20)
    length, words = None, []
    for epoch in epochs:
        head = f"{seed}:{epoch}:".encode()
        if len(head) != length:
            length = len(head)
            block = np.zeros((len(row_ids), 64), np.uint8)
            block[:, length:length + 20] = digits
            block[np.arange(len(row_ids)), length + size] = 0x80
            block[:, 56:58] = (8 * (length + size)).astype("<u2")[:, None].view(np.uint8)
            words = [w if w.any() else None for w in np.ascontiguousarray(block.view("<u4").T)]
        # The text before the row id fills whole words and the beginning of one more.
        start = np.frombuffer(head + bytes(-length % 4), "<u4")
        now = [(np.uint32(0) if w is None else w) | v for w, v in zip(words, start, strict=False)]
        now = [np.full(len(row_ids), w, np.uint32) if np.ndim(w) == 0 else w for w in now]
        yield (_md5_head(now + words[len(now):]) + 0.5) / TWO_POW_32
