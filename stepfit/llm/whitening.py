"""Whitening embeddings: uncorrelated components of unit variance, largest variance first.

The covariance is never formed.  Every task reduces its centred rows to a triangular factor R
by blockwise QR, and factors are merged in rounds until one is left, which has the singular
values and right singular vectors of all rows.  R becomes bidiagonal by Householder reflections,
the differential quotient-difference algorithm with shifts finds its singular values to high
relative accuracy, and a twisted factorisation for each gives its vector.  Only R, of the
embeddings' own width, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read

#: Components returned at most.
COMPONENTS = 32
#: Entries are rounded down to whole steps of 1/SCALE and moved by SHIFT, which makes sums exact.
SCALE, SHIFT = 64, 1_000_000
#: Triangular factors that one task merges.
MERGE = 16
#: A component with less than this share of the largest variance has none.
NO_VARIANCE = 1e-24
#: Singular values closer than this, relatively, form a cluster whose vectors are made orthogonal.
CLUSTER = 1e-5
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b and orthogonal v with r = u B v.T for some orthogonal u."""
    r = r.copy()
    d = len(r)
    v = np.eye(d)
    for k in range(d):
        h = _reflector(r[k:, k])
        r[k:, k:] -= np.outer(h, 2 * (h @ r[k:, k:]))
        if k < d - 2:
            h = _reflector(r[k, k + 1:])
            r[k:, k + 1:] -= np.outer(r[k:, k + 1:] @ h, 2 * h)
            v[:, k + 1:] -= np.outer(v[:, k + 1:] @ h, 2 * h)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector h for which x - 2 h (h . x) has one entry, the first."""
    h = x / (np.abs(x).max() or 1.0)
    h[0] += np.copysign(np.linalg.norm(h), h[0])
    size = np.linalg.norm(h)
    return h / size if size else h


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order, by dqds."""
    top = max(np.max(a * a, initial=0), np.max(b * b, initial=0))
    if not top:
        return np.zeros(len(a))
    # A zero on the diagonal would stop the recurrence; this one is far below rounding.
    todo = [(np.maximum(a * a / top, EPS ** 4), b * b / top, 0.0)]
    found = []
    while todo:
        q, e, shift = todo.pop()
        guess = None
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS ** 2 * (q[:-1] + shift))
            if len(small):
                # The matrix falls apart here.
                cut = small[-1] + 1
                todo.append((q[:cut], e[:cut - 1], shift))
                q, e = q[cut:], e[cut:]
                continue
            tau = _last_value(q, e) if guess is None else guess
            step = _dqds(q, e, tau)
            if step is None:
                # The shift was above the smallest value.
                guess = tau / 4 if tau > EPS * q.min() else 0.0
            else:
                (q, e), shift, guess = step, shift + tau, None
        found.append(q[0] + shift)
    return np.sort(found)[::-1] * top


def _last_value(q: np.ndarray, e: np.ndarray) -> float:
    """The smaller eigenvalue of the last two rows, a shift near the smallest one of all."""
    p, r, s = q[-2] + (e[-3] if len(e) > 2 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    low = (p * r - s) / (0.5 * (p + r) + np.hypot(0.5 * (p - r), np.sqrt(s)))
    return max(0.0, min(low, q[-1]) * (1 - 4 * EPS))


def _dqds(q: np.ndarray, e: np.ndarray, tau: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One transformation that takes ``tau`` off every eigenvalue; None if one would become negative."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = float(q[0]) - tau
    for i, (off, nxt) in enumerate(zip(e.tolist(), q[1:].tolist(), strict=True)):
        if d < 0:
            return None
        total = d + off
        ratio = nxt / total
        new_q[i], new_e[i] = total, off * ratio
        d = d * ratio - tau
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """For the matrix B.T B less ``value``: how singular each twist is, and the vector of a twist."""
    n, tiny = len(a), EPS ** 2 * max(value, EPS ** 4)
    diag, low = a * a, b / np.where(a[:-1] == 0, tiny, a[:-1])
    down, up = np.zeros(n), np.zeros(n)
    lower, upper = np.zeros(n), np.zeros(n)
    down[0] = -value
    for i in range(n - 1):
        lower[i] = diag[i] * low[i] / (down[i] + diag[i] or tiny)
        down[i + 1] = lower[i] * low[i] * down[i] - value
    up[-1] = diag[-1] - value
    for i in range(n - 2, -1, -1):
        ratio = diag[i] / (diag[i] * low[i] ** 2 + up[i + 1] or tiny)
        upper[i], up[i] = low[i] * ratio, up[i + 1] * ratio - value

    def vector(k: int) -> np.ndarray:
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -lower[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -upper[i] * z[i]
        return z / np.linalg.norm(z)

    return np.abs(down + up + value), vector


def components(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, falling, and the right singular vectors of the first ``most`` (as columns)."""
    a, b, v = bidiagonal(r)
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) or 1.0
    a, b = a / scale, b / scale
    # Entries below rounding separate the matrix.
    b[np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))] = 0.0
    values = squared_singular_values(a, b)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values[:most]):
        if value <= NO_VARIANCE * values[0]:
            break
        near = [vectors[j] for j in range(i) if values[j] - value <= CLUSTER * value]
        size, vector = _twisted(a, b, value)
        best, kept = None, 0.0
        for k in np.argsort(size, kind="stable"):
            z = vector(int(k))
            for _ in range(2 if near else 0):
                z = z - sum((z @ x) * x for x in near)
            if (left := float(np.linalg.norm(z))) > kept:
                best, kept = z / left, left
            # Another twist finds another vector of the cluster.
            if kept > 0.1:
                break
        if kept <= 0.1:
            for x in near * 2:
                best = best - (best @ x) * x
            best = best / np.linalg.norm(best)
        vectors.append(best)
    return values * scale ** 2, v @ np.array(vectors).reshape(len(vectors), len(a)).T


def _whole_steps(column: pa.Array, width: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.floor(SCALE * vectors).astype(np.int64) + SHIFT


def _per_task(width: int, reduce: Callable[[np.ndarray | None, np.ndarray], np.ndarray]) -> Callable:
    """For mapInArrow: one row (values) for each task with rows, ``reduce`` folded over its batches of whole steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = reduce(state, _whole_steps(batch.column("embedding"), width))
        if state is not None:
            kind = pa.int64() if state.dtype == np.int64 else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array([state.ravel()], pa.list_(kind))], ["values"])

    return run


def _sums(rows: DataFrame, width: int, kind: str, reduce) -> np.ndarray:
    """The entries of all tasks' results added up; as many numbers as one task's result reach the driver."""
    partial = rows.mapInArrow(_per_task(width, reduce), f"values array<{kind}>")
    total = partial.select(F.posexplode("values").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in total.orderBy("i").collect()])


def triangular_factor(rows: DataFrame, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The R factor of all centred rows."""
    def reduce(state: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return np.linalg.qr(centred if state is None else np.vstack([state, centred]), mode="r")

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.reshape(x, (-1, width)) for x in frame["values"]])
        return pd.DataFrame({"values": [np.linalg.qr(stacked, mode="r").ravel()]})

    factors = keep(rows.mapInArrow(_per_task(width, reduce), "values array<double>"), "factors")
    while (count := factors.count()) > 1:
        group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(-(-count // MERGE)))
        factors = keep(factors.groupBy(group.alias("group")).applyInPandas(merge, "values array<double>"), "factors")
    r = np.reshape(factors.first()["values"], (-1, width))
    return np.vstack([r, np.zeros((width - len(r), width))])


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding) with its whitened components.

    Columns: vec_id, n (rows used), deviation (exact squared distance from the mean, in steps
    times n; null beyond 64 bits), whitened (array, at most ``most`` components), explained (each
    component's share of the variance) and identity_error (largest entry by which the result's
    covariance differs from the identity).  Vectors that are null, empty or have a null or
    non-finite entry are dropped, as are those whose length is not the most frequent one.
    Components without variance are left out, so equal vectors give an empty array.  Repeated
    rows count as often as they occur.  Other columns are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & (F.size("embedding") > 0))
    schema = "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = widths["width"], widths["count"]
    rows = rows.where(F.size("embedding") == width)
    sums = _sums(rows, width, "bigint", lambda state, x: x.sum(axis=0) + (0 if state is None else state))
    values, axes = components(triangular_factor(rows, width, n, sums), most)
    k = axes.shape[1]
    turn = axes / np.sqrt(values[:k] / n)
    explained = (values[:k] / values.sum()).tolist() if k else []

    def gram(state: np.ndarray | None, x: np.ndarray) -> np.ndarray:
        w = np.column_stack([((n * x - sums) / n) @ turn, np.ones(len(x))])
        return w.T @ w + (0 if state is None else state)

    moments = _sums(rows, width, "double", gram).reshape(k + 1, k + 1) / n
    covariance = moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _whole_steps(batch.column("embedding"), width) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62.9
            white = (apart / n) @ turn
            first = pa.array(np.arange(len(white) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((apart * apart).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(first, pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"])

    found = rows.mapInArrow(run, "vec_id bigint, deviation bigint, whitened array<double>")
    return found.select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every embedding, one row each, numbered from 1."""
    rows = whiten(read(spark, data_dir, "embeddings")).select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("at")).alias("explained"), "identity_error")
