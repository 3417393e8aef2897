"""Exact least squares per group by tall-skinny QR (TSQR).

Normal equations square the condition number, which matters when feature
scales differ by orders of magnitude.  TSQR keeps the conditioning of ``X``:

1. ``mapInArrow``: every task reduces its rows of each group to the triangular
   factor ``R`` of ``[X | y]`` (one (d+1)×(d+1) matrix per group per task),
2. ``applyInPandas`` per group: stack the partial factors and factor again.

The final ``R`` gives the weights (``R[:d,:d] θ = R[:d,d]``), the minimum sum of
squares (``R[d,d]²``) and a rank test.  A group's input to step 2 is bounded by
(#tasks it spans) × (d+1)² numbers, whatever its row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stepfit.session import ship_package

# A column is treated as linearly dependent on the earlier ones when its
# remaining norm falls below this fraction of its own norm.
RANK_TOL = 1e-11

RESULT = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("min_sse", T.DoubleType()),
    T.StructField("singular", T.BooleanType()),
])


def _r_factor(a: np.ndarray) -> np.ndarray:
    r = np.linalg.qr(a, mode="r")
    k = a.shape[1]
    if r.shape[0] < k:
        r = np.vstack([r, np.zeros((k - r.shape[0], k))])
    return r


def _partial_r_fn():
    def fn(batches):
        acc: dict = {}
        counts: dict = {}
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            grp = pd.Series(rb.column("grp").to_pylist())
            y = rb.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            feats = rb.column("features")
            for g, idx in grp.groupby(grp, sort=False).indices.items():
                sub = feats.take(pa.array(idx))
                x = sub.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(idx), -1)
                block = np.hstack([x, y[idx][:, None]])
                if g in acc:
                    block = np.vstack([acc[g], block])
                acc[g] = _r_factor(block)
                counts[g] = counts.get(g, 0) + len(idx)
        if acc:
            ks = list(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ks, pa.string()), pa.array([counts[k] for k in ks], pa.int64()),
                 pa.array([acc[k].ravel().tolist() for k in ks], pa.list_(pa.float64()))],
                names=["grp", "n", "r"])
    return fn


def solve_from_r(r: np.ndarray, d: int):
    """Weights, minimum SSE and singularity from the R factor of ``[X | y]``."""
    rx = r[:d, :d]
    col_norm = np.sqrt((rx * rx).sum(axis=0))
    diag = np.abs(np.diag(rx))
    singular = bool(np.any(diag <= RANK_TOL * np.where(col_norm > 0, col_norm, 1.0)) or np.any(col_norm == 0))
    theta = np.linalg.lstsq(rx, r[:d, d], rcond=None)[0]
    return theta, float(r[d, d] ** 2), singular


def r_factors(examples: DataFrame) -> DataFrame:
    """Per ``grp``: ``n`` rows and ``r``, the R factor of ``[X | y]`` row by row (examples: grp, features, label).

    The squared error of any weights θ over the rows is ``|R (θ, -1)|²``.
    """
    ship_package(examples.sparkSession)
    schema = "grp string, n long, r array<double>"
    partial = examples.select("grp", "features", "label").mapInArrow(_partial_r_fn(), schema)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(round(len(pdf["r"].iloc[0]) ** 0.5))
        r = _r_factor(np.vstack([np.asarray(r, dtype=np.float64).reshape(k, k) for r in pdf["r"]]))
        return pd.DataFrame({"grp": pdf["grp"].iloc[:1], "n": [int(pdf["n"].sum())], "r": [r.ravel().tolist()]})

    return partial.groupBy("grp").applyInPandas(merge, schema)


def least_squares_qr(examples: DataFrame) -> DataFrame:
    """Per ``grp``: ``n_rows, weights, min_sse, singular`` (examples: grp, features, label)."""
    def solve(frames):
        for frame in frames:
            rows = []
            for grp, n, r in frame[["grp", "n", "r"]].itertuples(index=False):
                k = int(round(len(r) ** 0.5))
                theta, sse, singular = solve_from_r(np.reshape(r, (k, k)), k - 1)
                rows.append((grp, n, theta.tolist(), sse, singular or n < k - 1))
            yield pd.DataFrame(rows, columns=RESULT.fieldNames())

    return r_factors(examples).mapInPandas(solve, RESULT)
