"""Plain NumPy/DuckDB versions of the queries, written for clarity rather than scale.

They walk the rows one by one exactly as the definitions say, so the Spark
jobs can be checked against them on the small tables.
"""

import hashlib
import math

import duckdb
import numpy as np

CLEAN_SQL = """
SELECT obs_id, lower(trim(series)) AS series, v1, v2, w, recorded_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, v1, v2, w) AS rn
      FROM read_parquet('{path}')
      WHERE v1 IS NOT NULL AND v2 IS NOT NULL AND w IS NOT NULL AND isfinite(v1) AND isfinite(v2) AND isfinite(w))
WHERE rn = 1 ORDER BY obs_id % 10, obs_id
"""


def clean_rows(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(CLEAN_SQL.format(path=f"{data_dir}/observations.parquet")).fetchdf()


def run_method(method, x, y, blocks, lr, epochs, gamma=0.9, theta=None, draws=None, state=None,
               start_epoch=1, after_block=None):
    """Serial, row-by-row version of every descent rule; rows must already be in visiting order.

    ``state`` is momentum's velocity or Adagrad's history; ``start_epoch`` and
    ``after_block`` resume after a saved position (batch resumes at the next epoch).
    """
    d = x.shape[1]
    th = np.zeros(d) if theta is None else np.array(theta, dtype=float)
    v = np.zeros(d) if state is None or method != "momentum" else np.array(state, dtype=float)
    hist = np.zeros(d) if state is None or method != "adagrad" else np.array(state, dtype=float)
    trace = []
    for e in range(start_epoch, epochs + 1):
        if method == "batch":
            if after_block is not None and e == start_epoch:
                continue
            th = th - lr * (2 * (x @ th - y) @ x / len(y))
            trace.append((e, None, th.copy()))
            continue
        for b in sorted(set(blocks.tolist())):
            if e == start_epoch and after_block is not None and b <= after_block:
                continue
            m = blocks == b
            xb, yb = x[m], y[m]
            if method in ("minibatch", "adagrad"):
                g = 2 * (xb @ th - yb) @ xb / len(yb)
                if method == "adagrad":
                    hist = hist + g * g
                    th = th - lr * g / np.sqrt(hist + 1e-8)
                else:
                    th = th - lr * g
            elif method == "minibatch_resampled":
                k = draws[e][m]
                if k.sum() == 0:
                    continue
                g = 2 * ((xb @ th - yb) * k) @ xb / k.sum()
                th = th - lr * g
            else:
                for xi, yi in zip(xb, yb):
                    g = 2 * (xi @ th - yi) * xi
                    if method == "sgd":
                        th = th - lr * g
                    elif method == "momentum":
                        v = gamma * v + lr * g
                        th = th - v
                    elif method == "normalized":
                        th = th - lr * g / math.sqrt(g @ g + 1e-8)
            trace.append((e, b, th.copy()))
    return th, trace


def poisson_draw(seed, epoch, key, lam):
    h = int(hashlib.md5(f"{seed}:{epoch}:{key}".encode()).hexdigest()[:8], 16)
    u = (h + 0.5) / 2 ** 32
    k, cdf = 0, 0.0
    while True:
        cdf += math.exp(-lam + k * math.log(lam) - math.lgamma(k + 1))
        if cdf >= u:
            return k
        k += 1
