"""Plan A: per-row methods (SGD, momentum) as composed affine maps.

One SGD step ``θ ← θ − 2η(x·θ − y)x`` is affine in θ:
``θ ← (I − 2ηxxᵀ)θ + 2ηyx``.  A momentum step (``v ← γv + ηg``, ``θ ← θ − v``)
is affine in the stacked state ``(θ, v)``.  Affine maps compose associatively,
so a run of consecutive rows collapses into one small homogeneous matrix that
does not depend on the weights it will be applied to.  That turns an
inherently serial pass into a parallel one (cf. Maleki, Musuvathi and Mytkowicz,
"Parallel SGD with sound combiners", 2017):

1. ``repartitionByRange`` on (grp, block, key) + ``sortWithinPartitions`` gives
   every task a contiguous stretch of the visiting order; a group that holds a
   third of all rows simply spans several tasks,
2. ``mapInArrow`` composes each task's rows per (grp, block) with a vectorised
   pairwise tree of matrix products (one summary row per run of rows),
3. ``applyInPandas`` per group multiplies its summaries in visiting order and
   replays the epochs — an epoch visits the same rows in the same order, so the
   block maps are built once and reused by every epoch.

Summaries are (state_dim + 1)² numbers, so a group's input to step 3 is
bounded by (#tasks it spans + #blocks) × that size, not by its row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.plans.moments_plan import RESULT_SCHEMA, Params, grouped_map
from stepfit.plans.rowtrace import expand_stretches
from stepfit.session import scratch_dir, ship_package
from stepfit.sources.store import write_and_read


def state_dim(method: str, d: int) -> int:
    return 2 * d if method == "momentum" else d


def step_maps(method: str, x: np.ndarray, y: np.ndarray, eta: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """Homogeneous step matrices, shape (n, D, D), for rows in order."""
    n, d = x.shape
    two_eta = 2.0 * eta
    outer = x[:, :, None] * x[:, None, :] * two_eta[:, None, None]       # 2η x xᵀ
    lin = x * (two_eta * y)[:, None]                                      # 2η y x
    eye = np.eye(d)
    if method == "sgd":
        D = d + 1
        m = np.zeros((n, D, D))
        m[:, :d, :d] = eye - outer
        m[:, :d, d] = lin
        m[:, d, d] = 1.0
        return m
    D = 2 * d + 1
    m = np.zeros((n, D, D))
    g = gamma[:, None, None] * eye
    m[:, :d, :d] = eye - outer          # θ' = (I − 2ηxxᵀ)θ − γv + 2ηyx
    m[:, :d, d:2 * d] = -g
    m[:, :d, 2 * d] = lin
    m[:, d:2 * d, :d] = outer           # v' = 2ηxxᵀθ + γv − 2ηyx
    m[:, d:2 * d, d:2 * d] = g
    m[:, d:2 * d, 2 * d] = -lin
    m[:, 2 * d, 2 * d] = 1.0
    return m


def compose_in_order(maps: np.ndarray) -> np.ndarray:
    """``A_n ⋯ A_2 A_1`` for maps given in application order, by a pairwise tree."""
    while len(maps) > 1:
        if len(maps) % 2:
            maps = np.concatenate([maps, np.eye(maps.shape[1])[None]], axis=0)
        maps = np.matmul(maps[1::2], maps[0::2])
    return maps[0]


def _summaries_fn(method: str):
    def fn(batches):
        cur_key, cur_m, cur_n, cur_first, cur_ts = None, None, 0, None, None
        out_g, out_b, out_first, out_ts, out_n, out_m = [], [], [], [], [], []

        def flush():
            if cur_key is not None:
                out_g.append(cur_key[0]); out_b.append(cur_key[1]); out_first.append(cur_first)
                out_ts.append(cur_ts); out_n.append(cur_n); out_m.append(cur_m.ravel())

        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            grp = np.array(rb.column("grp").to_pylist(), dtype=object)
            block = rb.column("block").to_numpy(zero_copy_only=False)
            key = rb.column("key").to_numpy(zero_copy_only=False)
            ts = rb.column("ts").to_numpy(zero_copy_only=False)
            y = rb.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            eta = rb.column("eta").to_numpy(zero_copy_only=False).astype(np.float64)
            gam = rb.column("gamma").to_numpy(zero_copy_only=False).astype(np.float64)
            feats = rb.column("features")
            offsets = feats.offsets.to_numpy()
            offsets = offsets - offsets[0]      # a sliced batch's offsets need not start at 0
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            change = np.r_[True, (grp[1:] != grp[:-1]) | (block[1:] != block[:-1])]
            starts = np.flatnonzero(change)
            ends = np.r_[starts[1:], n]
            for s, e in zip(starts, ends):
                d = int(offsets[s + 1] - offsets[s])
                x = flat[offsets[s]:offsets[e]].reshape(e - s, d)
                D = state_dim(method, d) + 1
                rows_per_chunk = max(2, (1 << 22) // (D * D))
                k = (grp[s], int(block[s]))
                parts = []
                for lo in range(0, e - s, rows_per_chunk):
                    hi = min(e - s, lo + rows_per_chunk)
                    parts.append(compose_in_order(step_maps(method, x[lo:hi], y[s + lo:s + hi], eta[s + lo:s + hi],
                                                            gam[s + lo:s + hi])))
                m = compose_in_order(np.stack(parts))
                if k == cur_key:
                    cur_m, cur_n = m @ cur_m, cur_n + (e - s)
                else:
                    flush()
                    cur_key, cur_m, cur_n, cur_first, cur_ts = k, m, e - s, int(key[s]), int(ts[s])
        flush()
        if out_g:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_g, pa.string()), pa.array(out_b, pa.int32()), pa.array(out_first, pa.int64()),
                 pa.array(out_ts, pa.int64()), pa.array(out_n, pa.int64()),
                 pa.array([m.tolist() for m in out_m], pa.list_(pa.float64()))],
                names=["grp", "block", "first_key", "first_ts", "n", "m"])

    return fn


def ordered(examples: DataFrame, cols=("grp", "block", "key"), n_partitions: int | None = None) -> DataFrame:
    """Contiguous, sorted stretches of the visiting order, one per task."""
    n = n_partitions or int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return examples.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def affine_summaries(examples: DataFrame, method: str, d: int | None = None, n_partitions: int | None = None,
                     order_ts: bool = False, is_ordered: bool = False) -> DataFrame:
    """Per (grp, block, stretch): row count and composed step matrix.

    ``examples`` needs ``eta`` and ``gamma`` columns (per row, so runs with
    different settings can share one pass).  With ``order_ts`` rows are
    visited by (ts, key) inside a block, ``ts`` being a long column.  ``is_ordered`` says that
    ``examples`` come from ``ordered``, so that several methods share one sort.
    """
    ts = F.col("ts") if order_ts else F.lit(0).cast("long").alias("ts")
    src = examples.select("grp", "block", ts, "key", "features", "label", "eta", "gamma")
    if not is_ordered:
        src = ordered(src, cols=("grp", "block", "ts", "key"), n_partitions=n_partitions)
    ship_package(examples.sparkSession)
    return src.mapInArrow(_summaries_fn(method),
                          "grp string, block int, first_key long, first_ts long, n long, m array<double>")


def replay_affine(pdf: pd.DataFrame, method: str, d: int, p: Params) -> list[tuple]:
    grp = pdf["grp"].iloc[0]
    D = int(round(len(pdf["m"].iloc[0]) ** 0.5))
    d = D - 1 if method == "sgd" else (D - 1) // 2
    S = D - 1
    pdf = pdf.sort_values(["block", "first_ts", "first_key"])
    block_maps, block_n, stretches = {}, {}, {}
    for blk, g in pdf.groupby("block", sort=True):
        ms = np.stack([np.asarray(m, dtype=np.float64).reshape(D, D) for m in g["m"]])
        block_maps[int(blk)] = compose_in_order(ms)
        block_n[int(blk)] = int(g["n"].sum())
        stretches[int(blk)] = list(zip(g["first_key"].tolist(), g["first_ts"].tolist(), list(ms)))
    record = bool(p.extra.get("row_trace"))
    total = sum(block_n.values())
    if total == 0:
        return []
    s = np.zeros(D)
    s[S] = 1.0
    if p.init is not None:
        s[:d] = p.init
    elif "init" in pdf.columns and pdf["init"].iloc[0] is not None:
        # Per-group starting weights joined into the summaries (warm starts).
        s[:d] = np.asarray(pdf["init"].iloc[0], dtype=np.float64)
    if method == "momentum" and p.init_state is not None:
        s[d:2 * d] = p.init_state
    rows, step = [], p.step0
    for e in range(p.start_epoch, p.epochs + 1):
        for blk in sorted(block_maps):
            if e == p.start_epoch and p.after_block is not None and blk <= p.after_block:
                continue
            if record:
                # The state entering each stretch lets a second pass expand it row by row.
                t = s.copy()
                for fk, fts, m in stretches[blk]:
                    rows.append((grp, "stretch", e, blk, int(fk), t[:S].tolist(), [float(fts)], None, None))
                    t = m @ t
            s = block_maps[blk] @ s
            step += block_n[blk]
            rows.append((grp, "trace", e, blk, step, s[:d].tolist(),
                         s[d:2 * d].tolist() if method == "momentum" else None, None, None))
    theta = s[:d]
    status = "ok" if np.all(np.isfinite(theta)) else "diverged"
    rows.append((grp, "final", None, None, step, theta.tolist(),
                 s[d:2 * d].tolist() if method == "momentum" else None, total, status))
    return rows


def train_affine(summaries: DataFrame, method: str, d: int, params) -> DataFrame:
    """Replays SGD or momentum per group from its summaries.  ``params``: Params or dict grp -> Params."""

    def fn(pdf: pd.DataFrame) -> list:
        grp = pdf["grp"].iloc[0]
        p = params.get(grp) if isinstance(params, dict) else params
        return [] if p is None else replay_affine(pdf, method, d, p)

    return grouped_map(summaries, fn, RESULT_SCHEMA)


def fit_affine(examples: DataFrame, method: str, d: int, params, eta=None, gamma=None,
               init: DataFrame | None = None, row_trace=None) -> DataFrame:
    """SGD / momentum end to end.  ``eta``/``gamma`` default to the (single) Params' values.

    ``init`` (``grp, init``) gives per-group starting weights as a table, so warm
    starts for many groups never travel through the driver.  ``row_trace``, a
    function taking a DataFrame (e.g. a table writer), receives the weights after
    every single row update (``grp, epoch, block, key, weights``), expanded in
    parallel from each stretch's starting state: as many rows as data rows
    times epochs.
    """
    ex = examples
    if isinstance(params, Params):
        lr_of = F.lit(float(eta if eta is not None else params.lr))
        gamma_of = F.lit(float(gamma if gamma is not None else params.gamma))
    else:
        # Per-group settings as literal maps (one entry per group's Params).
        lr_of = F.create_map(*[x for g, p in params.items() for x in (F.lit(g), F.lit(float(p.lr)))])[F.col("grp")]
        gamma_of = F.create_map(*[x for g, p in params.items() for x in (F.lit(g), F.lit(float(p.gamma)))])[
            F.col("grp")]
    if "eta" not in ex.columns:
        ex = ex.withColumn("eta", lr_of)
    if "gamma" not in ex.columns:
        ex = ex.withColumn("gamma", gamma_of if method == "momentum" else F.lit(0.0))
    if not row_trace:
        summaries = affine_summaries(ex, method, d)
        if init is not None:
            summaries = summaries.join(init.select("grp", "init"), "grp", "left")
        return train_affine(summaries, method, d, params)
    # Both passes must see the same ordered partitions, so the ordered rows are kept once.
    src = ordered(ex.select("grp", "block", F.lit(0).cast("long").alias("ts"), "key", "features", "label", "eta",
                            "gamma"), cols=("grp", "block", "ts", "key")).persist(StorageLevel.MEMORY_AND_DISK)
    summaries = src.mapInArrow(_summaries_fn(method),
                               "grp string, block int, first_key long, first_ts long, n long, m array<double>")
    if init is not None:
        summaries = summaries.join(init.select("grp", "init"), "grp", "left")
    if isinstance(params, Params):
        params = Params(**{**params.__dict__, "extra": {**params.extra, "row_trace": True}})
    else:
        params = {g: Params(**{**p.__dict__, "extra": {**p.extra, "row_trace": True}}) for g, p in params.items()}
    # Written, because both the trace and the caller read it.
    res = write_and_read(train_affine(summaries, method, d, params), scratch_dir(ex.sparkSession, "fits"), method)
    starts = res.where(F.col("kind") == "stretch").select("grp", "epoch", "block", "step", "weights")
    # The sink consumes the rows while the ordered partitions are still the persisted ones.
    row_trace(expand_stretches(src, starts))
    src.unpersist()
    return res.where(F.col("kind") != "stretch")
