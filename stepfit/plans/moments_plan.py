"""Plan M: descent methods whose steps use block means of the gradient.

The squared-error gradient is linear in the weights, ``Σg = 2(Cθ − b)`` with
``C = Σxxᵀ`` and ``b = Σxy``.  One scan therefore yields per (group, epoch,
block) the moments ``(n, C, b)``, and every batch, mini-batch, resampled
mini-batch or Adagrad update afterwards needs only those: the number of scans
does not grow with the number of epochs.

Execution:
1. ``mapInArrow`` builds partial moments per partition with NumPy (one output
   row per group/epoch/block present in the partition),
2. Spark merges the partials with a long-form ``groupBy(...).sum`` (partial +
   final hash aggregation, so a hot group costs nothing extra),
3. ``applyInPandas`` per group replays the updates on the merged moments.  A
   group's input there is ``epochs × blocks × (d² + d + 2)`` numbers, bounded
   independently of the row count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepfit.session import ship_package

EPS = 1e-8
# Up to this many features, block moments are plain Spark sums; beyond it NumPy on Arrow batches.
JVM_MOMENTS_MAX_D = 4

MOMENT_METHODS = ("batch", "minibatch", "minibatch_resampled", "adagrad")

RESULT_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("kind", T.StringType()),        # 'trace' (after an update) or 'final'
    T.StructField("epoch", T.IntegerType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("state", T.ArrayType(T.DoubleType())),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


@dataclass
class Params:
    """Hyperparameters of one group's run.  ``lr_rule`` may derive lr from the data."""
    method: str
    lr: float | None
    epochs: int
    gamma: float = 0.9
    lr_rule: str | None = None          # 'half_over_mean_sq_norm'
    init: list | None = None            # starting weights (None: zeros)
    init_state: list | None = None      # Adagrad history (None: zeros)
    start_epoch: int = 1                # first epoch to run
    after_block: int | None = None      # in start_epoch, only blocks after this one
    step0: int = 0
    extra: dict = field(default_factory=dict)


def _accumulate_moments(acc, grp, epoch, block, wgt, y, x):
    n, d = x.shape
    width = d * d + d + 2
    keys = pd.DataFrame({"g": grp, "e": epoch, "b": block})
    gb = keys.groupby(["g", "e", "b"], sort=False)
    codes = gb.ngroup().to_numpy()
    firsts = gb.head(1)
    order = np.argsort(codes, kind="stable")
    cs = codes[order]
    starts = np.flatnonzero(np.r_[True, cs[1:] != cs[:-1]])
    xs, ys, ws = x[order], y[order], wgt[order]
    step = max(1, (1 << 21) // max(1, d * d))
    sums = np.zeros((len(starts), width))
    seg_of_row = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    # Sub-chunks bound the memory of the per-row outer products.
    for lo in range(0, n, step):
        hi = min(n, lo + step)
        xw = xs[lo:hi] * ws[lo:hi, None]
        vals = np.empty((hi - lo, width))
        vals[:, : d * d] = (xw[:, :, None] * xs[lo:hi, None, :]).reshape(hi - lo, d * d)
        vals[:, d * d: d * d + d] = xw * ys[lo:hi, None]
        vals[:, d * d + d] = ws[lo:hi]
        vals[:, d * d + d + 1] = ws[lo:hi] * ys[lo:hi] * ys[lo:hi]
        segs = seg_of_row[lo:hi]
        ss = np.flatnonzero(np.r_[True, segs[1:] != segs[:-1]])
        np.add.at(sums, segs[ss], np.add.reduceat(vals, ss, axis=0))
    # Segment i of the sorted codes is group number i, whose first row is firsts row i.
    for i, (g, e, b) in enumerate(zip(firsts["g"], firsts["e"], firsts["b"])):
        k = (g, int(e), int(b))
        acc[k] = acc[k] + sums[i] if k in acc else sums[i].copy()


def _partial_moments_fn():
    def fn(batches):
        acc: dict = {}
        for rb in batches:
            if rb.num_rows == 0:
                continue
            lens = pc.list_value_length(rb.column("features")).to_numpy(zero_copy_only=False)
            for d in np.unique(lens):
                idx = np.flatnonzero(lens == d)
                sub = rb.take(pa.array(idx))
                n = sub.num_rows
                x = sub.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, int(d))
                _accumulate_moments(
                    acc, sub.column("grp").to_pylist(), sub.column("epoch").to_numpy(zero_copy_only=False),
                    sub.column("block").to_numpy(zero_copy_only=False),
                    sub.column("wgt").to_numpy(zero_copy_only=False).astype(np.float64),
                    sub.column("label").to_numpy(zero_copy_only=False).astype(np.float64), x)
        if acc:
            ks = list(acc.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in ks], pa.string()),
                 pa.array([k[1] for k in ks], pa.int32()),
                 pa.array([k[2] for k in ks], pa.int32()),
                 pa.array([acc[k].tolist() for k in ks], pa.list_(pa.float64()))],
                names=["grp", "epoch", "block", "m"])

    return fn


def grouped_map(df: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Applies ``fn(pdf) -> list of rows`` to every ``grp`` of a small summary table.

    Summaries are hash-partitioned and sorted by ``grp``, and each task replays its groups in
    one Python call, so the per-group cost is a pandas group-by step rather than an Arrow round
    trip.  A group is replayed as soon as the next one begins: a task holds one batch and one
    group's summaries (bounded by blocks × stretches), however many groups it has.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = schema.fieldNames()

    def replayed(pdf):
        rows = [row for _, g in pdf.groupby("grp", sort=False) for row in fn(g.reset_index(drop=True))]
        return [pd.DataFrame(rows, columns=cols)] if rows else []

    def run(frames):
        open_group: list = []
        for pdf in frames:
            if not len(pdf):
                continue
            if open_group and pdf["grp"].iloc[-1] == open_group[0]["grp"].iloc[0]:
                open_group.append(pdf)
                continue
            # Rows are sorted, so the batch's last group starts at its first row.
            start = int((pdf["grp"] == pdf["grp"].iloc[-1]).to_numpy().argmax())
            yield from replayed(pd.concat([*open_group, pdf.iloc[:start]])) if open_group or start else []
            open_group = [pdf.iloc[start:]]
        if open_group:
            yield from replayed(pd.concat(open_group))

    ship_package(df.sparkSession)
    return df.where(F.col("grp").isNotNull()).repartition(n, "grp").sortWithinPartitions("grp").mapInPandas(run, schema)


def block_moments(examples: DataFrame, d: int | None = None, weight_col: str | None = None, epoch_col: str | None = None) -> DataFrame:
    """Merged moments, long form: ``grp, epoch, block, idx, value``.

    ``idx`` < d² indexes C (row-major), then d entries of b, then Σweight and Σweight·y².
    """
    src = examples.select(
        "grp", (F.col(epoch_col) if epoch_col else F.lit(0)).cast("int").alias("epoch"), "block",
        (F.col(weight_col) if weight_col else F.lit(1.0)).cast("double").alias("wgt"), "features", "label")
    if d is not None and d <= JVM_MOMENTS_MAX_D:
        return _jvm_moments(src, d)
    schema = "grp string, epoch int, block int, m array<double>"
    ship_package(examples.sparkSession)
    partial = src.mapInArrow(_partial_moments_fn(), schema)
    long = partial.select("grp", "epoch", "block", F.posexplode("m").alias("idx", "value"))
    return long.groupBy("grp", "epoch", "block", "idx").agg(F.sum("value").alias("value"))


def _jvm_moments(src: DataFrame, d: int) -> DataFrame:
    """Moments of a known, small dimension as plain Spark sums (codegen, no Python)."""
    f, w, y = F.col("features"), F.col("wgt"), F.col("label")
    sums = {}
    for i in range(d):
        for j in range(i, d):
            sums[(i, j)] = F.sum(w * f[i] * f[j]).alias(f"c{i}_{j}")
    aggs = list(sums.values()) + [F.sum(w * f[i] * y).alias(f"b{i}") for i in range(d)] + [
        F.sum(w).alias("n"), F.sum(w * y * y).alias("yy")]
    agg = src.groupBy("grp", "epoch", "block").agg(*aggs)
    entries = []
    for i in range(d):
        for j in range(d):
            a, b = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(i * d + j).alias("idx"), F.col(f"c{a}_{b}").alias("value")))
    entries += [F.struct(F.lit(d * d + i).alias("idx"), F.col(f"b{i}").alias("value")) for i in range(d)]
    entries += [F.struct(F.lit(d * d + d).alias("idx"), F.col("n").alias("value")),
                F.struct(F.lit(d * d + d + 1).alias("idx"), F.col("yy").alias("value"))]
    return agg.select("grp", "epoch", "block", F.explode(F.array(*entries)).alias("e")).select(
        "grp", "epoch", "block", F.col("e.idx").cast("int").alias("idx"), F.col("e.value").alias("value"))


def _finite(w) -> bool:
    return bool(np.all(np.isfinite(w)))


def dim_from_width(width: int) -> int:
    """d such that d² + d + 2 = width."""
    return int(round((-1 + math.sqrt(1 + 4 * (width - 2))) / 2))


def replay(pdf: pd.DataFrame, d: int | None, p: Params) -> list[tuple]:
    """Replays a moment-based method on one group's merged moments; returns result rows."""
    grp = pdf["grp"].iloc[0]
    d = dim_from_width(int(pdf["idx"].max()) + 1)
    width = d * d + d + 2
    mom: dict = {}
    for (e, b), g in pdf.groupby(["epoch", "block"]):
        v = np.zeros(width)
        v[g["idx"].to_numpy()] = g["value"].to_numpy()
        mom[(int(e), int(b))] = v
    blocks = sorted({b for (_, b) in mom})

    def unpack(v):
        return v[: d * d].reshape(d, d), v[d * d: d * d + d], v[d * d + d]

    total_n = sum(v[d * d + d] for (e, _), v in mom.items() if e == 0) if p.method != "minibatch_resampled" \
        else None
    if p.method == "minibatch_resampled":
        # The row count of a resampled group is its distinct rows, passed in by the caller.
        total_n = p.extra.get("n_rows", 0)
    if not total_n:
        return []
    theta = np.zeros(d) if p.init is None else np.array(p.init, dtype=np.float64)
    hist = np.zeros(d) if p.init_state is None else np.array(p.init_state, dtype=np.float64)
    lr = p.lr if "eta" not in pdf.columns else float(pdf["eta"].iloc[0])
    if p.lr_rule == "half_over_mean_sq_norm":
        C_all = sum(unpack(v)[0] for (e, _), v in mom.items() if e == 0)
        mean_sq = float(np.trace(C_all)) / total_n
        lr = 0.5 / mean_sq if mean_sq > 0 else 0.0
    rows, step = [], p.step0
    for e in range(p.start_epoch, p.epochs + 1):
        if p.method == "batch":
            if p.after_block is not None and e == p.start_epoch:
                continue
            C = sum(unpack(v)[0] for (ee, _), v in mom.items() if ee == 0)
            b = sum(unpack(v)[1] for (ee, _), v in mom.items() if ee == 0)
            g = 2.0 * (C @ theta - b) / total_n
            theta = theta - lr * g
            step += 1
            rows.append((grp, "trace", e, None, step, theta.tolist(), None, None, None))
            continue
        for blk in blocks:
            if e == p.start_epoch and p.after_block is not None and blk <= p.after_block:
                continue
            v = mom.get((e if p.method == "minibatch_resampled" else 0, blk))
            if v is None:
                continue
            C, b, n = unpack(v)
            if n <= 0:
                continue
            g = 2.0 * (C @ theta - b) / n
            if p.method == "adagrad":
                hist = hist + g * g
                theta = theta - lr * g / np.sqrt(hist + EPS)
            else:
                theta = theta - lr * g
            step += 1
            rows.append((grp, "trace", e, blk, step, theta.tolist(),
                         hist.tolist() if p.method == "adagrad" else None, None, None))
    status = "ok" if _finite(theta) else "diverged"
    # The final row's state is Adagrad's history, or the learning rate that a data rule chose.
    state = hist.tolist() if p.method == "adagrad" else ([float(lr)] if p.lr_rule else None)
    rows.append((grp, "final", None, None, step, theta.tolist(), state, int(total_n), status))
    return rows


def train_moments(moments: DataFrame, d: int, params, n_rows: DataFrame | None = None) -> DataFrame:
    """Runs plan M per group.  ``params`` is a Params (same for all groups) or a dict grp -> Params.

    A column ``eta`` of ``moments`` gives each group its own learning rate.
    ``n_rows`` (``grp, n_rows``) supplies distinct row counts when moments are resampled.
    """
    src = moments
    if n_rows is not None:
        src = moments.join(n_rows.select("grp", F.col("n_rows").alias("_n")), "grp", "left")
    else:
        src = moments.withColumn("_n", F.lit(None).cast("long"))

    def fn(pdf: pd.DataFrame) -> list:
        grp = pdf["grp"].iloc[0]
        p = params.get(grp) if isinstance(params, dict) else params
        if p is None:
            return []
        if pdf["_n"].notna().any():
            p = Params(**{**p.__dict__, "extra": {**p.extra, "n_rows": int(pdf["_n"].dropna().iloc[0])}})
        return replay(pdf, d, p)

    return grouped_map(src, fn, RESULT_SCHEMA)
