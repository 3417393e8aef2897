"""Plan G: one aggregate of gradient vectors per step, for models with many features.

The moment plan keeps a d x d matrix per block, which stops at a few thousand features.  Here
each step sends the weights to the tasks, every task adds up the gradients of its rows, and
tasks' sums are merged in a tree, so memory and traffic grow with d.  The price is one pass
over the rows per step.  Rows can be expanded in the tasks, so derived features are never
stored.

``fit_gradient`` trains batch, mini-batch and Adagrad descent, with the results of the moment
plan.  ``fit_ridge`` solves regularised least squares by conjugate gradients, which needs far
fewer passes, and stops when the loss is provably close to the least one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.plans.moments_plan import EPS, RESULT_SCHEMA, Params
from stepfit.session import scratch_dir, ship_package
from stepfit.sources.store import write_version

#: Tasks whose sums are brought together by group; sums of more tasks are merged in rounds before.
FAN = 64
#: Weights of all groups that are trained side by side; more groups are trained in turns.
WEIGHT_BYTES = 64 << 20
#: Expanded features that a task holds at a time.
CHUNK_BYTES = 16 << 20

#: Takes a group and its rows' features (rows x inputs); gives the features to train on.
Expand = Callable[[str, np.ndarray], np.ndarray]
SUMS = "grp string, n bigint, loss double, gradient binary"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict = {}
    for batch in batches:
        for row in batch.to_pylist():
            add_sums(total, row["grp"], row["n"], row["loss"], np.frombuffer(row["gradient"]))
    yield sums_table(total)


def add_sums(total: dict, grp: str, n: int, loss: float, gradient: np.ndarray) -> None:
    before = total.get(grp, (0, 0.0, 0.0))
    total[grp] = before[0] + n, before[1] + loss, before[2] + gradient


def sums_table(total: dict) -> pa.RecordBatch:
    columns = [(grp, n, loss, gradient.tobytes()) for grp, (n, loss, gradient) in total.items()]
    return pa.RecordBatch.from_arrays(
        [pa.array([c[i] for c in columns], t) for i, t in enumerate((pa.string(), pa.int64(), pa.float64(), pa.binary()))],
        names=["grp", "n", "loss", "gradient"])


def gradient_sums(rows: DataFrame, weights: dict[str, np.ndarray], expand: Expand | None = None,
                  labels: bool = True) -> dict[str, tuple[int, float, np.ndarray]]:
    """Per group of ``weights``: rows, sum of squared errors and sum of error * features over its ``rows``.

    Without ``labels`` they count as zero, which multiplies the weights by the features' second moments.
    """
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            grp = batch.column("grp").dictionary_encode()
            code = grp.indices.to_numpy(zero_copy_only=False)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for i, name in enumerate(grp.dictionary.to_pylist()):
                w = sent.value.get(name)
                if w is None:
                    continue
                at = np.flatnonzero(code == i)
                x = batch.column("features").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)
                y = label[at] if labels else np.zeros(len(at))
                size = max(1, CHUNK_BYTES // (8 * len(w)))
                for k in range(0, len(at), size):
                    z = expand(name, x[k:k + size]) if expand else x[k:k + size]
                    error = z @ w - y[k:k + size]
                    add_sums(total, name, len(z), float(error @ error), error @ z)
        yield sums_table(total)

    ship_package(rows.sparkSession)
    total = merged_sums(rows.select("grp", "features", "label").mapInArrow(run, SUMS))
    sent.unpersist()
    return total


def one_sum_per_group(sums: DataFrame) -> DataFrame:
    """Adds up the tasks' ``sums`` per group, in rounds, so that no task merges those of more than ``FAN`` others."""
    tasks = sums.rdd.getNumPartitions()
    while tasks > FAN:
        tasks = -(-tasks // FAN)
        sums = sums.repartition(tasks).mapInArrow(_merge, SUMS)
    return sums.repartition(tasks, "grp").mapInArrow(_merge, SUMS) if tasks > 1 else sums


def merged_sums(sums: DataFrame) -> dict[str, tuple[int, float, np.ndarray]]:
    """The tasks' ``sums`` added up per group; the driver gets one sum per group, however many tasks there are."""
    total: dict = {}
    for r in one_sum_per_group(sums).collect():
        add_sums(total, r["grp"], r["n"], r["loss"], np.frombuffer(r["gradient"]))
    return total


def groups_in_turns(rows: DataFrame, width: Callable[[int], int] = int) -> Iterator[dict[str, tuple[int, int]]]:
    """Groups with their numbers of rows and of features, as many at a time as ``WEIGHT_BYTES`` allows."""
    turn: dict = {}
    size = 0
    groups = rows.groupBy("grp").agg(F.count("*").alias("n"), F.first(F.size("features")).alias("d")).orderBy("grp")
    for r in groups.toLocalIterator():
        d = width(r["d"])
        if turn and size + 8 * d > WEIGHT_BYTES:
            yield turn
            turn, size = {}, 0
        turn[r["grp"]] = r["n"], d
        size += 8 * d
    if turn:
        yield turn


def _stored(examples: DataFrame, by_block: bool) -> DataFrame:
    """The rows on shared storage, since every step reads them; by block, so that a step reads its block only."""
    rows = examples.select("grp", "block", "features", "label") if by_block else examples.select("grp", "features", "label")
    path = write_version(rows, scratch_dir(examples.sparkSession, "gradient-rows"), "rows", ["block"] if by_block else None)
    return examples.sparkSession.read.schema(rows.schema).parquet(path)


def fit_gradient(examples: DataFrame, params: Params | dict[str, Params], expand: Expand | None = None) -> DataFrame:
    """Batch, mini-batch or Adagrad descent per ``grp``; results as from the moment plan (``RESULT_SCHEMA``).

    ``params`` holds for all groups or maps each group to its own, all of one method.
    """
    of = (lambda grp: params.get(grp)) if isinstance(params, dict) else (lambda grp: params)
    first = next(iter(params.values())) if isinstance(params, dict) else params
    rows = _stored(examples, first.method != "batch")
    blocks = [None] if first.method == "batch" else [r["block"] for r in rows.select("block").distinct().orderBy("block").collect()]
    out = []
    for turn in groups_in_turns(rows):
        turn = {g: x for g, x in turn.items() if of(g) is not None}
        weights = {g: np.zeros(d) if of(g).init is None else np.array(of(g).init, float) for g, (_, d) in turn.items()}
        squares = {g: np.zeros(d) if of(g).init_state is None else np.array(of(g).init_state, float) for g, (_, d) in turn.items()}
        step = {g: of(g).step0 for g in turn}
        for epoch in range(min((of(g).start_epoch for g in turn), default=1), max((of(g).epochs for g in turn), default=0) + 1):
            for block in blocks:
                now = {g: weights[g] for g in turn if of(g).start_epoch <= epoch <= of(g).epochs and not (
                    epoch == of(g).start_epoch and of(g).after_block is not None and (block is None or block <= of(g).after_block))}
                if not now:
                    continue
                sums = gradient_sums(rows if block is None else rows.where(F.col("block") == block), now, expand)
                for g, (n, _, total) in sums.items():
                    mean = 2.0 * total / n
                    if first.method == "adagrad":
                        squares[g] = squares[g] + mean * mean
                        mean = mean / np.sqrt(squares[g] + EPS)
                    weights[g] = weights[g] - of(g).lr * mean
                    step[g] += 1
                    out.append((g, "trace", epoch, block, step[g], weights[g].tolist(),
                                squares[g].tolist() if first.method == "adagrad" else None, None, None))
        out += [(g, "final", None, None, step[g], w.tolist(), squares[g].tolist() if first.method == "adagrad" else None, turn[g][0],
                 "ok" if np.isfinite(w).all() else "diverged") for g, w in weights.items()]
    return examples.sparkSession.createDataFrame(out, RESULT_SCHEMA)


def fit_ridge(examples: DataFrame, ridge: float, expand: Expand | None = None, width: Callable[[int], int] = int,
              tolerance: float = 0.005) -> dict[str, tuple[np.ndarray, float, int]]:
    """Per ``grp`` the weights with the least mean squared error + ridge * |weights|², that value, and the number of rows.

    ``width`` gives the number of features that ``expand`` makes of so many inputs.  All groups
    take a conjugate gradient step in the same pass.  The loss curves at least as much as the
    ridge term, so the gradient bounds its distance from the least value; a group is done when
    that is within ``tolerance``, relatively.
    """
    rows = _stored(examples, False)
    out = {}
    for turn in groups_in_turns(rows, width):
        state = {}
        for g, (n, loss, total) in gradient_sums(rows, {g: np.zeros(d) for g, (_, d) in turn.items()}, expand).items():
            aim = -total / n
            state[g] = {"w": np.zeros(len(aim)), "left": aim, "way": aim, "aim": aim, "squares": loss / n}
        while state:
            for g, s in list(state.items()):
                size = float(s["left"] @ s["left"])
                value = s["squares"] - float((s["aim"] + s["left"]) @ s["w"])
                if size / ridge <= tolerance * (value - size / ridge) + 1e-10:
                    out[g] = s["w"], value, turn[g][0]
                    del state[g]
            if not state:
                break
            for g, (n, _, total) in gradient_sums(rows, {g: s["way"] for g, s in state.items()}, expand, labels=False).items():
                s = state[g]
                bent = total / n + ridge * s["way"]
                size = s["left"] @ s["left"]
                stride = size / (s["way"] @ bent)
                s["w"] = s["w"] + stride * s["way"]
                s["left"] = s["left"] - stride * bent
                s["way"] = s["left"] + (s["left"] @ s["left"]) / size * s["way"]
    return out
