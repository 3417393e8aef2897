"""Plan L: local passes that carry only the weights, averaged after every epoch.

Each block of a group makes its own row-by-row pass from the epoch's weights, blocks side by
side, and the epoch's result is the mean of theirs by row count (Zinkevich et al. 2010).  A
task holds one state per group, so memory grows with the number of features and not with its
square.  A block is one task's work: give large groups more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.plans.gradient import SUMS, add_sums, groups_in_turns, merged_sums, sums_table
from stepfit.plans.moments_plan import EPS, RESULT_SCHEMA, Params
from stepfit.session import ship_package


def _pass(method: str, state: np.ndarray, x: np.ndarray, y: np.ndarray, eta: np.ndarray, gamma: float) -> np.ndarray:
    """The state after one step per row; it holds the weights and, with momentum, the velocity."""
    d = x.shape[1]
    w, v = state[:d].copy(), state[d:].copy()
    for row, label, rate in zip(x, y.tolist(), eta.tolist(), strict=True):
        error = 2.0 * (float(row @ w) - label)
        if method == "normalized":
            rate /= np.sqrt(error * error * float(row @ row) + EPS)
        if method == "momentum":
            v *= gamma
            v += rate * error * row
            w -= v
        else:
            w -= rate * error * row
    return np.concatenate([w, v])


def _local_fn(sent, method: str, gamma: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        current, state, n = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            grp = batch.column("grp").dictionary_encode()
            code, block, label, eta = (c.to_numpy(zero_copy_only=False) for c in (
                grp.indices, batch.column("block"), batch.column("label"), batch.column("eta")))
            features = batch.column("features")
            offsets, flat = features.offsets.to_numpy(), features.values.to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((code[1:] != code[:-1]) | (block[1:] != block[:-1])) + 1
            for s, e in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                chain = grp.dictionary[int(code[s])].as_py(), int(block[s])
                if chain != current:
                    if state is not None:
                        add_sums(total, current[0], n, 0.0, n * state)
                    current, state, n = chain, sent.value.get(chain[0]), 0
                if state is not None:
                    x = flat[offsets[s]:offsets[e]].reshape(e - s, -1)
                    state, n = _pass(method, state, x, label[s:e], eta[s:e], gamma), n + int(e - s)
        if state is not None:
            add_sums(total, current[0], n, 0.0, n * state)
        yield sums_table(total)

    return run


def fit_averaged(examples: DataFrame, params: Params) -> DataFrame:
    """SGD, momentum or the normalised rule per ``grp`` by averaged local passes (``RESULT_SCHEMA``, a trace row per epoch).

    A column ``eta`` of ``examples`` gives each row's learning rate; else it is that of ``params``.
    With momentum the velocities are averaged like the weights.
    """
    ship_package(examples.sparkSession)
    if "eta" not in examples.columns:
        examples = examples.withColumn("eta", F.lit(float(params.lr)))
    rows = (examples.select("grp", "block", "key", "features", "label", "eta").repartition("grp", "block")
            .sortWithinPartitions("grp", "block", "key").persist(StorageLevel.MEMORY_AND_DISK))
    parts = 2 if params.method == "momentum" else 1
    out = []
    for turn in groups_in_turns(rows, lambda d: parts * d):
        start = {g: np.zeros(size) for g, (_, size) in turn.items()}
        for g, (_, size) in turn.items():
            if params.init is not None:
                start[g][:size // parts] = params.init
            if params.init_state is not None:
                start[g][size // parts:] = params.init_state
        step = params.step0
        for epoch in range(params.start_epoch, params.epochs + 1):
            sent = examples.sparkSession.sparkContext.broadcast(start)
            sums = merged_sums(rows.mapInArrow(_local_fn(sent, params.method, params.gamma), SUMS))
            start = {g: total / n for g, (n, _, total) in sums.items()}
            sent.unpersist()
            for g, state in start.items():
                out.append((g, "trace", epoch, None, step + (epoch - params.start_epoch + 1) * turn[g][0],
                            state[:turn[g][1] // parts].tolist(), None, None, None))
        for g, (n, size) in turn.items():
            w, v = start[g][:size // parts], start[g][size // parts:]
            out.append((g, "final", None, None, step + max(0, params.epochs - params.start_epoch + 1) * n, w.tolist(),
                        v.tolist() or None, n, "ok" if np.isfinite(w).all() else "diverged"))
    rows.unpersist()
    return examples.sparkSession.createDataFrame(out, RESULT_SCHEMA)
