"""The weights after every single row, for methods that step once per row.

A fit leaves the state that enters each stretch of rows.  From there stretches expand side by
side, and within one, SGD and momentum are expanded by a scan: the rows are cut into about
sqrt(n) runs, one pass over all runs at once gives the affine map of each run, the maps give
every run's starting state, and a second pass gives the weights.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Starting states that one broadcast holds; more of them take more passes over the rows.
STATE_BYTES = 64 << 20
SCHEMA = "grp string, epoch int, block int, key long, weights array<double>"


def _step(theta, velocity, x, y, eta, gamma):
    """One row of each run: theta is (runs, states, d), x (runs, d), y (runs, states or 1), eta and gamma (runs)."""
    error = np.einsum("ksd,kd->ks", theta, x) - y
    move = (2 * eta[:, None] * error)[..., None] * x[:, None]
    if velocity is None:
        return theta - move, None
    velocity = gamma[:, None, None] * velocity + move
    return theta - velocity, velocity


def expand(x: np.ndarray, y: np.ndarray, eta: np.ndarray, gamma: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights after each row (n, E, d) and the last states, from E starting ``states``.

    A state is the weights, followed by the velocity if it is twice as long as a row.
    """
    n, d = x.shape
    width = states.shape[1]
    moving = width == 2 * d
    size = math.isqrt(n - 1) + 1
    runs = -(-n // size)

    def cut(a):
        return np.concatenate([a, np.zeros((runs * size - n, *a.shape[1:]))]).reshape(runs, size, *a.shape[1:])

    x, y, eta, gamma = map(cut, (x, y, eta, gamma))
    # Each run's map: where it takes the unit states without labels, and the zero state with them.
    basis = np.broadcast_to(np.vstack([np.eye(width), np.zeros(width)]), (runs, width + 1, width))
    theta, velocity = basis[..., :d], basis[..., d:] if moving else None
    with_labels = np.r_[np.zeros(width), 1.0]
    for i in range(size):
        theta, velocity = _step(theta, velocity, x[:, i], y[:, i, None] * with_labels, eta[:, i], gamma[:, i])
    maps = np.concatenate([theta, velocity], axis=-1) if moving else theta
    start = np.empty((runs, *states.shape))
    start[0] = states
    for k in range(1, runs):
        start[k] = start[k - 1] @ maps[k - 1, :width] + maps[k - 1, width]

    theta, velocity = start[..., :d], start[..., d:] if moving else None
    weights = np.empty((runs, size, len(states), d))
    last = None
    for i in range(size):
        theta, velocity = _step(theta, velocity, x[:, i], y[:, i, None], eta[:, i], gamma[:, i])
        weights[:, i] = theta
        if i == (n - 1) % size:
            last = np.concatenate([theta[-1], velocity[-1]], axis=-1) if moving else theta[-1]
    return weights.reshape(runs * size, len(states), d)[:n], last


def trace_batch(grp: str, block: int, keys: np.ndarray, epochs: list[int], weights: np.ndarray) -> pa.RecordBatch:
    """Trace rows of one stretch, whose ``weights`` are (rows, epochs, d)."""
    n, e, d = weights.shape
    offsets = pa.array(np.arange(n * e + 1) * d, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(grp, pa.string()), n * e), pa.array(np.tile(epochs, n), pa.int32()), pa.repeat(pa.scalar(block, pa.int32()), n * e),
         pa.array(np.repeat(keys, e), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(weights.ravel()))],
        names=["grp", "epoch", "block", "key", "weights"])


def _expand_fn(sent):
    def fn(batches):
        current, epochs, states = None, [], None
        for rb in batches:
            if not rb.num_rows:
                continue
            grp = rb.column("grp").dictionary_encode()
            code, block, key, y, eta, gamma = (c.to_numpy(zero_copy_only=False) for c in (
                grp.indices.fill_null(-1), *(rb.column(c) for c in ("block", "key", "label", "eta", "gamma"))))
            features = rb.column("features")
            offsets, flat = features.offsets.to_numpy(), features.values.to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((code[1:] != code[:-1]) | (block[1:] != block[:-1])) + 1
            for s, e in zip([0, *cuts], [*cuts, rb.num_rows], strict=True):
                name = grp.dictionary[int(code[s])].as_py() if code[s] >= 0 else None
                if (name, int(block[s])) != current:
                    current = name, int(block[s])
                    found = sorted(sent.value.get((*current, int(key[s])), []))
                    epochs, states = [x[0] for x in found], np.array([x[1] for x in found])
                if epochs:
                    x = flat[offsets[s]:offsets[e]].reshape(e - s, -1)
                    weights, states = expand(x, y[s:e], eta[s:e], gamma[s:e], states)
                    yield trace_batch(*current, key[s:e], epochs, weights)
    return fn


def expand_stretches(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Trace rows (``SCHEMA``) of the ordered ``rows``, from the states that enter their stretches.

    ``starts`` has grp, epoch, block, step (the stretch's first key) and weights (the state).
    There is one for each epoch and each stretch, that is for each partition and each block of a group.
    """
    size = starts.select(F.sum(F.size("weights") * 8 + 100)).first()[0] or 0
    slices = max(1, -(-size // STATE_BYTES))
    parts = []
    for i in range(slices):
        sent: dict = {}
        for r in starts.where(F.pmod(F.xxhash64("grp", "block"), F.lit(slices)) == i).collect():
            sent.setdefault((r["grp"], r["block"], r["step"]), []).append((r["epoch"], r["weights"]))
        parts.append(rows.mapInArrow(_expand_fn(rows.sparkSession.sparkContext.broadcast(sent)), SCHEMA))
    return reduce(DataFrame.unionByName, parts)
