"""Momentum descent for a grid of settings, all in one ordered pass over the rows.

A momentum step is affine in (weights, velocity), see :mod:`stepfit.plans.affine`.  Each
task composes the steps of its stretch of rows once per setting, so the rows are shuffled
once and never copied per setting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stepfit.plans.affine import compose_in_order, ordered, step_maps
from stepfit.plans.moments_plan import grouped_map
from stepfit.session import ship_package

#: Rows whose step matrices are in memory at a time.
ROWS_AT_ONCE = 1 << 14
STRETCH = "grp string, block int, first_key long, maps array<double>"
WEIGHTS = T.StructType([T.StructField("grp", T.StringType()),
                        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType())))])


def _stretch_maps(settings: list[tuple[float, float]], d: int):
    """Per run of rows of one group and block: the composed step matrix of every setting."""
    def composed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        one = np.ones(len(y))
        return np.stack([compose_in_order(step_maps("momentum", x, y, lr * one, gamma * one)) for lr, gamma in settings])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = maps = None

        def stretch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]], pa.string()), pa.array([key[1]], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([maps.ravel()], pa.list_(pa.float64()))], names=["grp", "block", "first_key", "maps"])

        with np.errstate(over="ignore", invalid="ignore"):      # steps that are too long diverge
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(at, ROWS_AT_ONCE)
                    grp = part.column("grp").to_numpy(zero_copy_only=False)
                    block, ids = part.column("block").to_numpy(), part.column("key").to_numpy()
                    x = part.column("features").flatten().to_numpy().reshape(-1, d)
                    y = part.column("label").to_numpy()
                    cuts = np.flatnonzero((grp[1:] != grp[:-1]) | (block[1:] != block[:-1])) + 1
                    for s, e in zip(np.r_[0, cuts], np.r_[cuts, len(grp)]):
                        here = (grp[s], int(block[s]))
                        if here == key:
                            maps = composed(x[s:e], y[s:e]) @ maps
                            continue
                        if key is not None:
                            yield stretch()
                        key, first, maps = here, int(ids[s]), composed(x[s:e], y[s:e])
            if key is not None:
                yield stretch()

    return fn


def momentum_weights(examples: DataFrame, settings: list[tuple[float, float]], epochs: int, d: int) -> DataFrame:
    """``grp, weights``: the final weights of each (learning rate, momentum factor), in their order.

    All runs start from zero weights and velocity; both carry over between blocks and epochs.
    """
    ship_package(examples.sparkSession)
    rows = ordered(examples.select("grp", "block", "key", "features", "label"))
    size = 2 * d + 1

    def replay(stretches: pd.DataFrame) -> list[tuple]:
        state = np.zeros((len(settings), size, 1))
        state[:, -1] = 1.0
        maps = [np.reshape(m, (len(settings), size, size)) for m in stretches.sort_values(["block", "first_key"])["maps"]]
        with np.errstate(over="ignore", invalid="ignore"):
            for _ in range(epochs):
                for m in maps:
                    state = m @ state
        return [(stretches["grp"].iloc[0], state[:, :d, 0].tolist())]

    return grouped_map(rows.mapInArrow(_stretch_maps(settings, d), STRETCH), replay, WEIGHTS)
