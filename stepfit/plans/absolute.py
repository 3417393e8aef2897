"""Least absolute error for two-feature models, one per group, by cutting planes.

The mean absolute error is convex in the weights.  Its value and slope at a trial point
leave only a half-plane in which the minimum can lie, and bound the minimum from below.
Each pass over the rows tries nine points per group and cuts the group's polygon of possible
minima by all of them, until the best point is provably within ``SLACK`` of the minimum.
Passes are plain sums, so a group with a third of all rows stays spread over all tasks, and
what is kept per group is a small polygon, whatever its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.operators.moments import sufficient_statistics
from stepfit.session import scratch_dir, ship_package
from stepfit.sources.store import join_groups, write_and_read

#: A fit is done at ``mae <= (1 + SLACK) * lower bound + SLACK``.
SLACK = 5e-4
#: Directions in which scaled inputs vary less than this are rounding errors; weights do not move there.
FLAT = 1e-13
#: Trial points: the polygon's centre and points about halfway to its sides along its main axes.
SPREAD = np.array([(i, j) for i in (0.0, -0.87, 0.87) for j in (0.0, -0.87, 0.87)])

STATE = """grp string, n_rows long, origin array<double>, basis array<array<double>>, polygon array<array<double>>,
           trials array<array<double>>, weights array<double>, mae double, low double, done boolean"""


def _start(n: float, c11: float, c12: float, c22: float, b1: float, b2: float) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares weights, and a basis in which the inputs have unit spread in every direction.

    The sums are those of v1 and v2 - v1, which are far less alike than v1 and v2.
    """
    scale = np.sqrt([c11 / n or 1.0, c22 / n or 1.0])
    values, axes = np.linalg.eigh(np.array([[c11, c12], [c12, c22]]) / n / np.outer(scale, scale))
    width = np.where(values > FLAT, 1 / np.sqrt(np.maximum(values, FLAT)), 0.0)
    basis = np.array([[1.0, -1.0], [0.0, 1.0]]) @ (axes * width / scale[:, None])
    slopes = (axes * width / scale[:, None]).T @ (np.array([b1, b2]) / n)
    return basis @ slopes, basis


def _cut(polygon: np.ndarray, normal: np.ndarray, limit: float) -> np.ndarray:
    """The part of a convex polygon where ``normal . z <= limit``."""
    over = polygon @ normal - limit
    kept = []
    for i, (here, there) in enumerate(zip(over, np.roll(over, -1))):
        a, b = polygon[i], polygon[(i + 1) % len(polygon)]
        if here <= 0:
            kept.append(a)
        if here * there < 0:
            kept.append(a + (b - a) * (here / (here - there)))
    return np.array(kept).reshape(-1, 2)


def _trial_points(polygon: np.ndarray) -> np.ndarray:
    """Nine points spread over a convex polygon by its centre and main axes."""
    a, b, c = polygon[0], polygon[1:-1], polygon[2:]
    area = np.abs((b - a)[:, 0] * (c - a)[:, 1] - (b - a)[:, 1] * (c - a)[:, 0])
    share = area / area.sum() if area.sum() > 0 else np.full(len(area), 1 / len(area))
    middle = share @ ((a + b + c) / 3)
    corners = np.stack([np.broadcast_to(a, b.shape), b, c]) - middle
    mean = corners.sum(axis=0)
    spread = (np.einsum("kti,ktj,t->ij", corners, corners, share) + np.einsum("ti,tj,t->ij", mean, mean, share)) / 12
    values, axes = np.linalg.eigh(spread)
    return middle + SPREAD * np.sqrt(np.maximum(values, 0)) @ axes.T


def _narrow(row) -> dict:
    """Cuts a group's polygon by the values and slopes at its trial points and picks the next ones."""
    origin, basis = np.array(row.origin), np.array(row.basis.tolist())
    polygon, tried = np.array(row.polygon.tolist()), np.array(row.trials.tolist())
    error, slope = np.array(row.errors), np.array(row.slopes.tolist()) @ basis
    weights, mae = row.weights, row.mae
    if error.min() < mae:
        weights, mae = origin + basis @ tried[error.argmin()], error.min()
    inside = polygon
    for z, f, g in zip(tried, error, slope):
        inside = _cut(inside, g, mae - f + g @ z + 1e-12 * (1 + mae))
    # Less than a triangle is left when the polygon has shrunk to rounding errors.
    found = len(inside) < 3
    low = row.low if found else max(row.low, (error + ((inside @ slope.T).min(axis=0) - (tried * slope).sum(axis=1))).max())
    done = found or mae <= (1 + SLACK) * low + SLACK
    polygon = polygon if found else inside
    return {"grp": row.grp, "n_rows": row.n_rows, "origin": origin, "basis": basis.tolist(), "polygon": polygon.tolist(),
            "trials": _trial_points(polygon).tolist(), "weights": weights, "mae": mae, "low": low, "done": done}


def _per_row(fn):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame([fn(row) for row in frame.itertuples(index=False)])
    return run


def least_absolute_fit(rows: DataFrame) -> DataFrame:
    """``grp, n_rows, weights, mae`` for rows of ``grp, v1, v2, w``, all finite.

    ``mae`` is the mean absolute error of the returned weights over all rows of the group.
    Where several weights are best, as with inputs in one direction, any of them is returned.
    """
    spark = rows.sparkSession
    work = scratch_dir(spark, "least_absolute")
    ship_package(spark)
    rows = write_and_read(rows.select("grp", "v1", "v2", "w"), work, "rows")
    sums = sufficient_statistics(rows.withColumn("v2", F.col("v2") - F.col("v1")), ["grp"])

    def start(r) -> dict:
        weights, basis = _start(r.n, r.s_v1v1, r.s_v1v2, r.s_v2v2, r.s_v1w, r.s_v2w)
        return {"grp": r.grp, "n_rows": r.n, "origin": weights, "basis": basis.tolist()}

    starts = write_and_read(sums.mapInPandas(
        _per_row(start), "grp string, n_rows long, origin array<double>, basis array<array<double>>"), work, "starts")
    v1, v2, w = F.col("v1"), F.col("v2"), F.col("w")

    def residual(weights) -> F.Column:
        return v1 * weights[0] + v2 * weights[1] - w

    # No minimum lies further out than twice the error at the origin times the largest scaled input.
    b = F.col("basis")
    reach = F.sqrt(F.pow(v1 * b[0][0] + v2 * b[1][0], 2) + F.pow(v1 * b[0][1] + v2 * b[1][1], 2))
    first = join_groups(rows, starts, ["grp"]).groupBy("grp").agg(
        F.avg(F.abs(residual(F.col("origin")))).alias("mae"), F.max(reach).alias("reach"))

    def surround(r) -> dict:
        side = 2.01 * r.mae * r.reach
        square = np.array([(-side, -side), (side, -side), (side, side), (-side, side)])
        return {"grp": r.grp, "n_rows": r.n_rows, "origin": r.origin, "basis": r.basis.tolist(), "polygon": square.tolist(),
                "trials": _trial_points(square).tolist(), "weights": r.origin, "mae": r.mae, "low": 0.0,
                "done": r.mae <= SLACK}

    states = [write_and_read(starts.join(first, "grp").mapInPandas(_per_row(surround), STATE), work, "state")]
    while not (still := states[-1].where("not done")).isEmpty():
        # Trial weights are origin + basis * z for each trial point z.
        at = F.transform("trials", lambda z: F.array(*[
            F.col("origin")[i] + b[i][0] * z[0] + b[i][1] * z[1] for i in range(2)]))
        tried = join_groups(rows, still.select("grp", at.alias("at")), ["grp"])
        sign = [F.signum(residual(F.col("at")[i])) for i in range(len(SPREAD))]
        found = tried.groupBy("grp").agg(
            *[F.avg(F.abs(residual(F.col("at")[i]))).alias(f"e{i}") for i in range(len(SPREAD))],
            *[F.avg(s * v).alias(f"s{i}_{j}") for i, s in enumerate(sign) for j, v in enumerate((v1, v2))])
        found = found.select("grp", F.array(*[f"e{i}" for i in range(len(SPREAD))]).alias("errors"),
                             F.array(*[F.array(f"s{i}_0", f"s{i}_1") for i in range(len(SPREAD))]).alias("slopes"))
        states.append(write_and_read(still.join(found, "grp").mapInPandas(_per_row(_narrow), STATE), work, "state"))
    return reduce(DataFrame.unionByName, [s.where("done") for s in states]).select("grp", "n_rows", "weights", "mae")
