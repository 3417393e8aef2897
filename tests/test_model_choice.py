"""Jobs that choose settings, methods and robust models, against plain NumPy on the same rows."""

import hashlib

import duckdb
import numpy as np
import pytest

from stepfit.jobs import observations, pairs
from stepfit.jobs.training import DEFAULTS
from stepfit.plans.absolute import least_absolute_fit
from stepfit.plans.fit import METHODS
from tests.bruteforce import clean_rows


@pytest.fixture(scope="module")
def series_rows(sf001):
    rows = clean_rows(sf001)
    return {s: g for s, g in rows[rows["series"].notna()].groupby("series")}


def test_momentum_sweep(spark, sf001, series_rows):
    got = {(r.series, r.lr, r.gamma): r for r in observations.momentum_sweep(spark, sf001).collect()}
    grid = [(lr, gamma) for lr in observations.MOMENTUM_LRS for gamma in observations.MOMENTUM_GAMMAS]
    assert set(got) == {(s, *g) for s in series_rows for g in grid}
    lrs, gammas = np.array(grid).T
    for s, g in series_rows.items():
        x, y = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()
        theta, v = np.zeros((len(grid), 2)), np.zeros((len(grid), 2))
        with np.errstate(all="ignore"):
            for _ in range(3):
                for xi, yi in zip(x, y):
                    v = gammas[:, None] * v + (lrs * 2 * (theta @ xi - yi))[:, None] * xi
                    theta = theta - v
            mse = np.mean((x @ theta.T - y[:, None]) ** 2, axis=0)
        for key, loss in zip(grid, mse):
            r = got[(s, *key)]
            diverged = not np.isfinite(loss) or loss > np.mean(y ** 2)
            assert r.status == ("diverged" if diverged else "ok"), (s, key, loss)
            assert r.mse is None if diverged else np.isclose(r.mse, loss, rtol=1e-6)


def least_absolute_error(x, y):
    """The smallest mean absolute error, by trying every line of weights that fits two rows exactly."""
    best = np.mean(np.abs(y))
    for i in range(len(x)):
        det = x[i, 0] * x[:, 1] - x[i, 1] * x[:, 0]
        j = np.flatnonzero(np.abs(det) > 1e-12)
        a = (y[i] * x[j, 1] - x[i, 1] * y[j]) / det[j]
        b = (x[i, 0] * y[j] - y[i] * x[j, 0]) / det[j]
        if len(j):
            best = min(best, np.abs(x @ np.stack([a, b]) - y[:, None]).mean(axis=0).min())
        if x[i] @ x[i] > 0:
            best = min(best, np.abs(x @ (x[i] * y[i] / (x[i] @ x[i])) - y).mean())
    return best


def test_robust_fit_reaches_the_least_absolute_error(spark, sf001, series_rows):
    got = {r.series: r for r in observations.robust_fit_per_series(spark, sf001).collect()}
    assert set(got) == set(series_rows)
    for s, g in series_rows.items():
        x, y, r = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy(), got[s]
        assert r.n_rows == len(g)
        assert np.isclose(r.mae, np.abs(x @ [r.weight_v1, r.weight_v2] - y).mean(), rtol=1e-6, atol=1e-6)
        assert r.mae <= 1.001 * least_absolute_error(x, y) + 0.001, s


def test_robust_fit_of_odd_groups(spark):
    # Made-up groups: one direction only, all inputs zero, a single row, one wild label.
    groups = {"line": [(1, 2, 5), (2, 4, 10), (3, 6, 900)], "zero": [(0, 0, 1), (0, 0, 3)], "one": [(3, 4, 7)],
              "wild": [(i, i * i % 7, 2 * i + i * i % 7) for i in range(1, 30)] + [(5, 3, 500)]}
    rows = spark.createDataFrame([(g, *map(float, r)) for g, rs in groups.items() for r in rs], "grp string, v1 double, v2 double, w double")
    got = {r.grp: r for r in least_absolute_fit(rows).collect()}
    for g, rs in groups.items():
        x, y = np.array(rs, float)[:, :2], np.array(rs, float)[:, 2]
        assert got[g].mae <= 1.001 * least_absolute_error(x, y) + 0.001, g
    assert np.allclose(got["wild"].weights, [2, 1], atol=5e-2)
    assert least_absolute_fit(rows.limit(0)).count() == 0
