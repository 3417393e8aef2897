"""Gradient-sum training against the moment plan, closed forms and brute force."""

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepfit.functions.polynomials import cubic_features, cubic_width
from stepfit.jobs import pairs
from stepfit.plans import fit as fitting
from stepfit.plans import gradient
from stepfit.plans.moments_plan import Params

SCHEMA = "grp string, key long, block int, features array<double>, label double"


def examples(spark, sizes, seed=1):
    """Random examples per group: (rows, features)."""
    rng = np.random.default_rng(seed)
    rows = []
    for g, (n, d) in sizes.items():
        x = rng.normal(size=(n, d))
        y = x @ rng.normal(size=d) + rng.normal(size=n)
        rows += [(g, i, i % 4, x[i].tolist(), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def results(df):
    return {(r.grp, r.kind, r.epoch, r.block): (r.step, r.weights, r.state, r.n_rows, r.status) for r in df.collect()}


@pytest.mark.parametrize("method, lr", [("batch", 0.05), ("minibatch", 0.05), ("adagrad", 0.3)])
def test_equals_the_moment_plan(spark, monkeypatch, method, lr):
    rows = examples(spark, {"a": (40, 3), "b": (9, 3), "one": (1, 3)})
    params = Params(method=method, lr=lr, epochs=3)
    want = results(fitting.fit(rows, method, 3, params))
    monkeypatch.setattr(gradient, "FAN", 2)
    monkeypatch.setattr(gradient, "WEIGHT_BYTES", 50)
    got = results(gradient.fit_gradient(rows, params))
    assert got.keys() == want.keys()
    for key, (step, weights, state, n, status) in want.items():
        assert (got[key][0], got[key][3], got[key][4]) == (step, n, status)
        np.testing.assert_allclose(got[key][1], weights, rtol=1e-9)
        if state is not None:
            np.testing.assert_allclose(got[key][2], state, rtol=1e-9)


def test_too_large_steps_are_reported(spark):
    got = gradient.fit_gradient(examples(spark, {"a": (40, 3)}), Params(method="batch", lr=1e200, epochs=3))
    assert got.where("kind = 'final'").first().status == "diverged"


def test_resumes_after_a_block(spark):
    rows = examples(spark, {"a": (40, 3)})
    whole = {(r.epoch, r.block): r for r in gradient.fit_gradient(rows, Params(method="adagrad", lr=0.3, epochs=2)).where("kind = 'trace'").collect()}
    at = whole[1, 1]
    rest = Params(method="adagrad", lr=0.3, epochs=2, init=at.weights, init_state=at.state, start_epoch=1, after_block=1, step0=at.step)
    for r in gradient.fit_gradient(rows, {"a": rest}).where("kind = 'trace'").collect():
        assert r.step == whole[r.epoch, r.block].step
        np.testing.assert_allclose(r.weights, whole[r.epoch, r.block].weights, rtol=1e-9)


def test_five_thousand_features(spark):
    rows = examples(spark, {"wide": (60, 5000)})
    got = fitting.fit(rows, "batch", 5000, Params(method="batch", lr=1e-4, epochs=2)).where("kind = 'final'").first()
    x, y = (np.array([r[c] for r in rows.collect()]) for c in ("features", "label"))
    w = np.zeros(5000)
    for _ in range(2):
        w -= 1e-4 * 2 * (x @ w - y) @ x / len(y)
    np.testing.assert_allclose(got.weights, w, rtol=1e-8, atol=1e-14)


def test_no_rows(spark):
    rows = examples(spark, {"a": (1, 2)}).limit(0)
    assert gradient.fit_gradient(rows, Params(method="minibatch", lr=0.1, epochs=2)).count() == 0
    assert gradient.fit_ridge(rows, 0.1) == {}


def test_ridge_weights_are_near_the_least_loss(spark):
    rows = examples(spark, {"tall": (80, 6), "wide": (10, 30), "single": (1, 2)})
    got = gradient.fit_ridge(rows, 0.01, tolerance=1e-6)
    for g, (w, value, n) in got.items():
        found = rows.where(F.col("grp") == g).collect()
        x, y = np.array([r.features for r in found]), np.array([r.label for r in found])
        best = np.linalg.solve(x.T @ x / n + 0.01 * np.eye(x.shape[1]), x.T @ y / n)
        least = ((x @ best - y) ** 2).mean() + 0.01 * best @ best
        assert n == len(y) and least * (1 - 1e-9) <= value <= least * (1 + 1e-5) + 1e-9
        np.testing.assert_allclose(((x @ w - y) ** 2).mean() + 0.01 * w @ w, value, rtol=1e-9)


@pytest.mark.parametrize("d", [1, 2, 5])
def test_products_of_up_to_three_inputs(d):
    u = np.random.default_rng(d).normal(size=(4, d))
    want = [np.prod(u[:, list(c)], axis=1) for k in range(4) for c in combinations_with_replacement(range(d), k)]
    np.testing.assert_allclose(cubic_features(u), np.array(want).T, rtol=1e-12)
    assert cubic_width(d) == len(want)


def test_polynomial_models(spark, sf001):
    got = {r.task: r for r in pairs.train_polynomial_models(spark, sf001).collect()}
    linear = {r.task: r for r in pairs.holdout_loss(spark, sf001).collect()}
    rows = {}
    for r in pairs.ex_ops.split(pairs._valid(spark, sf001)).collect():
        rows.setdefault(r.task, {"train": [], "test": []})[r.split].append((r.features, r.label))
    assert got.keys() == {t for t, parts in rows.items() if parts["train"]}
    for task, r in got.items():
        x, y = (np.array([row[i] for row in rows[task]["train"]]) for i in (0, 1))
        sd = np.where(np.ptp(x, axis=0) == 0, np.inf, x.std(axis=0))
        z = cubic_features((x - x.mean(axis=0)) / sd)
        # Few rows and many features: the dual problem has one unknown per row.
        best = z.T @ np.linalg.solve(z @ z.T / len(y) + 0.01 * np.eye(len(y)), y / len(y))
        least = ((z @ best - y) ** 2).mean() + 0.01 * best @ best
        w = np.array(r.weights)
        assert r.n_features == z.shape[1] and r.n_train == len(y) and r.n_test == len(rows[task]["test"])
        np.testing.assert_allclose(r.objective, ((z @ w - y) ** 2).mean() + 0.01 * w @ w, rtol=1e-7)
        assert r.objective <= 1.01 * least + 1e-9
        assert r.linear_mse == linear[task].test_mse
        if r.n_test:
            xt, yt = (np.array([row[i] for row in rows[task]["test"]]) for i in (0, 1))
            np.testing.assert_allclose(r.test_mse, ((cubic_features((xt - x.mean(axis=0)) / sd) @ w - yt) ** 2).mean(), rtol=1e-6)


@pytest.mark.parametrize("method", ["sgd", "momentum"])
def test_averaged_local_passes(spark, method):
    rows = examples(spark, {"a": (50, 3), "one": (1, 3), "wide": (30, 300)})
    run = fitting.fit_sgd if method == "sgd" else fitting.fit_momentum
    got = {r.grp: r for r in run(rows, lr=1e-3, epochs=3, averaged=True).where("kind = 'final'").collect()}
    for g, r in got.items():
        found = sorted((x.block, x.key, x.features, x.label) for x in rows.where(F.col("grp") == g).collect())
        d = len(found[0][2])
        w, v = np.zeros(d), np.zeros(d)
        for _ in range(3):
            ends = []
            for block in range(4):
                t, u, n = w.copy(), v.copy(), 0
                for b, _, x, y in found:
                    if b == block:
                        step = 1e-3 * 2 * (np.dot(x, t) - y) * np.array(x)
                        u = 0.9 * u + step if method == "momentum" else u
                        t, n = t - (u if method == "momentum" else step), n + 1
                ends.append((n, t, u))
            w, v = (sum(e[0] * e[i] for e in ends) / len(found) for i in (1, 2))
        assert r.n_rows == len(found) and r.step == 3 * len(found)
        np.testing.assert_allclose(r.weights, w, rtol=1e-9, atol=1e-13)
        if method == "momentum":
            np.testing.assert_allclose(r.state, v, rtol=1e-9, atol=1e-13)


@pytest.mark.parametrize("tasks", [1, 7, 70])
def test_the_driver_gets_one_sum_per_group(spark, tasks):
    one = np.ones(3).tobytes()
    sums = spark.createDataFrame([(g, 1, 0.5, one) for _ in range(tasks) for g in "ab"], gradient.SUMS).coalesce(1)
    spread = sums.repartition(tasks) if tasks > 1 else sums.limit(2)
    rows = gradient.one_sum_per_group(spread).collect()
    got = {r.grp: (r.n, r.loss, np.frombuffer(r.gradient).tolist()) for r in rows}
    assert len(rows) == 2 and got == {g: (tasks, tasks / 2, [float(tasks)] * 3) for g in "ab"}
