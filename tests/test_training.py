"""Trainers against serial brute force, hand-worked values, and plan equivalences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepfit.jobs import training
from stepfit.plans import fit as fitting
from stepfit.plans.moments_plan import Params
from tests.bruteforce import clean_rows, poisson_draw, run_method


def _weights(df):
    return [r["weight"] for r in df.orderBy("feature_index").collect()]


@pytest.fixture(scope="module")
def clean01(sf01):
    return clean_rows(sf01)


@pytest.mark.parametrize("method", ["batch", "minibatch", "adagrad", "sgd", "momentum", "normalized"])
def test_whole_table_trainers_match_serial_pass(method, spark, sf01, clean01):
    lr, epochs = training.DEFAULTS[method]
    x = clean01[["v1", "v2"]].to_numpy()
    y = clean01["w"].to_numpy()
    blocks = (clean01["obs_id"] % 10).to_numpy()
    want, _ = run_method(method, x, y, blocks, lr, epochs)
    got = _weights(getattr(training, f"train_{method}")(spark, sf01))
    # The normalised rule amplifies rounding differences, so it gets a looser tolerance.
    rel = 1e-2 if method == "normalized" else 1e-7
    np.testing.assert_allclose(got, want, rtol=rel)


def test_resampled_minibatch_matches_serial(spark, sf01, clean01):
    lr, epochs = training.DEFAULTS["minibatch_resampled"]
    x = clean01[["v1", "v2"]].to_numpy()
    y = clean01["w"].to_numpy()
    ids = clean01["obs_id"].to_numpy()
    draws = {e: np.array([poisson_draw(7, e, int(i), 30.0) for i in ids], dtype=float) for e in range(1, epochs + 1)}
    want, _ = run_method("minibatch_resampled", x, y, ids % 10, lr, epochs, draws=draws)
    got = _weights(training.train_minibatch_resampled(spark, sf01))
    np.testing.assert_allclose(got, want, rtol=1e-7)


def test_block_averaged_normalized(spark, sf01, clean01):
    x = clean01[["v1", "v2"]].to_numpy()
    y = clean01["w"].to_numpy()
    blocks = (clean01["obs_id"] % 10).to_numpy()
    th = np.zeros(2)
    for _ in range(3):
        parts, ns = [], []
        for b in range(10):
            m = blocks == b
            if not m.any():
                continue
            t, _ = run_method("normalized", x[m], y[m], blocks[m], 2.5e-3, 1, theta=th)
            parts.append(t * m.sum())
            ns.append(m.sum())
        th = sum(parts) / sum(ns)
    got = _weights(training.train_normalized_averaged(spark, sf01))
    np.testing.assert_allclose(got, th, rtol=1e-6)


def _two_rows(spark):
    # The two-row example worked by hand: ([1, 2], 7) then ([2, 3], 12), one block.
    return spark.createDataFrame([("g", 1, 0, [1.0, 2.0], 7.0), ("g", 2, 0, [2.0, 3.0], 12.0)],
                                 "grp string, key long, block int, features array<double>, label double")


@pytest.mark.parametrize("method,expected", [
    ("batch", [0.31, 0.5]),
    ("minibatch", [0.31, 0.5]),
    ("sgd", [0.5752, 0.9328]),
    ("momentum", [0.7012, 1.1848]),
    ("normalized", [0.01001914, 0.01726477]),
    ("adagrad", [0.01, 0.01]),
])
def test_two_row_example(spark, method, expected):
    res = fitting.fit(_two_rows(spark), method, 2, Params(method=method, lr=0.01, epochs=1, gamma=0.9))
    w = res.where(F.col("kind") == "final").first()["weights"]
    np.testing.assert_allclose(w, expected, atol=5e-8)


def test_momentum_with_zero_gamma_is_sgd(spark):
    ex = _two_rows(spark)
    a = fitting.fit(ex, "momentum", 2, Params(method="momentum", lr=0.01, epochs=2, gamma=0.0))
    b = fitting.fit(ex, "sgd", 2, Params(method="sgd", lr=0.01, epochs=2))
    np.testing.assert_allclose(a.where("kind = 'final'").first()["weights"],
                               b.where("kind = 'final'").first()["weights"], rtol=1e-12)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from stepfit.jobs.common import clean_obs
    from stepfit.plans.examples import from_observations
    ex = from_observations(clean_obs(spark, sf001, extra=()))
    outs = []
    for n in (1, 3, 17):
        res = fitting.fit(ex.repartition(n), "sgd", 2, Params(method="sgd", lr=2.5e-7, epochs=2))
        outs.append(res.where("kind = 'final'").first()["weights"])
    np.testing.assert_allclose(outs[0], outs[1], rtol=1e-9)
    np.testing.assert_allclose(outs[0], outs[2], rtol=1e-9)


def test_divergence_is_reported(spark):
    res = fitting.fit(_two_rows(spark), "batch", 2, Params(method="batch", lr=10.0, epochs=500))
    assert res.where("kind = 'final'").first()["status"] == "diverged"


def test_weight_trace_matches_serial_trace(spark, sf01, clean01):
    x = clean01[["v1", "v2"]].to_numpy()
    y = clean01["w"].to_numpy()
    _, trace = run_method("minibatch", x, y, (clean01["obs_id"] % 10).to_numpy(), 2.5e-7, 3)
    got = training.weight_trace(spark, sf01).orderBy("step", "feature_index").collect()
    assert len(got) == 2 * len(trace)
    for i, (e, b, th) in enumerate(trace):
        r0, r1 = got[2 * i], got[2 * i + 1]
        assert (r0["epoch"], r0["block"], r0["step"]) == (e, b, i + 1)
        np.testing.assert_allclose([r0["weight"], r1["weight"]], th, rtol=1e-9)


def test_compare_optimizers_scores_every_epoch(spark, sf01, clean01):
    x = clean01[["v1", "v2"]].to_numpy()
    y = clean01["w"].to_numpy()
    blocks = (clean01["obs_id"] % 10).to_numpy()
    got = {(r["method"], r["epoch"]): r["mse"] for r in training.compare_optimizers(spark, sf01).collect()}
    assert len(got) == 18
    for method, lr in training.COMPARED:
        for e in (1, 2, 3):
            th, _ = run_method(method, x, y, blocks, lr, e)
            # The normalised rule amplifies rounding differences, so its loss gets a looser tolerance.
            rel = 1e-2 if method == "normalized" else 1e-6
            np.testing.assert_allclose(got[(method, e)], np.mean((x @ th - y) ** 2), rtol=rel)


def test_sgd_per_series_matches_serial(spark, sf001):
    df = clean_rows(sf001)
    got = {(r["series"], r["feature_index"]): r["weight"] for r in training.train_sgd_per_series(spark, sf001).collect()}
    for s, g in df[df["series"].notna()].groupby("series"):
        g = g.sort_values(by=["obs_id"], key=lambda c: c).assign(b=lambda t: t["obs_id"] % 10).sort_values(["b", "obs_id"])
        th, _ = run_method("sgd", g[["v1", "v2"]].to_numpy(), g["w"].to_numpy(), g["b"].to_numpy(), 2.5e-7, 3)
        np.testing.assert_allclose([got[(s, 0)], got[(s, 1)]], th, rtol=1e-7, atol=1e-12)


@pytest.mark.parametrize("mode", ["serial", "average"])
def test_normalized_chains_do_not_depend_on_stretches(spark, sf001, mode):
    from stepfit.jobs.common import clean_obs
    from stepfit.plans.examples import from_observations
    from stepfit.plans.serial import fit_serial
    ex = from_observations(clean_obs(spark, sf001, extra=("series",)), grp="series").where("grp IS NOT NULL")
    grps = [r["grp"] for r in ex.select("grp").distinct().collect()]
    params = {g: Params(method="normalized", lr=1e-4, epochs=2) for g in grps}
    one = {r["grp"]: r["weights"] for r in fit_serial(ex, 2, params, mode=mode, n_partitions=1)
           .where("kind = 'final'").collect()}
    many = {r["grp"]: r["weights"] for r in fit_serial(ex, 2, params, mode=mode, n_partitions=7)
            .where("kind = 'final'").collect()}
    assert set(one) == set(many) == set(grps)
    for g in grps:
        np.testing.assert_allclose(many[g], one[g], rtol=1e-12)


def test_named_entry_points_match_fit(spark):
    from stepfit.sources.generate import linear_examples
    ex = linear_examples(spark, n=200, offset=1.0)
    a = fitting.fit_sgd(ex, lr=2.5e-7, epochs=2).where("kind = 'final'").first()["weights"]
    x = np.array([[i, i + 1.0] for i in range(1, 201)])
    y = np.array([5.0 * i + 2 for i in range(1, 201)])
    blocks = (np.arange(1, 201) - 1) % 10
    order = np.lexsort((np.arange(1, 201), blocks))
    want, _ = run_method("sgd", x[order], y[order], blocks[order], 2.5e-7, 2)
    np.testing.assert_allclose(a, want, rtol=1e-9)
    b = fitting.fit_batch(ex, lr=2.5e-7, epochs=20).where("kind = 'final'").first()["weights"]
    want, _ = run_method("batch", x, y, blocks, 2.5e-7, 20)
    np.testing.assert_allclose(b, want, rtol=1e-9)


@pytest.mark.parametrize("method", ["sgd", "momentum"])
def test_row_trace_matches_serial_pass(spark, sf001, method):
    from stepfit.jobs.common import clean_obs
    from stepfit.plans.affine import fit_affine
    from stepfit.plans.examples import from_observations
    df = clean_rows(sf001)
    x, y, ids = df[["v1", "v2"]].to_numpy(), df["w"].to_numpy(), df["obs_id"].to_numpy()
    ex = from_observations(clean_obs(spark, sf001, extra=()))
    collected = []
    fit_affine(ex.repartition(5), method, 2, Params(method=method, lr=2.5e-7, epochs=2, gamma=0.9),
               row_trace=lambda rows: collected.extend(rows.collect()))
    got = {(r["epoch"], r["key"]): r["weights"] for r in collected}
    assert len(got) == 2 * len(ids)
    th, v = np.zeros(2), np.zeros(2)
    for e in (1, 2):
        for xi, yi, k in zip(x, y, ids):
            g = 2 * (xi @ th - yi) * xi
            if method == "momentum":
                v = 0.9 * v + 2.5e-7 * g
                th = th - v
            else:
                th = th - 2.5e-7 * g
            np.testing.assert_allclose(got[(e, int(k))], th, rtol=1e-7, atol=1e-12)


@pytest.mark.parametrize("method", ["sgd", "momentum"])
@pytest.mark.parametrize("n, d", [(1, 1), (2, 3), (50, 4), (97, 2)])
def test_scan_over_rows_matches_single_steps(method, n, d):
    from stepfit.plans.rowtrace import expand
    rng = np.random.default_rng(n)
    x, y, eta, gamma = rng.normal(size=(n, d)), rng.normal(size=n), rng.uniform(0, 0.1, n), rng.uniform(0, 1, n)
    states = rng.normal(size=(3, d * (2 if method == "momentum" else 1)))
    weights, last = expand(x, y, eta, gamma, states)
    for e, state in enumerate(states):
        th, v = state[:d], state[d:]
        for i in range(n):
            g = eta[i] * 2 * (x[i] @ th - y[i]) * x[i]
            v = gamma[i] * v + g if method == "momentum" else v
            th = th - (v if method == "momentum" else g)
            np.testing.assert_allclose(weights[i, e], th, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(last[e], np.r_[th, v], rtol=1e-9, atol=1e-12)


def test_each_method_keeps_its_own_row_trace(spark, sf001):
    n = len(clean_rows(sf001))
    for method in ("sgd", "momentum", "normalized", "normalized_averaged"):
        final = _weights(getattr(training, f"train_{method}")(spark, sf001))
        trace = training.row_trace(spark, method)
        assert trace.count() == 3 * n
        if method != "normalized_averaged":
            last = trace.orderBy(F.desc("epoch"), F.desc("block"), F.desc("key")).first()
            np.testing.assert_allclose(last["weights"], final, rtol=1e-9)
    assert training.row_trace(spark, "sgd").count() == 3 * n


@pytest.mark.parametrize("mode", ["serial", "average"])
def test_row_trace_of_the_normalised_rule(spark, mode):
    from stepfit.plans.serial import fit_serial
    rng = np.random.default_rng(4)
    data = [(i % 3, i, rng.normal(size=2), float(rng.normal())) for i in range(40)]
    rows = spark.createDataFrame([("g", i, b, x.tolist(), y) for b, i, x, y in data], "grp string, key long, block int, features array<double>, label double")
    got = {}
    fit_serial(rows, 2, {"g": Params(method="normalized", lr=0.05, epochs=2)}, mode=mode, n_partitions=4,
               row_trace=lambda df: got.update({(r.epoch, r.key): r.weights for r in df.collect()}))
    assert len(got) == 80
    th = np.zeros(2)
    for epoch in (1, 2):
        start, ends = th, {}
        for b, i, x, y in sorted(data, key=lambda r: r[:2]):
            if mode == "average":
                th = ends.get(b, (0, start))[1]
            g = 2 * (x @ th - y) * x
            th = th - 0.05 * g / np.sqrt(g @ g + 1e-8)
            ends[b] = ends.get(b, (0, start))[0] + 1, th
            np.testing.assert_allclose(got[epoch, i], th, rtol=1e-9)
        if mode == "average":
            th = sum(n * t for n, t in ends.values()) / len(data)


def test_chunks_of_the_normalised_rule_hold_one_batch_of_rows():
    import pickle

    import pyarrow as pa

    from stepfit.plans.serial import _chunk_fn
    batches = [pa.RecordBatch.from_pylist([{"grp": "g", "block": 0, "key": 10 * b + i, "features": [1.0, float(i)], "label": 2.0} for i in range(10)])
               for b in range(5)]
    read = []
    made = _chunk_fn(False)(read.append(b) or b for b in batches)
    for at, chunk in enumerate(made, 1):
        # A chunk is passed on before the next rows are read.
        assert len(read) == at and chunk["n"].to_pylist() == [10]
        assert list(pickle.loads(chunk["blob"][0].as_py())["key"]) == list(range(10 * at - 10, 10 * at))
    assert len(read) == 5
