"""Per-series statistics, example-pair jobs and sketches against NumPy on the same rows."""

import hashlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from stepfit.jobs import observations, pairs, registry, training
from tests.bruteforce import clean_rows, poisson_draw, run_method


@pytest.fixture(scope="module")
def clean01(sf01):
    return clean_rows(sf01)


def _by_series(df):
    return {s: g for s, g in df[df["series"].notna()].groupby("series")}


def _lstsq(g):
    x = g[["v1", "v2"]].to_numpy()
    y = g["w"].to_numpy()
    if len(g) < 2 or np.linalg.matrix_rank(x) < 2:
        return None
    th = np.linalg.lstsq(x, y, rcond=None)[0]
    return th, float(np.mean((x @ th - y) ** 2))


def test_least_squares_per_series(spark, sf01, clean01):
    got = {r["series"]: r for r in observations.least_squares_per_series(spark, sf01).collect()}
    want = _by_series(clean01)
    assert set(got) == set(want)
    for s, g in want.items():
        r = got[s]
        assert r["n_rows"] == len(g)
        fit = _lstsq(g)
        if fit is None:
            assert r["weight_v1"] is None
            continue
        np.testing.assert_allclose([r["weight_v1"], r["weight_v2"]], fit[0], rtol=1e-5)
        np.testing.assert_allclose(r["mse"], fit[1], rtol=1e-5)


def test_fit_series_models_reach_the_minimum(spark, sf01, clean01):
    got = {r["series"]: r for r in observations.fit_series_models(spark, sf01).collect()}
    assert set(got) == {s for s, g in _by_series(clean01).items() if len(g) >= 2}
    for s, g in _by_series(clean01).items():
        if len(g) < 2:
            continue
        x, y = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()
        best = float(np.mean((x @ np.linalg.lstsq(x, y, rcond=None)[0] - y) ** 2))
        r = got[s]
        mse = float(np.mean((x @ np.array([r["weight_v1"], r["weight_v2"]]) - y) ** 2))
        assert mse <= 1.01 * best + 1e-9
        np.testing.assert_allclose(r["mse"], mse, rtol=1e-6)


def test_condition_numbers_and_stable_rates(spark, sf01, clean01):
    cond = {r["series"]: r["cond"] for r in observations.condition_number_per_series(spark, sf01).collect()}
    rate = {r["series"]: r["max_lr"] for r in observations.stable_learning_rate(spark, sf01).collect()}
    for s, g in _by_series(clean01).items():
        x = g[["v1", "v2"]].to_numpy()
        ev = np.linalg.eigvalsh(x.T @ x)
        np.testing.assert_allclose(rate[s], len(g) / ev[-1], rtol=1e-9)
        if len(g) >= 2 and np.linalg.matrix_rank(x) == 2:
            np.testing.assert_allclose(cond[s], ev[-1] / ev[0], rtol=1e-3)


def test_monthly_least_squares(spark, sf01, clean01):
    got = {(r["series"], r["month"].isoformat()): r for r in observations.monthly_least_squares(spark, sf01).collect()}
    df = clean01[clean01["series"].notna() & clean01["recorded_at"].notna()].copy()
    df["month"] = pd.to_datetime(df["recorded_at"], utc=True).dt.strftime("%Y-%m-01")
    assert len(got) == df.groupby(["series", "month"]).ngroups
    for (s, m), g in df.groupby(["series", "month"]):
        r = got[(s, m)]
        assert r["n_rows"] == len(g)
        fit = _lstsq(g)
        if fit is None:
            assert r["weight_v1"] is None
        else:
            np.testing.assert_allclose([r["weight_v1"], r["weight_v2"]], fit[0], rtol=1e-5)


def test_blockwise_cross_validation(spark, sf01, clean01):
    got = {(r["series"], r["fold"]): r for r in observations.blockwise_cross_validation(spark, sf01).collect()}
    for s, g in _by_series(clean01).items():
        fold = g["obs_id"] % 5
        for f in sorted(set(fold)):
            tr, te = g[fold != f], g[fold == f]
            r = got[(s, f)]
            assert (r["n_train"], r["n_test"]) == (len(tr), len(te))
            fit = _lstsq(tr)
            if fit is None:
                assert r["mse"] is None
                continue
            x, y = te[["v1", "v2"]].to_numpy(), te["w"].to_numpy()
            np.testing.assert_allclose(r["mse"], np.mean((x @ fit[0] - y) ** 2), rtol=1e-5)


def test_learning_rate_sweep(spark, sf01, clean01):
    got = {(r["series"], r["lr"]): r for r in observations.learning_rate_sweep(spark, sf01).collect()}
    for s, g in list(_by_series(clean01).items())[:10]:
        x, y = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()
        for lr in observations.SWEEP_LRS:
            th, _ = run_method("batch", x, y, np.zeros(len(y)), lr, 20)
            mse = float(np.mean((x @ th - y) ** 2))
            r = got[(s, lr)]
            if np.isfinite(mse):
                np.testing.assert_allclose(r["mse"], mse, rtol=1e-6)
            status = "diverged" if not np.isfinite(mse) or mse > np.mean(y * y) else "ok"
            assert r["status"] == status


def test_resample_block_draws(spark, sf01, clean01):
    got = {r["obs_id"]: r["draws"] for r in observations.resample_block(spark, sf01).collect()}
    for i in clean01["obs_id"].head(300):
        k = poisson_draw(7, 1, int(i), 30.0)
        assert got.get(int(i), 0) == k


def test_heavy_series_and_distinct_counts(spark, sf01, clean01):
    c = clean01[clean01["series"].notna()].groupby("series").size()
    share = c / c.sum()
    got = {r["series"]: r["approx_rows"] for r in observations.approx_heavy_series(spark, sf01).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    assert not (set(got) & set(share[share < 0.04].index))
    for s, n in got.items():
        assert abs(n - c[s]) <= 0.01 * c[s]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""SELECT lower(trim(series)), CAST(recorded_at AS DATE), count(DISTINCT obs_id)
        FROM read_parquet('{sf01}/observations.parquet') GROUP BY 1, 2""").fetchall()
    approx = {(r["series"], r["day"]): r["approx_distinct"] for r in
              observations.approx_distinct_observations(spark, sf01).collect()}
    assert len(approx) == len(exact)
    for s, d, n in exact:
        assert abs(approx[(s, d)] - n) <= 0.05 * n


def _valid_pairs(sf):
    con = duckdb.connect()
    from stepfit.jobs.sql import reference_queries
    for t in ["example_pairs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con.execute(reference_queries()["load_example_pairs"]).fetchdf()


def test_refit_from_registry_continues_current_model(spark, sf01, clean01):
    con = duckdb.connect()
    cur = con.execute(f"""SELECT scope, arg_max(model_id, (trained_at, model_id)), arg_max(weights, (trained_at, model_id))
        FROM read_parquet('{sf01}/models.parquet') WHERE status = 'ok' AND weights IS NOT NULL AND len(weights) = 2
        AND list_bool_and(list_transform(weights, lambda x: x IS NOT NULL AND isfinite(x))) GROUP BY scope""").fetchall()
    got = {(r["series"], r["feature_index"]): r for r in training.refit_from_registry(spark, sf01).collect()}
    series = _by_series(clean01)
    for scope, mid, w in cur:
        g = series.get(scope)
        if g is None:
            th = np.array(w)
        else:
            g = g.assign(b=g["obs_id"] % 10).sort_values(["b", "obs_id"])
            th, _ = run_method("sgd", g[["v1", "v2"]].to_numpy(), g["w"].to_numpy(), g["b"].to_numpy(), 2.5e-7, 1,
                               theta=w)
        for j in range(2):
            assert got[(scope, j)]["model_id"] == mid
            np.testing.assert_allclose(got[(scope, j)]["weight"], th[j], rtol=1e-7, atol=1e-12)


def test_minibatch_loss_by_step(spark, sf01, clean01):
    x, y = clean01[["v1", "v2"]].to_numpy(), clean01["w"].to_numpy()
    _, trace = run_method("minibatch", x, y, (clean01["obs_id"] % 10).to_numpy(), 2.5e-7, 3)
    got = training.minibatch_loss_by_step(spark, sf01).orderBy("step").collect()
    assert len(got) == len(trace)
    for r, (e, b, th) in zip(got, trace):
        assert (r["epoch"], r["block"]) == (e, b)
        np.testing.assert_allclose(r["mse"], np.mean((x @ th - y) ** 2), rtol=1e-9)


def test_residual_quantiles_within_rank_error(spark, sf01):
    scored = {r["series"]: r for r in registry.approx_residual_quantiles(spark, sf01).collect()}
    rows = registry.score_with_registry(spark, sf01).toPandas()
    con = duckdb.connect()
    ser = con.execute(f"SELECT obs_id, lower(trim(series)) FROM read_parquet('{sf01}/observations.parquet')").fetchdf()
    ser.columns = ["obs_id", "series"]
    rows = rows.merge(ser.drop_duplicates("obs_id"), on="obs_id")
    for s, g in rows.groupby("series"):
        a = np.sort(np.abs(g["residual"].to_numpy()))
        n = len(a)
        r = scored[s]
        assert r["n_rows"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            lo = max(1, int(np.floor((q - 0.01) * n)))
            hi = min(n, int(np.ceil((q + 0.01) * n)))
            assert a[lo - 1] - 1e-9 <= r[col] <= a[hi - 1] + 1e-9


def test_pack_blocks(spark, sf001):
    df = clean_rows(sf001)
    df = df[df["series"].notna()]
    got = {(r["series"], r["block"]): r for r in observations.pack_blocks(spark, sf001).collect()}
    want = df.assign(block=df["obs_id"] % 10).groupby(["series", "block"])
    assert len(got) == want.ngroups
    for (s, b), g in want:
        r = got[(s, b)]
        g = g.sort_values("obs_id")
        assert r["n_rows"] == len(g)
        assert [e["obs_id"] for e in r["examples"]] == g["obs_id"].tolist()
        assert [e["features"] for e in r["examples"]] == g[["v1", "v2"]].values.tolist()
        assert [e["label"] for e in r["examples"]] == g["w"].tolist()


def test_gradient_check_agrees_with_finite_differences(spark, sf01, clean01):
    rows = observations.gradient_check(spark, sf01).collect()
    assert len(rows) == 2 * clean01.assign(b=clean01["obs_id"] % 10)["b"].nunique()
    for r in rows:
        g = clean01[clean01["obs_id"] % 10 == r["block"]]
        x, y = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()
        want = 2 * (x @ np.array(observations.FIXED_WEIGHTS) - y) @ x / len(y)
        np.testing.assert_allclose(r["analytic"], want[r["feature_index"]], rtol=1e-9)
        # The loss is quadratic, so the central difference is exact up to rounding.
        assert r["rel_gap"] < 1e-5
