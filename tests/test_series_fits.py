"""Wild labels, pooled models and bootstrap errors per series, against plain NumPy on the same rows."""

import hashlib

import numpy as np
import pytest

from stepfit.functions.sampling import seeded_uniforms
from stepfit.jobs import observations
from stepfit.operators.medians import group_medians
from stepfit.plans.series_fits import bootstrap_fits, pooled_fit, wild_label_bounds
from tests.bruteforce import clean_rows, poisson_draw

ROWS = "series string, obs_id bigint, v1 double, v2 double, w double"


@pytest.fixture(scope="module")
def series_rows(sf01):
    rows = clean_rows(sf01)
    return {s: g for s, g in rows[rows["series"].notna()].groupby("series")}


def solve(x, y):
    """Least-squares weights, or None if all inputs lie on one line through the origin."""
    theta, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-14)
    return theta if rank == 2 else None


def wild_rows(ids, x, y):
    kept = np.ones(len(y), bool)
    for _ in range(20):
        theta = solve(x[kept], y[kept])
        if theta is None:
            return {}
        off = x @ theta - y
        bound = 10 * np.median(np.abs(off)) + 0.001
        now = np.abs(off) <= bound
        if (now == kept).all():
            break
        kept = now
    return {int(i): (r, bound) for i, r in zip(ids[~now], off[~now])}


def expected_wild(series_rows):
    found = {}
    for g in series_rows.values():
        if len(g) >= 10:
            found |= wild_rows(g["obs_id"].to_numpy(), g[["v1", "v2"]].to_numpy(), g["w"].to_numpy())
    return found


def test_wild_labels_are_quarantined(spark, sf01, series_rows):
    want = expected_wild(series_rows)
    got = {r.obs_id: (r.residual, r.bound) for r in observations.quarantine_wild_labels(spark, sf01).collect()}
    assert want and set(got) == set(want)
    for i, pair in want.items():
        assert np.allclose(got[i], pair, rtol=1e-6, atol=1e-8)


def test_wild_labels_of_odd_series(spark):
    # Made-up series: one wild label; too few rows; inputs on one line; labels that fit exactly.
    series = {"wild": [(i, i * i % 7, 2 * i + i * i % 7 + i % 3) for i in range(1, 30)] + [(5, 3, 90000)],
              "few": [(1, 2, 5), (2, 1, 900)], "line": [(i, 2 * i, i) for i in range(12)],
              "exact": [(i, i % 5, 3 * i - i % 5) for i in range(12)]}
    rows = spark.createDataFrame([(s, n, *map(float, r)) for s, rs in series.items() for n, r in enumerate(rs)], ROWS)
    bounds = {r.series: r for r in wild_label_bounds(rows).collect()}
    assert set(bounds) == {"wild", "exact"}
    assert bounds["wild"].bound < 100 and np.isclose(bounds["exact"].bound, 0.001)
    assert wild_label_bounds(rows.limit(0)).count() == 0


@pytest.mark.parametrize("sorted_values", [2, 40, 10_000])
def test_group_medians(spark, sorted_values):
    rng = np.random.default_rng(1)
    groups = {"many": rng.lognormal(0, 4, 501), "even": rng.normal(size=300), "one": np.array([3.0]), "two": np.array([1.0, 4.0]),
              "ties": np.repeat([1.0, 2.0], 50), "same": np.full(70, 5.0), "far": np.r_[np.arange(99.0), 1e12]}
    rows = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "series string, x double")
    got = {r.series: r.median for r in group_medians(rows, "series", sorted_values).collect()}
    assert got == pytest.approx({g: np.median(xs) for g, xs in groups.items()}, rel=1e-15)


def pooled(groups, penalty):
    """Common weights and deviations from one least-squares problem over all rows."""
    blocks, labels = [], []
    for k, (x, y) in enumerate(groups):
        a = np.zeros((len(y) + 2, 2 + 2 * len(groups)))
        a[:len(y), :2] = a[:len(y), 2 + 2 * k:4 + 2 * k] = x
        a[len(y):, 2 + 2 * k:4 + 2 * k] = np.sqrt(penalty) * np.eye(2)
        blocks.append(a)
        labels.append(np.r_[y, 0, 0])
    t = np.linalg.lstsq(np.vstack(blocks), np.concatenate(labels), rcond=None)[0]
    return t[:2], t[:2] + t[2:].reshape(-1, 2)


def test_pooled_models(spark, sf01, series_rows):
    wild = expected_wild(series_rows)
    kept = {s: g[~g["obs_id"].isin(wild)] for s, g in series_rows.items()}
    data = {s: (g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()) for s, g in kept.items() if len(g)}
    common, each = pooled(list(data.values()), 1000.0)
    got = {r.series: r for r in observations.fit_pooled_series_models(spark, sf01).collect()}
    assert set(got) == {None, *data}
    x, y = (np.concatenate([d[i] for d in data.values()]) for i in range(2))
    for s, theta, (a, b) in [(None, common, (x, y)), *zip(data, each, data.values())]:
        assert got[s].n_rows == len(b)
        assert np.allclose([got[s].weight_v1, got[s].weight_v2], theta, rtol=1e-7, atol=1e-9), s
        assert np.isclose(got[s].mse, np.mean((a @ theta - b) ** 2), rtol=1e-6), s


def test_pooled_models_without_a_second_direction(spark):
    rows = spark.createDataFrame([("a", 1, 1.0, 2.0, 3.0), ("b", 2, 2.0, 4.0, 5.0)], ROWS)
    assert sorted((r.series or "", r.n_rows, r.weight_v1, r.mse) for r in pooled_fit(rows, 1000.0).collect()) == [
        ("", 2, None, None), ("a", 1, None, None), ("b", 1, None, None)]
    assert pooled_fit(rows.limit(0), 1000.0).count() == 0


def test_bootstrap_errors(spark, sf01, series_rows):
    got = {(r.series, r.feature_index): r for r in observations.bootstrap_weights_per_series(spark, sf01).collect()}
    large = {s: g for s, g in series_rows.items() if len(g) >= 20}
    assert set(got) == {(s, i) for s in large for i in (0, 1)}
    for s, g in sorted(large.items(), key=lambda e: len(e[1]))[:6]:
        x, y, ids = g[["v1", "v2"]].to_numpy(), g["w"].to_numpy(), g["obs_id"].tolist()
        fits = []
        for r in range(1, 101):
            k = np.sqrt([poisson_draw(7, r, i, 1.0) for i in ids])
            fits.append(solve(x * k[:, None], y * k))
        for i in (0, 1):
            row, t = got[s, i], np.sort([f[i] for f in fits])
            assert row.n_rows == len(y)
            assert np.allclose([row.weight, row.std_error, row.low, row.high], [solve(x, y)[i], t.std(ddof=1), t[2], t[-3]], rtol=1e-6)


def test_bootstrap_without_a_second_direction(spark):
    # Only one row leaves the line, so some resamples miss it.
    rows = spark.createDataFrame([("a", i, float(i), 2.0 * i, 1.0) for i in range(1, 25)] + [("a", 99, 1.0, 1.0, 1.0)], ROWS)
    assert [(r.n_rows, r.weight, r.low) for r in bootstrap_fits(rows).collect()] == [(25, None, None)] * 2


def test_uniforms_of_whole_batches_are_those_of_single_rows():
    ids = np.array([0, 7, -12, 40000031578, 2**63 - 1, -2**63])
    for seed in (7, 123456):
        for epoch, got in zip(range(1, 102), seeded_uniforms(seed, range(1, 102), ids), strict=True):
            want = [(int(hashlib.md5(f"{seed}:{epoch}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for i in ids]
            assert got.tolist() == want


def test_resamples_are_summed_without_copies_of_rows(spark):
    rows = spark.range(60).selectExpr("'a' as series", "id as obs_id", "id + 1D as v1", "id % 7 + 0D as v2", "id % 5 + 0D as w")
    plan = bootstrap_fits(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode(sequence" not in plan and "MapInArrow" in plan
