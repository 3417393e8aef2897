"""Early stopping and feature selection by held-out error, against plain NumPy on the same rows."""

import hashlib

import duckdb
import numpy as np
import pytest

from stepfit.jobs import pairs
from stepfit.jobs.sql import reference_queries
from stepfit.plans.holdout import forward_selection, task_factors


@pytest.fixture(scope="module")
def tasks(sf01):
    """Per task with rows in both splits: ids, inputs and labels of the train rows, inputs and labels of the test rows."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW example_pairs AS SELECT * FROM read_parquet('{sf01}/example_pairs.parquet')")
    rows = con.execute(reference_queries()["load_example_pairs"]).fetchdf()
    found = {}
    for task, g in rows.groupby("task"):
        ids, x, y = g["example_id"].to_numpy(), np.stack(g["features"]), g["label"].to_numpy()
        test = np.array([int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 5 == 0 for i in ids])
        if test.any() and not test.all():
            found[task] = ids[~test], x[~test], y[~test], x[test], y[test]
    return found


def chosen_features(x, y, tx, ty):
    steps, chosen, error = [], [], np.mean(ty ** 2)
    while len(chosen) < x.shape[1]:
        trials = []
        for j in set(range(x.shape[1])) - set(chosen):
            scale = np.linalg.norm(x[:, [*chosen, j]], axis=0)
            scale[scale == 0] = 1
            theta, _, rank, _ = np.linalg.lstsq(x[:, [*chosen, j]] / scale, y, rcond=1e-12)
            if rank == len(chosen) + 1:
                trials.append((np.mean((tx[:, [*chosen, j]] @ (theta / scale) - ty) ** 2), j))
        if not trials or min(trials)[0] > 0.99 * error:
            break
        error, j = min(trials)
        chosen.append(j)
        steps.append((j, error))
    return steps


def test_selection_of_odd_tasks(spark):
    # Made-up tasks: two equal inputs, inputs that are all zero, and one without test rows.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        a, split = float(rng.integers(1, 9)), "test" if i % 5 == 0 else "train"
        rows += [("a:equal", split, i % 10, [a, a], 2 * a + float(rng.normal())), ("zero", split, i % 10, [0.0, 0.0], a), ("all train", "train", 0, [a], a)]
    factors = task_factors(spark.createDataFrame(rows, "task string, split string, block int, features array<double>, label double"))
    assert {r.task: r.chosen for r in forward_selection(factors).collect()} == {"a:equal": [0], "zero": []}
    assert forward_selection(factors.limit(0)).count() == 0
