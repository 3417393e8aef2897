"""Configured and resumed training runs against a row-by-row pass per run."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from stepfit.jobs import runs
from stepfit.jobs.sql import reference_queries
from tests.bruteforce import poisson_draw, run_method


def _setup(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["training_runs", "example_pairs", "checkpoints", "observations"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    valid = con.execute("SELECT r.* FROM training_runs r JOIN (" + reference_queries()["validate_run_configs"]
                        + ") v USING (run_id) WHERE v.valid").fetchdf()
    pairs = con.execute(reference_queries()["load_example_pairs"]).fetchdf()
    return con, valid, pairs


def _missing(v):
    return v is None or pd.isna(v)


def _data(run, clean, pairs):
    src = run["source"].strip().lower()
    if src == "observations":
        g = clean if run["scope"] is None else clean[clean["series"] == run["scope"]]
        return g["obs_id"].to_numpy(), g[["v1", "v2"]].to_numpy(), g["w"].to_numpy()
    g = pairs[pairs["task"] == run["scope"]]
    return g["example_id"].to_numpy(), np.stack(g["features"].to_numpy()) if len(g) else None, g["label"].to_numpy()


def _expected(run, clean, pairs, ck=None):
    """Final weights of a run from zero, or continued from checkpoint ``ck``."""
    ids, x, y = _data(run, clean, pairs)
    if len(ids) == 0:
        return None
    nb = 10 if _missing(run["n_blocks"]) else int(run["n_blocks"])
    order = np.lexsort((ids, ids % nb))
    ids, x, y = ids[order], x[order], y[order]
    blocks = ids % nb
    method = run["method"].strip().lower()
    seed = 0 if _missing(run["seed"]) else int(run["seed"])
    epochs = int(run["epochs"])
    draws = None
    if method == "minibatch_resampled":
        draws = {e: np.array([poisson_draw(seed, e, int(i), float(run["fraction"])) for i in ids], dtype=float)
                 for e in range(1, epochs + 1)}
    gamma = 0.0 if _missing(run["gamma"]) else float(run["gamma"])
    if ck is None:
        th, _ = run_method(method, x, y, blocks, float(run["lr"]), epochs, gamma=gamma, draws=draws)
        return th
    state = ck["velocity"] if method == "momentum" else ck["accum"] if method == "adagrad" else None
    state = None if state is None or (not isinstance(state, (list, np.ndarray)) and pd.isna(state)) else list(state)
    th, _ = run_method(method, x, y, blocks, float(run["lr"]), epochs, gamma=gamma, draws=draws,
                       theta=list(ck["weights"]), state=state, start_epoch=int(ck["epoch"]),
                       after_block=int(ck["block"]))
    return th


def test_a_stopped_job_keeps_finished_families(spark, sf001, monkeypatch):
    trained = []
    train = runs._train_family

    def stops_at(method):
        def run(spark, data_dir, requests, sources):
            if requests[0]["method_norm"] == method:
                raise RuntimeError("stopped")
            trained.append({r["run_id"] for r in requests})
            return train(spark, data_dir, requests, sources)
        return run

    few = runs._valid_runs(spark, sf001).where("method_norm in ('batch', 'minibatch', 'sgd')")
    monkeypatch.setattr(runs, "_train_family", stops_at("sgd"))
    with pytest.raises(RuntimeError, match="stopped"):
        runs._train_and_save(spark, sf001, few, "restarted")
    monkeypatch.setattr(runs, "_train_family", stops_at(None))
    first = runs._train_and_save(spark, sf001, few, "restarted").collect()
    assert len(trained) == 2 and not trained[0] & trained[1]
    # A finished job starts anew, here with the requests in several groups.
    monkeypatch.setattr(runs, "RUNS_AT_ONCE", 2)
    again = runs._train_and_save(spark, sf001, few, "restarted").collect()
    assert len(trained) > 3
    assert {(r.run_id, r.feature_index): r.weight for r in again} == pytest.approx(
        {(r.run_id, r.feature_index): r.weight for r in first}, nan_ok=True)
