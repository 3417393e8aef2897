"""Tables that the jobs write, read back; and streams over a table stored as a folder."""

import shutil

from stepfit.jobs import observations, registry, training
from stepfit.session import run_stamp, scratch_dir, table_root
from stepfit.sources.store import read_latest, upsert


def test_version_names_sort_in_order():
    names = [run_stamp() for _ in range(200)]
    assert names == sorted(names)


def test_upserts_in_quick_succession_lose_nothing(spark):
    root = scratch_dir(spark, "upserts")
    for i in range(4):
        upsert(spark.createDataFrame([(i, float(i))], "k int, v double"), root, "t", ["k"])
    assert sorted(r.k for r in read_latest(spark, root, "t").collect()) == [0, 1, 2, 3]


def test_each_trainer_keeps_its_model_and_trace(spark, sf001):
    training.train_minibatch(spark, sf001)
    training.train_batch(spark, sf001)
    for name in ("models_trained", "weight_traces"):
        methods = {r.method for r in read_latest(spark, table_root(spark), name).select("method").distinct().collect()}
        assert {"batch", "minibatch"} <= methods


def test_refits_become_full_versions(spark, sf001):
    current = registry.current_model_registry(spark, sf001)
    assert read_latest(spark, table_root(spark), "model_registry").count() >= current.count() > 0
    training.refit_from_registry(spark, sf001).count()
    added = read_latest(spark, table_root(spark), "model_versions")
    assert added.columns == spark.read.parquet(f"{sf001}/models.parquet").select("model_id", "scope", "method", "weights", "n_rows", "status", "trained_at").columns
    assert added.count() > 0 and added.where("model_id is null or n_rows is null or status is null").count() == 0


def test_a_copy_with_a_series_wins(spark, tmp_path):
    spark.sql("""select 1L obs_id, s series, 1D v1, 2D v2, 3D w, timestamp'2026-01-01' recorded_at, timestamp'2026-01-02' ingested_at
                 from values (null), ('a') t(s)""").write.parquet(str(tmp_path / "observations.parquet"))
    assert [r.series for r in observations.ingest_observations(spark, str(tmp_path)).collect()] == ["a"]
