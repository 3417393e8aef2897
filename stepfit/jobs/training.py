"""Training jobs on the clean observations: one model for the whole table, or one per series.

Settings are the workload's published defaults: x = [v1, v2], y = w, no
intercept, weights from zero, ``block = obs_id mod 10`` visited in ascending
order with rows by ascending obs_id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.jobs.common import add_model_versions, clean_obs, publish, upsert_models, upsert_rows
from stepfit.operators import gradients
from stepfit.operators.registry import current_series_models
from stepfit.plans import fit as fitting
from stepfit.plans.affine import affine_summaries, fit_affine, ordered, train_affine
from stepfit.plans.examples import from_observations
from stepfit.plans.moments_plan import MOMENT_METHODS, Params, block_moments, train_moments
from stepfit.session import table_root
from stepfit.sources.store import read_latest, write_version
from stepfit.sources.tables import read_table

# Default settings per method: (learning rate, epochs).
DEFAULTS = {
    "batch": (2.5e-7, 20),
    "minibatch": (2.5e-7, 3),
    "minibatch_resampled": (1e-6, 3),
    "sgd": (2.5e-7, 3),
    "momentum": (2.5e-7, 3),
    "normalized": (2.5e-3, 3),
    "normalized_averaged": (2.5e-3, 3),
    "adagrad": (0.3, 3),
}
MOMENTUM_GAMMA = 0.9
RESAMPLE_FRACTION = 30.0
RESAMPLE_SEED = 7


def _train(examples: DataFrame, method: str, lr: float, epochs: int, d: int = 2, row_trace=None) -> DataFrame:
    p = Params(method=method.replace("_averaged", ""), lr=lr, epochs=epochs, gamma=MOMENTUM_GAMMA)
    if method == "minibatch_resampled":
        return fitting.fit(examples, method, d, p, fraction=RESAMPLE_FRACTION, seed=RESAMPLE_SEED)
    return fitting.fit(examples, method, d, p, row_trace=row_trace)


def _row_writer(spark: SparkSession, method: str):
    """Writes the weights after every single update.  Each method has a table of its own, as long as the data times the epochs."""
    return lambda rows: write_version(rows.drop("grp"), table_root(spark), f"weight_traces_rows/{method}")


def row_trace(spark: SparkSession, method: str) -> DataFrame | None:
    """``epoch, block, key, weights`` after every update of the last whole-table training by ``method``; None without one."""
    return read_latest(spark, table_root(spark), f"weight_traces_rows/{method}")


def train_observations(spark: SparkSession, data_dir: str, method: str, lr: float | None = None,
                       epochs: int | None = None) -> DataFrame:
    """Fits one model to all clean observations; publishes model and trace; returns weights."""
    dlr, dep = DEFAULTS[method]
    lr, epochs = lr if lr is not None else dlr, epochs if epochs is not None else dep
    ex = from_observations(clean_obs(spark, data_dir, extra=()))
    steps_per_row = method in ("sgd", "momentum", "normalized", "normalized_averaged")
    res = publish(_train(ex, method, lr, epochs, row_trace=_row_writer(spark, method) if steps_per_row else None), f"fit_{method}")
    upsert_rows(fitting.models(res, method).drop("grp"), "models_trained", ["method"])
    upsert_rows(fitting.traces(res, method).drop("grp"), "weight_traces", ["method"])
    final = res.where(F.col("kind") == "final")
    return fitting.long_weights(final, ["status"]).select("feature_index", "weight", "status")


def train_batch(spark, data_dir):
    return train_observations(spark, data_dir, "batch")


def train_minibatch(spark, data_dir):
    return train_observations(spark, data_dir, "minibatch")


def train_minibatch_resampled(spark, data_dir):
    return train_observations(spark, data_dir, "minibatch_resampled")


def train_sgd(spark, data_dir):
    return train_observations(spark, data_dir, "sgd")


def train_momentum(spark, data_dir):
    return train_observations(spark, data_dir, "momentum")


def train_normalized(spark, data_dir):
    return train_observations(spark, data_dir, "normalized")


def train_normalized_averaged(spark, data_dir):
    return train_observations(spark, data_dir, "normalized_averaged")


def train_adagrad(spark, data_dir):
    return train_observations(spark, data_dir, "adagrad")


def weight_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form weights after every block update of mini-batch descent; published as a table."""
    lr, epochs = DEFAULTS["minibatch"]
    ex = from_observations(clean_obs(spark, data_dir, extra=()))
    res = publish(_train(ex, "minibatch", lr, epochs), "fit_minibatch")
    tr = fitting.traces(res, "minibatch")
    out = fitting.long_weights(tr, ["epoch", "block", "step"])
    return publish(out, "weight_trace")


def _loss_after(clean: DataFrame, thetas: dict[str, list[float]]) -> dict[str, float]:
    """Mean squared error over all clean rows for each named weight vector, in one scan."""
    agg = clean.agg(F.count(F.lit(1)).alias("n"), *gradients.loss_columns(["v1", "v2"], "w", thetas)).first()
    n = agg["n"]
    return {k: (agg[k] / n if n else None) for k in thetas}


def minibatch_loss_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss curve of mini-batch descent: mse over all clean rows after every block update."""
    lr, epochs = DEFAULTS["minibatch"]
    clean = clean_obs(spark, data_dir, extra=())
    res = _train(from_observations(clean), "minibatch", lr, epochs)
    steps = [(r["epoch"], r["block"], r["step"], r["weights"]) for r in
             fitting.traces(res).select("epoch", "block", "step", "weights").collect()]
    losses = _loss_after(clean, {f"s{s}": w for _, _, s, w in steps})
    rows = [(int(e), int(b), int(s), losses[f"s{s}"]) for e, b, s, _ in steps]
    return spark.createDataFrame(rows, "epoch int, block int, step long, mse double")


# Methods compared against each other, with their learning rates; 3 epochs each.
COMPARED = [("batch", 2.5e-7), ("minibatch", 2.5e-7), ("sgd", 2.5e-7), ("momentum", 2.5e-7),
            ("normalized", 2.5e-3), ("adagrad", 0.3)]
COMPARE_EPOCHS = 3


def compare_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE after each epoch for six methods.

    Batch, mini-batch and Adagrad replay on the same moments, SGD and momentum read the same
    sorted rows, and all 18 losses are scored in a single scan.
    """
    # All trainings and the scoring scan reuse the de-duplicated rows; keep them once.
    clean = clean_obs(spark, data_dir, extra=()).persist(StorageLevel.MEMORY_AND_DISK)
    ex = from_observations(clean)
    moments = publish(block_moments(ex, 2), "optimizer_comparison_moments")
    in_order = ordered(ex.withColumn("gamma", F.lit(MOMENTUM_GAMMA))).persist(StorageLevel.MEMORY_AND_DISK)
    thetas, keys = {}, []
    for method, lr in COMPARED:
        p = Params(method=method, lr=lr, epochs=COMPARE_EPOCHS, gamma=MOMENTUM_GAMMA)
        if method in MOMENT_METHODS:
            res = train_moments(moments, 2, p)
        elif method == "normalized":
            res = fitting.fit(ex, method, 2, p)
        else:
            res = train_affine(affine_summaries(in_order.withColumn("eta", F.lit(lr)), method, is_ordered=True), method, 2, p)
        tr = fitting.traces(res).select("epoch", "block", "step", "weights").collect()
        last = {}
        for r in tr:
            if r["epoch"] not in last or r["step"] > last[r["epoch"]][0]:
                last[r["epoch"]] = (r["step"], r["weights"])
        for e, (_, w) in sorted(last.items()):
            thetas[f"{method}_{e}"] = w
            keys.append((method, int(e)))
    losses = _loss_after(clean, thetas)
    in_order.unpersist()
    clean.unpersist()
    out = spark.createDataFrame([(m, e, losses[f"{m}_{e}"]) for m, e in keys], "method string, epoch int, mse double")
    return publish(out, "optimizer_comparison")


def train_sgd_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """SGD per series, all series in one ordered pass; upserts a model row per series."""
    lr, epochs = DEFAULTS["sgd"]
    clean = clean_obs(spark, data_dir, extra=("series",)).where(F.col("series").isNotNull())
    res = publish(fitting.fit(from_observations(clean, grp="series"), "sgd", 2,
                              Params(method="sgd", lr=lr, epochs=epochs)), "fit_sgd_per_series")
    final = res.where(F.col("kind") == "final")
    upsert_models(final.select(F.col("grp").alias("scope"), F.lit("sgd").alias("method"), "weights", "n_rows",
                               "status", F.current_timestamp().alias("trained_at")), "series_models")
    return fitting.long_weights(final, ["grp", "n_rows"]).select(
        F.col("grp").alias("series"), "feature_index", "weight", "n_rows")


def refit_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm start: one more SGD epoch per series from its current usable registry model.

    The current models are joined to the step summaries as a table; a series
    without clean rows keeps its weights.  The refitted weights are added to
    the table ``model_versions``.
    """
    lr = DEFAULTS["sgd"][0]
    cur = current_series_models(read_table(spark, data_dir, "models"))
    clean = clean_obs(spark, data_dir, extra=("series",)).where(F.col("series").isNotNull())
    ex = from_observations(clean.join(cur.select(F.col("scope").alias("series")), "series", "left_semi"), grp="series")
    init = cur.select(F.col("scope").alias("grp"), F.col("weights").alias("init"))
    res = fit_affine(ex, "sgd", 2, Params(method="sgd", lr=lr, epochs=1), init=init)
    fitted = res.where(F.col("kind") == "final").select(
        F.col("grp").alias("scope"), F.col("weights").alias("fitted"), F.col("n_rows").alias("fitted_rows"),
        F.col("status").alias("fitted_status"))
    out = cur.select("scope", "model_id", "weights").join(fitted, "scope", "left").select(
        F.col("scope").alias("series"), "model_id", F.coalesce("fitted", "weights").alias("weights"),
        "fitted_rows", "fitted_status")
    out = publish(out, "refit_from_registry")
    add_model_versions(out.where("fitted_status is not null").select(
        F.col("series").alias("scope"), F.lit("sgd_refit").alias("method"), "weights",
        F.col("fitted_rows").alias("n_rows"), F.col("fitted_status").alias("status")), read_table(spark, data_dir, "models"))
    return fitting.long_weights(out, ["series", "model_id"]).select("series", "feature_index", "model_id", "weight")
