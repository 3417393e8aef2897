"""Jobs over ``example_pairs``: loading, feature statistics, splits and per-task models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.functions.polynomials import cubic_features, cubic_width
from stepfit.jobs.common import publish, upsert_models
from stepfit.jobs.training import DEFAULTS, MOMENTUM_GAMMA, RESAMPLE_FRACTION, RESAMPLE_SEED
from stepfit.operators import examples as ex_ops
from stepfit.operators.blocks import assign_blocks
from stepfit.operators.cleaning import rejected_examples, task_dimensions, valid_examples
from stepfit.plans import fit as fitting
from stepfit.plans.affine import fit_affine
from stepfit.plans.examples import from_example_pairs
from stepfit.plans.gradient import fit_ridge, gradient_sums
from stepfit.plans.holdout import early_stopping, forward_selection, task_factors
from stepfit.plans.local import fit_averaged
from stepfit.plans.lstsq import least_squares_qr
from stepfit.plans.moments_plan import Params, block_moments, train_moments
from stepfit.sources.store import join_groups
from stepfit.sources.tables import read_example_pairs

#: Weight of the squared weights in the loss of the polynomial models.
RIDGE = 0.01


def _valid(spark, data_dir):
    return valid_examples(read_example_pairs(spark, data_dir))


def load_example_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable examples, one per example_id; rejected rows go to a quarantine table."""
    raw = read_example_pairs(spark, data_dir)
    dims = task_dimensions(raw)
    publish(rejected_examples(raw, dims), "example_pairs_quarantine")
    return valid_examples(raw, dims).select("example_id", "task", "features", "label")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex_ops.feature_summary(_valid(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-task z-scores; the means and deviations are published so new rows scale the same way."""
    valid = _valid(spark, data_dir)
    scaling = publish(ex_ops.scaling_table(valid), "feature_scaling")
    return ex_ops.standardize(valid, scaling)


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex_ops.split(_valid(spark, data_dir)).select("example_id", "task", "split")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex_ops.feature_quantiles(_valid(spark, data_dir))


def holdout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on each task's train split, mean squared error on its test split."""
    sp = ex_ops.split(_valid(spark, data_dir))
    train = sp.where(F.col("split") == "train").select(F.col("task").alias("grp"), "features", "label")
    fit = least_squares_qr(train).select(F.col("grp").alias("task"), F.col("n_rows").alias("n_train"),
                                         "weights", "singular")
    test = sp.where(F.col("split") == "test")
    pred = F.aggregate(F.zip_with("features", "weights", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    scored = test.join(fit.where(~F.col("singular")).select("task", "weights"), "task").select(
        "task", ((pred - F.col("label")) ** 2).alias("se"))
    losses = scored.groupBy("task").agg(F.avg("se").alias("test_mse"))
    n_test = test.groupBy("task").agg(F.count(F.lit(1)).alias("n_test"))
    tasks = sp.select("task").distinct()
    return (tasks.join(fit, "task", "left").join(n_test, "task", "left").join(losses, "task", "left")
            .select("task", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "test_mse"))


def fit_task_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usable model per task: the QR least-squares fit, with its loss summed over the rows."""
    valid = _valid(spark, data_dir)
    fit = least_squares_qr(valid.select(F.col("task").alias("grp"), "features", "label")).select(
        F.col("grp").alias("task"), "n_rows", "weights")
    pred = F.aggregate(F.zip_with("features", "weights", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    mse = valid.join(fit.select("task", "weights"), "task").groupBy("task").agg(
        F.avg((pred - F.col("label")) ** 2).alias("mse"))
    out = fit.join(mse, "task").select("task", "n_rows", "weights", "mse")
    upsert_models(out.select(F.col("task").alias("scope"), F.lit("least_squares").alias("method"), "weights",
                             "n_rows", F.lit("ok").alias("status"), F.current_timestamp().alias("trained_at")),
                  "task_models")
    return out


def train_batch_per_task(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Full-batch descent per task with ``lr = 0.5 / mean(x·x)`` taken from the task's moments."""
    ex = from_example_pairs(_valid(spark, data_dir))
    res = train_moments(block_moments(ex), None,
                        Params(method="batch", lr=None, epochs=epochs, lr_rule="half_over_mean_sq_norm"))
    res = publish(res, "fit_batch_per_task")
    final = res.where(F.col("kind") == "final")
    upsert_models(fitting.models(final, "batch").withColumnRenamed("grp", "scope")
                  .withColumn("trained_at", F.current_timestamp()), "task_models")
    return fitting.long_weights(final, ["grp", "n_rows", "state"]).select(
        F.col("grp").alias("task"), "feature_index", "weight", "n_rows", F.col("state")[0].alias("lr"))


def _safe_rates(examples: DataFrame) -> DataFrame:
    """``grp, eta``: half over the largest x·x of the group, at which no single step overshoots."""
    sq = F.aggregate(F.transform("features", lambda v: v * v), F.lit(0.0), lambda s, v: s + v)
    return examples.groupBy("grp").agg(F.max(sq).alias("mx")).select(
        "grp", F.when(F.col("mx") > 0, F.lit(0.5) / F.col("mx")).otherwise(F.lit(0.0)).alias("eta"))


def averaged_sgd_per_task(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """Per task, ten blocks run SGD in parallel each epoch from the epoch's weights; block
    results are averaged by row count.  ``η = 0.5 / max x·x`` over the task's rows."""
    ex = from_example_pairs(_valid(spark, data_dir))
    res = fit_averaged(join_groups(ex, _safe_rates(ex), ["grp"]), Params(method="sgd", lr=None, epochs=epochs))
    final = res.where(F.col("kind") == "final")
    return fitting.long_weights(final, ["grp"]).select(F.col("grp").alias("task"), "feature_index", "weight")


def _fit_every_method(train: DataFrame) -> DataFrame:
    """``task, method, weights`` of all seven descent methods, one model per task.

    Batch, mini-batch and Adagrad replay on the same block moments, so they share one scan.
    """
    rates = publish(_safe_rates(train), "method_comparison_rates")
    settings = {m: Params(method=m, lr=lr, epochs=epochs, gamma=MOMENTUM_GAMMA)
                for m, (lr, epochs) in DEFAULTS.items() if m != "normalized_averaged"}
    moments = publish(block_moments(train), "method_comparison_moments")
    drawn = fitting.resampled_examples(train, settings["minibatch_resampled"].epochs, RESAMPLE_SEED, RESAMPLE_FRACTION)
    n_rows = train.groupBy("grp").agg(F.count(F.lit(1)).alias("n_rows"))
    rated = join_groups(train, rates, ["grp"])
    fits = {
        "batch": train_moments(moments.join(rates, "grp"), None, settings["batch"]),
        "minibatch": train_moments(moments.join(rates, "grp"), None, settings["minibatch"]),
        "adagrad": train_moments(moments, None, settings["adagrad"]),
        "minibatch_resampled": train_moments(
            block_moments(drawn, weight_col="draws", epoch_col="epoch").join(rates, "grp"), None,
            settings["minibatch_resampled"], n_rows=n_rows),
        "sgd": fit_affine(rated, "sgd", None, settings["sgd"]),
        "momentum": fit_affine(rated, "momentum", None, settings["momentum"]),
        "normalized": fitting.fit(train, "normalized", None, settings["normalized"]),
    }
    return reduce(DataFrame.unionByName, [
        r.where("kind = 'final'").select(F.col("grp").alias("task"), F.lit(m).alias("method"), "weights")
        for m, r in fits.items()])


def holdout_loss_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of every descent method per task, next to that of least squares; published."""
    rows = publish(ex_ops.split(_valid(spark, data_dir)), "method_comparison_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    fits = publish(_fit_every_method(from_example_pairs(train)), "method_comparison_weights")
    pred = F.aggregate(F.zip_with("features", "weights", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    losses = join_groups(test, fits, ["task"]).groupBy("task", "method").agg(
        F.avg((pred - F.col("label")) ** 2).alias("mse"))
    methods = F.explode(F.array(*[F.lit(m) for m in fitting.METHODS])).alias("method")
    each = holdout_loss(spark, data_dir).select("task", methods, "n_train", "n_test",
                                                F.col("test_mse").alias("least_squares_mse"))
    finite = F.when(F.abs("mse") < float("inf"), F.col("mse"))      # NaN sorts above infinity
    return publish(each.join(losses, ["task", "method"], "left").select(
        "task", "method", "n_train", "n_test", finite.alias("test_mse"), "least_squares_mse"), "method_comparison")


def train_polynomial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A curved model per task on all products of up to three scaled inputs, next to the linear fit's held-out error.

    A task of 64 inputs has 47,905 features, so they are made in the tasks at every pass and never
    stored.  The models go to ``task_models`` and the scaling of their inputs to ``polynomial_scaling``.
    """
    rows = publish(ex_ops.split(_valid(spark, data_dir)), "polynomial_rows")
    scaling = publish(ex_ops.scaling_table(rows.where("split = 'train'")), "polynomial_scaling")
    parts = {}
    for part in ("train", "test"):
        scaled = ex_ops.standardize(rows.where(F.col("split") == part), scaling)
        parts[part] = publish(scaled.select(F.col("task").alias("grp"), "features", "label"), f"polynomial_{part}")

    def expand(task, u):
        return cubic_features(u)

    fitted = fit_ridge(parts["train"], RIDGE, expand, cubic_width)
    tests = gradient_sums(parts["test"], {task: w for task, (w, _, _) in fitted.items()}, expand)
    found = []
    for task, (w, objective, n) in fitted.items():
        n_test, squares, _ = tests.get(task, (0, 0.0, None))
        found.append((task, len(w), n, n_test, w.tolist(), objective, squares / n_test if n_test else None))
    models = publish(spark.createDataFrame(found, "task string, n_features bigint, n_train bigint, n_test bigint, weights array<double>, "
                                                  "objective double, test_mse double"), "polynomial_models")
    upsert_models(models.select(F.col("task").alias("scope"), F.lit("polynomial").alias("method"), "weights", F.col("n_train").alias("n_rows"),
                                F.lit("ok").alias("status"), F.current_timestamp().alias("trained_at")), "task_models")
    linear = holdout_loss(spark, data_dir).select("task", F.col("test_mse").alias("linear_mse"))
    return models.join(linear, "task", "left")


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mini-batch descent per task that stops once the held-out error no longer falls; keeps the best weights.

    The held-out error after every epoch goes to ``early_stopping_trace`` and the models to ``task_models``.
    """
    rows = publish(assign_blocks(ex_ops.split(_valid(spark, data_dir)), "example_id"), "early_stopping_rows")
    rates = _safe_rates(from_example_pairs(rows.where("split = 'train'"))).withColumnRenamed("grp", "task")
    fits = publish(early_stopping(task_factors(rows), rates), "early_stopping_fits")
    publish(fits.select("task", F.posexplode("losses").alias("epoch", "test_mse")).withColumn("epoch", F.col("epoch") + 1),
            "early_stopping_trace")
    upsert_models(fits.select(F.col("task").alias("scope"), F.lit("early_stopping").alias("method"), "weights",
                              F.col("n_train").alias("n_rows"), F.lit("ok").alias("status"),
                              F.current_timestamp().alias("trained_at")), "task_models")
    return fits.drop("losses")


def select_features_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few inputs each task needs, in the order in which they lower its held-out error most.

    The models go to ``task_models`` with one weight per input of the task, 0 for those not chosen.
    """
    rows = publish(assign_blocks(ex_ops.split(_valid(spark, data_dir)), "example_id"), "selection_rows")
    fits = publish(forward_selection(task_factors(rows)), "selected_features")
    widths = rows.groupBy("task").agg(F.max("d").alias("d"))
    place = F.transform(F.sequence(F.lit(0), F.col("d") - 1), lambda j: F.array_position("chosen", j).cast("int"))
    weights = F.transform(place, lambda at: F.coalesce(F.get("weights", at - 1), F.lit(0.0)))
    upsert_models(fits.join(widths, "task").select(
        F.col("task").alias("scope"), F.lit("selected_features").alias("method"), weights.alias("weights"),
        F.col("n_train").alias("n_rows"), F.lit("ok").alias("status"), F.current_timestamp().alias("trained_at")), "task_models")
    steps = fits.select("task", F.posexplode(F.arrays_zip("chosen", "errors")).alias("step", "e"))
    return steps.select("task", (F.col("step") + 1).alias("step"), F.col("e.chosen").alias("feature_index"), F.col("e.errors").alias("test_mse"))
