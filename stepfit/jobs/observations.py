"""Jobs over the ``observations`` table: cleaning, blocks, gradients and statistics.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/observations.parquet``
with its fixed schema and returns a DataFrame.  Jobs whose output is a table
others read (the clean table, the quarantine) also publish it as a new table
version under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.functions.sampling import poisson_cdf_table, poisson_inverse, seeded_uniform
from stepfit.jobs.common import clean_obs, publish, upsert_models
from stepfit.operators import approx, blocks, gradients, moments
from stepfit.operators.cleaning import rejected_observations, validation_summary as _validation_summary
from stepfit.plans.absolute import least_absolute_fit
from stepfit.plans.examples import from_observations
from stepfit.plans.series_fits import bootstrap_fits, pooled_fit, residual, wild_label_bounds
from stepfit.plans.sweep import momentum_weights
from stepfit.sources.store import join_groups
from stepfit.sources.tables import read_observations

# Weights at which the fixed-weight diagnostics are evaluated.
FIXED_WEIGHTS = [3.0, 1.0]


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine and de-duplicate raw observations; publish the clean table."""
    raw = read_observations(spark, data_dir)
    publish(rejected_observations(raw), "observations_quarantine")
    clean = clean_obs(spark, data_dir).select("obs_id", "series", "v1", "v2", "w", "recorded_at", "ingested_at")
    return publish(clean, "observations_clean")


def reject_invalid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cannot be trained on, with reason; published as the quarantine table."""
    return publish(rejected_observations(read_observations(spark, data_dir)), "observations_quarantine")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validation_summary(read_observations(spark, data_dir))


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trainable raw row (copies included) as ``obs_id, features, label``."""
    from stepfit.operators.cleaning import valid_observation
    raw = read_observations(spark, data_dir).where(valid_observation())
    return blocks.assemble_examples(raw, ["v1", "v2"], "w", keep=["obs_id"])


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_observations(spark, data_dir).select("obs_id").distinct()
    return blocks.assign_blocks(ids, "obs_id")


def select_block(spark: SparkSession, data_dir: str, block: int = 3) -> DataFrame:
    clean = clean_obs(spark, data_dir, extra=())
    return blocks.select_block(clean, "obs_id", block).select("obs_id", "v1", "v2", "w")


def pack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and block, its examples sorted by obs_id.

    The table ``packed_blocks`` holds them on pages of bounded size, for any block; the result
    joins a block's pages into one value.
    """
    clean = clean_obs(spark, data_dir, extra=("series",)).where(F.col("series").isNotNull())
    ex = blocks.assign_blocks(clean, "obs_id").select(
        "series", "block", "obs_id", F.array("v1", "v2").alias("features"), F.col("w").alias("label"))
    pages = publish(blocks.pack_pages(ex, ["series"], "obs_id", ["features", "label"]), "packed_blocks")
    return blocks.join_pages(pages, ["series"])


def resample_block(spark: SparkSession, data_dir: str, fraction: float = 30.0, seed: int = 7,
                   epoch: int = 1) -> DataFrame:
    clean = clean_obs(spark, data_dir, extra=())
    u = seeded_uniform(seed, epoch, F.col("obs_id"))
    return (clean.select("obs_id", blocks.block_of("obs_id").alias("block"), u.alias("u"))
            .select("obs_id", "block", poisson_inverse(F.col("u"), poisson_cdf_table(fraction)).alias("draws"))
            .where(F.col("draws") > 0))


def block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_obs(spark, data_dir, extra=())
    return blocks.block_profile(blocks.assign_blocks(clean, "obs_id"))


def _examples(spark, data_dir):
    return from_observations(clean_obs(spark, data_dir, extra=()))


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_obs(spark, data_dir, extra=())
    pred = F.col("v1") * F.lit(FIXED_WEIGHTS[0]) + F.col("v2") * F.lit(FIXED_WEIGHTS[1])
    return clean.select("obs_id", pred.alias("prediction"), (pred - F.col("w")).alias("residual"))


def example_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = _examples(spark, data_dir).withColumnRenamed("key", "obs_id")
    return gradients.example_gradient(ex, FIXED_WEIGHTS, keep=["obs_id"])


def block_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return gradients.block_gradient(_examples(spark, data_dir), FIXED_WEIGHTS, 2)


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return gradients.mean_gradient(_examples(spark, data_dir), FIXED_WEIGHTS, 2)


def gradient_norm_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return gradients.gradient_norm_by_block(_examples(spark, data_dir), FIXED_WEIGHTS, 2)


def _series_clean(spark, data_dir, extra=()):
    return clean_obs(spark, data_dir, extra=("series",) + tuple(extra)).where(F.col("series").isNotNull())


def sufficient_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    st = moments.sufficient_statistics(_series_clean(spark, data_dir), ["series"])
    return st.select("series", "n", *moments.STAT_COLUMNS)


def least_squares_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.least_squares(_series_clean(spark, data_dir), ["series"])


def condition_number_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.condition_numbers(_series_clean(spark, data_dir), ["series"])


def stable_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.stable_learning_rates(_series_clean(spark, data_dir), ["series"])


def monthly_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares per series and UTC calendar month of ``recorded_at``."""
    clean = _series_clean(spark, data_dir, extra=("recorded_at",)).where(F.col("recorded_at").isNotNull())
    # Month from the epoch-day number, so the result does not depend on the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / F.lit(86400000000)).cast("int"))
    clean = clean.withColumn("month", F.trunc(day, "month"))
    return moments.least_squares(clean, ["series", "month"], with_mse=False)


def blockwise_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.cross_validated_least_squares(_series_clean(spark, data_dir), ["series"], 5)


# Learning rates swept per series.
SWEEP_LRS = [1e-7, 2.5e-7, 5e-7, 1e-6, 2e-6]


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.learning_rate_sweep(_series_clean(spark, data_dir), ["series"], SWEEP_LRS, 20)


# Learning rates and momentum factors swept per series.
MOMENTUM_LRS = [2.5e-8, 1e-7, 2.5e-7, 1e-6]
MOMENTUM_GAMMAS = [0.0, 0.5, 0.9, 0.99]


def momentum_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, learning rate and momentum factor: final loss after three epochs, null if diverged."""
    clean = _series_clean(spark, data_dir, extra=("recorded_at",))
    grid = [(lr, gamma) for lr in MOMENTUM_LRS for gamma in MOMENTUM_GAMMAS]
    sets = momentum_weights(from_observations(clean, grp="series"), grid, epochs=3, d=2)
    losses = moments.final_losses(clean, sets.select(F.col("grp").alias("series"), F.col("weights").alias("sets")),
                                  ["series"], [{"lr": lr, "gamma": gamma} for lr, gamma in grid])
    return losses.withColumn("mse", F.when(F.col("status") == "ok", F.col("mse")))


# Weight grid of the loss landscape: theta_v1 in 0..5 and theta_v2 in -1..3, step 0.5.
GRID_V1 = [i * 0.5 for i in range(11)]
GRID_V2 = [-1.0 + i * 0.5 for i in range(9)]


def loss_landscape_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error at every grid point, all scored in a single scan."""
    clean = clean_obs(spark, data_dir, extra=())
    thetas = {f"p{i}_{j}": [a, b] for i, a in enumerate(GRID_V1) for j, b in enumerate(GRID_V2)}
    sums = clean.agg(F.count(F.lit(1)).alias("n"), *gradients.loss_columns(["v1", "v2"], "w", thetas))
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("theta_v1"), F.lit(b).alias("theta_v2"),
                                        (F.col(f"p{i}_{j}") / F.col("n")).alias("mse"))
                               for i, a in enumerate(GRID_V1) for j, b in enumerate(GRID_V2)]))
    return sums.select(rows.alias("e")).select("e.theta_v1", "e.theta_v2", "e.mse")


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usable model per series with two or more rows: the minimum-norm least-squares fit
    (exact when the inputs span the plane), with its loss summed over the rows."""
    clean = _series_clean(spark, data_dir)
    stats = moments.sufficient_statistics(clean, ["series"], with_directions=True).where(F.col("n") >= 2)
    fit = moments.minimum_norm_fit(stats).select("series", F.col("n").alias("n_rows"), "weight_v1", "weight_v2")
    mse = moments.mean_squared_residual(clean, fit, ["series"])
    out = fit.join(mse, "series").select("series", "n_rows", "weight_v1", "weight_v2", "mse")
    reg = out.select(F.col("series").alias("scope"), F.lit("least_squares").alias("method"),
                     F.array("weight_v1", "weight_v2").alias("weights"), "n_rows", F.lit("ok").alias("status"),
                     F.current_timestamp().alias("trained_at"))
    upsert_models(reg, "series_models")
    return out


def robust_fit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model per series by least absolute error, which rare wild labels cannot pull away."""
    rows = _series_clean(spark, data_dir, extra=("recorded_at",)).withColumnRenamed("series", "grp")
    fit = least_absolute_fit(rows)
    upsert_models(fit.select(F.col("grp").alias("scope"), F.lit("least_absolute").alias("method"), "weights", "n_rows",
                             F.lit("ok").alias("status"), F.current_timestamp().alias("trained_at")), "series_models")
    return fit.select(F.col("grp").alias("series"), "n_rows", F.col("weights")[0].alias("weight_v1"),
                      F.col("weights")[1].alias("weight_v2"), "mae")


def _split_wild_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Published tables of the clean rows with wild labels and of all other clean rows."""
    clean = publish(clean_obs(spark, data_dir), "observations_clean_rows")
    bounds = publish(wild_label_bounds(clean.where("series is not null")), "wild_label_bounds")
    off = residual("t0", "t1")
    judged = join_groups(clean, bounds, ["series"], how="left").withColumns({"residual": off, "wild": F.abs(off) > F.col("bound")})
    wild = publish(judged.where("wild").select("obs_id", "series", "residual", "bound"), "observations_wild_labels")
    rest = publish(judged.where("wild is null or not wild").select(*clean.columns), "observations_training")
    return wild, rest


def quarantine_wild_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose label lies far off their series' own fit; the other clean rows become a training table."""
    return _split_wild_labels(spark, data_dir)[0]


# Weight of the squared deviations of a series' weights from the common ones.
POOLING = 1000.0


def fit_pooled_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model per series that leans on all others, and the common model for series not seen yet."""
    _, rows = _split_wild_labels(spark, data_dir)
    fit = publish(pooled_fit(rows.where("series is not null"), POOLING), "pooled_models")
    # The common model stands under scope "all", with a method of its own as a series may have that name.
    upsert_models(fit.where("weight_v1 is not null").select(
        F.coalesce("series", F.lit("all")).alias("scope"),
        F.when(F.col("series").isNull(), "pooled_common").otherwise("pooled").alias("method"),
        F.array("weight_v1", "weight_v2").alias("weights"), "n_rows", F.lit("ok").alias("status"),
        F.current_timestamp().alias("trained_at")), "series_models")
    return fit


def bootstrap_weights_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each series' least-squares weights can be trusted, from refits on 100 resamples of its rows."""
    return bootstrap_fits(_series_clean(spark, data_dir, extra=("recorded_at",)))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_ids_per_series_day(read_observations(spark, data_dir))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_series(_series_clean(spark, data_dir))


# Central-difference step of the gradient check, relative to each weight's scale.
CHECK_STEP = 1e-3


def gradient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: the mean analytic gradient at fixed weights next to a central finite
    difference of the block's mean squared error, and their relative gap.

    Everything is one aggregate per block: the loss at θ ± h·e_j is a summed
    column per perturbation, so the check costs a single scan.
    """
    clean = clean_obs(spark, data_dir, extra=()).withColumn("block", blocks.block_of("obs_id"))
    th = FIXED_WEIGHTS
    hs = [CHECK_STEP * max(1.0, abs(t)) for t in th]
    thetas = {}
    for j, h in enumerate(hs):
        for sign, tag in ((1.0, "p"), (-1.0, "m")):
            v = list(th)
            v[j] += sign * h
            thetas[f"{tag}{j}"] = v
    r = F.col("v1") * F.lit(th[0]) + F.col("v2") * F.lit(th[1]) - F.col("w")
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.lit(2.0) * r * F.col("v1")).alias("g0"), F.avg(F.lit(2.0) * r * F.col("v2")).alias("g1")]
    sums = clean.groupBy("block").agg(*aggs, *gradients.loss_columns(["v1", "v2"], "w", thetas))
    rows = []
    for j, h in enumerate(hs):
        fd = (F.col(f"p{j}") - F.col(f"m{j}")) / (F.col("n_rows") * F.lit(2.0 * h))
        g = F.col(f"g{j}")
        rows.append(F.struct(F.lit(j).alias("feature_index"), g.alias("analytic"), fd.alias("finite_difference"),
                             (F.abs(g - fd) / F.greatest(F.abs(g), F.abs(fd), F.lit(1e-300))).alias("rel_gap")))
    return sums.select("block", "n_rows", F.explode(F.array(*rows)).alias("e")).select(
        "block", F.col("e.feature_index").cast("int").alias("feature_index"), "n_rows", "e.analytic",
        "e.finite_difference", "e.rel_gap")
