"""Fits of two-feature models per series that look at many fits at once.

* :func:`wild_label_bounds` refits each series without its wild labels until none is left.
* :func:`pooled_fit` ties the models of all series to a common one.
* :func:`bootstrap_fits` refits each series on resamples of its rows.

Rows have ``series, obs_id, v1, v2, w``.  All passes over them are sums per series, made in every
task before the shuffle; the fits themselves follow from a few numbers per series.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfit.functions.linalg import direction_stats, singular_from_directions
from stepfit.functions.sampling import poisson_cdf_table, seeded_uniforms
from stepfit.operators.medians import group_medians
from stepfit.operators.moments import merge_statistics, singular_col, sufficient_statistics
from stepfit.plans.affine import ordered
from stepfit.session import scratch_dir, ship_package
from stepfit.sources.store import join_groups, write_and_read

def residual(t0: str | float, t1: str | float) -> Column:
    """``v1·t0 + v2·t1 − w`` for weights given as numbers or column names."""
    a, b = (F.col(t) if isinstance(t, str) else F.lit(t) for t in (t0, t1))
    return F.col("v1") * a + F.col("v2") * b - F.col("w")


def _with_independent_input(rows: DataFrame, least: int) -> DataFrame:
    """Rows of series with at least ``least`` rows, with ``u``: what v1 does not explain of v2.

    Sums of v1 and v2 lose the difference between nearly collinear inputs; those of v1 and u keep it.
    """
    v1, v2 = F.col("v1"), F.col("v2")
    sums = rows.groupBy("series").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(v1 * v1).alias("a"), F.sum(v1 * v2).alias("b"))
    slopes = sums.where(F.col("n_rows") >= least).select(
        "series", "n_rows", F.when(F.col("a") > 0, F.col("b") / F.col("a")).otherwise(0.0).alias("slope"))
    return join_groups(rows, slopes, ["series"]).withColumn("u", v2 - F.col("slope") * v1)


def _fit_sums(weight: Column) -> list[Column]:
    """Aggregates for :func:`_solve` over rows counted ``weight`` times; 0 leaves a row out."""
    v1, v2, u, w = (F.col(c) for c in ("v1", "v2", "u", "w"))
    used = weight > 0
    products = {"s11": v1 * v1, "s12": v1 * u, "s22": u * u, "b1": v1 * w, "b2": u * w}
    return [*[F.sum(weight * p).alias(name) for name, p in products.items()], F.max("slope").alias("slope"),
            *direction_stats(F.when(used, v1), F.when(used, v2))]


def _solve(sums: DataFrame) -> DataFrame:
    """Adds least-squares weights ``t0, t1``, null where the inputs share one direction."""
    c = F.col
    det = c("s11") * c("s22") - c("s12") * c("s12")
    singular = singular_from_directions(c("slope_min"), c("slope_max"), c("n_sloped"), c("n_vertical"))
    sums = sums.withColumn("det", F.when(~singular & (det != 0), det))
    sums = sums.withColumn("t1", (c("s11") * c("b2") - c("s12") * c("b1")) / c("det"))
    return sums.withColumn("t0", (c("s22") * c("b1") - c("s12") * c("b2")) / c("det") - c("slope") * c("t1"))


def wild_label_bounds(rows: DataFrame, least: int = 10, rounds: int = 20, factor: float = 10.0, slack: float = 0.001) -> DataFrame:
    """``series, t0, t1, bound``: a label further than ``bound`` from the fit of the others is wild.

    A round fits the rows kept so far and keeps those within ``factor`` times the median distance
    plus ``slack``.  Series with fewer than ``least`` rows, or whose kept rows have inputs
    in one direction only, are left out.  Which rows are kept follows from the last fit and
    bound of a series, so no row is marked or stored between rounds.
    """
    work = scratch_dir(rows.sparkSession, "wild_labels")
    rows = write_and_read(_with_independent_input(rows, least).select("series", "v1", "v2", "w", "u", "slope"), work, "rows")
    # Before the first round every row is kept, and before that none was.
    state = rows.select("series").distinct().selectExpr(
        "series", "0D t0", "0D t1", "double('infinity') bound", "0D old_t0", "0D old_t1", "-1D old_bound")
    settled = []
    for _ in range(rounds):
        kept = F.abs(residual("t0", "t1")) <= F.col("bound")
        before = F.abs(residual("old_t0", "old_t1")) <= F.col("old_bound")
        last = state.select("series", F.col("t0").alias("old_t0"), F.col("t1").alias("old_t1"), F.col("bound").alias("old_bound"))
        sums = join_groups(rows, state, ["series"]).groupBy("series").agg(
            F.count_if(kept != before).alias("changed"), *_fit_sums(F.when(kept, 1.0).otherwise(0.0)))
        fits = write_and_read(_solve(sums).select("series", "changed", "t0", "t1").join(last, "series"), work, "fits")
        settled.append(fits.where("changed = 0").selectExpr("series", "old_t0 t0", "old_t1 t1", "old_bound bound"))
        fits = fits.where("changed > 0 and t0 is not null").drop("changed")
        if fits.isEmpty():
            state = fits.withColumn("bound", F.lit(0.0))
            break
        distances = join_groups(rows, fits, ["series"]).select("series", F.abs(residual("t0", "t1")).alias("x"))
        bounds = group_medians(distances, "series").select("series", (F.col("median") * factor + slack).alias("bound"))
        state = write_and_read(fits.join(bounds, "series"), work, "state")
    return reduce(DataFrame.unionByName, [*settled, state.select("series", "t0", "t1", "bound")])


def pooled_fit(rows: DataFrame, penalty: float) -> DataFrame:
    """``series, n_rows, weight_v1, weight_v2, mse`` of models that differ little from a common one.

    A series' weights are the common weights plus its own deviation.  Together they minimise
    the squared error over all rows plus ``penalty`` times the squared deviations.  The row with
    series null is the common model.  Weights and errors are null if all inputs share one direction.
    """
    work = scratch_dir(rows.sparkSession, "pooled")
    c = F.col
    stats = write_and_read(sufficient_statistics(rows, ["series"], with_directions=True), work, "statistics")
    total = merge_statistics(stats.withColumn("all", F.lit(1)), ["all"]).select("n", singular_col().alias("singular")).first()
    schema = "series string, n_rows bigint, weight_v1 double, weight_v2 double, mse double"
    if total is None:
        return rows.sparkSession.createDataFrame([], schema)
    if total.singular:
        nothing = [F.lit(None).cast("double").alias(name) for name in ("weight_v1", "weight_v2", "mse")]
        common = rows.sparkSession.createDataFrame([(None, total.n, None, None, None)], schema)
        return stats.select("series", c("n").alias("n_rows"), *nothing).unionByName(common)

    def undo(a, b):
        """The deviation that leads to the gradient (a, b) of a series' penalised error."""
        s11, s12, s22 = c("s_v1v1") + penalty, c("s_v1v2"), c("s_v2v2") + penalty
        det = s11 * s22 - s12 * s12
        return (s22 * a - s12 * b) / det, (s11 * b - s12 * a) / det

    common = np.zeros(2)
    groups = stats.select("series", "n", "s_v1v1", "s_v1v2", "s_v2v2", c("s_v1w").alias("g1"), c("s_v2w").alias("g2"),
                          F.lit(0.0).alias("d1"), F.lit(0.0).alias("d2"))
    # The second step starts from the errors of the first one's weights, which removes its rounding errors.
    for step in range(2):
        if step:
            r = residual("t0", "t1")
            slopes = join_groups(rows, groups.select("series", (c("d1") + float(common[0])).alias("t0"),
                                                     (c("d2") + float(common[1])).alias("t1")), ["series"])
            groups = groups.drop("g1", "g2").join(slopes.groupBy("series").agg(
                F.sum(-r * c("v1")).alias("g1"), F.sum(-r * c("v2")).alias("g2")), "series")
        h1, h2 = c("g1") - penalty * c("d1"), c("g2") - penalty * c("d2")
        (m11, m21), (m12, m22), (e1, e2) = undo(c("s_v1v1"), c("s_v1v2")), undo(c("s_v1v2"), c("s_v2v2")), undo(h1, h2)
        # Deviations add up to zero at the minimum, which determines the change of the common weights.
        sums = groups.agg(*[F.sum(v) for v in (m11, m12, m21, m22, c("d1") + e1, c("d2") + e2)]).first()
        change = np.linalg.solve(np.reshape(sums[:4], (2, 2)), sums[4:])
        b1, b2 = map(float, change)
        x1, x2 = undo(h1 - c("s_v1v1") * b1 - c("s_v1v2") * b2, h2 - c("s_v1v2") * b1 - c("s_v2v2") * b2)
        groups = write_and_read(groups.withColumns({"d1": c("d1") + x1, "d2": c("d2") + x2}), work, "deviations")
        common = common + change
    b1, b2 = map(float, common)
    fits = groups.select("series", c("n").alias("n_rows"), (c("d1") + b1).alias("weight_v1"), (c("d2") + b2).alias("weight_v2"))
    errors = write_and_read(join_groups(rows, fits, ["series"]).groupBy("series", "n_rows", "weight_v1", "weight_v2").agg(
        F.avg(residual("weight_v1", "weight_v2") ** 2).alias("mse"), F.sum(residual(b1, b2) ** 2).alias("common")), work, "errors")
    everyone = errors.agg(F.sum("n_rows").alias("n_rows"), F.sum("common").alias("sse")).select(
        F.lit(None).cast("string").alias("series"), "n_rows", F.lit(b1).alias("weight_v1"), F.lit(b2).alias("weight_v2"),
        (c("sse") / c("n_rows")).alias("mse"))
    return errors.drop("common").unionByName(everyone)


#: Sums over resampled rows that ``_solve`` needs, and how those of several tasks are put together.
_RESAMPLED = {"n_rows": F.max, "slope": F.max, "s11": F.sum, "s12": F.sum, "s22": F.sum, "b1": F.sum, "b2": F.sum,
              "slope_min": F.min, "slope_max": F.max, "n_sloped": F.sum, "n_vertical": F.sum}


def _resampled_sums(replicates: int, seed: int):
    """For mapInArrow over rows sorted by series: the sums of every series and replicate in a batch; replicate 0 has each row once."""
    cdf = poisson_cdf_table(1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            series = batch.column("series").dictionary_encode()
            code = series.indices.to_numpy(zero_copy_only=False)
            obs_id, n_rows, v1, v2, w, u, slope = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("obs_id", "n_rows", "v1", "v2", "w", "u", "slope"))
            times = np.ones((replicates + 1, len(code)))
            for row, chance in zip(times[1:], seeded_uniforms(seed, range(1, replicates + 1), obs_id), strict=True):
                row[:] = sum((chance > p).view(np.uint8) for p in cdf[:-1])
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
            products = np.stack([v1 * v1, v1 * u, u * u, v1 * w, u * w], axis=1)
            sums = np.stack([times[:, s:e] @ products[s:e] for s, e in zip(start, np.r_[start[1:], len(code)], strict=True)])
            sloped, used = v1 != 0, times > 0
            ratio = np.divide(v2, v1, out=np.zeros(len(code)), where=sloped)
            least, most = (f.reduceat(np.where(used & sloped, ratio, none), start, axis=1).T for f, none in ((np.minimum, np.inf), (np.maximum, -np.inf)))
            n_sloped, n_vertical = (np.add.reduceat(used & x, start, axis=1, dtype=np.int64).T for x in (sloped, ~sloped & (v2 != 0)))
            each = replicates + 1
            columns = [series.take(pa.array(np.repeat(start, each))).dictionary_decode(), np.tile(np.arange(each, dtype=np.int32), len(start)),
                       np.repeat(n_rows[start], each), np.repeat(slope[start], each), *sums.reshape(-1, 5).T,
                       *(x.ravel() for x in (least, most, n_sloped, n_vertical))]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["series", "replicate", *_RESAMPLED])
    return run


def bootstrap_fits(rows: DataFrame, replicates: int = 100, seed: int = 7, least: int = 20, outside: int = 3) -> DataFrame:
    """``series, feature_index, n_rows, weight, std_error, low, high`` from refits on resamples.

    Each replicate draws every row a Poisson number of times, derived from its ``obs_id``.  ``low``
    and ``high`` are the replicates' weights at place ``outside`` from either end.  The last
    four are null if any fit has inputs in one direction only.  Rows are sorted by series once,
    and the task that reads them draws and sums all replicates, so no copy of a row is ever made.
    """
    c = F.col
    ship_package(rows.sparkSession)
    rows = _with_independent_input(rows, least).select("series", "obs_id", "n_rows", "v1", "v2", "w", "u", "slope")
    rows = ordered(write_and_read(rows, scratch_dir(rows.sparkSession, "bootstrap"), "rows"), ("series", "obs_id"))
    schema = ", ".join(["series string, replicate int", *(f"{n} {'bigint' if n.startswith('n_') else 'double'}" for n in _RESAMPLED)])
    sums = rows.mapInArrow(_resampled_sums(replicates, seed), schema).groupBy("series", "replicate").agg(
        *(merge(name).alias(name) for name, merge in _RESAMPLED.items()))
    weights = _solve(sums).select("series", "replicate", "n_rows",
                                  F.posexplode(F.array("t0", "t1")).alias("feature_index", "t"))
    drawn = F.when(c("replicate") > 0, c("t"))
    found = weights.groupBy("series", "feature_index").agg(
        F.max("n_rows").alias("n_rows"), F.count("t").alias("fits"), F.max(F.when(c("replicate") == 0, c("t"))).alias("weight"),
        F.stddev_samp(drawn).alias("std_error"), F.sort_array(F.collect_list(drawn)).alias("sorted"))
    whole = c("fits") == replicates + 1
    return found.select("series", "feature_index", "n_rows", *[F.when(whole, v).alias(name) for name, v in {
        "weight": c("weight"), "std_error": c("std_error"), "low": F.get("sorted", F.lit(outside - 1)),
        "high": F.get("sorted", F.lit(replicates - outside))}.items()])
