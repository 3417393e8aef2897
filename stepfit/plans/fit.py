"""One entry point for every descent method, one model per group.

``fit(examples, method, d, params)`` picks the execution plan by the method's
algebra:

* batch, minibatch, minibatch_resampled, adagrad — plan M (block moments, one scan); with over
  ``MOMENT_FEATURES`` features plan G (one gradient aggregate per step), but for resampling,
* sgd, momentum — plan A (composed affine step maps, one ordered pass),
* normalized — exact serial chain over ordered chunks,
* normalized_averaged — block-parallel passes averaged per epoch.

The result is one DataFrame (see ``RESULT_SCHEMA``): ``kind='trace'`` rows hold
the weights after every block update (every epoch for batch), ``kind='final'``
the final weights, row count and status.  ``models`` and ``traces`` reshape it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.functions.sampling import poisson_cdf_table, poisson_inverse, seeded_uniform
from stepfit.plans.affine import fit_affine
from stepfit.plans.gradient import fit_gradient
from stepfit.plans.local import fit_averaged
from stepfit.plans.moments_plan import Params, block_moments, train_moments
from stepfit.plans.serial import fit_serial

#: Beyond so many features, a matrix per block costs more than a pass over the rows per step.
MOMENT_FEATURES = 1000

METHODS = ("batch", "minibatch", "minibatch_resampled", "sgd", "momentum", "normalized", "adagrad")


def resampled_examples(examples: DataFrame, epochs: int, seed, fraction: float) -> DataFrame:
    """Examples expanded over epochs with their Poisson draw counts (rows drawn 0 times dropped).

    ``seed`` may be a column (per-group seeds); ``fraction`` is one value.
    """
    ep = F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch")
    cdf = poisson_cdf_table(fraction)
    s = seed if hasattr(seed, "alias") else F.lit(int(seed))
    # The uniform is its own column so the search tree compares it without recomputing the hash.
    x = examples.select("*", ep).withColumn("_u", seeded_uniform(s, F.col("epoch"), F.col("key")))
    return x.withColumn("draws", poisson_inverse(F.col("_u"), cdf)).where(F.col("draws") > 0).drop("_u")


def fit(examples: DataFrame, method: str, d: int, params, fraction: float | None = None,
        seed=None, row_trace=None) -> DataFrame:
    """Trains ``method`` for every ``grp``; ``params`` is a Params or a dict grp -> Params.

    For methods with a step per row, ``row_trace`` receives the weights after every step.
    """
    if method in ("batch", "minibatch", "adagrad") and d is not None and d > MOMENT_FEATURES:
        return fit_gradient(examples, params)
    if method in ("batch", "minibatch", "adagrad"):
        return train_moments(block_moments(examples, d), d, params)
    if method == "minibatch_resampled":
        p0 = params if isinstance(params, Params) else next(iter(params.values()))
        rs = resampled_examples(examples, p0.epochs, seed if seed is not None else 0, fraction)
        n_rows = examples.groupBy("grp").agg(F.count(F.lit(1)).alias("n_rows"))
        return train_moments(block_moments(rs, d, weight_col="draws", epoch_col="epoch"), d, params, n_rows=n_rows)
    if method in ("sgd", "momentum"):
        return fit_affine(examples, method, d, params, row_trace=row_trace)
    if method in ("normalized", "normalized_averaged"):
        pd_ = params if isinstance(params, dict) else None
        if pd_ is None:
            grps = [r["grp"] for r in examples.select("grp").distinct().collect()]
            pd_ = {g: params for g in grps}
        return fit_serial(examples, d, pd_, mode="average" if method == "normalized_averaged" else "serial",
                          row_trace=row_trace)
    raise ValueError(f"unknown method {method!r}")


def models(result: DataFrame, method: str | None = None) -> DataFrame:
    """``grp, method, weights, n_rows, status`` from a fit result."""
    m = F.lit(method) if method else F.lit(None).cast("string")
    return result.where(F.col("kind") == "final").select("grp", m.alias("method"), "weights", "n_rows", "status")


def traces(result: DataFrame, method: str | None = None) -> DataFrame:
    """``grp, method, epoch, block, step, weights`` after every update."""
    m = F.lit(method) if method else F.lit(None).cast("string")
    return result.where(F.col("kind") == "trace").select("grp", m.alias("method"), "epoch", "block", "step", "weights")


def long_weights(df: DataFrame, keep: list[str], weights_col: str = "weights") -> DataFrame:
    """One row per weight: ``keep..., feature_index, weight``."""
    return df.select(*keep, F.posexplode(weights_col).alias("feature_index", "weight")).withColumn(
        "feature_index", F.col("feature_index").cast("int"))


def _one(method, examples, d, lr, epochs, **kw):
    p = Params(method=method, lr=lr, epochs=epochs, gamma=kw.pop("gamma", 0.9), init=kw.pop("init", None))
    return fit(examples, method, d, p, **kw)


def fit_batch(examples: DataFrame, *, lr: float, epochs: int, d: int = 2, init=None) -> DataFrame:
    """Full-batch descent: one update per epoch with the mean gradient over all rows of a group."""
    return _one("batch", examples, d, lr, epochs, init=init)


def fit_minibatch(examples: DataFrame, *, lr: float, epochs: int, d: int = 2, init=None) -> DataFrame:
    """Mini-batch descent: one update per non-empty block, blocks in ascending order."""
    return _one("minibatch", examples, d, lr, epochs, init=init)


def fit_minibatch_resampled(examples: DataFrame, *, lr: float, epochs: int, fraction: float, seed: int = 0,
                            d: int = 2, init=None) -> DataFrame:
    """Mini-batch descent on a fresh Poisson(fraction) resample of each block at every step."""
    return _one("minibatch_resampled", examples, d, lr, epochs, init=init, fraction=fraction, seed=seed)


def fit_sgd(examples: DataFrame, *, lr: float, epochs: int, d: int = 2, averaged: bool = False, init=None) -> DataFrame:
    """Stochastic descent: one update per row in visiting order.

    ``averaged`` runs blocks side by side and averages them after each epoch, with memory in
    proportion to the number of features.
    """
    if averaged:
        return fit_averaged(examples, Params(method="sgd", lr=lr, epochs=epochs, init=init))
    return _one("sgd", examples, d, lr, epochs, init=init)


def fit_momentum(examples: DataFrame, *, lr: float, epochs: int, gamma: float = 0.9, d: int = 2,
                 averaged: bool = False, init=None) -> DataFrame:
    """Per-row descent with momentum; the velocity carries across blocks and epochs.  ``averaged`` as in ``fit_sgd``."""
    if averaged:
        return fit_averaged(examples, Params(method="momentum", lr=lr, epochs=epochs, gamma=gamma, init=init))
    return _one("momentum", examples, d, lr, epochs, gamma=gamma, init=init)


def fit_normalized(examples: DataFrame, *, lr: float, epochs: int, d: int = 2, averaged: bool = False,
                   init=None) -> DataFrame:
    """Fixed-length steps along each row's gradient; ``averaged`` runs blocks in parallel and averages."""
    return _one("normalized_averaged" if averaged else "normalized", examples, d, lr, epochs, init=init)


def fit_adagrad(examples: DataFrame, *, lr: float, epochs: int, d: int = 2, init=None) -> DataFrame:
    """Adagrad on block-mean gradients with a per-coordinate history of squared gradients."""
    return _one("adagrad", examples, d, lr, epochs, init=init)


def fit_by_group(examples: DataFrame, method: str, *, lr: float, epochs: int, d: int = 2, **kw) -> DataFrame:
    """Any method for every value of ``grp`` at once: one model per group, one distributed job."""
    return _one(method, examples, d, lr, epochs, **kw)
