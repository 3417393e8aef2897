"""Predictions, residuals and squared-error gradients at fixed weights.

For a fixed weight vector these are row-wise expressions plus ordinary
aggregates: the block gradient is a partial sum per block and the mean
gradient the final merge; Spark plans both as partial + final hash aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.functions.vectors import lit_vector, predict, squared_error_gradient


def score(examples: DataFrame, weights, keep: list[str]) -> DataFrame:
    """``prediction = x·w`` and ``residual = prediction − y`` for every row."""
    w = lit_vector(weights) if not hasattr(weights, "alias") else weights
    pred = predict(F.col("features"), w)
    return examples.select(*keep, pred.alias("prediction"), (pred - F.col("label")).alias("residual"))


def example_gradient(examples: DataFrame, weights, keep: list[str]) -> DataFrame:
    """Per-row gradient ``2(x·w − y)x`` as an array column."""
    w = lit_vector(weights)
    return examples.select(*keep, squared_error_gradient(F.col("features"), F.col("label"), w).alias("gradient"))


def _gradient_columns(examples: DataFrame, weights, d: int) -> DataFrame:
    w = lit_vector(weights)
    g = squared_error_gradient(F.col("features"), F.col("label"), w)
    return examples.select("block", *[g[j].alias(f"g{j}") for j in range(d)])


def block_gradient(examples: DataFrame, weights, d: int) -> DataFrame:
    """Partial aggregate: ``Σ g`` per block, long form ``block, feature_index, grad_sum, n_rows``."""
    g = _gradient_columns(examples, weights, d)
    sums = g.groupBy("block").agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(f"g{j}").alias(f"s{j}") for j in range(d)])
    stacked = F.explode(F.array(*[F.struct(F.lit(j).alias("feature_index"), F.col(f"s{j}").alias("grad_sum"))
                                  for j in range(d)]))
    return sums.select("block", "n_rows", stacked.alias("e")).select(
        "block", F.col("e.feature_index").cast("int").alias("feature_index"), F.col("e.grad_sum").alias("grad_sum"), "n_rows")


def mean_gradient(examples: DataFrame, weights, d: int) -> DataFrame:
    """Final aggregate: mean gradient over all rows, long form ``feature_index, grad_mean``."""
    g = _gradient_columns(examples, weights, d)
    means = g.agg(*[F.avg(f"g{j}").alias(f"m{j}") for j in range(d)])
    stacked = F.explode(F.array(*[F.struct(F.lit(j).alias("feature_index"), F.col(f"m{j}").alias("grad_mean"))
                                  for j in range(d)]))
    return means.select(stacked.alias("e")).select(F.col("e.feature_index").cast("int").alias("feature_index"),
                                                   F.col("e.grad_mean").alias("grad_mean"))


def gradient_norm_by_block(examples: DataFrame, weights, d: int) -> DataFrame:
    """Euclidean norm of the mean gradient of each block."""
    g = _gradient_columns(examples, weights, d)
    means = g.groupBy("block").agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(f"g{j}").alias(f"m{j}") for j in range(d)])
    norm = F.sqrt(sum((F.col(f"m{j}") * F.col(f"m{j}") for j in range(d)), F.lit(0.0)))
    return means.select("block", "n_rows", norm.alias("grad_norm"))


def loss_columns(features_cols, label_col: str, thetas: dict[str, list[float]]):
    """One ``sum of squared residuals`` aggregate per named weight vector.

    Many weight vectors are scored in a single scan this way (no join or row
    expansion): each becomes one more summed column.
    """
    out = []
    for name, th in thetas.items():
        pred = sum((F.col(c) * F.lit(float(t)) for c, t in zip(features_cols, th)), F.lit(0.0))
        r = pred - F.col(label_col)
        out.append(F.sum(r * r).alias(name))
    return out


def finite_or_none(x):
    return x if x is not None and math.isfinite(x) else None
