"""Dense-vector arithmetic as Spark column expressions.

Vectors are ``array<double>`` columns.  Every function accepts Column objects
(or column names) and stays inside the JVM, so it runs on executors over whole
tables.  Null handling follows one rule: a null vector or scalar operand gives a
null result, a null element gives a null element, mismatched lengths give null,
and NaN / infinity / overflow follow IEEE double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant added under the square root when normalising a vector (keeps a zero
# gradient from dividing by zero).
NORM_EPSILON = 1e-8


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _same_length(a: Column, b: Column) -> Column:
    return F.size(a) == F.size(b)


def vec_add(a, b) -> Column:
    """Element-wise ``a + b``; null when the lengths differ."""
    a, b = _c(a), _c(b)
    return F.when(_same_length(a, b), F.zip_with(a, b, lambda p, q: p + q))


def vec_sub(a, b) -> Column:
    """Element-wise ``a - b``; null when the lengths differ."""
    a, b = _c(a), _c(b)
    return F.when(_same_length(a, b), F.zip_with(a, b, lambda p, q: p - q))


def vec_scale(a, s) -> Column:
    """Vector times scalar; null when either is null."""
    a, s = _c(a), _c(s)
    return F.when(s.isNotNull(), F.transform(a, lambda p: p * s))


def vec_dot(a, b) -> Column:
    """Inner product summed left to right; null on length mismatch or a null element."""
    a, b = _c(a), _c(b)
    prods = F.zip_with(a, b, lambda p, q: p * q)
    return F.when(_same_length(a, b), F.aggregate(prods, F.lit(0.0), lambda acc, p: acc + p))


def vec_norm_sq(a) -> Column:
    return vec_dot(a, a)


def vec_normalize(a, eps: float = NORM_EPSILON) -> Column:
    """``a / sqrt(a·a + eps)``, the epsilon inside the root; null if any element is null."""
    a = _c(a)
    norm = F.sqrt(vec_norm_sq(a) + F.lit(eps))
    # The norm is bound as the only element of an outer array, so it is computed once per vector.
    scaled = F.transform(F.array(norm), lambda n: F.transform(a, lambda p: p / n))[0]
    return F.when(~F.exists(a, lambda p: p.isNull()), scaled)


def lit_vector(values) -> Column:
    """A literal ``array<double>`` column."""
    return F.array(*[F.lit(float(v)) for v in values])


def predict(features, weights) -> Column:
    """Prediction ``x·w`` for every row."""
    return vec_dot(features, weights)


def residual(features, label, weights) -> Column:
    """Residual ``x·w − y`` for every row."""
    return vec_dot(features, weights) - _c(label)


def squared_error_gradient(features, label, weights) -> Column:
    """Squared-error gradient ``2(x·w − y)x`` for every row (note the factor 2)."""
    return vec_scale(features, F.lit(2.0) * residual(features, label, weights))


def all_finite(a) -> Column:
    """True when the vector is non-null and every element is non-null and finite."""
    a = _c(a)
    return a.isNotNull() & F.forall(a, lambda p: p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))))


def is_finite(x) -> Column:
    """True when the scalar is non-null, not NaN and not infinite."""
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
