"""Vector functions on hand-built rows, including the awkward ones."""

import math

import numpy as np
from pyspark.sql import functions as F

from stepfit.functions import vectors as V
from stepfit.functions.sampling import md5_uniform, poisson_cdf_table

SCHEMA = "pair_id long, left array<double>, right array<double>, factor double"
INF = float("inf")
NAN = float("nan")
ROWS = [
    (1, [1.0, 2.0, 3.0], [2.0, 4.0, 1.0], 10.0),
    (2, [10.0, 55.0, 5.0], [5.0, 5.0, 1.0], 10.0),
    (3, [1.0, 2.0], [1.0, 2.0, 3.0], 2.0),            # lengths differ
    (4, None, [1.0], 1.0),                             # null vector
    (5, [1.0, None], [1.0, 1.0], 1.0),                 # null element
    (6, [], [], 3.0),                                  # empty vectors
    (7, [NAN, INF], [1.0, 1.0], None),                 # NaN, infinity, null factor
    (8, [1e200, 1e200], [1e200, 1e200], 1e200),        # products overflow to infinity
    (9, [0.0, 0.0], [0.0, 0.0], 0.0),                  # zero vector
]


def _run(spark, expr):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return {r[0]: r[1] for r in df.select("pair_id", expr).collect()}


def test_add_subtract(spark):
    add = _run(spark, V.vec_add("left", "right"))
    sub = _run(spark, V.vec_sub("left", "right"))
    assert add[1] == [3.0, 6.0, 4.0] and sub[1] == [-1.0, -2.0, 2.0]
    assert add[2] == [15.0, 60.0, 6.0] and sub[2] == [5.0, 50.0, 4.0]
    assert add[3] is None and add[4] is None
    assert add[5] == [2.0, None]
    assert add[6] == [] and sub[6] == []
    assert math.isnan(add[7][0]) and add[7][1] == INF
    assert add[8] == [2e200, 2e200]


def test_scale_dot_normalize(spark):
    sc = _run(spark, V.vec_scale("left", "factor"))
    dot = _run(spark, V.vec_dot("left", "right"))
    nrm = _run(spark, V.vec_normalize("left"))
    assert sc[1] == [10.0, 20.0, 30.0] and sc[2] == [100.0, 550.0, 50.0]
    assert dot[1] == 13.0 and dot[2] == 330.0
    assert dot[3] is None and dot[5] is None and dot[6] == 0.0
    assert sc[7] is None and sc[6] == []
    assert dot[8] == INF
    assert nrm[5] is None and nrm[4] is None and nrm[6] == []
    np.testing.assert_allclose(nrm[1], np.array([1, 2, 3]) / math.sqrt(14 + 1e-8))
    assert nrm[9] == [0.0, 0.0]


def test_gradient_of_one_example(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 3.0)], "features array<double>, label double")
    w = V.lit_vector([3.0, 1.0, 5.0])
    r = df.select(V.predict("features", w).alias("p"), V.residual("features", "label", w).alias("r"),
                  V.squared_error_gradient("features", "label", w).alias("g")).first()
    assert (r["p"], r["r"], r["g"]) == (20.0, 17.0, [34.0, 68.0, 102.0])


def test_uniforms_and_poisson_table(spark):
    import hashlib
    u = spark.range(1).select(md5_uniform(F.lit("7:1:40000031578")).alias("u")).first()["u"]
    h = int(hashlib.md5(b"7:1:40000031578").hexdigest()[:8], 16)
    assert u == (h + 0.5) / 2 ** 32
    cdf = poisson_cdf_table(30.0)
    assert all(a <= b for a, b in zip(cdf, cdf[1:])) and cdf[-1] >= 1 - 2 ** -32
