"""Packed blocks on pages, and the replay of many groups in one task."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stepfit.operators import blocks
from stepfit.plans.moments_plan import grouped_map


def test_pages_hold_few_rows_and_join_to_whole_blocks(spark):
    rows = [(s, i, float(-i)) for s in ("a", "b") for i in range(-50, 900) if s == "a" or i % 7 == 0]
    ex = blocks.assign_blocks(spark.createDataFrame(rows, "series string, id bigint, x double"), "id", 4)
    pages = blocks.pack_pages(ex, ["series"], "id", ["x"], n_blocks=4, page_rows=30)
    assert pages.agg(F.max(F.size("examples"))).first()[0] == 30
    got = {(r.series, r.block): [tuple(e) for e in r.examples] for r in blocks.join_pages(pages, ["series"]).collect()}
    want = {}
    for s, i, x in sorted(rows):
        want.setdefault((s, i % 4), []).append((i, x))
    assert got == want


@pytest.mark.parametrize("batch", [1, 3, 7, 10_000])
def test_groups_that_span_batches_stay_whole(spark, batch):
    rows = [(f"g{i:03}", i * 100 + k) for i in range(40) for k in range(1 + i % 9)] + [(None, 1)]
    held = []

    def fn(pdf: pd.DataFrame) -> list:
        held.append(len(pdf))
        return [(pdf["grp"].iloc[0], len(pdf), int(pdf["x"].sum()))]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame(rows, "grp string, x bigint").repartition(3)
        schema = spark.createDataFrame([], "grp string, n bigint, total bigint").schema
        got = sorted(tuple(r) for r in grouped_map(df, fn, schema).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {}
    for g, x in rows[:-1]:
        want[g] = (g, want.get(g, (g, 0, 0))[1] + 1, want.get(g, (g, 0, 0))[2] + x)
    assert got == sorted(want.values())
