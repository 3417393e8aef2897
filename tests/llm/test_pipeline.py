"""Known documents through all stages of the corpus pipeline; all texts are made up for the test."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from stepfit.llm import decontamination, repeated_spans


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage, item = prose(1, 60), "Question: " + " ".join(prose(2, 30)) + "\nAnswer: " + " ".join(prose(3, 12))
    texts = {i: " ".join(prose(100 + i, 120)) for i in range(40)}
    texts |= {50: texts[0], 51: texts[1] + " more", 52: " ".join(prose(4, 80) + passage), 53: " ".join(prose(5, 80) + passage + prose(6, 9)),
              54: " ".join(prose(7, 50)) + "\n" + item, 55: None, 56: ""}
    toxic = [" ".join(prose(200 + i, 20) + ["vileword", "nastyword"] * 3) for i in range(20)]
    texts |= {60 + i: t for i, t in enumerate(toxic)}
    rows = [(i, t, "en", "x", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in [*range(40), *range(60, 80)]], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids, texts = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = corpus_pipeline.tables.keep(stage(spark, docs, tables), "test")
        assert docs.columns == before
        rows = docs.collect()
        ids[name], texts[name] = {r.doc_id for r in rows}, {r.doc_id: r.text for r in rows}
    clean = set(range(40)) | {52, 53}
    assert clean <= ids["toxicity"] and not ids["toxicity"] & set(range(60, 80))
    assert len(ids["near_duplicates"] & {0, 50}) == len(ids["near_duplicates"] & {1, 51}) == 1 and set(range(2, 40)) <= ids["near_duplicates"]
    assert texts["repeated_spans"][52] == texts["toxicity"][52] and texts["repeated_spans"][53] == " ".join(prose(5, 80) + prose(6, 9))
    assert 54 not in ids["benchmark_leaks"] and clean - {0, 1} <= ids["benchmark_leaks"]


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.count() > 0


def test_columns_with_the_names_of_inner_ones(spark):
    words = prose(9, 70)
    names = ["marks", "codes", "kept", "rest", "row", "n_words", "marked"]
    rows = [(i, " ".join(words), *(f"{c}{i}" for c in names)) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{c} string" for c in names))
    got = sorted(tuple(r) for r in repeated_spans.without_repeated_spans(docs).collect())
    assert got == [rows[0], (2, "", *rows[1][2:])]


def test_items_that_share_an_id(spark):
    texts = [" ".join(prose(30 + i, 40)) for i in range(2)]
    docs = spark.createDataFrame([(i, "x " * 20 + t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, t) for t in texts], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()) == [(0, 7), (1, 7)]


def test_the_toxicity_step_learns_from_every_label(spark, tmp_path):
    # All toxic documents are among those that the measured model holds out.
    held = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 5 == 0][:40]
    rest = [i for i in range(60) if i not in held]
    texts = [(i, " ".join(prose(i, 20) + ["vileword"] * 3 * (i in held))) for i in held + rest]
    spark.createDataFrame([(i, 1, int(i in held)) for i, _ in texts], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == set(rest)
