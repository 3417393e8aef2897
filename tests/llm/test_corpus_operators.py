"""The corpus operators against brute force on small tables that the tests build.

All texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stepfit.llm import (
    decontamination,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_spans,
    toxicity,
)
from stepfit.llm.words import Texts, span_hash

SCHEMA = "doc_id bigint, text string, node string, score double"


def words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in texts], SCHEMA)


BASE = words(1, 200, 100_000)
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "one"), (None, "no id here"), (94, "é ü\x0bb\x0cc"), (94, "same id again")]


@pytest.fixture(scope="module")
def docs(spark):
    near = [*BASE[:100], "changed", *BASE[101:]]
    far = [w if i % 9 else "other" for i, w in enumerate(BASE)]
    texts = [(1, " ".join(BASE)), (2, " ".join(BASE)), (3, "\n".join(near)), (4, " ".join(far)),
             (5, " ".join([*words(2, 40), *BASE[20:90], *words(3, 30)])), (6, "na " * 300), (7, " ".join(words(4, 5000)))]
    return table(spark, texts + ODD).repartition(3)


def test_near_duplicates_form_classes(docs):
    got = {}
    for r in near_duplicates.near_duplicate_classes(docs).collect():
        got.setdefault(r.doc_id, []).append(r.class_id)
    assert got[1] == got[2] == got[3] == [1]
    assert got[4] == [4] and got[5] == [5] and got[6] == [6]
    assert got[90] == got[91] == got[92] == [90]
    assert len(got[94]) == 2 and len(got[None]) == 1


def test_one_document_of_each_class_stays(docs):
    left = near_duplicates.keep_one_of_each_class(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([1, 4, 5, 6, 7, 90, 93, 94, None], key=str)


def test_signatures_estimate_similarity():
    codes = np.arange(600, dtype=np.uint64)
    owner = np.repeat([0, 1], 400)
    code = np.concatenate([codes[:400], codes[200:600]])
    found = near_duplicates.signatures(owner, code, np.ones(800), 2, 4000)
    assert abs((found[0] == found[1]).mean() - 1 / 3) < 0.03


def test_copies_with_a_repeated_line_share_a_class(spark):
    texts = []
    for i in range(20):
        text = " ".join(words(100 + i, 100, 100_000))
        texts += [(2 * i, text), (2 * i + 1, text + ("\n" + " ".join(words(200 + i, 10, 100_000))) * 20)]
    # The repeated line adds 14 distinct shingles to 96, so each pair's similarity is 0.87.
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(40)}


def test_rare_shingle_pairs_lose_no_link(spark):
    # Copies of one text with a few changes each, so that many are similar and many just not.
    rng = random.Random(5)
    texts = []
    for i in range(60):
        copy = list(BASE[:80])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = f"c{rng.randrange(6)}"
        texts.append((i, " ".join(copy)))
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(76)} for i, t in texts}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == label


def test_repeated_spans_match_brute_force(docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    first = {}
    for doc, text in rows:
        for j in range(len(text) - 49):
            key = tuple(text[j:j + 50])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, text in rows:
        gone = [False] * len(text)
        for j in range(len(text) - 49):
            if doc is not None and first[tuple(text[j:j + 50])] < doc:
                gone[j:j + 50] = [True] * 50
        left = " ".join(w for w, g in zip(text, gone, strict=True) if not g)
        want.append((doc, len(text), sum(gone), hashlib.sha256(left.encode()).hexdigest()))
    got = repeated_spans.remove_repeated_spans(docs.select("doc_id", "text"), digest=True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert repeated_spans.without_repeated_spans(docs.withColumn("n_chars", docs.doc_id)).count() == len(rows)


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, " ".join(BASE[30:60]) + ". " + " ".join(BASE[60:66])), (2, "Never seen words stand in here today"),
                                   (3, None), (4, "")], "item_id bigint, text string")
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 1), (3, 1), (5, 1)]
    clean = decontamination.without_leaks(docs, items)
    assert clean.count() == docs.count() - 4 and clean.columns == docs.columns


def test_leaks_with_words_between_question_and_answer(spark):
    question, answer, rest = " ".join(BASE[:20]) + "?", " ".join(BASE[20:28]), " ".join(words(6, 300, 100_000))
    items = spark.createDataFrame([(1, f"{question} {answer}."), (2, " ".join(BASE[40:60]) + "? Blue whales.")], "item_id bigint, text string")
    second = " ".join(BASE[40:60])
    texts = [(1, f"{rest} {question} Answer: {answer}. {rest}"), (2, f"{question} {rest}"), (3, f"{second}\nA: blue whales"),
             (4, f"{second} {rest} blue whales"), (5, f"{second} whales blue")]
    got = decontamination.benchmark_leaks(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (3, 2)]


def test_packing_is_a_round_trip(docs):
    rows = packing.pack_documents(docs, lengths=(16, 64, 256), group=5).toPandas()
    used = rows.groupby("sequence").agg(n=("n_words", "sum"), length=("length", "first"))
    assert (used.n <= used.length).all()
    text = rows.dropna(subset="doc_id").sort_values(["doc_id", "piece"]).groupby("doc_id").text.sum()
    assert all(text[r.doc_id] == r.text for r in docs.where("doc_id < 90").collect())


def test_bins_shrink_to_their_contents():
    bins, length = packing.pack(np.array([100, 30, 30]), (64, 128))
    assert length[bins].tolist() == [128, 64, 64]


def test_license_places(spark):
    texts = [(1, "Under CC-BY 4.0, cc by; All Rights Reserved."), (2, "released under the MIT licence"), (3, "Released under the MIT License."),
             (4, None), (5, "general public"), (6, "Licensed under the new Apache License, Version 2.0")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (10, 3, 1, 7, "cc-by,reserved")
    assert got[2].labels == "" and got[3].labels == "mit" and got[6].labels == "apache-2.0"
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].labels, got[4].score) == (0, 0, None, "", 0.0)
    assert got[5].n_base == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    field = quality_rules.LineField(rng.normal(size=quality_rules.LINE_FEATURES), 0.7)
    lines, first = rng.normal(size=(14, quality_rules.LINE_FEATURES)), np.array([0, 5, 6, 14])
    got = field.label(lines, first)
    for a, b in zip(first[:-1], first[1:], strict=True):
        def value(labels, a=a, b=b):
            return (lines[a:b] @ field.weights) @ labels + 0.7 * (labels[1:] == labels[:-1]).sum()
        best = max(value(np.array([k >> i & 1 for i in range(b - a)])) for k in range(2 ** (b - a)))
        assert value(got[a:b]) == pytest.approx(best)


def test_quality_rules_on_odd_rows(docs):
    field = quality_rules.fit_line_field([], np.zeros(0))
    rows = quality_rules.apply_quality_rules(docs, field).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[90].base_failed and by_id[6].n_repeat_words == 300 and by_id[7].kept


def test_trees_learn_and_constant_labels_work():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = quality_classifier.fit_trees(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert quality_classifier.fit_trees(x, np.ones(2000)).score(x[:1])[0] > 0.9


def test_disguised_words_are_restored(spark):
    # Made-up labels: texts with "grumble" count as toxic.
    rows = [(i, " ".join([*words(i, 30), *(["grumble"] * 2 if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    texts = [(1, "you gr0mbl3 grumble GRUMBLE"), (2, "w1 w2 w3 quiet text"), (3, None), (4, "so g r u m b l e and grummmble it is"), (5, "")]
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(table(spark, texts), model).collect()}
    assert got[1] > 0.5 and got[4] > 0.5 and max(got[2], got[3], got[5]) < 0.5
    assert toxicity.without_toxic.__doc__


def test_every_labelled_text_counts(spark):
    # Made-up labels: "grumble" marks a toxic text, and only 40 of 10,000 texts, all among the last, have it.
    rows = spark.range(10_000).selectExpr(
        "id as doc_id", "concat('w', id % 97, ' v', id, if(id % 50 = 0 and id >= 8000, ' grumble', '')) as text",
        "int(id % 50 = 0 and id >= 8000) as toxic")
    model = toxicity.fit_toxicity(rows)
    whole = span_hash(Texts(pa.array(["grumble"])).byte_sums, np.array([0]), np.array([7]), "byte")[0]
    weight = dict(zip(model.marks.codes.tolist(), model.marks.weights.tolist(), strict=True))[int(whole)]
    assert weight == pytest.approx(np.log(40.5 / 41) - np.log(0.5 / 9961))
    assert model.letters.one["$"] == 20_040


def test_copies_take_the_first_label(spark):
    rows = spark.createDataFrame([(2, None, 1), (1, None, 0), (None, "no id", 0)], "doc_id bigint, text string, toxic int")
    assert toxicity.fit_toxicity(rows).weights[0] < 0


def test_all_labels_of_documents_are_read(spark, tmp_path):
    # Made-up labels for two of three documents.
    spark.range(30_000).selectExpr("id as doc_id", "1 as quality", "int(id % 7 = 0) as toxic").where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    got = {r.doc_id: r.toxic for r in toxicity.labelled_documents(spark, str(tmp_path), docs).collect()}
    assert got == {i: int(i % 7 == 0) for i in range(30_000) if i % 3 and zlib.crc32(str(i).encode()) % 5}


def test_spaced_words_are_told_apart():
    # Made-up words; "grumble" and "wug" stand for toxic ones.
    letters = toxicity.LetterModel({"you": 50, "are": 40, "the": 60, "grumble": 10, "wug": 10, "quiet": 20})
    texts = pa.array(["y o u g r u m b l e", "so g r 0 m b 1 e", "a w u g here", "1 2 3 4", "plain text"])
    owners, tokens = toxicity.disguised(Texts(texts, lower=True))
    got = dict(zip(owners, [letters.restore(t).split() for t in tokens], strict=True))
    assert got[0] == ["you", "grumble"] and got[2][-1] == "wug" and set(got) == {0, 1, 2}
    assert got[1][0].startswith("gr") and got[1][0].endswith("mble")


def test_main_text_of_pages(spark):
    def page(title, body):
        return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
                f"<article><h1>{title}</h1>{body}<div class=comments>me too</div></article><footer>&copy;</footer></body></html>")
    pages = [(1, "http://a.org/1", page("One &amp; two", "<p>First <b>bold</b>\n text<br>more<p>Second")), (2, "http://a.org/2", page("B", "<p>x</p>")),
             (3, "http://b.org", "plain &lt;text&gt;"), (4, None, None), (5, "http://c.org", "")]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[1].text == "One & two\nFirst bold text more\nSecond" and got[2].text == "B\nx"
    assert got[3].text == "plain <text>" and got[4].text == got[5].text == "" and got[1].n_chars == len(got[1].text)


def test_heading_before_a_short_body_stays(spark):
    pages = [(i, f"http://d.org/{i}", f"<html><body><article><h1>Heading {i}</h1><p><b>{f'body {i} ' * 40}<br><p>End {i}</article></body></html>")
             for i in (1, 2)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert all(got[i].startswith(f"Heading {i}\n") and got[i].endswith(f"End {i}") for i in (1, 2))


def test_constant_text_of_a_host_is_removed(spark):
    def page(i):
        entries = "".join(f"<li>Size<div>{i}{k} cm</div></li>" for k in range(i))
        return (f"<html><body><article><h1>Item {i}</h1><p>{f'about {i} ' * 30}</p><p>In stock</p><ul>{entries}</ul>"
                f"<div class='legal'>All prices with tax.</div></article></body></html>")
    pages = [(i, f"http://e.org/{i}", page(i)) for i in range(1, 6)]
    # Versions of one page have most of their text in common and keep it.
    pages += [(10 + i, f"http://f.org/{i}", f"<html><body><p>{'same text ' * 30}</p><p>version {i}</p></body></html>") for i in range(4)]
    pages += [(20 + i, f"http://g.org/{i}", page(1)) for i in range(4)]
    got = {r.page_id: r.text.split("\n") for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[2] == ["Item 2", ("about 2 " * 30).strip(), "20 cm", "21 cm"]
    assert all(got[10 + i] == [("same text " * 30).strip(), f"version {i}"] for i in range(4))
    assert all("All prices with tax." in got[20 + i] for i in range(4))
