"""The line field labels single lines, though only whole documents have labels."""

import numpy as np
import pyarrow as pa

from stepfit.llm import quality_rules
from stepfit.llm.text_stats import TextStats
from stepfit.llm.words import Texts

ORDINARY = ["The river rises in the hills and runs east.", "Two bridges cross it near the old mill.", "Boats carry grain to the coast in autumn."]
MENU = "| Home | News | $$$ Offers $$$ | ### Login ### | *** Top *** |"


def test_documents_with_a_menu_and_an_article_get_both_labels(spark):
    # Made-up documents: good ones are all article; bad ones are menus with a few ordinary lines.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        lines = [ORDINARY[j] for j in rng.integers(0, 3, 40 if i < 9 else 4)]
        rows.append((i, "\n".join([*[f"{MENU} {j}" for j in range(6)], *lines[:2]] if bad else lines), int(not bad)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    field = quality_rules.fit_on_labels(docs, labels)
    text = "\n".join([f"{MENU} {j}" for j in range(5)] + ORDINARY * 2)
    stats = TextStats(Texts(pa.array([text])))
    assert field.label(stats.lines, stats.first_line).tolist() == [0] * 5 + [1] * 6


def test_long_texts_are_used_to_their_end(spark):
    # Made-up batch: a text of 100 lines gives runs that hold all of them.
    batch = pa.RecordBatch.from_arrays([pa.array(["\n".join(ORDINARY[:1] * 100), None]), pa.array([1, 0], pa.int32())], ["text", "quality"])
    runs = [r for b in quality_rules._line_rows(iter([batch])) for r in b.to_pylist()]
    sizes = [len(r["lines"]) // 8 // quality_rules.LINE_FEATURES for r in runs]
    assert sizes == [32, 32, 32, 4, 1] and [r["quality"] for r in runs] == [1, 1, 1, 1, 0]
