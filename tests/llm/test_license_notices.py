"""License notices in texts made up for the tests."""

import random
import re

import pytest

from stepfit.llm import license_scan

SCHEMA = "doc_id bigint, text string, label string, words int"


def scan(spark, texts, **kw):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in license_scan.scan_licenses(rows, **kw).collect()}


def test_labels_of_usual_notices(spark):
    want = {
        "Licensed under CC BY (CC BY 4.0)": "cc-by",
        "Licensed under the MIT License": "mit",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "CC BY-SA 3.0": "cc-by,cc-by-sa",
        "under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "GNU Lesser General Public License": "gpl,lgpl",
        # One of six word pairs of a long notice may be missing, but not more.
        "Redistribution and use in source and other forms with some or no changes are permitted": "",
        "Redistribution and use in source and binary forms, with or without modification, are hereby permitted": "bsd",
        "the license of the mit": "", "cc by cc by cc by": "cc-by", "": "", "MIT": "",
    }
    got = scan(spark, [*want])
    assert [got[i].labels for i in range(len(want))] == [*want.values()]
    assert all((got[i].score > 0) == bool(label) for i, label in enumerate(want.values()))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["cc", "by", "CC BY", "general public license", "All rights", "reserved", "license", "é", "by-cc", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(80)] + ["cc by " * 40_000]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in license_scan.PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))


def test_too_long_notices_are_refused(spark):
    with pytest.raises(ValueError, match="parts"):
        scan(spark, ["x"], notices=[("word " * 65, "long")])
