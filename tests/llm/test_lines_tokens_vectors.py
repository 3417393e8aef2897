"""Line removal, token alignment and whitening against brute force on small tables that the tests build.

All texts and vectors are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stepfit.llm import line_dedup, token_alignment, whitening

#: Extra columns have the names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, line string, keep int, row int, pairs string"
SPACE = " \t\n\x0b\f\r"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in rows], SCHEMA)


def line_rows():
    rng = random.Random(3)
    common = [f"this line number {i} stands in many documents" for i in range(8)] + ["Zwölf Boxkämpfer jagen ÄÖÜ"]
    rows = []
    for doc in range(60):
        lines = [rng.choice(["short", "", "  ", f"only document {doc} has this line here", *common]) for _ in range(rng.randrange(1, 90))]
        rows.append((doc, "\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.2 else x) for x in lines)))
    # Rows that share an id, copies, nulls, empty texts and a document of very many lines.
    rows += [(7, common[0] + "\nother version"), (7, common[0] + "\nother version"), (None, common[1]), (None, None), (70, None), (71, ""),
             (72, "\n\n"), (73, "\n".join(common * 20_000)), (-5, common[2] + "\x0b")]
    return rows


@pytest.mark.parametrize("hot", [5, 10_000])
def test_repeated_lines_stay_in_the_largest_document(spark, hot):
    rows = line_rows()
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def place(doc):
        return -(1 << 63) if doc is None else doc

    def key(text):
        return text.strip(SPACE).translate(upper)

    holders = defaultdict(set)
    for doc, text in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(place(doc))
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == place(doc)]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in line_dedup.without_repeated_lines(table(spark, rows).repartition(5), hot=hot).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_bitmaps_leave_out_words_that_keep_all_lines(spark):
    line = "a line that three documents have"
    rows = [(1, "\n".join([line, *["x"] * 200, line])), (2, line), (3, line)]
    got = {r.doc: r.keep for r in line_dedup.keep_bitmaps(table(spark, rows)).collect()}
    assert got == {1: [(0, ~1), (3, ~(1 << 9))], 2: [(0, ~1)]}


def test_no_documents_no_lines(spark):
    assert line_dedup.without_repeated_lines(table(spark, [])).collect() == []


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = ["The quick brown fox, 1234567 jumps", "Zwölf Boxkämpfer", "日本語のテキスト and more", "🎉🎉 party", "a  b   c\n\n\td", " lead",
         "<|endoftext|> is plain text here", "</s> too", "aaaaaaaaaaaaaaaaaaaa" * 30, "▁not given back", "x", "\x00", "naïve café"]


def by_hand(text, byte_level, pieces, piece_bytes):
    """Groups and linked pairs of one text, token by token."""
    if not text:
        return "", Counter()
    whole = (" " + text).encode()
    a, at = [], 0
    for i, token in byte_level(text):
        a.append((i, at, at + len(token)))
        at += len(token)
    b, at_b = [], 0
    for i in pieces(text):
        b.append((i, at_b, at_b + len(piece_bytes[i])))
        at_b += len(piece_bytes[i])
    if b"".join(piece_bytes[i] for i, _, _ in b) != whole or at != len(whole):
        return "", Counter()
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups, start = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
        start = cut
    return ";".join(groups), Counter((i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e)


def test_token_groups_and_links_match_a_token_by_token_version(spark, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    byte_model, piece_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_model.encode_special_tokens = True
    assert isinstance(byte_model.decoder, ByteLevel)
    piece_bytes = [bytes([int(p[3:5], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(piece_model.id_to_piece(i) for i in range(piece_model.get_piece_size()))]

    def byte_level(text):
        found = byte_model.encode(" " + text, add_special_tokens=False)
        # Byte-level tokens write one character for each byte.
        return [(i, t) for i, t in zip(found.ids, found.tokens, strict=True)]

    rows = [*enumerate(TEXTS), (90, None), (91, ""), (92, TEXTS[0]), (92, TEXTS[0]), (None, "no id")]
    want = {i: by_hand(t, byte_level, piece_model.encode, piece_bytes) for i, (_, t) in enumerate(rows)}
    docs = Counter(pair for _, links in want.values() for pair in links)
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    expected = [(rows[i][0], groups, sum(links.values()), sum(n for p, n in links.items() if docs[p] == highest[p[0]]),
                 sum(docs[p] * n for p, n in links.items())) for i, (groups, links) in want.items()]

    links = token_alignment.align_tokens(table(spark, rows).repartition(3), *paths)
    links = token_alignment.keep(links.selectExpr("monotonically_increasing_id() as row", "*"), "test")
    for most in (2_000_000, 100):
        scored = token_alignment.score_links(links, len(piece_bytes), most)
        got = [(r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in scored.collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.doc_id for r in scored.where("n_a = 0").collect()} == {90, 91, TEXTS.index("▁not given back")}


def test_intervals_without_a_cut_near_the_middle():
    rng = np.random.default_rng(1)
    for _ in range(200):
        # Two texts; shared cuts are rare, so some stand far from any middle.
        ends_a, ends_b, first_a, first_b, base = [], [], [0], [0], 0
        for _ in range(2):
            size = int(rng.integers(2, 300))
            for ends, first, odd in ((ends_a, first_a, 0), (ends_b, first_b, 1)):
                inner = [x for x in range(1, size) if x % 2 == odd or x % 97 == 5]
                ends += [base + x for x in [*inner, size]]
                first.append(len(ends))
            base += size
        a, b = np.array(ends_a), np.array(ends_b)
        last_a, last_b = token_alignment.shared_cuts(a, b, np.array(first_a), np.array(first_b))
        assert (last_a == np.isin(a, b)).all() and (last_b == np.isin(b, a)).all()


def test_a_long_text_and_an_empty_table(spark, paths):
    text = "long words and more " * 150_000
    got = token_alignment.align_tokens(table(spark, [(1, text)]), *paths).first()
    assert got.n_groups > 600_000 and got.groups.count(";") == got.n_groups - 1
    empty = token_alignment.align_tokens(table(spark, []), *paths).selectExpr("1 as row", "*")
    assert token_alignment.score_links(empty, 32_000).collect() == []


VECTORS = "vec_id bigint, embedding array<float>, n string, whitened int"


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], VECTORS)


def test_whitening_matches_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9))).astype(np.float32)
    data[5] = data[6]
    odd = [(900, None), (901, []), (902, [1.0] * 8), (903, [float("nan")] + [1.0] * 8), (904, [None] + [1.0] * 8), (905, [float("inf")] + [1.0] * 8)]
    rows = vector_table(spark, [*((i, [float(c) for c in v]) for i, v in enumerate(data)), *odd]).repartition(40)
    got = sorted(whitening.whiten(rows, 6).collect())
    x = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :6]
    found = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == list(range(400))
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(np.sign(found * want), np.sign(found * want)[0])
    assert np.allclose(got[0].explained, values[::-1][:6] / values.sum(), rtol=1e-12)
    assert [r.deviation for r in got] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance(spark):
    same = whitening.whiten(vector_table(spark, [(i, [1.0, 2.0]) for i in range(5)])).collect()
    assert [r.whitened for r in same] == [[]] * 5
    flat = whitening.whiten(vector_table(spark, [(i, [1.0, float(i), 2.0 * i]) for i in range(5)])).collect()
    assert {len(r.whitened) for r in flat} == {1}
    assert whitening.whiten(vector_table(spark, [])).collect() == []
    assert len(whitening.whiten(vector_table(spark, [(1, [3.0, 4.0])])).collect()) == 1


@pytest.mark.parametrize("kind", ["random", "graded", "equal pairs", "nearly equal", "few rows", "one column"])
def test_components_of_difficult_matrices(kind):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    r = {"random": rng.normal(size=(40, 40)), "graded": rng.normal(size=(40, 40)) * np.logspace(0, -7, 40),
         "equal pairs": np.repeat(np.arange(1.0, 21), 2)[:, None] * turn, "nearly equal": (1 + 1e-10 * np.arange(40.0))[:, None] * turn,
         "few rows": np.vstack([rng.normal(size=(3, 40)), np.zeros((37, 40))]), "one column": np.array([[2.0]])}[kind]
    r = np.linalg.qr(r, mode="r")
    values, axes = whitening.components(r, 40)
    k = axes.shape[1]
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert k == (want > 1e-20 * want[0]).sum()
    assert np.allclose(values[:k], want[:k], rtol=1e-10, atol=0)
    assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-9
    assert np.abs(r.T @ (r @ axes) - axes * values[:k]).max() < 1e-12 * want[0]
