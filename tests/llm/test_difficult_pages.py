"""Broken and unusual web pages, made up for the tests."""

import time

import pytest

from stepfit.llm import main_text

ARTICLE = "<nav>menu</nav><article><h1>Title</h1><p>Body text</p></article><div class='sidebar'>aside</div><form>your mail</form>"


@pytest.mark.parametrize("around", [
    '<body class="right-sidebar">', '<body class="no-sidebar">', '<html class="js no-cookie">', '<form action="/page">', '<div class="has-sidebar">'])
def test_a_name_or_form_around_the_page_does_not_hide_it(around):
    assert main_text.main_text(around + ARTICLE) == "Title\nBody text"


def test_a_form_with_the_only_text_of_a_page():
    assert main_text.main_text("<nav>menu</nav><form><div>only text</div></form>") == "only text"


@pytest.mark.parametrize("page, text", [
    ("<p>before</p><a href=" + "x" * 10_000, "before"),
    ("<p>before</p><a title='" + "y'" * 10_001, "before"),
    ('<p>one <a title="x>two</a> three</p><p>four</p>', "one two three\nfour"),
    ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
    ('<a "' * 20_000, ""),
    ("<b class='a' " * 10_000, ""),
    ("<script>never closed <p>text</p>", ""),
    ("<!-- never closed <p>text</p>", ""),
])
def test_unclosed_tags_and_stray_quotes_end_in_time(page, text):
    start = time.monotonic()
    assert main_text.main_text(page) == text
    assert time.monotonic() - start < 5


def test_a_heading_that_all_pages_share_stays(spark):
    # Only the template can tell that the notice is no main text: its element has no telling name.
    pages = [(i, f"http://h.org/{i}", f"<html><body><article><h1>Item {i}</h1><h2>Summary</h2><p>{f'about {i} ' * 30}</p>"
              f"<div class='x1'>Same notice on each page</div></article></body></html>", None) for i in range(5)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, constant string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert all(got[i] == f"Item {i}\nSummary\n{(f'about {i} ' * 30).strip()}" for i in range(5))
    assert "Same notice" in main_text.main_text(pages[0][2])
    assert main_text.extract_main_text(table.limit(0)).collect() == []
