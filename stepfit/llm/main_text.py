"""The main text of web pages, by deducing each host's page template.

Pages of one host come from one template.  Their tokens are elements and lines of text, and
each token has an occurrence vector: how often it occurs on each page.  Tokens with the same
vector form an equivalence class, and a class that most pages of the host share belongs to
the template.  Elements that repeat within a page nest in it with classes of their own, such
as list entries with a fixed label.  A line in a class with an element is constant text of the
template; what is left are its slots, and their text is returned in page order.  Occurrence
vectors are compared by a combined hash, so no task ever holds all pages of a host.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.llm.tables import keep, read

#: Elements without content of their own that only break a line of text or not at all.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold main text.
ASIDE = frozenset("head title nav footer aside button select option textarea script style noscript template iframe svg menu dialog".split())
#: Words in a class or id that say the same.
ASIDE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb comment comments cookie cookies disqus footer menu nav navbar
    navigation newsletter notice popup promo related reply replies share sidebar social sponsor subscribe widget""".split())
#: Elements whose content is not markup, so that only their own end tag ends them.
_RAW = "script|style|textarea"
#: A tag ends at its ">", at the next "<" or with the page.  Nothing is scanned twice: a group once matched is not tried otherwise.
_TAG = re.compile(rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>{_RAW})\b.*?(?:</(?P=raw)\s*>|\Z)
    |[!?][^>]*+>?
    |(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?=>)|[^<>]*+))>?)""", re.S | re.I | re.X)
_NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
#: Elements that are never left out for their class or id, which may describe the whole page.
_WHOLE = frozenset("html body main article".split())
#: Elements that show where main text is.
_MAIN = frozenset("main article h1".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Share of a host's pages that a class needs, and different pages at least; on fewer, equal lines say little.
SUPPORT, LEAST_PAGES = 0.6, 3
#: If more of a host's text than this is constant, its pages are versions of one page, and all text stays.
CONSTANT = 0.5
#: Hosts whose templates are sent to every executor, at most; beyond that Spark chooses the join.
HOSTS = 100_000


def elements(page: str) -> list[tuple[tuple[str, ...], int, str]]:
    """Walks a page: (open elements, how many of them are skipped ones, text or "" at an edge of a block).

    Forms and names such as "sidebar" may stand around everything.  So if they hide all main
    content of a page, the ones around it are not skipped.
    """
    walk, hidden = _walk(page, frozenset())
    return _walk(page, hidden)[0] if hidden else walk


def _walk(page: str, shown: Collection[int]) -> tuple[list[tuple[tuple[str, ...], int, str]], set[int]]:
    """The walk, and the places of forms and named elements that hide all main content, or else all text."""
    found: list[tuple[tuple[str, ...], int, str]] = []
    stack: list[str] = []
    # For each open element: 0, or its place if its name or a form makes it skipped, or -1 for its kind.
    skipped: list[int] = []
    main: list[set[int]] = []
    texts: list[set[int]] = []
    at = 0
    for tag in (*_TAG.finditer(page), None):
        text = page[at:tag.start() if tag else len(page)]
        if text:
            found.append((tuple(stack), sum(map(bool, skipped)), text))
            if not text.isspace():
                texts.append({x for x in skipped if x})
        if tag is None:
            break
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == name), None)
            if depth is not None:
                del stack[depth:], skipped[depth:]
        elif name == "br":
            found.append((tuple(stack), sum(map(bool, skipped)), " "))
        elif name not in VOID:
            if name in BLOCKS and stack and stack[-1].split(".")[0] == "p":
                # A new block ends an open paragraph.
                stack.pop()
                skipped.pop()
            words = [w for m in _NAMED.finditer(tag["rest"]) for w in (m[1] or m[2] or m[3] or "").lower().split()]
            parts = {part for word in words for part in re.split(r"[-_]", word)}
            # A header is part of the main text only inside an article.
            header = name == "header" and not any(x.split(".")[0] in ("article", "main") for x in stack)
            named = name == "form" or (name not in _WHOLE and bool(parts & ASIDE_NAMES))
            stack.append(".".join([name, *words]))
            skipped.append(-1 if header or name in ASIDE else at if named and at not in shown else 0)
            if name in _MAIN:
                main.append({x for x in skipped if x})
        if name in BLOCKS:
            found.append((tuple(stack), sum(map(bool, skipped)), ""))
    # Main content inside menus and the like does not count.
    for places in (main, texts):
        places = [x for x in places if -1 not in x]
        if places:
            return found, set() if not all(places) else set().union(*places)
    return found, set()


def _lines(walk: Iterable[tuple[tuple[str, ...], int, str]]) -> Iterator[tuple[str, str]]:
    """The lines of text outside skipped elements, each with the innermost block element around it."""
    parts: list[str] = []
    block = ""
    for stack, skipped, text in (*walk, ((), 0, "")):
        if text and not skipped:
            if not parts:
                block = next((x for x in reversed(stack) if x.split(".")[0] in BLOCKS), "")
            parts.append(text)
        elif not text and parts:
            line = _SPACE.sub(" ", markup.unescape("".join(parts))).strip()
            if line:
                yield block, line
            parts = []


def _code(*token: str) -> int:
    return int.from_bytes(blake2b("\0".join(token).encode(), digest_size=8).digest(), "little", signed=True)


def main_text(page: str, constant: Collection[int] = ()) -> str:
    """The lines of text of a page without those whose codes are in ``constant``; headings always stay."""
    return "\n".join(line for block, line in _lines(elements(page))
                     if not constant or block.split(".")[0] in _HEADINGS or _code(block, line) not in constant)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for host, page_key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            walk = elements(page or "")
            found, lines = Counter(), Counter(_lines(walk))
            before: tuple[str, ...] = ()
            for stack, _, _ in walk:
                found.update(token for i, token in enumerate(stack) if i >= len(before) or before[i] != token)
                before = stack
            # Token 0 is the page itself.
            rows.append((host, page_key, 0, False, 1, sum(len(line) * n for (_, line), n in lines.items())))
            rows += [(host, page_key, _code(token), False, n, 0) for token, n in found.items()]
            rows += [(host, page_key, _code(*token), True, n, len(token[1]) * n) for token, n in lines.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["host", "page", "token", "is_line", "n", "chars"])


def page_templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, page, html) with constant text, the codes of its lines (host, constant).

    ``page`` is a hash of the page's content, so copies of a page count once.
    """
    tokens = pages.mapInArrow(_tokens, "host string, page bigint, token bigint, is_line boolean, n bigint, chars bigint").distinct()
    vectors = keep(tokens.groupBy("host", "token", "is_line").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("chars").alias("chars"))
        .where(F.col("pages") >= LEAST_PAGES), "vectors")
    hosts = vectors.where("token = 0 and not is_line").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    hosts = F.broadcast(hosts) if hosts.count() <= HOSTS else hosts
    classes = (vectors.join(hosts, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
               .groupBy("host", "vector", "all_chars")
               .agg(F.collect_list(F.when(F.col("is_line"), F.col("token"))).alias("lines"),
                    F.bool_or(~F.col("is_line")).alias("framed"), F.sum(F.when(F.col("is_line"), F.col("chars"))).alias("chars")))
    return (classes.where("framed and size(lines) > 0").groupBy("host", "all_chars")
            .agg(F.flatten(F.collect_list("lines")).alias("constant"), F.sum("chars").alias("chars"))
            .where(F.col("chars") <= CONSTANT * F.col("all_chars")).select("host", "constant"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line breaks in page order.  Null and empty pages give an empty text; pages
    without url form a host of their own; a host with few pages has no constant text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = keep(page_templates(rows.select("host", F.xxhash64("html").alias("page"), "html")), "templates")
    templates = F.broadcast(templates) if templates.count() <= HOSTS else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(constant or ()))
                     for page, constant in zip(batch.column("html").to_pylist(), batch.column("constant").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "constant")
            .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages"))
