"""Main text of web pages by comparing neighbouring pages of a site.

Pages of one host are ordered by URL path, and each is compared with the
page before it.  Their text lines are aligned by longest common subsequence;
lines that both have are the site's, not the page's, and go.  Markup that
names its purpose settles the rest: an article element holds the main text
and keeps its lines even if another page quotes them; menus, footers, adverts
and the like never belong to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import HOT_GROUPS, text_of
from rosterflow.llm.url_verdicts import host_of, path_of

# Elements that are never main text.  A head needs no entry: it has no text of its own, and its end tag may be missing.
SKIPPED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Elements whose content is no markup.
RAW = "script|style|noscript|template|textarea|iframe|svg|title"
# Elements that do not break a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
# Slices of a large host hold about this many pages, or a thousandth of all pages if that is more.
SLICE_PAGES = 100
# So many addresses are drawn for each slice; every such one of a host in order is a cut.
DRAWN_PER_SLICE = 8
# Bits of alignment state kept at once.
MOST_BITS = 1 << 28
CUTS = "array<struct<path:string,id:bigint>>"
MAIN = {"article", "main"}
# A form with a paragraph or heading can be a wrapper of the page.
WRAPPING_FORM = re.compile(r"<form\b.*<(?:p|h[1-6])\b", re.I | re.S)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be missing, with the elements whose start ends them.
ENDED_BY = {"li": {"li"}, "p": {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}}
LISTS = ("ul", "ol", "menu")
# Whole names in class, id or role that mark an element as no main text.
PURPOSE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*\s)?)?(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|"""
    r"""consent|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|"""
    r"""sidebar|social|sponsored|subscribe|toolbar|widget)(?![^\s"'>/])""", re.I)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.I | re.S)


@dataclass
class PageLines:
    """Text lines of a page in order: those of its main element, and those whose place is open."""

    has_main: bool = False
    lines: list[str] = field(default_factory=list)
    in_main: list[bool] = field(default_factory=list)
    skipped: list[bool] = field(default_factory=list)


def page_lines(source: str, skipped_elements: Set[str] = frozenset(SKIPPED)) -> PageLines:
    """Split a page into lines of text, one per block, with character references decoded.

    A main element inside a skipped one counts if no other main element has
    text and it holds more than the rest of the page: the skipped element is
    then a wrapper of the page, and not, say, a list of comments or teasers
    that are articles themselves.  A form is also a wrapper if the page has no
    text outside it.
    """
    page, parts = PageLines(), []
    main = 0
    skip_tag, opened = "", Counter()  # the skipped element, and the elements open in it
    wrappers: list[tuple[str, Counter, int]] = []  # skipped elements around the current main element
    wrapped: list[int] = []

    def end_line() -> None:
        if line := " ".join(html.unescape("".join(parts)).split()):
            page.lines.append(line)
            page.in_main.append(main > 0)
            page.skipped.append(bool(skip_tag))
            if wrappers:
                wrapped.append(len(page.lines) - 1)
        parts.clear()

    at = 0
    for token in TOKEN.finditer(source):
        if token.start() > at:
            parts.append(source[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        closing = bool(token[2])
        end_line()
        if skip_tag in ENDED_BY and tag != skip_tag * closing and (
                not opened[tag] if closing else tag in ENDED_BY[skip_tag] and not any(opened[t] for t in LISTS)):
            skip_tag = ""  # by the next element or the end of its parent
        if skip_tag:
            if tag in MAIN and not closing:
                wrappers.append((skip_tag, opened, main))
                skip_tag, main = "", 1
            elif not closing:
                opened[tag] += tag not in VOID
            elif opened[tag]:
                opened[tag] -= 1
            elif tag == skip_tag:
                skip_tag = ""
        elif tag in MAIN:
            main = max(0, main + (-1 if closing else 1))
            page.has_main |= not closing and not wrappers
            if wrappers and not main:
                skip_tag, opened, main = wrappers.pop()
        elif not closing and tag not in VOID and tag not in ("html", "body") and (
                tag in skipped_elements or tag == "header" and not main or PURPOSE.search(token[4])):
            skip_tag, opened = tag, Counter()
    parts.append(source[at:])
    end_line()
    if wrapped:
        within = set(wrapped)
        others = [i for i, skipped in enumerate(page.skipped) if not skipped and i not in within]
        if any(page.in_main[i] for i in others) or sum(len(page.lines[i]) for i in others) >= sum(
                len(page.lines[i]) for i in wrapped if not page.skipped[i]):
            for i in wrapped:
                page.in_main[i], page.skipped[i] = False, True
    if "form" in skipped_elements and page.lines and all(page.skipped) and WRAPPING_FORM.search(source):
        return page_lines(source, skipped_elements - {"form"})
    return page


def main_text(page: PageLines, neighbour: PageLines | None) -> str:
    """The page's main lines: what the neighbour does not share and no markup rules out."""
    open_ = [i for i, inside in enumerate(page.in_main) if not inside]
    shared = set()
    if neighbour and not page.has_main:
        others = [line for line, inside in zip(neighbour.lines, neighbour.in_main) if not inside]
        shared = {open_[i] for i in common_lines([page.lines[i] for i in open_], others)}
    return "\n".join(line for i, line in enumerate(page.lines)
                     if not page.skipped[i] and i not in shared and (page.in_main[i] or not page.has_main))


def common_lines(a: Sequence[str], b: Sequence[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Works on whole rows of the alignment table as bits of one integer; a
    large table is halved first, so memory stays bounded.
    """
    in_a, in_b = set(a), set(b)
    places = [i for i, line in enumerate(a) if line in in_b]
    return [places[i] for i in _aligned([a[i] for i in places], [line for line in b if line in in_a])]


def _aligned(a: list[str], b: list[str]) -> list[int]:
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > MOST_BITS:
        half = len(a) // 2
        before = _lengths(a[:half], b)
        after = _lengths(a[:half - 1:-1], b[::-1])[::-1]
        cut = int((before + after).argmax())
        return _aligned(a[:half], b[:cut]) + [half + i for i in _aligned(a[half:], b[cut:])]
    rows = list(_rows(a, b))
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> (j - 1) & 1:
                found.append(i)
                j -= 1
    return found[::-1]


def _rows(a: Sequence[str], b: Sequence[str]) -> Iterator[int]:
    """For each start of ``a``, the places of ``b`` that do not lengthen the common subsequence, as bits."""
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    yield row
    for line in a:
        matches = row & where.get(line, 0)
        row = (row + matches | row - matches) & full
        yield row


def _lengths(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each start of ``b``."""
    *_, last = _rows(a, b)
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[:len(b)].astype(np.int64))])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and URL columns, ``text`` and ``n_chars``.

    NULL html gives an empty text.  A page that is alone on its host is
    judged by its markup only, and so is one without a host.  A page that is first on its host is
    compared with the next one.  Repeated rows stay.

    Hosts with many pages are cut into slices of consecutive paths.  The page
    at a cut goes to both slices: it ends the first, and is only the
    neighbour of the next page in the second.  So cuts change no text.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), url.cast("string").alias("url"), host_of(url).alias("host"),
                        path_of(url).alias("path"), text_of(html_col).alias("html"))
    key, cuts = F.struct("path", "id"), F.coalesce("cuts", F.array().cast(CUTS))
    part = F.size(F.filter(cuts, lambda cut: cut <= key))
    places = F.when(F.array_contains(cuts, key), F.array(_place(part - 1, False), _place(part, True))).otherwise(
        F.array(_place(part, False)))
    dealt = (rows.join(F.broadcast(_host_cuts(rows.select("host", "path", "id"))), "host", "left")
             .select("id", "url", "host", "path", "html", F.inline(places))
             .repartition("host", "slice").sortWithinPartitions("host", "slice", "path", "id"))
    return dealt.mapInArrow(_texts, "id bigint, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))


def _place(part: Column, neighbour_only: bool) -> Column:
    return F.struct(part.alias("slice"), F.lit(neighbour_only).alias("neighbour_only"))


def _host_cuts(keys: DataFrame) -> DataFrame:
    """``host`` and ``cuts`` of large hosts: the pages that begin a new slice, never a host's first page.

    About ``DRAWN_PER_SLICE`` thousand addresses at most reach Spark's driver.
    """
    sizes = keys.groupBy("host").count()
    slice_pages = max(SLICE_PAGES, (sizes.agg(F.sum("count")).first()[0] or 0) // HOT_GROUPS)
    # a host above this size has at least a thousandth of all pages or 100 of under 100,000: a thousand hosts at most
    large = sizes.where(F.col("count") > slice_pages).select("host")
    drawn: dict[str, list[tuple[str, int]]] = {}
    draw = F.pmod(F.xxhash64("path", "id"), F.lit(max(1, slice_pages // DRAWN_PER_SLICE))) == 0
    for host, path, page_id in keys.where(draw & F.col("id").isNotNull()).join(
            F.broadcast(large), "host", "left_semi").distinct().collect():
        drawn.setdefault(host, []).append((path, page_id))
    cuts = [(host, sorted(found)[DRAWN_PER_SLICE::DRAWN_PER_SLICE]) for host, found in drawn.items()]
    return keys.sparkSession.createDataFrame(cuts, f"host string, cuts {CUTS}")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come in the order of hosts, slices and paths."""
    before: tuple | None = None
    waiting: tuple | None = None  # the first page of a slice, until its neighbour is known

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))], ["id", "url", "text"])

    for batch in batches:
        rows = []
        for page_id, url, host, part, neighbour_only, source in zip(*(
                batch.column(c).to_pylist() for c in ("id", "url", "host", "slice", "neighbour_only", "html"))):
            page, site = page_lines(source), (host, part)
            same_site = before is not None and before[0] == site and host != ""
            if waiting:
                rows.append((*waiting[:2], main_text(waiting[2], page if same_site else None)))
                waiting = None
            if same_site and not neighbour_only:
                rows.append((page_id, url, main_text(page, before[1])))
            elif not neighbour_only:
                waiting = (page_id, url, page)
            before = (site, page)
        if rows:
            yield finished(rows)
    if waiting:
        yield finished([(*waiting[:2], main_text(waiting[2], None))])
