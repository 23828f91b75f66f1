"""Main text, archives and URL verdicts of small page tables."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import page_text, url_verdicts, warc

SCHEMA = "page_id bigint, url string, html string, text string, host string"


def _pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def _lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


@pytest.mark.parametrize("bits", [1 << 28, 4])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "MOST_BITS", bits)
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices("abcde", k=rng.randrange(12)) for _ in range(2))
        found = page_text.common_lines(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[i] in rest for i in found) and len(found) == _lcs(a, b)


def test_lines_shared_with_the_neighbour_go_unless_an_article_holds_them(spark):
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div></body>"
    rows = [(1, "http://a.org/1", plain.format("First &amp; <b>only</b>  here")), (2, "http://a.org/2", plain.format("Second")),
            (3, "http://b.org/1", "<nav>Menu</nav><article><h1>T</h1><p>Quoted</p><div class=ad>Buy</div></article><p>More</p>"),
            (4, "http://b.org/2", "<article><p>Quoted</p></article>"), (5, None, None), (6, None, "<p>No address</p>")]
    found = {r.page_id: r.text for r in page_text.main_texts(_pages(spark, rows)).collect()}
    assert found == {1: "First & only here", 2: "Second", 3: "T\nQuoted", 4: "Quoted", 5: "", 6: "No address"}


@pytest.mark.parametrize("html, text", [
    ('<div class="layout has-sidebar"><article><p>Text</p></article></div>', "Text"),
    ('<div class="layout no-sidebar"><p>Text</p></div>', "Text"),
    ('<form id=f><nav>Menu</nav><div><article><p>Text</p><div class="big ad">Buy</div><p>More</p></article></div>Send</form>', "Text\nMore"),
    ('<article><p>Text</p></article><div id="comments"><article><p>Nice</p></article></div>', "Text"),
    ("<div>The text itself</div><aside><article>Teaser</article></aside>", "The text itself"),
    ("<article><p class=notice>Note<p>Text</p><div><p class='x notice'>Note</div>More</article>Menu", "Text\nMore"),
    ("<article><ul><li class=promo>Buy<ul><li>Now</ul><li>Text</ul><ul><li class=promo>Buy</ul><p>More</article>", "Text\nMore"),
])
def test_skipped_elements_end_where_they_should(html, text):
    assert page_text.main_text(page_text.page_lines(html), None) == text


def test_cuts_of_large_hosts_change_no_text(spark, monkeypatch):
    # each section has a notice of its own
    page = "<p>Notice of section {}</p><p>Text {}</p>"
    rows = [(i, f"http://a.org/{i % 5}/{i:02d}", page.format(i % 5, i)) for i in range(100)]
    rows += [(200 + i, None, f"<p>No address {i}</p>") for i in range(30)]
    monkeypatch.setattr(page_text, "SLICE_PAGES", 8)
    found = sorted((r.page_id, r.text) for r in page_text.main_texts(_pages(spark, rows)).collect())
    # the first page of a section follows one of another section, but the host's first page is compared with the next
    assert found == [(i, f"Notice of section {i}\nText {i}" if 0 < i < 5 else f"Text {i}") for i in range(100)] + [
        (200 + i, f"No address {i}") for i in range(30)]


def test_archive_round_trip(spark, scratch):
    # a payload that looks like the archive format itself
    odd = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "y" * 100
    rows = [(1, "http://a/ b", odd), (2, None, odd), (3, "http://c", None), (4, "u", "ä" * 10), (5, "u", "ä" * 10), (None, "u", "z")]
    warc.write_archive(_pages(spark, rows), f"{scratch}/warc")
    records = warc.read_records(spark, f"{scratch}/warc")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.captured_pages(records).collect()}
    size = len(odd.encode())
    assert found == {1: (size, "response", None), 2: (size, "revisit", 1), 3: (0, "response", None),
                     4: (20, "response", None), 5: (20, "response", None)}
    digests = {r.page_id: r.payload_digest for r in warc.captured_pages(records).collect()}
    assert digests[1] == digests[2]
    capture = warc.assemble_captures(records).where(F.col("response.record_id") == "<urn:page:1:response>").first()
    assert bytes(capture.response.payload).decode() == odd and capture.request.concurrent_to == capture.response.record_id


def test_records_of_gzip_members_and_plain_files_are_equal():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert list(warc.parse_records(record * 2)) == list(warc.parse_records(gzip.compress(record) * 2))


def test_rules_come_first_and_links_decide_the_rest(spark):
    link = '<a class="x" href="{}">there</a>'.format
    rows = [(1, "http://X.Bad.net/a?q", ""), (2, "http://links.com/", link("https://x.bad.net/b")),
            (3, "http://good.org/fr/1", link("//friend.com/")), (4, "http://friend.com", ""), (5, None, None), (6, "no address", ""),
            (7, "http://good.org/en", ""), (8, "http://bad.net", ""), (9, "http://more.com/", link("http://no-page.net/"))]
    rules = [("block", "net", "/"), ("allow", "org", "/fr/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts.judge_urls(_pages(spark, rows), rules).collect()}
    assert found == {
        1: ("x.bad.net", "/a", "net/", "block"), 2: ("links.com", "/", None, "block"),
        3: ("good.org", "/fr/1", "org/fr/", "allow"), 4: ("friend.com", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("good.org", "/en", None, "allow"), 8: ("bad.net", "", None, "block"),
        9: ("more.com", "/", None, "block")}


def test_all_hosts_that_link_to_a_blocked_one_are_blocked(spark):
    link = '<a href="http://{}/">there</a>'.format
    rows = [(i, f"http://h{i}.com/", link("bad.net")) for i in range(4)] + [
        (9, "http://mixed.com/", "".join(link(f"h.{i}.org") for i in range(9)) + link("bad.net"))]
    found = {r.page_id: r.verdict for r in url_verdicts.judge_urls(_pages(spark, rows), [("block", "net", "/")]).collect()}
    assert found == {0: "block", 1: "block", 2: "block", 3: "block", 9: "allow"}


def test_scores_are_those_of_the_linear_equations(spark):
    rng = np.random.default_rng(4)
    n = 12
    # a ring, so that scores go round, and some chords
    edges = {(i, (i + 1) % n) for i in range(n)} | {tuple(map(int, rng.integers(0, n, 2))) for _ in range(15)}
    edges = sorted((a, b) for a, b in edges if a != b)
    share = {a: 1 / sum(x == a for x, _ in edges) for a, _ in edges}
    links = spark.createDataFrame([(str(a), str(b), share[a]) for a, b in edges], "source string, target string, share double")
    found = {r.host: r.score for r in url_verdicts.spread(links, spark.createDataFrame([("3",), ("7",)], "host string")).collect()}
    passed = np.zeros((n, n))
    for a, b in edges:
        passed[b, a] = share[a]
    seeds = np.isin(np.arange(n), [3, 7]) * (1 - url_verdicts.DAMPING)
    exact = np.linalg.solve(np.eye(n) - url_verdicts.DAMPING * passed, seeds)
    assert max(abs(found.get(str(i), 0.0) - exact[i]) for i in range(n)) < 10 * url_verdicts.TOLERANCE


def test_pages_without_the_end_of_their_head_and_pages_in_a_form(spark):
    rows = [(1, "http://a/1", "<html><head><title>x</title><meta charset=utf-8><body><p>Text</p></body></html>"),
            (2, "http://b/1", "<body><form><nav>Menu</nav><p>First</p><input><p>Second</p></form></body>"),
            (3, "http://c/1", "<body><form><label>Name</label><input></form></body>"),
            (4, "http://d/1", "<body><p>Text</p><form><p>Search</p><input></form></body>")]
    found = {r.page_id: r.text for r in page_text.main_texts(_pages(spark, rows)).collect()}
    assert found == {1: "Text", 2: "First\nSecond", 3: "", 4: "Text"}


def test_empty_tables(spark, scratch):
    none = _pages(spark, [])
    assert page_text.main_texts(none).count() == 0
    assert url_verdicts.judge_urls(none, [("block", "net", "/")]).count() == 0
    warc.write_archive(none, f"{scratch}/none")
    assert warc.captured_pages(warc.read_records(spark, f"{scratch}/none")).count() == 0
