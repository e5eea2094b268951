"""URL rules, page text and archives against brute force on small made-up pages."""

import base64
import hashlib
from itertools import product

from rinse.llm.page_text import PageBlocks, extract_main_text
from rinse.llm.url_rules import UrlRule, judge_urls
from rinse.llm.warc import capture_histories, merge_runs, write_archive

PAGES = "page_id bigint, url string, html string"


def test_longest_rule_of_host_and_subdomains_wins(spark):
    rules = [UrlRule(*r) for r in [("net/", "block"), ("a.net/x/", "allow"), ("b.a.net/", "block"), ("a.net/x/y", "block"), ("a-b.net/", "allow")]]
    hosts = ["net", "a.net", "b.a.net", "xa.net", "a-b.net", "c.a-b.net", "A.NET", "org", ""]
    urls = [f"http://{h}{p}" for h, p in product(hosts, ["", "/", "/x/", "/x/yz", "/x?/x/y", "#/x/"])] + [None, "no address", "http://a.net/\n"]
    pages = spark.createDataFrame(list(enumerate(urls + urls[:3])), "page_id bigint, url string").selectExpr("*", "1 as host", "2 as rule")
    for size in (100, 2):  # all rules at once, and block after block
        for r in judge_urls(pages.repartition(3), rules, block_rules=size).collect():
            host, path = r["host"], r["path"]
            fits = [x for x in rules for h, _, p in [x.prefix.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
            best = max(fits, key=lambda x: len(x.prefix), default=None)
            assert (r["rule"], r["verdict"]) == ((best.prefix, best.verdict) if best else (None, "allow")), r


def test_blocks_of_a_page():
    page = """<!DOCTYPE html><title>T</title><nav><p>menu</p></nav><script>var a="</p><article>";</script><article><header><h1>Head&amp;line</h1></header>
    <p>One<br>two  <b>bold<p>Three &lt; four<div class="comments"><div>a</div>b</div><form><p>f</p></form></article><footer>end</footer>"""
    assert PageBlocks(page).text() == "Head&line\n\nOne two bold\n\nThree < four"
    assert PageBlocks("<p>no article</p><aside>x</aside> tail &am").text() == "no article\n\ntail &am"
    assert PageBlocks(None).text() == PageBlocks("").text() == ""


def test_marks_set_aside_parts_but_not_the_page():
    page = """<html class="widget"><body class="home has-sidebar"><main class="social"><article class="comment-open related"><h2 id="comment-syntax">Syntax</h2>
    <p class="notice">mind this<p>first<ul><li class="share">send<li>one<li>two</ul><div class="header-less ad-hoc">kept</div><div class="left ad">buy<p>now</div>
    <table><tr><td class="ad">x<td>cell<tr class="ad"><td>y<td>z<tr><td>last</table><dl><dt class="ad">a<dd>b</dl><section><p class="ad">gone</section>end</article></main></body></html>"""
    assert PageBlocks(page).text().split("\n\n") == ["Syntax", "first", "one", "two", "kept", "cell", "last", "b", "end"]


def test_site_template_goes_and_copies_stay(spark):
    template = "<div><p>Read our other stories</p></div>"
    rows = [(k, f"http://a.net/{k}", f"<article><p>story {k}</p>{template}</article>") for k in range(20)]
    rows += [(100 + k, f"http://b.net/{k}", "<article><p>one story</p></article>") for k in range(20)]
    rows += [(None, None, None), (7, "http://a.net/7", ""), (7, "http://a.net/7", "")]
    found = {(r["page_id"], r["url"]): r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3, "http://a.net/3"] == "story 3"
    assert found[105, "http://b.net/5"] == "one story"
    assert found[None, None] == ""
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    bodies = ["<p>ä</p>", "x\r\n\r\nWARC/1.1\r\n", "", None, "<p>ä</p>", "long " * 100_000]
    rows = [(10 - k, f"http://h{k % 2}.org/a b\n{k}", body) for k, body in enumerate(bodies)] + [(None, None, "only")]
    write_archive(spark.createDataFrame(rows, PAGES).repartition(3), str(tmp_path / "w"), "2026-01-01T00:00:00Z", file_bytes=1000)
    for size in (50_000, 2):
        found = capture_histories(spark, str(tmp_path / "w"), range_rows=size).orderBy("stretch", "place").collect()
        assert len(found) == len(rows)
        assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
        first = {}
        for page, _, body in rows:
            first[body or ""] = min(first.get(body or "", page), page) if page is not None else None
        for page, _, body in rows:
            r = next(r for r in found if r["page_id"] == page)
            data = (body or "").encode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (r["record_type"], r["refers_to"]) == (("response", None) if first[body or ""] == page else ("revisit", first[body or ""]))


def test_loser_tree_merges_any_number_of_runs():
    for runs in ([], [[]], [[3]], [[1, 4, 4], [], [2, 4], [0], [5]]):
        assert list(merge_runs(runs, order=lambda x: x)) == sorted(sum(runs, []))
