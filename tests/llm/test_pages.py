"""Main texts of pages and url rules."""

from __future__ import annotations

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from flatbed.llm import articles, components, jobs, url_rules

# A page made up for this test, with everything that is no part of its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p > a {}</style></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-consent"><p>We use cookies to make this site better for every reader.</p></div>
<main><article title="a > b"><h1>The&nbsp;title</h1><p>First  paragraph &amp; a
line<br>break.<p>Second, with <b>bold</b> and a <a href="x">link</a>.
<aside><p>Read also this other story about something else entirely.</p></aside>
<script>document.write("<p>no</p>")</script><!-- <p>no</p> --><form><input><p>Your name</p></form>
<ul><li>item 1<li>item 2</ul><p>End.</p></article>
<section id="comments"><p>What a great article, I have read it twice already!</p></section></main>
<div class="sidebar"><p>Popular stories of the week and of the month and of the year.</p></div>
<footer><p>All rights reserved by the owners of this site, its staff and its friends.</p></footer></body></html>"""


def test_article_without_its_surroundings():
    want = "The title\nFirst paragraph & a line break.\nSecond, with bold and a link.\nitem 1\nitem 2\nEnd."
    assert articles.main_text(PAGE, articles.Weights()) == want


def test_content_without_an_element_of_its_own():
    page = re.sub("</?(article|main)>", "", PAGE.replace(' title="a > b"', ""))
    text = articles.main_text(page, articles.Weights())
    assert text.startswith("The title\nFirst") and text.endswith("End.")


@pytest.mark.parametrize("names", ["content has-sidebar", "elementor-widget", "widget", "search", "sidebar-right", "header"])
@pytest.mark.parametrize("bare", [False, True])
def test_names_of_elements_around_the_content(names, bare):
    page = re.sub("</?(article|main)>", "", PAGE.replace(' title="a > b"', "")) if bare else PAGE
    start, end = ("<h1>" if bare else "<article"), "<section"
    wrapped = page.replace(start, f'<div class="{names}">{start}').replace(end, f"</div>{end}")
    text = articles.main_text(wrapped, articles.Weights())
    assert text.startswith("The title\nFirst") and text.endswith("End.")
    assert text == articles.main_text(page, articles.Weights())


@pytest.mark.parametrize("page", ["", " ", "<p>", "<", "<!--", "<script>", "</p></div>", "<a <b> 'x", "<p title='"])
def test_broken_pages(page):
    assert articles.main_text(page, articles.Weights()) in ("", "<", "'x", "<p title='")


def test_page_texts(spark, documents):
    _, folder = documents
    pages = pq.read_table(os.path.join(folder, "pages.parquet")).to_pylist()
    found = {r.page_id: r for r in jobs.page_texts(spark, folder).collect()}
    for page in pages:
        inner = re.search("<article>(.*)</article>", page["html"] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", inner[1].replace("<br>", " ")) if inner else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert found[page["page_id"]].text == "\n".join(t for t in texts if t)


def plain_rule(url, rules):
    """Host, path and the longest rule that fits."""
    _, scheme, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if scheme else "").groups()
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v == "allow", h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, max(fits, default=(0, 0, None, None))[2:]


def test_url_rules(spark, documents):
    _, folder = documents
    pages = pq.read_table(os.path.join(folder, "pages.parquet"), columns=["page_id", "url"]).to_pylist()
    found = {r.page_id: r for r in jobs.url_verdicts(spark, folder).collect()}
    assert len(found) == len(pages)
    for page in pages:
        r = found[page["page_id"]]
        host, path, (rule, verdict) = plain_rule(page["url"], jobs.URL_RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_decisions_reach_other_addresses(spark):
    link = '<link href="{}" rel="canonical">'.format
    pages = [
        (1, "http://bad.test/x", None),
        (2, "http://copy.test/x", link("http://bad.test/x")),
        (3, "http://copy.test/x?utm_source=feed#top", ""),
        (4, "http://far.test/x", '<meta http-equiv="refresh" content="0; url=http://copy.test/x">'),
        (5, "http://good.test/a", link("http://bad.test/a")),
        (6, "http://also.test/a", link("http://good.test/a")),
        (7, None, link("http://bad.test/x")),
        (8, "no scheme", ""),
        (9, "HTTP://Sub.BAD.test?x/y", ""),
        (9, "http://alone.test/", ""),
    ]
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("good.test", "/", "allow")], "host string, path string, verdict string")
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, verdict string")
    found = [(r.page_id, r.rule, r.verdict) for r in url_rules.judge(rows, rules).orderBy("page_id", "url").collect()]
    assert found == [
        (1, "bad.test/", "block"), (2, None, "block"), (3, None, "block"), (4, None, "block"), (5, "good.test/", "allow"),
        (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (9, None, "allow"), (9, None, "allow"),
    ]
    assert url_rules.judge(rows.limit(0), rules).collect() == []


def test_pages_keep_every_link(spark):
    link, moved = '<link rel=canonical href="{}">'.format, '<meta http-equiv=refresh content="0; url={}">'.format
    url = "https://own.test/a/b/page?x=1#top"
    # Links as pages write them, and what a browser makes of them.
    links = {
        "http://h.test/x": "http://h.test/x",
        "//h.test/x": "https://h.test/x",
        "/x": "https://own.test/x",
        "x.html": "https://own.test/a/b/x.html",
        "../x": "https://own.test/a/x",
        "./../../../x/.": "https://own.test/x/",
        "..": "https://own.test/a/",
        "?y=2&amp;z=3": "https://own.test/a/b/page?y=2&z=3",
        "x?u=http://h.test/../y": "https://own.test/a/b/x?u=http://h.test/../y",
        "x?utm_source=feed&#38;y=1": "https://own.test/a/b/x?y=1",
        "#part": None,
        "mailto:a@h.test": None,
        "javascript:open('http://h.test/')": None,
    }
    rows = [(f"{url}{k}", form(written)) for k, written in enumerate(links) for form in (link, moved)]
    rows += [(f"{url}-both", moved("/r") + link("/c")), ("http://bare.test", link("x")), ("no scheme", link("x")), (None, link("/x")), ("http://n.test/", None)]
    found = {tuple(r) for r in url_rules.page_edges(spark.createDataFrame(rows, "url string, html string")).collect()}
    plain = "https://own.test/a/b/page?x=1"
    want = {(f"{url}{k}", to) for k, to in enumerate(links.values()) if to} | {(f"{url}{k}", plain) for k in range(len(links))}
    want |= {(f"{url}-both", to) for to in (plain, "https://own.test/r", "https://own.test/c")} | {("http://bare.test", "http://bare.test/x")}
    assert found == want


def test_known_redirects_join_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x", None), (2, "http://b.test/y?ref=1", None), (3, "http://c.test/", None)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("b.test", "/", "block")], "host string, path string, verdict string")
    edges = spark.createDataFrame([("http://a.test/x#top", "http://b.test/y#end"), (None, "http://c.test/"), ("http://c.test/", None)], "a string, b string")
    found = {r.page_id: r.verdict for r in url_rules.judge(pages, rules, edges).collect()}
    assert found == {1: "block", 2: "block", 3: "allow"}


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, 200), (300, 200), (7, 7), (500, 100)]
    found = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 1 for k in range(2, 61)} | {200: 100, 300: 100, 500: 100}
