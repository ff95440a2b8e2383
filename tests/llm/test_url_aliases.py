"""Aliases of pages. All addresses are made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlight.llm.url_filter import judge_urls, links_named, resolved


def test_queries_tell_pages_apart(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.org/view?id=1", link.format("//bad.net/x")), (2, "http://a.org/view?id=2", ""),
             (3, "http://a.org/b/c", link.format("../view?x=1&amp;id=3")), (4, "http://a.org/view?x=1&id=3#top", link.format("http://bad.net/")),
             (5, "http://a.org/view/?id=1", ""), (6, "http://a.org/view", "")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 3, 4, 5} and len(got) == 6


def test_relative_links(spark):
    want = {"//b.org/x": "https://b.org/x", "/x": "https://a.org/x", "x?q=/../": "https://a.org/d/e/x?q=/../", "?p=2": "https://a.org/d/e/f?p=2",
            "../x/": "https://a.org/d/x/", "./": "https://a.org/d/e/", "../../../x": "https://a.org/x", "http://b.org": "http://b.org"}
    rows = spark.createDataFrame([(k,) for k in want], "link string")
    got = rows.select("link", resolved(F.col("link"), F.lit("https://a.org/d/e/f?q=1/2#g"))).collect()
    assert dict(map(tuple, got)) == want
    root = spark.range(1).select(resolved(F.lit("x"), F.lit("http://a.org"))).first()[0]
    assert root == "http://a.org/x"


def test_links_of_odd_pages_in_one_search(spark):
    pages = {"<LINK\nhref=/a REL='Canonical'>": ("/a", ""), "<linked rel=canonical href=/a>": ("", ""), "": ("", ""), None: (None, None),
             "<meta x <link rel=canonical href=/b": ("/b", ""), "<link rel=canonical><link href=/c>": ("", ""),
             "<link rel=canonicals href=/d><p><link href=/e rel=canonical><link rel=canonical href=/f>": ("/e", ""),
             "<meta http-equiv=refresh content='5;url=/g'><link rel=canonical href=/h>": ("/h", "/g")}
    for url in ("http://a.org/x//?q", None):
        table = spark.createDataFrame([(url, html) for html in pages] * 2, "url string, html string")
        links = links_named(table, "url", "html")
        own = url and "http://a.org/x?q"
        want = [(url, to) for html in pages for to in (own, *pages[html])] * 2
        assert Counter(map(tuple, links.collect())) == Counter(want)
        assert links._jdf.queryExecution().optimizedPlan().toString().count("(html#") == 1
