"""URL verdicts against a plain restatement of the rules, and decisions carried over links."""

from __future__ import annotations

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from roadrisk.llm.url_filter import DEFAULT_RULES, absolute_url, judge_urls, page_links, rule_table

URLS = [
    "http://a.example.org/en/1234", "https://Example.ORG/es/5", "https://example.org/es", "http://x.org", "http://x.org?a/b",
    "http://notexample.org/en/1", "http://q.com/fr/1#top", "http://com/de/?x", "ftp://b.com/de/2", "http://b.com/DE/2",
    "http://b.net/a", "no scheme", "", None, "://", "http:///en/", "http://com./fr/", "http://b.com/en/://c.org/", "http://x.org/",
]


def plain(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = []
    for rule, verdict in DEFAULT_RULES:
        name, _, rest = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith("/" + rest):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_plain_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id bigint, url string")
    links = spark.createDataFrame([], "url string, target string")
    got = {r.page_id: tuple(r)[1:5] for r in judge_urls(pages, rule_table(spark, DEFAULT_RULES), links).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS * 2)}


def test_aliases_share_blocks_unless_one_is_allowed(spark):
    # Made-up pages: net 1-2-3 lead to a blocked page, net 5-6 to a blocked and an allowed one.
    html = {
        "http://a.net/1": '<link rel="canonical" href="http://a.net/2">',
        "http://a.net/2": '<META http-equiv=refresh content="0; url=/3">',
        "http://a.net/3": '<link href="https://b.com/de/9?x=1" rel=canonical>',
        "http://a.net/4": '<a href="http://b.com/de/9">no alias</a>',
        "http://a.net/5": '<link rel="canonical" href="//b.com/de/8">',
        "http://a.net/6": '<link rel="canonical" href="http://a.net/5"><meta http-equiv="refresh" content="0;url=http://c.org/">',
        "http://b.com/de/8": None,
    }
    rows = [(i, u, h) for i, (u, h) in enumerate(html.items())]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = judge_urls(pages, rule_table(spark, DEFAULT_RULES), page_links(pages)).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "block", "block", "allow", "allow", "allow", "block"]


def test_aliases_are_told_apart_by_their_query(spark):
    # Made-up pages: one of two views leads to a blocked page.
    rows = [
        (1, "http://a.net/view?id=7", '<link rel="canonical" href="http://b.com/de/9">'),
        (2, "http://a.net/view?id=8", "<p>another page</p>"),
        (3, "http://a.net/dir/list", '<meta http-equiv="refresh" content="0;url=../view?id=7">'),
        (4, "http://" + "x." * 3000 + "com/de/1", None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = judge_urls(pages, rule_table(spark, DEFAULT_RULES), page_links(pages)).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "block"]


def test_relative_targets_are_resolved(spark):
    bases = ["http://a.net/x/y/z?q=1", "http://a.net", "https://a.net/x/"]
    targets = ["p.html", "?id=3", "/r/../s", "../t?u=/../v", "./w", "//b.net/c", "ftp://c.net/d", "..", "../../../../e", "#top", "f/./g/"]
    pairs = [(b, t) for b in bases for t in targets]
    got = spark.createDataFrame(pairs, "url string, target string").select("url", "target", absolute_url(F.col("url"), F.col("target")).alias("full"))
    for row in got.collect():
        # An empty path and "/" are the same page.
        assert row.full.replace("net/#", "net#") == urljoin(row.url, row.target).replace("a.net?", "a.net/?"), row
    odd = spark.createDataFrame([("http://a.net/", ""), ("http://a.net/", "mailto:x@b.net")], "url string, target string")
    assert [r[0] for r in odd.select(absolute_url(F.col("url"), F.col("target"))).collect()] == [None, None]
