"""Verdicts on urls against trying every rule on every url."""

import re

import pytest

from quayside.llm import reports
from quayside.llm.url_rules import ALLOW, BLOCK, UrlRule, judge_urls

SCHEMA = "page_id long, url string, host int, verdict string"
# Made-up urls, odd ones included.
URLS = [
    "http://example.net/en/1", "http://example.net/de/1", "https://Blog.EXAMPLE.net/en/x?next=/de/", "http://example.net", "http://example.net?x=/en/",
    "http://notexample.net/en/", "http://example.network/en/", "http://example.com/DE/1", "http://example.com/de/1#top", "a://b.example.com/de/c://d.net/", "example.net/en/",
    "http://", "://net/", "http://x.org/fr/", "http://x.org/fr", "http://ex.org/shop/cart/", "http://ex.org/cart.html", "http://ex.net:80/en/", "http://ex.org/tag/ö/", "http://ÖX.org/\n/tag/", "", None,
    "http://ex.org/" + "a/" * 30_000 + "login/",
]
RULES = [
    UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/"), UrlRule(BLOCK, "example.com", "/de/"), UrlRule(ALLOW, "org", "/fr/"),
    UrlRule(BLOCK, "", "*/cart/"), UrlRule(BLOCK, "", "*/tag/*/"), UrlRule(BLOCK, "", "*login"), UrlRule(ALLOW, "ex.org", "/ca*html"),
]


def by_hand(url):
    place = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in place[1]), place[2]) if place else ("", "")
    fits = []
    for n, r in enumerate(RULES):
        if r.host and host != r.host and not host.endswith("." + r.host):
            continue
        if re.match(".*".join(map(re.escape, r.path.split("*"))), path, re.DOTALL):
            fits.append(((not r.host, -len(r.text), n), r))
    rule = min(fits, key=lambda x: x[0])[1] if fits else None
    return host, path, rule and rule.text, rule.verdict if rule else ALLOW


@pytest.mark.parametrize("at_once", [100, 3])
def test_every_url_gets_its_best_rule(spark, at_once):
    rows = [(i, u, 7, "kept out") for i, u in enumerate(URLS)] + [(0, URLS[0], 7, None), (None, URLS[1], 7, None)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES, rules_at_once=at_once)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "site_rule", "verdict"]
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in spark.createDataFrame(
        [(i, u, h, p, r, None if r is None else not r.startswith(("*", "/")), v) for i, u, *_ in rows for h, p, r, v in [by_hand(u)]], got.schema).collect())


def test_no_rows_and_no_rules(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge_urls(none, RULES).count() == 0
    one = judge_urls(spark.createDataFrame([(1, "http://a.net/", 0, "")], SCHEMA), [], default=BLOCK).first()
    assert (one.host, one.rule, one.verdict) == ("a.net", None, BLOCK)


def test_only_words_that_stand_whole_file_a_rule():
    assert UrlRule(BLOCK, "example.net", "/en/").words() == ["example", "net", "en"]
    assert UrlRule(BLOCK, "", "*/ca*/Tag/lo").words() == ["tag"]


def test_site_rules_on_pages(spark, small_dir):
    got = reports.page_verdicts(spark, small_dir)
    assert got.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    for r in got.collect():
        fits = [s for s in reports.SITE_RULES if (r.host == s.host or r.host.endswith("." + s.host)) and r.path.startswith(s.path)]
        best = max(fits, key=lambda s: len(s.text), default=None)
        assert r.rule == (best and best.text)
        assert best is None or r.verdict == best.verdict
