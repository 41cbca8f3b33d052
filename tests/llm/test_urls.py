from __future__ import annotations

import re

import pytest

from shopmarts.llm import queries, url_filter
from tests.llm.conftest import table

URLS = [
    None, "", "no scheme", "http://A.Net/x", "http://net/en/", "http://x.example.net/en/1", "http://example.net/EN/1", "http://example.net?/en/",
    "ftp://example.com/de/a?b#c", "https://notexample.com/de/", "https://a.org/fr/casino", "http://x.com/casino", "http://x.com/casinos",
    "http://cheap-pills.com/", "http://free.com/free", "http://x.com/FREE_bets", "a://b://c/d", "http://x.org\n/fr/",
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in queries.URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, queries.URL_RULES).collect():
        assert (r.judged["host"], r.judged["path"], r.judged["rule"]) == plain(r.url), r.url


def test_vocabulary_counts_distinct_terms_that_stand_alone(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    verdict = {r.url: r.judged["verdict"] for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert verdict["https://a.org/fr/casino"] == "allow"  # a rule goes before the vocabulary
    assert verdict["http://x.com/casino"] == "block" and verdict["http://x.com/casinos"] == "allow"
    assert verdict["http://cheap-pills.com/"] == "block" and verdict["http://x.com/FREE_bets"] == "block"
    assert verdict["http://free.com/free"] == "allow"  # one soft term, twice
    assert verdict[None] == "allow"


def plain_hits(url, terms):
    """Each term looked for on its own."""
    return sum(re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", (url or "").lower()) is not None for t in terms)


def test_every_page_has_the_terms_that_single_searches_find(spark, small):
    words = url_filter.read_vocabulary()
    made = spark.createDataFrame([(-i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    rows = url_filter.judge_urls(table(spark, small, "pages").select("page_id", "url").union(made), queries.URL_RULES).collect()
    assert any(r.judged["strict"] for r in rows) and any(r.judged["soft"] for r in rows)
    for r in rows:
        assert (r.judged["strict"], r.judged["soft"]) == (plain_hits(r.url, words.strict), plain_hits(r.url, words.soft)), r.url
        assert (r.judged["host"], r.judged["path"], r.judged["rule"]) == plain(r.url)


def test_vocabulary_from_a_table_and_clashing_columns(spark):
    terms = spark.createDataFrame([("Foo", "strict", "en"), ("bar", "soft", "de"), ("baz", "soft", "en"), (None, "soft", "en")], "term string, kind string, lang string")
    words = url_filter.vocabulary_in(terms)
    assert words == (("foo",), ("bar", "baz")) and url_filter.vocabulary_in(terms, ["de"]) == ((), ("bar",))
    pages = spark.createDataFrame([("http://a.com/foo", 1, 2, 3), ("http://bar.com/baz", 4, 5, 6), ("http://a.com/casino", 7, 8, 9)], "url string, _hits int, _at int, _rule int")
    rows = url_filter.judge_urls(pages, queries.URL_RULES, words).collect()
    assert [(r._hits, r._at, r._rule, r.judged["verdict"]) for r in rows] == [(1, 2, 3, "block"), (4, 5, 6, "block"), (7, 8, 9, "allow")]
    with pytest.raises(ValueError):
        url_filter.vocabulary_in(terms.withColumn("kind", terms.lang))


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES).count() == 0
