"""URL rules found through their rarest token, against trying every rule."""

import re

from deskbook.llm import url_rules as u

URLS = [None, "", "no scheme", "http://", "https://Example.ORG/es/a?x=://y", "https://www.example.org/es", "https://example.org/en/12",
        "http://notexample.org/es/", "http://a.com/fr/x", "http://com/fr/", "http://com.net/fr/", "http://b.com/de/#x",
        "http://b.com?/de/", "http://b.com/FR/", "HTTP://x.org", "http://play-poker.net/a", "http://pokerface.net/a",
        "http://c.net/\n/casino", "http://poker.org/x", "x://y://z.org/", "http://b.com/de/", "http://b.com/de/"]


def slow(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = host.lower()
    fits = [(len(h + p), h + p, v) for v, h, p in u.SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1:] if fits else None


def test_site_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'old' AS rule")
    rules = spark.createDataFrame([u.site_rule(*r) for r in u.SITE_RULES], u.RULE_SCHEMA)
    got = {r.page_id: r for r in u.judge_urls(pages, rules).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, best = slow(url)
        assert (got[i].host, got[i].path) == (host, path)
        assert (got[i].rule, got[i].verdict) == (best or (None, "allow"))


def test_words_count_as_whole_tokens(spark):
    pages = spark.createDataFrame([(u_,) for u_ in URLS], "url string")
    rules = spark.createDataFrame([u.word_rule("poker"), u.word_rule("casino")], u.RULE_SCHEMA)
    blocked = {r.url for r in u.judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {"http://play-poker.net/a", "http://c.net/\n/casino", "http://poker.org/x"}


def test_no_rows_or_rules(spark):
    rules = spark.createDataFrame([], u.RULE_SCHEMA)
    pages = spark.createDataFrame([(x,) for x in URLS], "url string")
    assert u.judge_urls(pages, rules).where("verdict = 'allow'").count() == len(URLS)
    assert u.judge_urls(pages.where("false"), rules).count() == 0
