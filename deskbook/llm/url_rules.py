"""Judge URLs by pattern rules without trying every rule on every URL.

Each rule states the whole tokens that a matching URL must hold. A rule is
indexed by the rarest of them, counted over the URLs at hand. A URL's own tokens
then fetch the few rules that could match, and only those run their pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import ascii_lower, read

TOKEN_BREAK = "[^a-z0-9]+"

# Sites and sections to take or to leave out: (verdict, host, path prefix).
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Words that mark gambling, adult and pharmacy spam as a part of a host or path.
SPAM_WORDS = ["adult", "ads", "bets", "betting", "casino", "escort", "jackpot", "payday", "pills", "poker", "porn",
              "slots", "spam", "viagra", "warez", "xxx"]

RULE_SCHEMA = "rule string, pattern string, verdict string, rank int, tokens array<string>"


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def site_rule(verdict: str, host: str, path: str) -> tuple:
    """A rule for a host, its subdomains and the paths that start with ``path``.
    Longer rules rank higher."""
    host = host.lower()
    # the last piece of the prefix may go on in the URL, so it is no whole token
    whole = re.split(TOKEN_BREAK, f"{host}{path}".lower())[:-1]
    return (host + path, rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(path)}", verdict,
            len(host + path), sorted({t for t in whole if t}))


def word_rule(word: str) -> tuple:
    """Block URLs that hold a word as a token of its own. Ranks below site rules."""
    return (word, rf"(?i)(?:^|[^a-z0-9]){_quoted(word)}(?:[^a-z0-9]|$)", "block", 0, [word])


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The highest-ranking rule that matches each (host, path) of ``places``.

    ``rules`` has the columns of RULE_SCHEMA. Returns host, path, rule, verdict and
    rank, one row for each distinct place that a rule matches. A rule without
    tokens is tried on every place. Ties go to the greater rule text.
    """
    place = (places.select("host", "path").distinct()
             .withColumn("subject", F.concat("host", "path")))
    # the empty token stands for rules that name no token
    found = place.select("host", "path", "subject", F.explode(F.array_distinct(F.concat(
        F.split(ascii_lower(F.col("subject")), TOKEN_BREAK), F.array(F.lit(""))))).alias("token"))

    named = rules.select("rule", "pattern", "verdict", "rank", F.explode(
        F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    seen = (found.join(named.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("urls")))
    indexed = (named.join(seen, "token", "left")
               .groupBy("rule", "pattern", "verdict", "rank")
               .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("rarest"))
               .select("rule", "pattern", "verdict", "rank", F.col("rarest.token").alias("token")))

    return (found.join(indexed, "token").where(F.expr("subject rlike pattern"))
            .groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict", "best.rank"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule, verdict and rank to ``pages`` (any columns, among them url).

    A URL that no rule matches gets the default verdict and no rule. A null URL or
    one without ``://`` has an empty host and path. Columns of ``pages`` with the
    names of the added ones are replaced. Repeated rows stay repeated.
    """
    placed = (pages.drop("host", "path", "rule", "verdict", "rank")
              .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))
    return (placed.join(best_rules(placed, rules), ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
            .select(*placed.columns, "rule", "verdict", "rank"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by SITE_RULES, and by SPAM_WORDS where none of those fits."""
    rules = spark.createDataFrame(
        [site_rule(*r) for r in SITE_RULES] + [word_rule(w) for w in SPAM_WORDS], RULE_SCHEMA)
    judged = judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path",
                         F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict")
