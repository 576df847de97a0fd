"""Quality rules with cutoffs that keep good documents, by a stated risk.

Each rule rejects a document when one measure of its text exceeds a cutoff. Labelled
documents choose the cutoffs: the strictest one of which an exact binomial bound shows
that it rejects few good documents, in each language by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.llm.text import bind, read, word_windows, words

WINDOW = 5                # words in a repeated passage
MIN_WORDS = 10            # base rule: shorter documents are rejected
MAX_REPEAT_PERCENT = 20   # base rule: words in repeated passages

FALSE_REJECTIONS = 0.02   # share of good documents that all rules together may reject
DOUBT = 0.05              # chance that this share is exceeded anywhere
# The cutoffs tried, from the mildest to the strictest.
CUTOFFS = [5.0, 3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]


def signals() -> dict[str, Column]:
    """What the learned rules look at: shares per word, higher for worse text."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / n,
        "repeats": F.col("n_repeat_words") / n,
        "repeated_lines": F.col("n_dup_lines") / n * 10,
        "exclamations": F.col("n_marks") / n,
    }


def repeated_words(text_words: Column) -> Column:
    """How many words lie in passages of WINDOW words that the text holds twice or more."""
    def starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    # only texts that repeat a passage need the passages' places
    return bind(word_windows(F.transform(text_words, lambda w: F.xxhash64(w)), WINDOW), lambda ws: F.when(
        F.size(F.array_distinct(ws)) < F.size(ws), bind(starts(ws), covered)).otherwise(F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """Add MEASURES to ``docs`` (any columns, among them text), replacing columns of those names.

    n_words; word_chars: code points in words; n_symbols: characters of ``[#*$%&|<>]``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    5-word passages found twice or more in the text; n_marks: exclamation marks. A
    null or empty text has 0 of each. All work on a text stays within its row.
    """
    kept = [c for c in docs.columns if c not in MEASURES]
    text = F.coalesce("text", F.lit(""))
    d = docs.select(*kept).withColumns({
        "_words": words(F.col("text")),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    # as a generated row, or a filter on the measures would compute them again for each use
    return d.select(*kept, F.inline_outer(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks")))))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed in logarithms so that large n do not underflow."""
    first = n * F.lit(math.log1p(-p))
    zero = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        log = acc["log"] + F.log((n - i + 1) / i) + F.lit(math.log(p) - math.log1p(-p))
        return F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, zero, add)["sum"]


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                      false_rejections: float = FALSE_REJECTIONS, doubt: float = DOUBT) -> DataFrame:
    """The strictest safe cutoff of each signal in each stratum.

    ``measured`` has doc_id, the stratum column and MEASURES; ``labels`` has doc_id
    and quality (1: good). Good documents that pass the base rules are the holdout. The allowed
    share of false rejections is split over the signals, and the doubt over signals and
    strata (Bonferroni). Within a signal the cutoffs are tested from the mildest on and
    testing stops at the first failure, which needs no further correction. Returns the
    stratum and ``cutoffs``, a map from signal to cutoff; a signal or stratum with too few
    labels has none. Documents whose labels disagree count as bad.
    """
    rules = signals()
    good = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where(F.col("quality") == 1).select("doc_id"))
    held = (measured.where(~base_failed()).join(good, "doc_id", "left_semi")
            .select(F.col(stratum).alias("stratum"), F.explode(F.map_from_arrays(
                F.array(*map(F.lit, rules)), F.array(*rules.values()))).alias("signal", "value")))
    # how many of the cutoffs, which fall, a value stays at or under
    passed = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.col("value")))
    counts = held.groupBy("stratum", "signal", passed.alias("passed")).agg(F.count("*").alias("docs"))
    # cutoff number i (from 0) rejects the documents that pass i cutoffs or fewer
    counts = counts.groupBy("stratum", "signal").agg(
        F.sum("docs").alias("n"), F.collect_list(F.struct("passed", "docs")).alias("found"))
    tries = counts.select("stratum", "signal", "n", "found", F.posexplode(
        F.array(*map(F.lit, CUTOFFS))).alias("i", "cutoff"))
    rejected = F.aggregate("found", F.lit(0).cast("long"), lambda a, x: a + F.when(
        x["passed"] <= F.col("i"), x["docs"]).otherwise(F.lit(0)))
    risk = false_rejections / len(rules)
    strata = F.count("*").over(Window.partitionBy()) / (len(CUTOFFS) * len(rules))
    tries = (tries.withColumn("k", rejected).withColumn("level", F.lit(doubt / len(rules)) / strata)
             # beyond the expected count no test can succeed, so the sum stays short
             .withColumn("safe", F.when(F.col("k") < F.col("n") * risk,
                                        _binomial_tail(F.col("k"), F.col("n"), risk) <= F.col("level"))
                         .otherwise(False)))
    in_order = Window.partitionBy("stratum", "signal").orderBy("i")
    return (tries.withColumn("holds", F.min("safe").over(in_order)).where("holds")
            .groupBy("stratum", "signal").agg(F.min("cutoff").alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff")))
                                    .alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add base_failed and kept. A document is kept if it passes the base rules and exceeds
    no certified cutoff of its stratum; a null stratum is a stratum of its own."""
    over = F.lit(False)
    for name, value in signals().items():
        over = over | F.coalesce(value > F.try_element_at("cutoffs", F.lit(name)), F.lit(False))
    kept = [c for c in measured.columns if c not in ("base_failed", "kept")]
    return (measured.join(cutoffs, measured[stratum].eqNullSafe(cutoffs["stratum"]), "left")
            .select(*kept, base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and judge every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = measure(docs).drop("text").checkpoint()
    cutoffs = certified_cutoffs(measured, read(spark, data_dir, "labels"))
    return judge(measured, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept")
