"""Find benchmark questions in documents, also with other names and numbers.

Texts become templates: numbers, names and units turn into typed placeholders. Windows
of eight template words are hash-joined with those of the benchmark. Numbers and units may
differ in every place. Names must map one to one: a question whose Ann became Bob everywhere
is found, one whose Ann became two people is not. Where Ann stays but for some mentions, only
the windows with those are left out. The words themselves are matched besides, so a copy word
for word is found in capitals, too, and if it is short or consists of numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import read, word_windows, words

WINDOW = 8
MIN_SHARE = 0.2            # of an item's windows that a document must hold
MIN_EXACT = 0.6            # of an item's windows: more, word for word, is a copy whatever its names are
MIN_WORDS = 4              # shorter items are everyday phrases
BLOCK_WINDOWS = 1_000_000  # benchmark windows held in memory at once, about 100 MB

# Units of measure and money that may follow a number.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "tons", "ml", "l",
         "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "percent", "cents", "dollars", "euros", "pounds"]

# A capitalised word within a sentence; the mark is a private-use character.
MARK = "\ue000"
NAME = r"\p{Lu}(?<=[\p{Ll}\p{N},;] \p{Lu})[\p{L}\p{N}'’-]*"
NUMBER = r"(?<!\S)\p{N}\S*"
SLOTS = [MARK, "0", "0u"]


def template_words(text: Column) -> tuple[Column, Column]:
    """(values, template) of a text: arrays of one length, word by word. Both are lower-case
    and without punctuation; the template has ``\\ue000`` for names, 0 for numbers and 0u for units."""
    marked = F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit("")), NAME, MARK + "$0")
    clean = F.lower(F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}\s{MARK}]+", ""))
    slots = F.regexp_replace(F.regexp_replace(clean, rf"{MARK}\S*", MARK), NUMBER, "0")
    slots = F.regexp_replace(slots, rf"(?<=(?<!\S)0 )(?:{'|'.join(UNITS)})(?!\S)", "0u")
    return words(F.replace(clean, F.lit(MARK), F.lit(""))), words(slots)


def hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def with_windows(texts: DataFrame, *keys: str) -> DataFrame:
    """Each window of eight words: at, window (of the template) and exact (of the words themselves)."""
    values, template = template_words(F.col("text"))
    both = F.zip_with(word_windows(hashed(F.col("template")), WINDOW), word_windows(hashed(F.col("values")), WINDOW),
                      lambda t, e: F.struct(t.alias("window"), e.alias("exact")))
    texts = texts.select(*keys, values.alias("values"), template.alias("template"))
    # the outer form, or the optimizer computes the windows twice, once to see if there are any
    return (texts.select(*keys, "values", "template", F.posexplode_outer(both).alias("at", "both"))
            .select(*keys, "values", "template", "at", "both.*"))


def short_windows(texts: DataFrame, length: int, *keys: str) -> DataFrame:
    """Each run of ``length`` words: values, at and window."""
    values = template_words(F.col("text"))[0]
    return texts.select(*keys, values.alias("values")).select(
        *keys, "values", F.posexplode_outer(word_windows(hashed(F.col("values")), length)).alias("at", "window"))


def benchmark_windows(benchmark: DataFrame, short: list[int]) -> DataFrame:
    """Each item's windows: item_id, item_at, window, slots (offset, value and whether it is a
    name), exact (the words themselves match), templated, item_windows and item_templates.

    Templates of which more than half is placeholders say too little and are left out; the exact
    words of each window are there besides. Items of the ``short`` lengths are one window.
    """
    w = with_windows(benchmark, "item_id").where("window is not null").withColumnRenamed("at", "item_at")
    in_window = F.transform(F.slice("template", F.col("item_at") + 1, WINDOW), lambda t, k: F.when(
        t.isin(*SLOTS), F.struct(k.alias("offset"), F.get("values", F.col("item_at") + k).alias("value"),
                                  (t == MARK).alias("name"))))
    w = w.select("item_id", "item_at", "window", "exact", F.filter(in_window, lambda s: s.isNotNull()).alias("slots"))
    templates = w.where(F.size("slots") <= WINDOW // 2).select(
        "item_id", "item_at", "window", "slots", (F.size("slots") == 0).alias("exact"), F.lit(True).alias("templated"))
    no_slots = F.slice("slots", 1, 0).alias("slots")
    w = templates.unionAll(w.where(F.size("slots") > 0).select(
        "item_id", "item_at", "exact", no_slots, F.lit(True), F.lit(False)))
    for length in short:
        whole = short_windows(benchmark, length, "item_id").where(F.size("values") == length)
        w = w.unionAll(whole.select("item_id", "at", "window", F.array().cast(templates.schema["slots"].dataType),
                                    F.lit(True), F.lit(False)))
    totals = w.groupBy(F.col("item_id").alias("id")).agg(
        F.countDistinct("item_at").alias("item_windows"),
        F.countDistinct(F.when(F.col("templated"), F.col("item_at"))).alias("item_templates"))
    return w.distinct().join(totals, F.col("item_id").eqNullSafe(F.col("id"))).drop("id")


def short_lengths(benchmark: DataFrame) -> list[int]:
    """The lengths in words of items with fewer words than a window, MIN_WORDS at least."""
    n = benchmark.select(F.size(template_words(F.col("text"))[0]).alias("n"))
    return sorted(r.n for r in n.where(F.col("n").between(MIN_WORDS, WINDOW - 1)).distinct().collect())


def find_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Which documents hold which benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Returns doc_id, text_hash,
    item_id, windows (found), item_windows and reworded (a value differs). A copy word for word is found
    in any case and whatever it consists of; items of fewer than eight words are found only so, and those of
    fewer than four match nothing, like null texts. Repeated rows give one result. The benchmark is held
    in memory in blocks of BLOCK_WINDOWS, so its size is bounded; each block sees all documents.
    """
    short = short_lengths(benchmark)
    bench = benchmark_windows(benchmark, short).checkpoint()
    blocks = math.ceil(bench.count() / BLOCK_WINDOWS) or 1
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = with_windows(docs, "doc_id", "text_hash")
    # without placeholders both are the same
    either = F.array("window", F.when(F.col("exact") != F.col("window"), F.col("exact")))
    texts = texts.select("doc_id", "text_hash", "values", "at", F.explode(either).alias("window"))
    for length in short:
        texts = texts.unionByName(short_windows(docs, length, "doc_id", "text_hash"))
    hits = None
    for b in range(blocks):
        part = F.broadcast(bench.where(F.pmod("window", F.lit(blocks)) == b))
        found = texts.join(part, "window").select(
            "doc_id", "text_hash", "item_id", "item_windows", "item_templates", "item_at", "exact", "templated",
            (F.col("at") - F.col("item_at")).alias("shift"),
            F.transform("slots", lambda s: F.struct(
                s["value"].alias("item"), F.get("values", F.col("at") + s["offset"]).alias("doc"), s["name"].alias("name"))).alias("pairs"))
        hits = found if hits is None else hits.unionAll(found)
    # one shift is one copy of the item
    copies = hits.groupBy("doc_id", "text_hash", "item_id", "item_windows", "item_templates", "shift").agg(
        F.collect_set(F.struct("item_at", "pairs", "exact", "templated")).alias("found"))
    exact = F.array_distinct(F.filter("found", lambda w: w["exact"])["item_at"])
    names = F.array_distinct(F.filter(F.flatten(F.col("found")["pairs"]), lambda p: p["name"]))
    copies = (copies.withColumn("whole", F.size(exact) >= MIN_EXACT * F.col("item_windows"))
              .withColumn("changed", F.filter(names, lambda p: p["item"] != p["doc"]))
              .withColumn("same", F.filter(names, lambda p: p["item"] == p["doc"])["item"]))
    one_to_one = ((F.size(F.array_distinct(F.col("changed")["item"])) == F.size("changed"))
                  & (F.size(F.array_distinct(F.col("changed")["doc"])) == F.size("changed")))

    def conflicts(p: Column) -> Column:
        return (p["name"] & (p["item"] != p["doc"])
                & (F.array_contains("same", p["item"]) | F.array_contains("same", p["doc"])))

    return (copies.where(F.col("whole") | one_to_one)
            .withColumn("found", F.filter("found", lambda w: (F.col("whole") | w["templated"])
                                          & ~F.exists(w["pairs"], conflicts)))
            .groupBy("doc_id", "text_hash", "item_id", "item_windows", "item_templates")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list(F.col("found")["item_at"])))).alias("windows"),
                 F.max("whole").alias("whole"),
                 F.max(F.exists(F.flatten(F.col("found")["pairs"]), lambda p: p["item"] != p["doc"])).alias("reworded"))
            .where(F.col("whole") | ((F.col("windows") > 0) & (F.col("windows") >= min_share * F.col("item_templates"))))
            .select("doc_id", "text_hash", "item_id", "windows", "item_windows", "reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item. All columns stay."""
    held = (find_items(docs, benchmark).select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"))
            .distinct())
    return docs.join(held, F.col("doc_id").eqNullSafe(F.col("in_doc"))
                     & F.xxhash64("text").eqNullSafe(F.col("in_text")), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and the benchmark item that it holds."""
    found = find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "windows", "item_windows", "reworded")
