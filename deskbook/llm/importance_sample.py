"""Draw the documents of a corpus that look most like a target text, at random but by weight.

Words and short runs of words fall into a fixed number of buckets. A bucket that is more common
in the target than in the corpus raises the weight of the documents that hold its words. Random
noise of the Gumbel distribution on top of the weights makes the highest scores a sample without
replacement.

The k-th best score is found without a sort of all documents: random pivots split the scores, one
count per split tells between which two pivots the k-th lies, and the search goes on there. Only
the documents drawn are sorted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.ordering import with_global_position
from deskbook.llm.text import read

BUCKETS = 10_000
LONGEST_RUN = 1      # words in the longest feature
FEWEST_WORDS = 20    # shorter documents are never drawn
DRAWN_PERCENT = 10
SEED = 2024
PIVOTS = 31          # each count narrows the search to about one part in 32

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(c if c > 127 or chr(c) in string.ascii_lowercase + string.digits
                    else c + 32 if chr(c) in string.ascii_uppercase else 32 for c in range(256))


def _features(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of up to ``longest`` words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one row per bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(_features(text, longest)[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight, in thousandths."""
    there, here = (counts.astype(float) for counts in (target, corpus))
    ratio = (there + 1) * (here.sum() + BUCKETS) / ((here + 1) * (there.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document, and ``tie``, a hash of its text."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, buckets = _features(text, longest)
            rows.append((n, len(buckets), gains[buckets].sum()))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w"), F.xxhash64("text").alias("tie")) \
        .select("doc_id", "w.*", "tie")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the seed and the document's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


class Cut(NamedTuple):
    """The k-th smallest key, and how many rows with just this key are among the first k."""
    key: Row
    equal: int


def _literal(df: DataFrame, key: Row) -> Column:
    kinds = df.schema["key"].dataType
    return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in kinds])


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> Cut | None:
    """The k-th smallest struct ``key``, counted from 1; None if there are fewer.

    ``keys`` is read twice a round and should be stored. Keys may repeat.
    """
    inside, rank, turn = keys, k, 0
    while True:
        turn += 1
        # rows in the order of a hash are a random choice that a rerun repeats
        chosen = inside.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()
        if not chosen:
            return None
        marks = F.array_sort(F.array_distinct(F.array(*[_literal(keys, r.key) for r in chosen])))
        split = inside.select("key", marks.alias("marks")).select(
            F.size(F.filter("marks", lambda m: m < F.col("key"))).alias("above"),
            F.array_contains("marks", F.col("key")).alias("equal"))
        counts = {(r.above, not r.equal): r.n
                  for r in split.groupBy("above", "equal").agg(F.count(F.lit(1)).alias("n")).collect()}
        ordered = keys.sparkSession.range(1).select(F.explode(marks).alias("key")).collect()
        # rows between two pivots come before those that equal the upper one
        for place in range(len(ordered) + 1):
            between = counts.get((place, True), 0)
            if rank <= between:
                if place:
                    inside = inside.where(F.col("key") > _literal(keys, ordered[place - 1].key))
                if place < len(ordered):
                    inside = inside.where(F.col("key") < _literal(keys, ordered[place].key))
                break
            rank -= between
            same = counts.get((place, False), 0)
            if rank <= same:
                return Cut(ordered[place].key, rank)
            rank -= same
        else:
            return None


def draw_best(scored: DataFrame, order: list[Column], can_be_drawn: Column, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Add ``rank`` from 1 to the best ``percent`` of the rows that can be drawn; others have none.

    ``order`` gives columns to sort by, smallest first. ``scored`` is read many times and should
    be stored.
    """
    keyed = scored.withColumn("key", F.when(can_be_drawn, F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])))
    keys = keyed.where(F.col("key").isNotNull()).select("key")
    k = keys.count() * percent // 100
    cut = kth_key(keys, k) if k else None
    if cut is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    taken = F.coalesce(F.col("key") <= _literal(keys, cut.key), F.lit(False))
    # more rows than k when some equal the last one
    ranked = with_global_position(keyed.where(taken), [F.col("key")], "rank") \
        .withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(keyed.where(~taken).withColumn("rank", F.lit(None).cast("long"))).drop("key")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a tenth of them.

    A null or empty text has weight 0 and is never drawn. Of equal scores, the smaller doc_id is
    drawn first, and rows that share an id are told apart by their text. Rows that are equal
    altogether are drawn one by one. The same rows give the same draw on every run.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read(spark, data_dir, "benchmark")))
    scored = weighted(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))).checkpoint()
    drawn = draw_best(scored, [-F.col("score"), F.col("doc_id"), F.col("tie")], F.col("n_words") >= FEWEST_WORDS)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
