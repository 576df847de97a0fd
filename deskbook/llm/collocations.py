"""Find phrases whose words occur together far more often than apart.

Most runs of words are rare, and a count of them all would shuffle more than the corpus. So
phrases are first sifted by summaries in the way of Misra and Gries. Hashes of phrases are dealt
over partitions; each task sends its counts of a partition as one row, and these merge into a
summary that holds only so many counters. When it is full, all counters lose the same amount.
A partition with m phrases and more than m / threshold counters can't lose a phrase that occurs
as often as the threshold. What survives is marked in a bitmap, and a last pass over the texts
counts the marked phrases exactly.

A phrase is only as frequent as its parts, so words are sifted first, then pairs of the words that
survive, then longer phrases.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.llm.text import read, shuffles_removed

LONGEST = 3             # words in the longest phrase
MIN_COUNT = 10          # occurrences of a phrase
COVERED_PERCENT = 50    # a phrase goes when a longer one accounts for that much of it
BEST = 2000             # phrases reported per language

# Text that one summary stands for. Memory of a merge grows with it.
SLOT_BYTES = 8 << 20
# The bitmap of frequent phrases has this size at most. When more phrases are frequent than fit
# well, more rare ones pass and are counted; the result stays the same.
MAX_BITMAP_BYTES = 32 << 20
# Text that a task looks at in one step, and phrases that it counts before it sends them.
BLOCK_BYTES = 2 << 20
CHUNK_PHRASES = 1 << 20
# Hashes that a merge gathers before it cuts a summary; each cut makes the counts less certain.
MERGED_AT_ONCE = 4 << 20

_BREAKS = ".,;:!?\n\v\f\r"
# Lower-cases A-Z, turns breaks between pieces into full stops and tabs into spaces.
_PIECE_BYTES = bytes(ord(".") if c < 128 and chr(c) in _BREAKS else 32 if c == 9
                     else c + 32 if c < 128 and chr(c) in string.ascii_uppercase else c for c in range(256))
_GAP = re.compile(rb"[ .]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Two independent random numbers for each byte; a word's hash sums them by place.
_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 64, (2, 256), np.uint64)


class _Block(NamedTuple):
    """A stretch of text of one language; its first words may repeat the end of the one before."""
    lang: str
    text: bytes
    begins: np.ndarray
    ends: np.ndarray
    repeated: int


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Short texts put together, and long ones cut between words."""
    def cut(lang: str, text: bytes) -> Iterator[_Block]:
        at = repeated = 0
        while at < len(text):
            begins, end = [], at
            while len(begins) < LONGEST and end < len(text):
                gap = _GAP.search(text, end + BLOCK_BYTES)
                end = gap.start() if gap else len(text)
                data = np.frombuffer(text, np.uint8, end - at, at)
                edges = np.flatnonzero(np.diff((data != 32) & (data != 46), prepend=False, append=False))
                begins, ends = edges[::2], edges[1::2]
            if len(begins):
                yield _Block(lang, text[at:end], begins, ends, repeated)
            if end == len(text):
                return
            # phrases across the cut are found in the next block
            repeated = LONGEST - 1
            at += int(begins[-repeated])

    waiting: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = (text.as_py() or b"").translate(_PIECE_BYTES) + b"."
            if len(text) > BLOCK_BYTES:
                yield from cut(lang, text)
                continue
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= BLOCK_BYTES:
                yield from cut(lang, b"".join(waiting.pop(lang)))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield from cut(lang, b"".join(texts))


def _word_hashes(block: _Block, kind: int) -> np.ndarray:
    lengths = block.ends - block.begins
    data = np.frombuffer(block.text, np.uint8)
    data = data[(data != 32) & (data != 46)]
    first = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(lengths.max(), _MIX))
    place = np.arange(len(data)) - np.repeat(first, lengths)
    return (np.add.reduceat(_BYTE_HASHES[kind][data] * powers[place], first)
            + np.uint64(xxhash.xxh3_64_intdigest(block.lang)))


def _phrases(block: _Block, longest: int, kind: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: the words where a new phrase begins, and the hash at every word."""
    piece = np.cumsum(np.frombuffer(block.text, np.uint8) == 46, dtype=np.int32)[block.begins]
    own = hashes = _word_hashes(block, kind)
    for n in range(1, longest + 1):
        size = max(len(own) - n + 1, 0)
        if n > 1:
            hashes = (hashes[:size] ^ (hashes[:size] >> np.uint64(29))) * _MIX + own[n - 1:]
        new = piece[:size] == piece[n - 1:]
        new[:max(block.repeated - n + 1, 0)] = False
        yield np.flatnonzero(new), _spread(hashes)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Make every bit of a hash depend on all others; the first ones choose the partition."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the bitmap. The first bits of a hash are its place."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))


def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The first 32 bits of each hash and its count, in five bytes; larger counts take more."""
    times = (counts + 254) // 255
    small = np.full(times.sum(), 255, np.uint8)
    small[np.cumsum(times) - 1] = counts - 255 * (times - 1)
    return np.repeat((keys >> np.uint64(32)).astype(np.uint32), times).tobytes() + small.tobytes()


def _unpacked(summary: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    size = len(summary) // 5
    return np.frombuffer(summary, np.uint32, size), np.frombuffer(summary, np.uint8, size, 4 * size)


def merge_summaries(summaries: Iterable[tuple[np.ndarray, np.ndarray]],
                    counters: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge hashes and counts into at most ``counters`` of them.

    Returns them with the most that a count may lack. This is at most the sum of all counts divided
    by ``counters`` + 1, in whatever order the summaries come.
    """
    keys, counts, lost = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray, int]:
        every, place = np.unique(np.concatenate([keys, *[k for k, _ in waiting]]), return_inverse=True)
        total = np.bincount(place, np.concatenate([counts, *[n for _, n in waiting]]), len(every)).astype(np.int64)
        if len(every) <= counters:
            return every, total, lost
        # the largest counters stay, and all lose what the next one had
        least = np.partition(total, len(total) - counters - 1)[len(total) - counters - 1]
        return every[total > least], total[total > least] - least, lost + int(least)

    for summary in summaries:
        waiting.append(summary)
        size += len(summary[0])
        if size > max(counters, MERGED_AT_ONCE):
            keys, counts, lost = merged()
            waiting, size = [], 0
    return merged()


def frequent_bitmap(docs: DataFrame, length: int, known: Broadcast, slots: int, min_count: int) -> np.ndarray:
    """Mark all phrases of ``length`` words that occur ``min_count`` times, and few others.

    ``known`` marks the frequent phrases that are a word shorter. Each of the ``slots`` partitions
    holds the hashes with the same first bits and returns its own part of the bitmap.
    """
    slot_shift = np.uint64(slots.bit_length() - 1)

    def summary(hashes: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
        slot = keys >> (np.uint64(64) - slot_shift) if slots > 1 else np.zeros(len(keys), np.uint64)
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), len(keys)] if len(keys) else [0]
        parts = list(zip(cuts, cuts[1:]))
        return pa.RecordBatch.from_pydict({
            "slot": pa.array([int(slot[a]) for a, _ in parts], pa.int64()),
            "summary": pa.array([_packed(keys[a:b] << slot_shift, counts[a:b]) for a, b in parts], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for block in _blocks(batches):
            *shorter, (begins, hashes) = _phrases(block, length)
            if shorter:
                marked = _marked(known.value, shorter[-1][1])
                begins = begins[marked[begins] & marked[begins + 1]]
            waiting.append(hashes[begins])
            size += len(begins)
            if size >= CHUNK_PHRASES:
                yield summary(waiting)
                waiting, size = [], 0
        if waiting:
            yield summary(waiting)

    size = len(known.value) // slots

    def merge(table: pa.Table) -> pa.Table:
        mass = sum(int(_unpacked(x.as_buffer())[1].sum(dtype=np.int64)) for x in table["summary"])
        keys, counts, lost = merge_summaries((_unpacked(x.as_buffer()) for x in table["summary"]), mass // min_count)
        bits = np.zeros(size * 8, np.uint8)
        bits[keys[counts + lost >= min_count] >> np.uint32(32 - (size * 8).bit_length() + 1)] = 1
        return pa.table({"slot": table["slot"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    sent = _texts(docs).mapInArrow(count, "slot long, summary binary")
    bitmap = np.zeros(len(known.value), np.uint8)
    for row in sent.groupBy("slot").applyInArrow(merge, "slot long, bits binary").collect():
        bitmap[row.slot * size:(row.slot + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def count_marked(docs: DataFrame, known: Broadcast) -> DataFrame:
    """Exact counts per language of the phrases in the bitmap: lang, phrase, words, n.
    The empty phrase, of 0 words, counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _rows(block.lang, [b""], np.array([len(block.begins) - block.repeated]))
            # for each word, how many of the gaps up to it are wider than a space
            wide = np.cumsum(np.append(0, block.begins[1:] - block.ends[:-1]) > 1)
            both = zip(_phrases(block, LONGEST), _phrases(block, LONGEST, 1))
            for n, ((begins, hashes), (_, others)) in enumerate(both, 1):
                begins = begins[_marked(known.value, hashes[begins])]
                begins = begins[np.argsort(hashes[begins])]
                # phrases are equal when both of their hashes are
                first = np.flatnonzero(np.diff(hashes[begins], prepend=~hashes[begins[:1]]).astype(bool)
                                       | np.diff(others[begins], prepend=~others[begins[:1]]).astype(bool))
                named, last = begins[first], begins[first] + n - 1
                phrases = [block.text[a:b] for a, b in zip(block.begins[named].tolist(), block.ends[last].tolist())]
                for i in np.flatnonzero(wide[last] > wide[named]).tolist():
                    phrases[i] = b" ".join(phrases[i].split())
                yield _rows(block.lang, phrases, np.diff(first, append=len(begins)))

    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (_texts(docs).mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", "phrase", words.alias("words"), "n"))


def _rows(lang: str, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "lang": pa.repeat(lang, len(phrases)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
        "n": pa.array(counts, pa.int64())})


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of all phrases of up to three words that occur ``min_count`` times in
    their language, and the number of words of each language as the empty phrase."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 << (size // SLOT_BYTES).bit_length()
    # two bits a byte of text are 16 and more for each phrase that can be frequent
    bitmap = np.zeros(max(slots, min(1 << (size // 4).bit_length(), MAX_BITMAP_BYTES), 1024), np.uint8)
    context = docs.sparkSession.sparkContext
    for length in range(1, LONGEST + 1):
        known = context.broadcast(bitmap)
        bitmap = bitmap | frequent_bitmap(docs, length, known, slots, min_count)
    counts = count_marked(docs, context.broadcast(bitmap))
    return counts.where((F.col("n") >= min_count) | (F.col("words") == 0))


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: lang, phrase, words, a, l, r, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after the cut. The score is
    a * a / (l * r) in millionths.
    """
    parts = counts.where(F.col("words") > 0).select(F.col("lang"), F.col("phrase").alias("part"), F.col("n"))
    split = F.split("phrase", " ")
    cuts = counts.where(F.col("words") > 1).select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part(split, 1, F.col("k"))) \
        .withColumn("right", _part(split, F.col("k") + 1, F.col("words")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    cuts = cuts.withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r) \
        .withColumn("score", F.expr("top div bottom"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def drop_covered(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Leave out phrases that are ``percent`` of the time part of one longer phrase."""
    split = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: _part(split, at, n))))
    longer = (phrases.where(F.col("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
              .groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    covered = 100 * F.coalesce(F.col("outer"), F.lit(0)) >= percent * F.col("a")
    return phrases.join(longer, ["lang", "phrase"], "left").where(~covered).drop("outer")


def best_phrases(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The phrases of each language that stick together most.

    A null text has no words; a null language is ``und``. Phrases don't cross punctuation or line
    ends, and repeated texts count each time.
    """
    with shuffles_removed(docs.sparkSession):
        counts = phrase_counts(docs).checkpoint()
        scored = score_phrases(counts).checkpoint()
    totals = counts.where(F.col("words") == 0).select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_covered(scored) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of two and three words in each language of the documents."""
    return best_phrases(read(spark, data_dir, "documents").select("lang", "text"))
