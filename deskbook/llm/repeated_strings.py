"""Cut out of a corpus every string of 200 bytes that stands in it more than once.

Strings are compared as in a suffix array that is merged from shards, but no task holds the whole
corpus. Each 200-byte window of a text has an anchor: of all runs of 24 bytes in it, the one with
the smallest hash. Equal windows have equal anchors, and neighbours mostly share theirs, so a text
falls into stretches of one anchor each. A stretch whose anchor occurs nowhere else has no repeats
and is left alone. The others are dealt over groups by their anchor, each different stretch once.

Each group interleaves the suffixes of its stretches. Once they are in the order of their first
symbols, the symbol in front of each, its entry in the Burrows-Wheeler transform, tells where the
suffix that is longer by this symbol belongs. So one stable distribution by these entries settles
one symbol more for all shards, and suffixes are never compared. A symbol is a block of 25 bytes,
and eight rounds settle 200. Suffixes with a common prefix form an interval; those alone in theirs
drop out, and the intervals of the last round are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import read, shuffles_removed

WIDTH = 200     # bytes of a repeated string
BLOCK = 25      # bytes of a symbol; WIDTH is a multiple of it
ANCHOR = 24     # bytes of an anchor

# Bytes of text for each group of stretches that a task gets at once.
GROUP_BYTES = 8 << 20
# Bytes of stretches that a task merges at once, and more only if they have the same anchor. A
# merge needs about a hundred times that memory.
MERGED_BYTES = 1 << 17
# A task hashes texts in batches of about a megabyte. Longer texts are cut; places fit in 21 bits.
BATCH_BYTES = 1 << 20
# Windows whose anchors are found in one step. The arrays of a step have eight bytes for each; small
# ones are reused from step to step, while large ones would get fresh memory every time.
STEP_WINDOWS = 1 << 15
_PLACE = np.uint64(21)
# The bitmap of repeated anchors. If it fills up, more text is compared; the result stays the same.
BITMAP_BITS = 28
_BUCKET_BITS = 1 << 15      # bits of one row of Spark's bitmap functions
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every place on."""
    size = max(len(data) - length + 1, 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data),), np.uint64, padded, 0, (1,)).copy()
    mixed = np.zeros(size, np.uint64)
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        mixed ^= words[at:at + size]
        mixed *= _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed * _MIX) ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


def _anchors(data: np.ndarray, at: int) -> np.ndarray:
    """The anchors of the next STEP_WINDOWS windows: the first bits of the hash, then the place."""
    hashes = _hashes(data[at:at + STEP_WINDOWS + WIDTH - 1], ANCHOR)
    # the first of equal hashes is the anchor
    hashes = (hashes >> _PLACE << _PLACE) | np.arange(at, at + len(hashes), dtype=np.uint64)
    return _smallest(hashes, WIDTH - ANCHOR + 1)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before."""
    return np.flatnonzero(np.diff(values, prepend=~values[:1]))


class _Texts:
    """Some texts, or parts of long ones, next to each other."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.rows: list[int] = []
        self.places: list[int] = []
        self.size = 0

    def add(self, row: int, place: int, part: bytes) -> None:
        self.parts.append(part)
        self.rows.append(row)
        self.places.append(place)
        self.size += len(part)

    def ends(self) -> np.ndarray:
        return np.cumsum([len(p) for p in self.parts])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The windows that have another anchor than the one before, and their anchors with the
        place as one number. Windows across texts have none."""
        data = np.frombuffer(b"".join(self.parts), np.uint8)
        ends = self.ends()
        windows, anchors = [], []
        for at in range(0, len(data) - WIDTH + 1, STEP_WINDOWS):
            found = _anchors(data, at)
            for end in ends[(ends > at) & (ends < at + len(found) + WIDTH)].tolist():
                found[max(end - WIDTH + 1 - at, 0):end - at] = _NONE
            new = _changes(found)
            windows.append(new + at)
            anchors.append(found[new])
        return np.concatenate(windows), np.concatenate(anchors)


def _batches(rows: pa.RecordBatch) -> Iterator[_Texts]:
    texts = _Texts()
    for row, text in enumerate(rows.column("text")):
        text = text.as_py() or b""
        for place in range(0, len(text) - WIDTH + 1, BATCH_BYTES // 2):
            texts.add(row, place, text[place:place + BATCH_BYTES // 2 + WIDTH - 1])
            if texts.size >= BATCH_BYTES:
                yield texts
                texts = _Texts()
    if texts.size:
        yield texts


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bitmap of all anchors that stand at two places or more, and few others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _batches(batch):
                _, found = texts.anchors()
                found = found[_changes(found)]
                anchors, counts = np.unique(found[found != _NONE] >> _PLACE, return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": anchors.astype(np.int64), "n": counts})

    place = F.shiftright("anchor", 64 - 21 - BITMAP_BITS) + 1
    repeated = (docs.select("text").mapInArrow(count, "anchor long, n long")
                .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
                .select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
                .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in repeated.collect():
        at = (row.bucket - 1) * _BUCKET_BITS // 8
        bitmap[at:at + _BUCKET_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


class _Stretches(NamedTuple):
    """Stretches with a repeated anchor, and their text's row and place in it."""
    rows: np.ndarray
    places: np.ndarray
    anchors: np.ndarray
    pieces: list[bytes]
    digests: list[bytes]


def _stretches(rows: pa.RecordBatch, repeated: np.ndarray) -> Iterator[_Stretches]:
    for texts in _batches(rows):
        windows, found = texts.anchors()
        anchors = np.where(found == _NONE, found, found >> _PLACE)
        new = _changes(anchors)
        first, anchors = windows[new], anchors[new]
        last = np.append(first[1:], texts.size - WIDTH + 1)
        inside = anchors != _NONE
        first, last, anchors = first[inside], last[inside], anchors[inside]
        bit = anchors >> np.uint64(64 - 21 - BITMAP_BITS)
        known = (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        first, last, anchors = first[known], last[known], anchors[known]
        ends = texts.ends()
        part = np.searchsorted(ends, first, "right")
        begins = ends - [len(p) for p in texts.parts]
        data = b"".join(texts.parts)
        pieces = [data[a:b + WIDTH - 1] for a, b in zip(first.tolist(), last.tolist())]
        yield _Stretches(np.array(texts.rows, np.int64)[part],
                         np.array(texts.places, np.int64)[part] + first - begins[part],
                         anchors.astype(np.int64), pieces, [xxhash.xxh3_128_digest(p) for p in pieces])


def different_stretches(texts: DataFrame, repeated: Broadcast) -> DataFrame:
    """Anchor, digest and bytes of each stretch with a repeated anchor, once for each task that
    has it. ``twice`` marks those that a task has more than once; such a row has no bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, bool] = {}
        for batch in batches:
            for found in _stretches(batch, repeated.value):
                send = []
                for anchor, digest, piece in zip(found.anchors.tolist(), found.digests, found.pieces):
                    if digest not in sent:
                        send.append((anchor, digest, False, piece))
                    elif not sent[digest]:
                        send.append((anchor, digest, True, None))
                    sent[digest] = digest in sent
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*send) if send else [[]] * 4, (pa.int64(), pa.binary(), pa.bool_(), pa.binary()))],
                    ["anchor", "stretch", "twice", "bytes"])

    return texts.select("text").mapInArrow(cut, "anchor long, stretch binary, twice boolean, bytes binary")


def stretch_places(texts: DataFrame, repeated: Broadcast) -> DataFrame:
    """Where the stretches with a repeated anchor stand: key of the text, place and digest."""
    schema = texts.select("key").schema.add("place", "long").add("stretch", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _stretches(batch, repeated.value):
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(found.rows)), pa.array(found.places),
                                                  pa.array(found.digests, pa.binary())], schema.names)

    return texts.select("key", "text").mapInArrow(cut, schema)


def common_windows(stretches: list[bytes]) -> np.ndarray:
    """The places in the joined stretches where a window begins that begins elsewhere in them too."""
    if not stretches:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(stretches), np.uint8)
    _, symbols, counts = np.unique(_hashes(data, BLOCK), return_inverse=True, return_counts=True)
    symbols, repeated = symbols.astype(np.uint64), counts[symbols] > 1
    # the last windows of a stretch would reach into the next one
    inside = np.array([(len(s) - WIDTH + 1, WIDTH - 1) for s in stretches]).ravel()
    begins = np.repeat(np.tile([True, False], len(stretches)), inside)[:len(data) - WIDTH + 1]
    # only windows made of repeated symbols can be repeated; the others are not interleaved
    for at in range(0, WIDTH, BLOCK):
        begins &= repeated[at:at + len(begins)]
    # the suffixes in the order of the symbols settled so far, and the interval of each
    order = np.flatnonzero(begins) + WIDTH
    interval = np.zeros(len(order), np.int64)
    for _ in range(WIDTH // BLOCK):
        # the entries in front of the suffixes, dealt out in their present order
        order = order - BLOCK
        dealt = np.sort((symbols[order] << np.uint64(32)) | np.arange(len(order), dtype=np.uint64))
        place = (dealt & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order, interval = order[place], interval[place]
        new = np.diff(dealt >> np.uint64(32), prepend=_NONE).astype(bool) | np.diff(interval, prepend=-1).astype(bool)
        alone = new & np.append(new[1:], True)
        order, interval = order[~alone], np.cumsum(new)[~alone]
    return np.sort(order)


def _by_anchor(stretches: np.ndarray, anchors: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split stretches in the order of their anchors into parts of MERGED_BYTES that share none."""
    _, first, place = np.unique(anchors[stretches], return_index=True, return_inverse=True)
    part = (np.cumsum(lengths[stretches])[first] // MERGED_BYTES)[place]
    return np.split(stretches, np.flatnonzero(np.diff(part)) + 1)


def repeated_parts(stretches: DataFrame, groups: int) -> DataFrame:
    """For each different stretch, its parts that are covered by repeated windows: begin and end."""
    def merge(group: pa.Table) -> pa.Table:
        # copies of a stretch come from several tasks, or are marked by one
        digests, copies = group["stretch"].combine_chunks().dictionary_encode(), group["twice"].to_numpy()
        code = digests.indices.to_numpy()
        with_bytes = np.flatnonzero(~copies)
        repeated = np.bincount(code) > 1
        _, row = np.unique(code[with_bytes], return_index=True)
        row = with_bytes[row]
        anchors = group["anchor"].to_numpy()[row]
        _, place, of_anchor = np.unique(anchors, return_inverse=True, return_counts=True)
        pieces = group["bytes"].take(pa.array(row)).to_pylist()
        # a repeated stretch is repeated as a whole; it is compared only for the sake of others
        compared = np.flatnonzero((of_anchor[place] > 1) | ~repeated)
        compared = compared[np.argsort(anchors[compared], kind="stable")]
        windows, owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some in _by_anchor(compared, anchors, np.array([len(p) for p in pieces])):
            begins = np.cumsum([0, *(len(pieces[i]) for i in some)])
            found = common_windows([pieces[i] for i in some])
            of = np.searchsorted(begins, found, "right") - 1
            wanted = ~repeated[some[of]]
            windows.append((found - begins[of])[wanted])
            owner.append(some[of][wanted])
        windows, owner = np.concatenate(windows), np.concatenate(owner)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(windows, prepend=-1) != 1))
        last = np.append(first[1:], len(windows))[:len(first)] - 1
        whole = np.flatnonzero(repeated)
        return pa.table({
            "stretch": digests.dictionary.take(pa.array(np.concatenate([owner[first], whole]))),
            "begin": np.concatenate([windows[first], np.zeros(len(whole), np.int64)]),
            "end": np.concatenate([windows[last] + WIDTH, np.array([len(pieces[i]) for i in whole], np.int64)])})

    return (stretches.groupBy((F.col("anchor") % groups).alias("group"))
            .applyInArrow(merge, "stretch binary, begin long, end long"))


def _without(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
    """The text without the parts, and the parts joined where they touch."""
    rows = []
    for text, found in zip(texts, parts):
        spans: list[list[int]] = []
        for begin, end in sorted((p["begin"], p["end"]) for p in (found if found is not None else [])):
            if spans and begin <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([begin, end])
        text, edges = text or b"", [0, *[e for s in spans for e in s], None]
        rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans))
    return pd.DataFrame(rows, columns=["kept", "spans"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Add ``kept``, the bytes of each text outside repeated strings, and ``spans``, the places
    [begin, end] that were cut.

    Every copy of a string goes, also the first. A null text is an empty one. Rows with equal id
    and text are copies of each other like any others. ``docs`` has doc_id and text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"),
                        F.col("text").cast("binary").alias("text"))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    with shuffles_removed(spark):
        repeated = spark.sparkContext.broadcast(repeated_anchors(texts))
        parts = repeated_parts(different_stretches(texts, repeated), size // GROUP_BYTES + 1).checkpoint()
    cut = (stretch_places(texts, repeated).join(parts, "stretch")
           .groupBy("key").agg(F.collect_set(F.struct(
               (F.col("place") + F.col("begin")).alias("begin"), (F.col("place") + F.col("end")).alias("end")))
               .alias("parts")))
    without = F.pandas_udf(_without, "kept binary, spans array<array<long>>")
    return (texts.join(cut, "key", "left").select("key.doc_id", "text", without("text", "parts").alias("r"))
            .select("doc_id", "text", "r.kept", "r.spans"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus repeats."""
    cut = without_repeated_strings(read(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
