"""Find groups of near copies: texts that share at least 80 % of their word shingles.

A text's shingles are dealt over the segments of a sketch and XORed there. Two texts that
differ in D shingles differ in at most D segments, so of any D + 1 segments that one of
them fills, the other has at least one alike. Segments are therefore the join keys: no
pair over the threshold is missed, and every candidate is then checked on its full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from deskbook.llm.text import read, shuffles_removed
from deskbook.session import new_run_id, work_dir

SHINGLE = 5          # words
SIMILAR_PERCENT = 80
SKETCH_WORDS = 8     # of 64 bits, to rule out candidates without their texts
FREQUENT_SHARE = 0.002  # shingles in more than this share of all texts make poor keys
FILTER_BITS = 26     # of a hash, to leave texts out of an exchange: a table of 8 MB at most
FILL = 0.7           # segments per shingle of the smallest text in a size band

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_SEED = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTES = _SEED[_LOWER]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class _Powers:
    """Powers of a base modulo 2**64, as many as the longest text needs."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 1 << 14), self.base, np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_UNBASE)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text of fewer
    than five words is one shingle; one without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    space = np.r_[True, _SPACE[raw], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    upto = np.r_[np.uint64(0), np.cumsum(_BYTES[raw] * _UP.upto(len(raw)))]
    hashes = _mix((upto[end] - upto[start]) * _DOWN.upto(len(raw))[start] + (end - start).astype(np.uint64))
    n = min(SHINGLE, len(hashes))
    runs = len(hashes) - n + 1
    total = np.full(runs, n, np.uint64)
    for k in range(n):
        total = _mix(total * np.uint64(_BASE) + hashes[k:k + runs])
    return np.unique(total)


def _segments(shingles: np.ndarray, rare: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Join keys of one text in one size band, enough for partners that differ in ``differ``
    shingles. Only segments with a rare shingle count, those with many first, as chance matches
    are rarer there. The order is the same for all texts, so two texts choose their common
    segments alike."""
    count = np.uint64(max(1, int(FILL * (1 << band))))
    at = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)  # rises with the hash
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    held = np.add.reduceat(rare, first)
    keys = _mix(np.bitwise_xor.reduceat(shingles, first) ^ _mix(at[first] + np.uint64(band << 40)))
    keys, held = keys[held > 0], held[held > 0]
    return keys[np.lexsort((keys, -held))[:differ + 1]]


def join_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys of a text: any text over the threshold has one of them too, whatever
    ``frequent`` (sorted shingles) holds.

    If one of two texts fills more segments than they can differ in, they share one of its keys.
    Texts that fill fewer, such as those made up of frequent passages, also meet on single
    shingles, rare ones first: one more than a partner may lack.
    """
    n = len(shingles)
    if not n:
        return shingles
    band = n.bit_length() - 1
    rare = np.ones(n, np.int64)
    if len(frequent):
        rare[frequent[np.searchsorted(frequent, shingles).clip(max=len(frequent) - 1)] == shingles] = 0
    most = n * 100 // SIMILAR_PERCENT
    part = 100 - SIMILAR_PERCENT, 100 + SIMILAR_PERCENT
    bands = [(band, (n + most) * part[0] // part[1])]
    if band and n * SIMILAR_PERCENT < 100 << band:  # a smaller partner may lie in the band below
        bands.append((band - 1, 2 * n * part[0] // part[1]))
    keys = [_segments(shingles, rare, b, differ) for b, differ in bands]
    if any(len(k) <= differ for k, (_, differ) in zip(keys, bands)):
        singles = _mix(shingles + np.uint64(1))
        keys.append(singles[np.lexsort((singles, -rare))[:n * part[0] // 100 + 1]])
    return np.unique(np.concatenate(keys))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS * 64 bits, each the parity of the shingles dealt to it. Two sketches differ
    in no more bits than the sets differ in shingles."""
    bits = np.bincount((shingles % np.uint64(SKETCH_WORDS * 64)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, node long, sketch array<long>, keys array<long>"


def frequent_shingles(docs: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Shingles that more than ``share`` of all texts hold, sorted. Their number has a bound that does not
    grow with the corpus: the mean number of shingles in a text, divided by half of ``share``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts = np.unique(np.concatenate([shingle_set(t) for t in batch.text]), return_counts=True)
            often = texts > max(2, share / 2 * len(batch))
            yield pd.DataFrame({"shingle": found[often].view(np.int64), "texts": texts[often]})

    counts = docs.select("text").mapInPandas(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = counts.where(F.col("texts") > share * docs.count()).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _sketches(batches: Iterator[pd.DataFrame], frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    none = np.zeros(0, np.int64)
    for batch in batches:
        sets = [shingle_set(t) for t in batch.text]
        # a set's own hash: equal sets are one node of the graph of links
        nodes = pd.Series([int(_mix(np.array([s.sum() + np.uint64(len(s))]))[0].view(np.int64)) if len(s) else None
                           for s in sets], dtype="Int64")
        again = nodes.duplicated()
        yield pd.DataFrame({"doc_id": batch.doc_id.array, "text_hash": batch.text_hash.array,
                            "n_shingles": [len(s) for s in sets], "node": nodes.array,
                            "sketch": [parity_sketch(s) for s in sets],
                            "keys": [none if seen else join_keys(s, frequent).view(np.int64) for s, seen in zip(sets, again)]})


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From rows sorted by key and node: those whose key another node has too. The first and the
    last key of a task always pass, as the neighbouring tasks may hold more of them."""
    first = held = None
    for batch in batches:
        rows = batch[["key", "node"]].to_numpy()
        if held is not None:
            rows = np.concatenate([held, rows])
        if first is None and len(rows):
            first = rows[0, 0]
        rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)][:len(rows)]]
        same = rows[1:, 0] == rows[:-1, 0]
        keep = np.r_[False, same] | np.r_[same, False] | (rows[:, 0] == first)
        # the last row waits for the next batch, where it may turn out to be repeated
        held = rows[-1:]
        yield pd.DataFrame(rows[:-1][keep[:-1]], columns=["key", "node"])
        if len(rows) > 1 and same[-1]:
            yield pd.DataFrame(held, columns=["key", "node"])
    if held is not None:
        yield pd.DataFrame(held, columns=["key", "node"])


@F.pandas_udf(ArrayType(LongType()))
def _shingles(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingle_set(t).view(np.int64), na_action=None)


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (a, b): node and root, the least node of its
    component. Each round hangs all neighbours of a node under the least of them; no
    node's neighbours are ever gathered."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = near.unionAll(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _likely_in(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Those of ``texts`` whose text_hash is in ``hashes``, and a few more. A bitmap of fixed size decides,
    so that the other texts need not move."""
    place = F.pmod("text_hash", F.lit(1 << FILTER_BITS))
    bitmaps = (hashes.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
               .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
            .join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*texts.columns))


def _sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle set of each node in ``wanted``."""
    wanted = wanted.distinct().join(nodes, "node").select("node", "text_hash").checkpoint()
    # equal texts would each bring the same set
    return (_likely_in(docs.select(F.xxhash64("text").alias("text_hash"), "text"), wanted)
            .join(wanted, "text_hash").select("node", "text").distinct()
            .select("node", _shingles("text").alias("set")).checkpoint())


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets reach the threshold. The sketches rule out most
    others; the rest are compared on their full sets."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda t, n: t + n)
    both = F.col("n_a") + F.col("n_b")
    near = (pairs.where((100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
                        & ((100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * both))
            .select("a", "b").checkpoint())

    sets = _sets(near.select(F.explode(F.array("a", "b")).alias("node")), nodes, docs)
    compared = (near.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (compared.where(100 * shared >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - shared))
            .select("a", "b").distinct())


def _joining(pairs: pd.DataFrame, linked: Callable[[tuple], bool] = lambda pair: True) -> pd.DataFrame:
    """Of ``pairs``, nearest first, those that are ``linked`` and join two groups which no earlier
    one has joined. Pairs within a group are not looked at."""
    up, joins = {}, []

    def top(group: int) -> int:
        while up.setdefault(group, group) != group:
            up[group] = up.setdefault(up[group], up[group])
            group = up[group]
        return group

    pairs = pairs.sort_values("differ")
    for pair in pairs.itertuples(index=False):
        x, y = top(pair.root_a), top(pair.root_b)
        joins.append(x != y and linked(pair))
        if joins[-1]:
            up[x] = y
    return pairs[np.array(joins, bool)]


def _close(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """The pairs between two blocks of one key's texts, in different groups, that sizes and
    sketches do not rule out."""
    x, y = (rows[rows.part == p] for p in (0, 1)) if (rows.part == 1).any() else (rows, rows)
    bits = [np.array(t.sketch.tolist(), np.int64).reshape(-1, SKETCH_WORDS).view(np.uint64) for t in (x, y)]
    found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("a", "b", "differ", "root_a", "root_b")})]
    for i in range(0, len(x), size):
        some = x.iloc[i:i + size]
        differ = sum(np.bitwise_count(bits[0][i:i + size, None, w] ^ bits[1][None, :, w]).astype(np.int32)
                     for w in range(SKETCH_WORDS))
        n, m = some.n_shingles.to_numpy()[:, None], y.n_shingles.to_numpy()[None, :]
        near = (((100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * (n + m))
                & (100 * np.minimum(n, m) >= SIMILAR_PERCENT * np.maximum(n, m))
                & (some.root.to_numpy()[:, None] != y.root.to_numpy()[None, :]))
        a, b = np.nonzero(near)
        found.append(pd.DataFrame({"a": some.node.to_numpy()[a], "b": y.node.to_numpy()[b], "differ": differ[a, b],
                                   "root_a": some.root.to_numpy()[a], "root_b": y.root.to_numpy()[b]}))
    return pd.concat(found)


def _with_partner(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Those of two blocks' texts that may be near one of another group."""
    pairs = _close(rows, size)
    return rows[rows.node.isin(np.union1d(pairs.a, pairs.b))]


def _joining_links(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Links between two blocks' texts, compared on their full sets: enough to join all groups that
    any link joins, so fewer than there are texts."""
    sets = dict(zip(rows.node, rows.set))

    def linked(pair: tuple) -> bool:
        x, y = sets[pair.a], sets[pair.b]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared)

    return _joining(_close(rows, size), linked)[["a", "b"]]


def _still_apart(rows: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame,
                 few: int = 32, block: int = 1000) -> tuple[DataFrame, DataFrame]:
    """For texts that share a key but no group: pairs (a, b) to compare, and links (a, b) found.

    Keys of up to ``few`` texts are joined with themselves, which gives the pairs. Larger ones are
    cut into blocks. Each pair of blocks is compared in one task, first by sketches, then by the
    full sets of the texts that are left, and returns only links that join groups.
    """
    placed = (rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("r0"), F.max("root").alias("r1"))
             .where("r0 < r1").select("key", "n"))
    placed = placed.join(mixed, "key").checkpoint()
    small = placed.where(F.col("n") <= few).select("key", "node", "root")
    pairs = (small.withColumnRenamed("node", "a")
             .join(small.select("key", F.col("node").alias("b"), F.col("root").alias("root_b")), "key")
             .where("a < b and root <> root_b").select("a", "b").distinct())

    large = placed.where(F.col("n") > few).join(nodes.select("node", "n_shingles", "sketch"), "node")
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("node"), blocks)
    large = (large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root",
                     "n_shingles", "sketch", (F.col("own") > F.col("other")).cast("int").alias("part")))
    near = (large.groupBy("key", "i", "j").applyInPandas(lambda rows: _with_partner(rows, block // 4), large.schema)
            .checkpoint())
    links = (near.join(_sets(near.select("node"), nodes, docs), "node").groupBy("key", "i", "j")
             .applyInPandas(lambda rows: _joining_links(rows, block // 4), "a long, b long").distinct())
    return pairs, links


def near_copies(docs: DataFrame) -> DataFrame:
    """Each row's group of near copies: doc_id, text_hash, n_shingles, component_id.

    ``docs`` needs doc_id (a whole number) and text. component_id is the least doc_id that links
    lead to, its own included. Null and empty texts link with nothing; equal texts share a group.
    Two different shingle sets get one 64-bit hash about three times in 10**10 documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_shingles(docs)
    folder = work_dir(spark, "sketches", new_run_id())
    (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
     .mapInPandas(lambda batches: _sketches(batches, frequent), SKETCH_SCHEMA).write.parquet(folder))
    sketches = spark.read.parquet(folder)
    nodes = (sketches.where("node is not null").groupBy("node", "n_shingles", "sketch")
             .agg(F.min("text_hash").alias("text_hash")).checkpoint())

    # sorting by key and node splits even the key of a very large group over many tasks
    met = (sketches.select("node", F.explode_outer("keys").alias("key")).where("key is not null")
           .repartitionByRange("key", "node").sortWithinPartitions("key", "node")
           .mapInPandas(_met, "key long, node long").distinct().checkpoint())
    # the text whose keys most others share is the likeliest original of its copies
    sizes = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rank = met.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("rank"))
    open_rows = met.join(sizes.select("key"), "key", "left_semi").join(rank, "node").select("key", "node", "rank")

    # first all texts of a key against its highest-ranking one, which settles most groups
    top = open_rows.groupBy("key").agg(F.max(F.struct("rank", "node")).alias("top"))
    tries = (open_rows.join(top, "key").where("node <> top.node")
             .select(F.col("node").alias("a"), F.col("top.node").alias("b")).distinct())
    links = _linked(tries, nodes, docs).checkpoint()
    # then all texts that share a key and are still in different groups
    rest = open_rows.select("key", "node")
    pairs, found = _still_apart(rest, components(links), nodes, docs)
    roots = components(links.unionAll(_linked(pairs, nodes, docs)).unionAll(found).checkpoint())

    rows = (sketches.select("doc_id", "text_hash", "n_shingles", "node").join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(least, "root", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the least doc_id.
    Of rows that repeat its id and text, one stays. Documents without words all stay. All columns stay."""
    groups = near_copies(docs)
    key = F.xxhash64("text")
    first = (groups.where("n_shingles > 0").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
             .select(F.col("first.doc_id").alias("keep_id"), F.col("first.text_hash").alias("keep_text")))
    empty = groups.where("n_shingles = 0").select(F.col("doc_id").alias("keep_id"), F.col("text_hash").alias("keep_text"))
    kept = first.unionAll(empty.distinct())
    repeated = (groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("again_id"), F.col("text_hash").alias("again_text"))
                .count().where("count > 1"))
    kept = kept.join(repeated, F.col("keep_id").eqNullSafe(F.col("again_id"))
                     & F.col("keep_text").eqNullSafe(F.col("again_text")), "left")
    # only rows that are there several times are moved once more
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["keep_id"]) & key.eqNullSafe(kept["keep_text"]))
    once, several = (found.where(which).select(*[docs[c] for c in docs.columns])
                     for which in (kept["count"].isNull(), kept["count"].isNotNull()))
    return once.unionAll(several.dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near copies."""
    with shuffles_removed(spark):
        groups = near_copies(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
