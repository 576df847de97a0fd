import random
import re
from collections import Counter

import numpy as np
import pytest

from deskbook.llm import collocations as C


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _expected(docs, best=2000, least=10):
    """The best phrases by plain Python over (lang, text)."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            ws = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(ws)
            f.update(tuple(ws[i:i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                if not any(100 * f[q] >= 50 * a for q in f if len(q) > len(p) and f[q] >= least
                           and p in (q[:2], q[1:])):
                    found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                 for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(rows)


def _texts(n):
    pick = random.Random(n)
    common = ["New", "york", "times", "é_té", "中文", "a-b", "\x1cx", "of", "the"]
    words = common + [f"w{i}" for i in range(40)]
    gap = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "!"]

    def text():
        return "".join(w + pick.choice(gap) for w in pick.choices(words, k=pick.randrange(60))) + "New York Times of"

    return [(pick.choice(["en", "en", "en", "de", None, "und"]), text()) for _ in range(n)]


@pytest.mark.parametrize("slot_bytes,block_bytes", [(8 << 20, 2 << 20), (1 << 10, 64)])
def test_phrases_match_plain_python(spark, monkeypatch, slot_bytes, block_bytes):
    # small partitions and blocks: summaries overflow, and texts are cut between their words
    monkeypatch.setattr(C, "SLOT_BYTES", slot_bytes)
    monkeypatch.setattr(C, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(C, "CHUNK_PHRASES", block_bytes)
    monkeypatch.setattr(C, "MERGED_AT_ONCE", block_bytes)
    docs = _texts(300) + [("en", None), ("en", ""), ("xx", " . "), ("fr", "again and again " * 2000), ("de", "b a " * 9)]
    # an extra column named like one of the result
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, score int").repartition(3)
    got = C.best_phrases(df)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(docs)
    assert [r.phrase for r in C.best_phrases(df, 1).where("lang = 'fr'").collect()] == [
        p for lang, _, p, *_ in _expected(docs, 1) if lang == "fr"]


def test_no_documents(spark):
    assert C.best_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summaries_keep_every_frequent_key(monkeypatch):
    monkeypatch.setattr(C, "MERGED_AT_ONCE", 100)
    pick = np.random.default_rng(1)
    for least in (5, 10, 50):
        items = (pick.zipf(1.3, 20_000) % 5000).astype(np.uint32)
        summaries = [np.unique(part, return_counts=True) for part in np.array_split(items, 40)]
        counters = len(items) // least
        keys, counts, lost = C.merge_summaries(iter(summaries), counters)
        true = Counter(items.tolist())
        assert lost < least and len(keys) <= counters
        kept = dict(zip(keys.tolist(), counts.tolist()))
        assert {k for k, n in true.items() if n >= least} <= set(kept)
        assert all(n <= true[k] <= n + lost for k, n in kept.items())


def test_packed_summaries_keep_large_counts():
    counts = np.array([1, 255, 256, 1000])
    keys, parts = C._unpacked(C._packed(np.arange(4, dtype=np.uint64) << np.uint64(32), counts))
    assert np.bincount(keys, parts).tolist() == counts.tolist()


def test_exact_counts_join_words_by_one_space(spark):
    docs = spark.createDataFrame([("en", "a  b\t c. a b"), ("en", "a b c"), (None, "a b"), ("de", None)], "lang string, text string")
    everything = spark.sparkContext.broadcast(np.full(1024, 255, np.uint8))
    counts = C.count_marked(docs, everything)
    assert dict(counts.dtypes) == {"lang": "string", "phrase": "string", "words": "int", "n": "bigint"}
    assert sorted(map(tuple, counts.where("lang = 'en'").collect())) == [
        ("en", "", 0, 8), ("en", "a", 1, 3), ("en", "a b", 2, 3), ("en", "a b c", 3, 2), ("en", "b", 1, 3),
        ("en", "b c", 2, 2), ("en", "c", 1, 2)]
    assert sorted(map(tuple, counts.where("lang = 'und'").collect())) == [
        ("und", "", 0, 2), ("und", "a", 1, 1), ("und", "a b", 2, 1), ("und", "b", 1, 1)]
    # the partial counts are sent without the number of words, which follows from the phrase
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "words" not in plan.split("Exchange hashpartitioning(")[1]
