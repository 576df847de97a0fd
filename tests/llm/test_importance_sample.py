import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from deskbook.llm import importance_sample as I

DOCS = "doc_id long, text string, score string, key string"


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, targets):
    """Every document's result, by plain Python."""
    bucket = lambda w: crc32(w.encode()) % 10000
    here, there = (Counter(bucket(w) for t in texts for w in _words(t)) for texts in ([d[1] for d in docs], targets))
    s, t = sum(here.values()), sum(there.values())

    def gain(b):
        return math.floor(1000 * math.log((there[b] + 1) * (s + 10000) / ((here[b] + 1) * (t + 10000))))

    rows = []
    for doc_id, text in docs:
        ws = _words(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in ws)
        rows.append([doc_id, len(ws), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None])
    can = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(can[:len(can) * 10 // 100], 1):
        row[4] = i
    return rows


def _write(spark, folder, docs, targets):
    # extra columns named like those of the result
    spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(t,) for t in targets], "text string").write.parquet(f"{folder}/benchmark.parquet")


def test_documents_are_drawn_like_by_plain_python(spark, tmp_path):
    pick = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "d3lta", "é_té", "İx", "中文", "x-y", "a\x00b"] + [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([0, 5, 19, 20, 60])))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "long " * 50_000)]
    targets = [" ".join(pick.choices(vocabulary[:20], k=30)) for _ in range(9)] + [None]
    _write(spark, str(tmp_path), docs, targets)
    got = I.resampled_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(list, got.collect())) == _expected(docs, targets)


def test_equal_rows_are_drawn_one_by_one(spark, tmp_path):
    text = "one two three " * 9
    _write(spark, str(tmp_path), [(5, text)] * 30 + [(None, text)] * 10, [text])
    ranks = [r.rank for r in I.resampled_documents(spark, str(tmp_path)).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 40


def test_empty_tables(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert I.resampled_documents(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("k", [1, 2, 250, 499, 500, 501])
def test_kth_key_matches_a_sort(spark, k):
    pick = random.Random(k)
    keys = [(pick.randrange(60), pick.choice([None, "a", "b"])) for _ in range(500)]
    df = spark.createDataFrame(keys, "a int, b string").select(F.struct("a", "b").alias("key"))
    cut = I.kth_key(df, k, pivots=3)
    ordered = sorted(keys, key=lambda x: (x[0], x[1] or ""))
    if k > 500:
        assert cut is None
    else:
        assert tuple(cut.key) == ordered[k - 1]
        assert cut.equal == k - ordered.index(ordered[k - 1])


def test_longer_runs_are_features(spark):
    df = spark.createDataFrame([("a b c",)], "text string")
    assert I.bucket_counts(df, 3).sum() == 6
