"""The language model and the compression classifier, by what they tell apart."""

import random

import numpy as np

from deskbook.llm import compression_quality as cq
from deskbook.llm import masked_lm as lm


def sentences(rng, words, n):
    """Made-up text in which every word has few successors."""
    at, out = 0, []
    for _ in range(n):
        at = (at * 3 + rng.randrange(2)) % len(words)
        out.append(words[at])
    return " ".join(out)


def test_masked_model_prefers_the_order_it_learned(spark):
    rng = random.Random(1)
    words = [f"v{i}" for i in range(40)]
    texts = [sentences(rng, words, 200) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    known = lm.vocabulary(docs)
    assert set(known) == set(words)
    flat = lm.train(docs, known)
    shuffled = [(i, " ".join(rng.sample(t.split(), 200))) for i, t in enumerate(texts[:40])]
    mean = lambda rows: np.mean([r.log_prob for r in lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), known, flat).collect()])
    assert mean(list(enumerate(texts[:40]))) > mean(shuffled) + 50


def test_masked_model_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "a b"), (5, "w " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = lm.vocabulary(docs)
    got = lm.score_texts(docs, known, lm.train(docs, known)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 1), (3, 1), (5, 30000)]
    assert all((r.perplexity is None) == (r.n_words == 0) and r.log_prob <= 0 for r in got)
    empty = docs.where("false")
    assert lm.score_texts(empty, {}, lm.train(empty, lm.vocabulary(empty))).count() == 0


def test_every_rare_word_has_its_own_probability(spark, monkeypatch):
    # made-up words: 300 frequent ones, then two of one class that differ only in how often they occur
    filler = " ".join(f"f{i}" for i in range(300))
    rows = [(i, f"{filler} {filler}") for i in range(5)] + [(10, "seldom"), (11, "custom"), (11, "custom"), (12, "custom seldom")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = lm.vocabulary(docs)
    flat = np.zeros(lm.SIZE, np.float32)
    for one_in in (lm.COMMON_ONE_IN, 1):  # counts held by the tasks, and joined
        monkeypatch.setattr(lm, "COMMON_ONE_IN", one_in)
        got = [(r.doc_id, r.log_prob) for r in lm.score_texts(docs, known, flat).where("doc_id >= 10").collect()]
        # each class is as likely as any other; custom occurs three times, seldom twice
        size = sum(t.split().count(w) for _, t in rows for w in set(t.split()) - set(known) if lm.rare_class(w) == lm.rare_class("m"))
        seldom, custom = (np.log(n / size / lm.VOCABULARY) for n in (2, 3))
        want = [(10, seldom), (11, custom), (11, custom), (12, seldom + custom)]
        assert [d for d, _ in sorted(got)] == [d for d, _ in want]
        assert np.allclose([p for _, p in sorted(got)], [p for _, p in want], atol=1e-4)


def test_score_is_the_sum_over_words():
    flat = np.random.default_rng(0).normal(0, 0.3, lm.SIZE).astype(np.float32)
    ids = [np.array([3, 5, 7]), np.array([9])]
    target, around = lm._contexts(ids)
    assert target.tolist() == [3, 5, 7, 9]
    E = lm.EDGE
    assert around.T.tolist() == [[E, E, 5, 7], [E, 3, 7, E], [3, 5, E, E], [E, E, E, E]]
    p = lm.unpack(flat)
    for t, a, got in zip(target, around.T, lm.log_probabilities(flat, target, around)):
        h = np.tanh(p["hidden"] + sum(p["context"][k][a[k]] for k in range(4)))
        z = h @ p["output"] + p["bias"]
        assert abs(z[t] - np.log(np.exp(z).sum()) - got) < 1e-3


def test_compression_scores_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {1: [f"good{i}" for i in range(60)], 0: [f"junk{i}$" for i in range(60)]}
    rows = [(i, sentences(rng, kinds[i % 2], 60), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = cq.fit(docs.where("doc_id < 300"))
    out = docs.where("doc_id >= 300").select("quality", cq.score(docs.text, model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in out]) > 0.95


def test_compression_on_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), ("", 0), ("x" * 100000, None)], "text string, quality int")
    assert cq.fit(docs) is None
    rows = [(f"text number {i} of a kind {i % 2}", i % 2) for i in range(60)]
    model = cq.fit(spark.createDataFrame(rows, "text string, quality int"))
    assert all(0 <= r.s <= 1 for r in docs.select(cq.score(docs.text, model).alias("s")).collect())
    assert docs.where("false").select(cq.score(docs.text, model)).count() == 0
