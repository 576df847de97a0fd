"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pandas as pd

from deskbook.llm import sketch_join

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets))


def grouped(spark, rows):
    out = sketch_join.near_copies(spark.createDataFrame(rows, SCHEMA))
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in out.collect())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, None, "", "", "  \n\t", "one", "ONE", "one two three four", "one two three four five",
             "Ärger ärger", "ärger Ärger", "a b c d e f", "a b c d e g", "\u00a0", "x " * 4000]
    for size in (7, 12, 30, 60, 200, 1500):
        for _ in range(6):
            base = [f"w{rng.randrange(4000)}" for _ in range(size)]
            # around the threshold: each edit changes up to five shingles on either side
            texts += [edited(rng, base, e) for e in (0, 0, 1, size // 60, size // 50, size // 45, size // 40)]
            texts.append(" ".join(base[:size * 4 // 5 + 1]))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert grouped(spark, rows) == expected_groups(rows)


def test_a_large_group_and_passages_in_every_text(spark):
    rng = random.Random(4)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for _ in range(3):
        base = [f"w{rng.randrange(4000)}" for _ in range(90)]
        # every text holds the common passage, which alone links nothing
        texts += [" ".join(common) + " " + edited(rng, base, rng.randrange(4)) for _ in range(50)]
    rows = list(enumerate(texts))
    assert grouped(spark, rows) == expected_groups(rows)


def test_one_of_each_keeps_all_columns_and_texts_without_words_and_one_of_repeated_rows(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(4, text, "a"), (2, text.upper(), "b"), (2, text.upper(), "b"), (7, None, "c"), (8, "", "d"),
            (9, "another text of more than five words", "e"), (None, "a row without any id at all", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = sketch_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == ["b", "c", "d", "e", "f"]


def test_no_rows(spark):
    assert grouped(spark, []) == []


def test_bitmap_lets_all_wanted_texts_through(spark):
    texts = spark.range(-3000, 3000).selectExpr("xxhash64(id) AS text_hash", "id").unionAll(
        spark.range(3).selectExpr("id * 67108864 AS text_hash", "id + 5000 AS id"))
    wanted = texts.where("id % 10 = 0 or id >= 5000").checkpoint()
    got = {r.id for r in sketch_join._likely_in(texts, wanted).collect()}
    assert {r.id for r in wanted.collect()} <= got
    assert len(got) < 700


def test_copies_that_meet_only_each_other_are_found_in_blocks(spark):
    # two chains of copies: each text is near the next few only, and no text is near all others
    rng = random.Random(5)
    words = [f"w{i}" for i in range(700)]
    other = [f"v{i}" for i in range(700)]
    texts = [" ".join(w[i:i + 200]) for w in (words, other) for i in range(0, 500, 3)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert grouped(spark, rows) == expected_groups(rows)


def test_thinned_pairs_join_the_same_groups():
    rng = np.random.default_rng(6)
    pairs = pd.DataFrame(rng.integers(0, 60, (90, 2)), columns=["root_a", "root_b"]).assign(differ=rng.integers(0, 9, 90))
    thinned = sketch_join._joining(pairs)

    def groups(links):
        low = list(range(60))
        for _ in low:
            for a, b in zip(links.root_a, links.root_b):
                low[a] = low[b] = min(low[a], low[b])
        return low

    assert groups(thinned) == groups(pairs)
    assert len(thinned) == 60 - len(set(groups(pairs)))


def test_blocks_return_fewer_links_than_texts_however_many_pairs_are_close():
    rng = random.Random(7)
    base = [f"w{i}" for i in range(300)]
    sets = [sketch_join.shingle_set(edited(rng, base, e)) for e in (2, 4, 8, 12) * 20]
    rows = pd.DataFrame({"node": range(80), "root": range(80), "n_shingles": [len(s) for s in sets], "part": 0,
                         "sketch": [sketch_join.parity_sketch(s) for s in sets], "set": [s.view(np.int64) for s in sets]})
    alike = [(a, b) for a in range(80) for b in range(a)
             if 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))]
    links = [(max(pair), min(pair)) for pair in sketch_join._joining_links(rows, 250).itertuples(index=False, name=None)]
    assert len(sketch_join._close(rows, 250)) > len(alike) > 80 > len(links)
    assert set(links) <= set(alike)

    def groups(pairs):
        low = list(range(80))
        for _ in low:
            for a, b in pairs:
                low[a] = low[b] = min(low[a], low[b])
        return low

    assert groups(links) == groups(alike)
