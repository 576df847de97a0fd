"""Mixing sources to target sizes."""

import random

from pyspark.sql import functions as F

from deskbook.llm import source_mix as m


def expected_targets(sizes):
    """Water filling, source by source."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    return target


def test_targets_are_met_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 40)), rng.choice(["hot"] * 9 + ["a", "b", "Z", "é", None]))
            for i in range(6000)]
    rows += [(7000, None, "a"), (7001, "", "nothing"), (7002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def mixed(d):
        sizes = m.sized(d).checkpoint()
        return m.with_copies(sizes, m.mix_plan(sizes))

    got = mixed(docs).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = expected_targets(sizes)
    assert len(got) == len(rows)
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * max(1, target) and r.source_size == sizes[source] for r in own)
        # within one document of the target
        assert abs(sum(r.size * r.copies for r in own) - target) <= 40
        assert all(0 <= r.copies <= 2 for r in own)
    again = mixed(docs.repartition(13, F.rand(5))).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    sizes = m.sized(docs)
    assert m.with_copies(sizes, m.mix_plan(sizes)).count() == 0
