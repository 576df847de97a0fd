"""Benchmark questions in documents, as they are and with other names and numbers."""

import random

from deskbook.llm import benchmark_templates as b

QUESTION = ("Yesterday the farmer Anna sold 12 baskets of apples to Peter for 30 dollars, "
            "and then Anna bought 7 more baskets. How many baskets of apples has she sold in all?")
FILLER = " ".join(f"filler{i} text" for i in range(80))


def items(spark):
    rng = random.Random(1)
    other = " ".join(rng.choices([f"term{i}" for i in range(200)], k=30))
    return spark.createDataFrame([(1, QUESTION), (2, other), (3, None), (4, "too short"), (1, QUESTION)],
                                 "item_id long, text string")


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id, r.reworded) for r in b.find_items(docs, items(spark)).collect()}


def test_exact_and_reworded_questions(spark):
    bob = QUESTION.replace("Anna", "Berta").replace("Peter", "Karl").replace("12", "45").replace("30", "99")
    # Anna becomes two people: not the same question
    mixed = QUESTION.replace("farmer Anna", "farmer Berta").replace("then Anna", "then Clara")
    hits = found(spark, [FILLER, f"{FILLER} {QUESTION} {FILLER}", f"{FILLER}, {bob} {FILLER}", QUESTION.upper(),
                         None, "", mixed])
    assert {(1, 1, False), (2, 1, True)} <= hits
    assert not {d for d, _, _ in hits} & {0, 4, 5, 6}


def test_one_changed_mention_and_numbers_that_map_freely(spark):
    one_name = QUESTION.replace("then Anna", "then Clara")
    # 12 baskets appear twice in the second item, for different things
    twice = QUESTION.replace("bought 7", "bought 12")
    items = spark.createDataFrame([(1, QUESTION), (2, twice)], "item_id long, text string")
    equal = QUESTION.replace("12", "5").replace("bought 7", "bought 5")
    apart = twice.replace("sold 12", "sold 4").replace("bought 12", "bought 9")
    docs = spark.createDataFrame(list(enumerate([one_name, equal, apart])), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in b.find_items(docs, items).collect()} == {(d, i) for d in range(3) for i in (1, 2)}


def test_drop_keeps_the_rest_whole(spark):
    docs = spark.createDataFrame([(1, QUESTION, "x"), (2, FILLER, "y"), (2, FILLER, "y"), (None, None, "z"), (None, QUESTION, "x")],
                                 "doc_id long, text string, window string")
    kept = b.drop_contaminated(docs, items(spark))
    assert kept.columns == docs.columns
    assert sorted(r.window for r in kept.collect()) == ["y", "y", "z"]
    assert b.drop_contaminated(docs, items(spark).where("false")).count() == 5
    assert b.drop_contaminated(docs.where("false"), items(spark)).count() == 0


def test_blocks_of_the_benchmark_give_the_same(spark, monkeypatch):
    texts = [f"{FILLER} {QUESTION}", FILLER]
    whole = found(spark, texts)
    monkeypatch.setattr(b, "BLOCK_WINDOWS", 7)
    assert found(spark, texts) == whole != set()


def test_every_word_for_word_copy_is_found(spark, sf001):
    """All items of the benchmark, and short, numeric and named ones, in any case, within other text."""
    given = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").distinct().collect()]
    own = ["Who wrote the book of songs?", "3 14 15 92 65 35 89 79 32 38 46 26", "Is water wet?", QUESTION]
    texts = sorted(t for t in given if t) + own
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    forms = [str, str.upper, str.lower, str.title]
    docs = spark.createDataFrame(
        [(4 * i + k, f"{FILLER} {form(t)} {FILLER}") for i, t in enumerate(texts) for k, form in enumerate(forms)]
        + [(-1, FILLER), (-2, "Who wrote the song of books?"), (-3, "3 14 15 92 and 65 35 89 79 or 32 38 46 26")],
        "doc_id long, text string")
    hits = {(r.doc_id, r.item_id) for r in b.find_items(docs, items).collect()}
    short = texts.index("Is water wet?")
    assert {(4 * i + k, i) for i in range(len(texts)) if i != short for k in range(4)} <= hits
    assert not [h for h in hits if h[0] < 0 or h[1] == short]
