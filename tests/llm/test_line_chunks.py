"""Repeated passages of lines."""

import random

from pyspark.sql import functions as F

from deskbook.llm import line_chunks


def lines(rng, n):
    return ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(n)]


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r for r in line_chunks.drop_repeated_lines(docs).collect()}


def test_lines_give_back_the_text(spark):
    rng = random.Random(1)
    texts = [None, "", "\n", "\n\n\n", "one line", "x" * 5000, "\n".join(lines(rng, 500)), "a\r\nb\n", "\n".join(["same"] * 50),
             "\n \nfirst\n\n\t\nlast \n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", line_chunks.text_lines(df.text).alias("lines")).collect():
        assert "\n".join(r.lines) == (r.text or "")
        assert [x.strip() for x in r.lines if x.strip()] == [x.strip() for x in (r.text or "").split("\n") if x.strip()]


def test_passages_of_short_lines_against_brute_force(spark):
    """Nine in ten of the lines in repeated pairs go from all documents but the first, and no others."""
    rng = random.Random(4)

    def short(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(30, 70))) for _ in range(n)]

    texts = []
    for i in range(150):
        shared = short(3 + i % 6)
        texts += [[*short(4), *shared, *short(4)], [*short(3), *shared, *short(5)]]
    seen, repeated = set(), {}
    for doc, text in enumerate(texts):
        pairs = list(zip(text, text[1:]))
        repeated[doc] = {x for p in pairs if p in seen for x in p}
        seen.update(pairs)
    out = cleaned(spark, [(i, "\n".join(t)) for i, t in enumerate(texts)])
    gone = {i: set(t) - set(out[i].text.split("\n")) for i, t in enumerate(texts)}
    assert all(gone[i] <= repeated[i] for i in gone)
    assert sum(map(len, gone.values())) >= 0.9 * sum(map(len, repeated.values())) > 0


def test_blank_lines_make_no_passage(spark):
    """A short line that many documents hold between blank lines stays; a passage with blank lines goes."""
    rng = random.Random(6)
    heading, shared = "A heading of some length that every document has, on one line", lines(rng, 6)
    rows = [(i, "\n\n".join([*lines(rng, 2), heading, *lines(rng, 2)])) for i in range(5)]
    rows += [(i, "\n\n".join([f"own {i}", *shared, f"end {i}"])) for i in range(5, 8)]
    out = cleaned(spark, rows)
    assert all(out[i].text == text for i, text in rows[:6])
    assert [out[i].text for i in (6, 7)] == ["own 6\n\nend 6", "own 7\n\nend 7"]


def test_a_shared_passage_stays_in_the_first_document_only(spark):
    rng = random.Random(2)
    shared = lines(rng, 12)
    own = {i: (lines(rng, 5), lines(rng, 5)) for i in range(40)}
    rows = [(i, "\n".join([*a, *shared, *b])) for i, (a, b) in own.items()]
    out = cleaned(spark, rows[::-1])
    assert out[0].text == rows[0][1] and out[0].lines_removed == 0
    for i in range(1, 40):
        left = out[i].text.split("\n")
        assert len(left) == 22 - out[i].lines_removed
        # the chunks at either end may hold lines of the document itself, and so stay
        assert sum(x in shared for x in left) <= 8
        assert [x for x in left if x not in shared] == own[i][0] + own[i][1]
    assert sum(out[i].lines_removed for i in range(1, 40)) > 39 * 8


def test_passages_of_two_or_three_lines_match_among_short_lines(spark):
    rng = random.Random(3)
    for sizes in ([179, 162], [199, 199, 137], [90, 120, 100]):
        shared = ["".join(rng.choices("abcdefgh ", k=n - 2)).join("xy") for n in sizes]
        own = {i: (lines(rng, 3), lines(rng, 3)) for i in range(20)}
        out = cleaned(spark, [(i, "\n".join([*a, *shared, *b])) for i, (a, b) in own.items()])
        assert out[0].lines_removed == 0
        assert all(out[i].text.split("\n") == own[i][0] + own[i][1] for i in range(1, 20))


def test_long_paragraph_and_exact_copies(spark):
    rng = random.Random(5)
    passage = " ".join(f"word{rng.randrange(999)}" for _ in range(60))
    out = cleaned(spark, [(1, "first\n" + passage + "\nend of one"), (2, passage), (3, "own words\n" + passage)])
    assert (out[1].lines_removed, out[2].text, out[3].text) == (0, "", "own words")


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 6), (2, "", 6), (None, "short", 7), (3, "short", 8), (4, "a\n" * 3000, 9)],
        "doc_id long, text string, lines_removed int").withColumn("hash", F.lit("own")).withColumn("at", F.lit(1))
    out = line_chunks.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "hash", "at", "lines_removed"]
    assert sorted((r.doc_id or 0, r.text or "-") for r in out.collect()) == sorted(
        [(1, "-"), (2, "-"), (2, "-"), (0, "short"), (3, "short"), (4, "a\n" * 3000)])
    assert line_chunks.drop_repeated_lines(docs.where("false")).count() == 0
