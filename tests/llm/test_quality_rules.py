"""Text measures against plain Python, and the risk that certified cutoffs promise."""

import math
import re
from collections import Counter

from deskbook.llm import quality_rules as q

TEXTS = [None, "", " \n ", "a b c d e a b c d e", "a a a a a a a a", "one two\none two\n\none two\n",
         "x y z # $ & | < > * %", "x\r\ny\x0bz\x0c", "é\u00a0ü ñ", "w " * 9 + "w", "hi! " * 30,
         " ".join(map(str, range(3000))), "p q r s t u p q r s t v p q r s t", "\n".join(["same line here"] * 400)]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), text.count("!"))


def test_measures(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_words int, text string")
    # a column with the name of a measure is replaced
    docs = docs.withColumnRenamed("n_words", "doc_id").selectExpr("*", "'old' AS n_words")
    got = {r.doc_id: tuple(r[m] for m in q.MEASURES) for r in q.measure(docs).collect()}
    assert got == {i: measured(t) for i, t in enumerate(TEXTS)}


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 50), (20, 2000), (0, 100000)]
    df = spark.createDataFrame(cases, "k long, n long")
    tail = df.select(q._binomial_tail(df.k, df.n, 0.01).alias("p")).collect()
    for (k, n), row in zip(cases, tail):
        want = sum(math.comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1))
        assert math.isclose(row.p, want, rel_tol=1e-9, abs_tol=1e-300)


def corpus(spark, n, clean=True):
    """Made-up texts: bad ones shout, good ones hardly do."""
    rows = [(i, " ".join(f"w{i}x{j}" + ("!" if i % 5 == 0 and clean else "") for j in range(20)), "en")
            for i in range(n)]
    labels = [(i, 0 if i % 5 == 0 else 1) for i in range(n)]
    return (q.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string")),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_cutoffs_reject_bad_texts_and_keep_good_ones(spark):
    docs, labels = corpus(spark, 3000)
    judged = q.judge(docs, q.certified_cutoffs(docs, labels)).join(labels, "doc_id")
    assert {(r.quality, r.kept) for r in judged.select("quality", "kept").distinct().collect()} == {(0, False), (1, True)}


def test_too_few_labels_certify_nothing(spark):
    docs, labels = corpus(spark, 200)
    assert q.certified_cutoffs(docs, labels).count() == 0
    assert q.judge(docs, q.certified_cutoffs(docs, labels)).where("kept").count() == 200


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, 1), (1, "a " * 12, None, 2), (1, "a " * 12, None, 2)],
                                 "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    m = q.measure(docs)
    assert q.judge(m, q.certified_cutoffs(m, labels)).count() == 3
    empty = q.measure(docs.where("false"))
    assert q.judge(empty, q.certified_cutoffs(empty, labels.where("false"))).count() == 0
