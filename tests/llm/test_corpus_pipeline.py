import random

from pyspark.sql import functions as F

import corpus_pipeline as P

# Names that the stages use for columns of their own.
CLASHING = ["stratum", "cutoffs", "again", "in_doc", "target", "rounds", "n_words", "kept", "text_hash",
            "lines_removed", "ticket", "copies", "key", "hash", "x y"]


def _tables(spark, folder):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghijklm", k=pick.randrange(3, 9))) for _ in range(900)]

    def text(n=90):
        return ".\n".join(" ".join(pick.choices(words, k=15)) for _ in range(n // 15))

    question, copied = " ".join(pick.choices(words, k=40)), " ".join(pick.choices(words, k=90))
    texts = {i: text() for i in range(60)}
    texts |= {100: copied, 101: "Another" + copied, 102: text() + " " + question + " " + text(), 103: "short", 104: None, 105: ""}
    docs = spark.createDataFrame([(i, t, pick.choice(["en", None]), pick.choice("ab"), len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")


def test_clean_documents_pass_all_stages_with_their_columns(spark, tmp_path):
    _tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for i, (_, stage) in enumerate(P.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        last = i == len(P.STAGES) - 1
        assert set(docs.columns) == set(columns) and (last or docs.columns == columns)
        for c in CLASHING:
            if not (last and c == "copies"):
                assert docs.where(F.col(f"`{c}`") != F.concat(F.lit(f"{c} "), "doc_id")).count() == 0
        if i == 3:
            left = {r.doc_id for r in docs.collect()}
            assert left >= set(range(60)) and len(left & {100, 101}) == 1 and not left & {102, 103, 104, 105}
    assert docs.where("copies < 1").count() == 0
