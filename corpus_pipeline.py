"""Clean a corpus in five stages, each written and read back before the next.

Documents that fail the quality rules go, repeated passages are cut, one of each group of
near copies stays, documents that hold benchmark questions go, and the rest is mixed to
the sources' target sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm import benchmark_templates, line_chunks, quality_rules, sketch_join, source_mix
from deskbook.llm.text import read, shuffles_removed
from deskbook.session import new_run_id, work_dir

# The columns that stages read. All others travel packed, so their names can't clash with a stage's own.
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _own_columns(stage: Stage) -> Stage:
    """Let the stage see only the document's columns, and give back the others at the end."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, data_dir)
        packed = docs.select(*[c for c in docs.columns if c in DOCUMENT],
                             F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("_others"))
        out = stage(spark, packed, data_dir)
        # what the stage adds itself goes before a column of that name
        new = [c for c in out.columns if c not in packed.columns]
        return out.select(*[F.col("_others")[f"c{others.index(c)}"].alias(c) if c in others else F.col(c)
                            for c in docs.columns if c not in new], *new)
    return run_stage


@_own_columns
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    measured = quality_rules.measure(docs)
    cutoffs = quality_rules.certified_cutoffs(measured, read(spark, data_dir, "labels")).checkpoint()
    return quality_rules.judge(measured, cutoffs).where("kept").select(docs.columns)


@_own_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that consist of them."""
    out = line_chunks.drop_repeated_lines(docs)
    out = out.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return _with_length(out).select(docs.columns)


@_own_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    with shuffles_removed(spark):
        return sketch_join.one_of_each(docs)


@_own_columns
def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    return benchmark_templates.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


@_own_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each with the number of copies."""
    plan = source_mix.mix_plan(source_mix.sized(docs).checkpoint())
    mixed = source_mix.with_copies(docs.withColumn("ticket", source_mix.ticket()), plan)
    return mixed.where("copies > 0").select(*docs.columns, "copies")


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeats),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read(spark, data_dir, "documents"), work_dir(spark, "corpus", new_run_id())
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
