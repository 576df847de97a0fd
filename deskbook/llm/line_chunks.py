"""Remove passages of lines that repeat across documents.

The hash of a line decides whether it is a boundary, so a passage is cut alike wherever it
stands. A chunk runs from one boundary line to the next, both included. Chunks that occur more
than once are compared by their bytes; all but the first document that holds one lose it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import bind, read

INNER_ONE_IN = 16   # of the short lines, one in so many is no boundary
BOUNDARY = 80       # characters: such a line always is one
LONG_LINE = 200     # characters: such a line is a chunk by itself, too
MIN_CHUNK = 16      # characters: shorter chunks are not compared
MIN_PASSAGE = 60    # characters: shorter passages stay

BLANKS = " \t\r\n\x0b\f"


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it. Joined by ``\\n`` they give the text."""
    return F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\S\n]*\S)")


def chunk_text(lines: Column, at: Column, n: Column) -> Column:
    """The ``n`` lines from ``at`` on, without the blanks at their ends."""
    return F.array_join(F.transform(F.slice(lines, at + 1, n), lambda x: F.rtrim(x, F.lit(BLANKS))), "\n")


def line_chunks(text: Column) -> Column:
    """The chunks of a text by hash and place: an array of (hash, at, lines)."""
    def boundary(line: Column, i: Column, lines: Column) -> Column:
        line = F.rtrim(line, F.lit(BLANKS))
        return (line != "") & ((F.length(line) >= BOUNDARY) | (i == 0) | (i == F.size(lines) - 1)
                               | (F.pmod(F.xxhash64(line), F.lit(INNER_ONE_IN)) != 0))

    def places(lines: Column, chosen: Callable[[Column, Column], Column]) -> Column:
        return F.filter(F.transform(lines, lambda x, i: F.when(chosen(x, i), i)), lambda i: i.isNotNull())

    def spans(lines: Column) -> Column:
        between = bind(places(lines, lambda x, i: boundary(x, i, lines)), lambda ends: F.transform(
            F.slice(ends, F.lit(1), F.greatest(F.size(ends) - 1, F.lit(0))),
            lambda at, j: F.struct(at.alias("at"), (F.get(ends, j + 1) - at + 1).alias("lines"))))
        alone = F.transform(places(lines, lambda x, i: F.length(F.rtrim(x, F.lit(BLANKS))) >= LONG_LINE),
                            lambda at: F.struct(at.alias("at"), F.lit(1).alias("lines")))
        return F.concat(between, alone)

    def hashed(lines: Column, span: Column) -> Column:
        return bind(chunk_text(lines, span["at"], span["lines"]), lambda chunk: F.when(
            F.length(chunk) >= MIN_CHUNK,
            F.struct(F.xxhash64(chunk).alias("hash"), span["at"].alias("at"), span["lines"].alias("lines"))))

    return bind(text_lines(text), lambda lines: F.filter(
        F.transform(spans(lines), lambda s: hashed(lines, s)), lambda c: c.isNotNull()))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every place of a chunk whose hash occurs more than once: doc_id, text_hash, hash, at, lines
    and ``first``, true where the least doc_id holds the chunk for the first time."""
    chunks = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.sort_array(line_chunks(F.col("text"))).alias("chunks"))
    # sorted by hash and place, so the first of a hash is the first in the document
    spots = chunks.select("doc_id", "text_hash", F.inline(F.transform("chunks", lambda c, i: F.struct(
        c["hash"].alias("hash"), c["at"].alias("at"), c["lines"].alias("lines"),
        (~F.get("chunks", i - 1)["hash"].eqNullSafe(c["hash"])).alias("first_here"))))).checkpoint()
    repeated = (spots.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
                .where("n > 1").drop("n"))
    return spots.join(repeated, "hash").select(
        "doc_id", "text_hash", "hash", "at", "lines",
        (F.col("first_here") & F.col("doc_id").eqNullSafe(F.col("first_doc"))).alias("first"))


def by_document(chunks: DataFrame) -> DataFrame:
    return (chunks.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"))
            .agg(F.collect_set(F.struct("hash", "at", "lines")).alias("held")))


def join_documents(docs: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    return docs.join(by_document(chunks), F.col("doc_id").eqNullSafe(F.col("in_doc"))
                     & (F.xxhash64("text") == F.col("in_text")), how)


def shared_hashes(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """The hashes that stand for different texts. Only the bytes of repeated chunks are moved."""
    texts = join_documents(docs.select("doc_id", "text"), chunks, "inner").select(F.explode(
        bind(text_lines(F.col("text")), lambda lines: F.transform("held", lambda c: F.struct(
            c["hash"].alias("hash"), chunk_text(lines, c["at"], c["lines"]).alias("chunk"))))).alias("c"))
    return texts.select("c.*").distinct().groupBy("hash").count().where("count > 1").select("hash")


def passages(lines: Column, chunks: Column) -> Column:
    """The places of the lines that ``chunks`` cover, without passages of under MIN_PASSAGE characters."""
    def runs(at: Column) -> Column:
        starts = F.array_sort(F.array_except(at, F.transform(at, lambda i: i + 1)))
        ends = F.array_sort(F.array_except(at, F.transform(at, lambda i: i - 1)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("at"), (b - a + 1).alias("lines")))

    covered = F.array_distinct(F.flatten(F.transform(
        chunks, lambda c: F.sequence(c["at"], c["at"] + c["lines"] - 1))))
    long_enough = F.filter(bind(covered, runs),
                           lambda r: F.length(chunk_text(lines, r["at"], r["lines"])) >= MIN_PASSAGE)
    return F.flatten(F.transform(long_enough, lambda r: F.sequence(r["at"], r["at"] + r["lines"] - 1)))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document holds, with lines_removed added.

    Needs doc_id and text and keeps all other columns (one named lines_removed is replaced).
    A passage goes if it has two lines or more, or one of 200 characters or more, and 60 characters
    in all; blank lines go with the line before them. The document with the least id keeps it,
    once; rows that share that id each keep it. Null texts stay null; a text may become empty. Rows with a null doc_id
    come last. A passage of two short lines stays if one is no boundary, one in eight.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lines_removed")]
    packed = docs.select("doc_id", "text", F.struct(
        F.lit(0), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    chunks = repeated_chunks(docs)
    again = chunks.where("not first").join(shared_hashes(docs, chunks), "hash", "left_anti")
    # a text is split once, into what is left and the number of lines that went
    cut = bind(text_lines(F.col("text")), lambda lines: bind(passages(lines, F.col("held")), lambda gone: F.struct(
        F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone),
                                 lambda i: F.get(lines, i)), "\n").alias("text"),
        F.aggregate(gone, F.lit(0), lambda n, i: n + F.size(F.split(F.get(lines, i), "\n"))).alias("lines"))))
    out = join_documents(packed, again, "left").withColumn("cut", F.when(F.col("held").isNotNull(), cut))
    place = {c: F.col("others")[f"c{i}"] for i, c in enumerate(others)}
    return out.select(
        *[F.when(F.col("cut.lines") > 0, F.col("cut.text")).otherwise(F.col("text")).alias("text") if c == "text"
          else place.get(c, F.col("doc_id")).alias(c) for c in docs.columns if c != "lines_removed"],
        F.coalesce("cut.lines", F.lit(0)).alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line passages that an earlier document holds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", "lines_removed")
