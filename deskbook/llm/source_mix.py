"""Mix documents of many sources to target sizes, without sorting them.

Every document has a fixed hash. A source's share is the documents whose hash lies
under a threshold, and the threshold comes from histograms: sizes are summed by
source and hash bucket, the bucket where the budget runs out is found, and only
that bucket is split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.llm.text import WORD, read

WEIGHTS = (3, 1, 2)       # by source in code point order, repeating
BUDGET_SHARE = 1.5        # of the size of all sources
MAX_REPEATS = 2           # times that a document may be taken
BUCKET_BITS = (10, 10, 10)  # buckets of each histogram, from coarse to fine


def share_budget(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = BUDGET_SHARE,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's target size.

    ``sizes`` has one row per source: source, source_size. The budget is ``share``
    times all sizes and is split by weight. A source stops at ``max_repeats`` times
    its size, and what it leaves goes to the others by weight. The windows here
    run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(max_repeats)
    s = sizes.withColumn("weight", weight).withColumn("full", full)
    # the sources that fill up first, by the budget per weight at which they do
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    s = s.withColumn("rate", left / open_weight)
    final = F.max(F.when(F.col("full") / F.col("weight") > F.col("rate"), F.col("rate"))).over(everyone)
    return s.select("source", "source_size", F.least(
        "full", F.coalesce(final * F.col("weight"), F.col("full"))).alias("target"))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def hash_thresholds(docs: DataFrame, budgets: DataFrame,
                    bucket_bits: tuple[int, ...] = BUCKET_BITS) -> DataFrame:
    """For each source the hash below which its documents add up to its budget.

    ``docs`` has source, size and ticket (a hash of sum(bucket_bits) bits);
    ``budgets`` has source and budget. Returns source and threshold. The sum comes as near
    to the budget as whole documents in hash order allow.
    """
    left = sum(bucket_bits)
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"),
                           F.col("budget").cast("double").alias("rest"))
    for bits in bucket_bits:
        upper, left = left, left - bits
        inside = docs.join(state, _same_source(docs, state)
                           & (F.shiftright(docs["ticket"], upper) == state["prefix"]))
        sums = (inside.groupBy(docs["source"].alias("source"),
                               F.shiftright(docs["ticket"], left).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.first("rest").alias("rest")))
        run = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("size").over(run))
        over = F.col("upto") > F.col("rest")
        if left:
            # the first bucket that exceeds the budget is the one to split
            hit = (sums.groupBy("source").agg(
                F.min(F.when(over, F.struct(F.col("bucket"), (F.col("rest") - F.col("upto") + F.col("size"))
                                            .alias("rest")))).alias("at")))
            next_state = hit.select("source", F.coalesce("at.bucket", F.lit(1 << (sum(bucket_bits) - left)))
                                    .alias("prefix"), F.coalesce("at.rest", F.lit(0.0)).alias("rest"))
            spent = next_state
        else:
            # the last bucket holds single hash values: take it if that comes nearer
            near = F.when(F.col("upto") - F.col("rest") < F.col("rest") - F.col("upto") + F.col("size"),
                          F.col("bucket") + 1).otherwise(F.col("bucket"))
            spent = (sums.groupBy("source").agg(F.min(F.when(over, F.struct(F.col("bucket"), near.alias("to"))))
                                                .alias("at"))
                     .select("source", F.col("at.to").alias("prefix")))
            # sources whose boundary bucket held no document keep the boundary itself
            return (state.join(spent.withColumnRenamed("source", "s").withColumnRenamed("prefix", "to"),
                               F.col("source").eqNullSafe(F.col("s")), "left")
                    .select("source", F.coalesce("to", F.shiftleft("prefix", upper)).alias("threshold")))
        state = spent
    raise ValueError("bucket_bits is empty")


def ticket() -> Column:
    """A document's place in the mix: a hash of its id and text."""
    return F.xxhash64("doc_id", "text").bitwiseAND((1 << sum(BUCKET_BITS)) - 1)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and ticket."""
    return docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ticket().alias("ticket"))


def mix_plan(sizes: DataFrame) -> DataFrame:
    """For each source: source_size, target, rounds (times that all its documents are
    taken) and threshold (documents with a ticket below it are taken once more)."""
    targets = share_budget(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("rounds", rounds.cast("long")).checkpoint()
    cuts = hash_thresholds(sizes, targets.select(
        "source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget")))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    # a source without words has no boundary
    return (targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .drop("cut_source").fillna(0, "threshold").checkpoint())


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, the number of times the mix takes a document.

    ``docs`` has source and ticket. Documents of one hash are taken alike.
    """
    plan = plan.withColumnRenamed("source", "plan_source")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["plan_source"]), "left")
            .withColumn("copies", F.col("rounds") + (F.col("ticket") < F.col("threshold")).cast("long"))
            .drop("plan_source"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: how many words the mix takes from each.

    A null text has size 0; a null source is a source of its own. The same rows
    give the same mix on every run.
    """
    sizes = sized(read(spark, data_dir, "documents")).checkpoint()
    return with_copies(sizes, mix_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
