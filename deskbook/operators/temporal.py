"""Joins and running totals along time.

A busy key (one stock of one portfolio, one user) may hold a large part of all rows, so no
operator here orders a key's whole history in one task. Rows are ordered inside one time
bucket of one key, and a second table with one row per key and bucket carries the state from
bucket to bucket. That table grows with the length of the history, not with its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _filled(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def as_of_join(rows: DataFrame, versions: DataFrame, on: list[str], at: str, since: str,
               columns: list[str], into: str, bucket: str = "month") -> DataFrame:
    """Add to each row the version of its key that was valid at the time ``at``.

    A version is valid from ``since`` until the next one of its key. The struct column ``into``
    holds the ``columns`` of the version; it is NULL for rows without a key, without a time or
    before the first version. Of versions that start together, the greatest by ``columns``
    counts. Only the distinct times of each key are looked up; their answers are joined back.
    """
    starts = (versions.where(_filled([*on, since]))
              .groupBy(*on, F.col(since).alias("_at")).agg(F.max(F.struct(*columns)).alias("_version")))
    asked = rows.where(_filled([*on, at])).select(*on, F.col(at).alias("_at")).distinct()
    line = (starts.withColumn("_asked", F.lit(False))
            .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
            .withColumn("_bucket", F.date_trunc(bucket, "_at")))

    # a version that starts at the very time that is asked for counts
    so_far = Window.partitionBy(*on, "_bucket").orderBy("_at", "_asked")
    inside = line.withColumn("_inside", F.last("_version", ignorenulls=True).over(so_far)).where("_asked")
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy(*on, "_bucket")
               .agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
               .select(*on, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    answers = inside.join(carried, [*on, "_bucket"], "left").select(
        *[F.col(c).alias(f"_on_{c}") for c in on], F.col("_at").alias("_on_at"),
        F.coalesce("_inside", "_before").alias(into))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_on_{c}") for c in on])
    return (rows.join(answers, same & (F.col(at) == F.col("_on_at")), "left")
            .select(*rows.columns, into))


def outside_intervals(points: DataFrame, intervals: DataFrame, on: str, at: str, start: str,
                      end: str, bucket: str = "month") -> DataFrame:
    """The points at whose time no interval of their key was in force.

    Both ends of an interval belong to it; a NULL end never comes. Each interval is listed under
    the time buckets that it shares with the points, so a key's points are compared only with the
    intervals of their own bucket, and a busy key spreads over its buckets.
    """
    first, last = points.select(F.min(at)).scalar(), points.select(F.max(at)).scalar()
    begins = F.greatest(F.col(start), first)
    ends = F.least(F.coalesce(F.col(end), last), last)
    spans = (intervals.select(F.col(on).alias("_on"), F.col(start).alias("_start"), F.col(end).alias("_end"),
                              begins.alias("_begins"), ends.alias("_ends"))
             .where(F.col("_start").isNotNull() & (F.col("_begins") <= F.col("_ends"))))
    spans = spans.select("_on", "_start", "_end", F.explode(F.sequence(
        F.date_trunc(bucket, "_begins"), F.date_trunc(bucket, "_ends"),
        F.expr(f"INTERVAL 1 {bucket}"))).alias("_bucket")).distinct()
    in_force = ((F.col(on) == F.col("_on")) & (F.date_trunc(bucket, at) == F.col("_bucket"))
                & (F.col("_start") <= F.col(at)) & (F.col("_end").isNull() | (F.col(at) <= F.col("_end"))))
    return points.join(spans, in_force, "left_anti")


def running_total(rows: DataFrame, on: list[str], order: list[str], amount: str, into: str,
                  bucket: str = "hour") -> DataFrame:
    """Add the sum of ``amount`` over the key's rows up to and including this one.

    ``order`` starts with a timestamp, which is cut into buckets, and makes the order total.
    Keys are compared as values, so ``on`` must not be NULL.
    """
    cut = rows.withColumn("_bucket", F.date_trunc(bucket, order[0]))
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*on, "_bucket").agg(F.sum(amount).alias("_sum"))
               .select(*on, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*on, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn("_inside", F.sum(amount).over(inside)).join(carried, [*on, "_bucket"])
            .select(*rows.columns, (F.col("_before") + F.col("_inside")).alias(into)))
