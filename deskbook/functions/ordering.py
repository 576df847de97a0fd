"""Global positions in a sorted frame without sorting in one task.

``row_number()`` over a window with no partition moves every row into a
single task. Instead the frame is range-sorted across many tasks, each row
gets its ordinal inside its sorted partition, and a tiny table of per-partition
row counts (one row per partition, a size bounded by the partition count)
gives each partition's starting offset. The sorted frame is checkpointed to
the shared checkpoint folder first, so the counts and the rows come from the
same partitioning even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: each row's place in ``df`` sorted by
    ``order`` (which must be a total order, i.e. end in a unique key)."""
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    # monotonically_increasing_id = partition index << 33 | ordinal in partition
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    j = sorted_df.join(F.broadcast(offsets), "_pid")
    return (j.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
            .drop("_pid", "_mid", "_off"))


def next_in_sequence(df: DataFrame, key: list[str], ts: str, tiebreak: str,
                     cols: list[str], bucket: str = "minute") -> DataFrame:
    """Add ``next_<c>`` for each of ``cols``: the values of the next row of
    the same key in (ts, tiebreak) order, NULL for the last row.

    A window over the whole key would send a hot key to one task. Rows are
    instead ordered inside (key, time bucket) partitions; the last row of a
    bucket takes the first row of the key's next non-empty bucket, found in a
    table with one row per (key, bucket), whose size per key is bounded by
    the number of buckets in the time span, not by the number of rows.
    """
    b = F.date_trunc(bucket, F.col(ts))
    d = df.withColumn("_b", b)
    order = [F.col(ts), F.col(tiebreak)]
    w = Window.partitionBy(*key, "_b").orderBy(*order)
    inner = d.select("*", *[F.lead(c).over(w).alias(f"_n_{c}") for c in cols],
                     F.lead(F.lit(True)).over(w).alias("_has_next"))
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    firsts = (d.groupBy(*key, "_b")
              .agg(F.min_by(payload, F.struct(*order)).alias("_first")))
    wb = Window.partitionBy(*key).orderBy("_b")
    nxt = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("_b").alias("_kb"),
                        F.lead("_first").over(wb).alias("_next_first"))
    cond = [inner[k].eqNullSafe(nxt[f"_k_{k}"]) for k in key] + [inner["_b"] == nxt["_kb"]]
    j = inner.join(nxt, cond, "left")
    out = j.select(*[inner[c] for c in df.columns], *[
        F.when(F.col("_has_next").isNotNull(), F.col(f"_n_{c}"))
        .otherwise(F.col("_next_first")[c]).alias(f"next_{c}") for c in cols])
    return out
