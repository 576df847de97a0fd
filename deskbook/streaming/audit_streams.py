"""Structured Streaming jobs over delivered audit, request and command files.

Each job reads its table as a file stream with an ``availableNow`` trigger, keeps its
checkpoint under the shared work folder, and returns what it has written so far as a batch
frame. Micro-batches are committed once under their number, so a restart loses and repeats
nothing.

Hourly counts append a window once the watermark has passed it. At the end of the available
input the windows still open are not final yet; the job reads them from the query's state
store (the ``statestore`` source) and reports them as provisional rows next to the final ones,
without appending them. Commands that still wait for their audit event are read the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.operators import requests as R
from deskbook.session import work_dir
from deskbook.sources.audit_table import append_events
from deskbook.sources.schemas import SCHEMAS
from deskbook.sources.sinks import hadoop_fs
from deskbook.sources.store import CommittedStore, data_namespace
from deskbook.sources.tables import table_path

# Bumped whenever a stream's query changes, so a changed query starts from a
# fresh checkpoint instead of an incompatible one.
STREAM_LAYOUT = "v2"

# Lateness accepted by the audit streams that must count every row.
FULL_LATENESS = "30 days"
# Lateness after which an event is dropped from hourly action counts.
ACTION_COUNT_LATENESS = "6 hours"


# Delivered files taken per micro-batch: large enough that a folder of
# thousands of files is not read one file per batch.
FILES_PER_BATCH = 64


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over one table: a folder of delivered files (taken in
    arrival order), or a single file (named through a one-file glob so its
    folder is the base path)."""
    path = table_path(data_dir, name)
    fs, p = hadoop_fs(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        path = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def _stream_dir(spark: SparkSession, name: str, data_dir: str, root: str | None = None) -> str:
    if root:
        return f"{root.rstrip('/')}/{name}"
    return work_dir(spark, "streams", STREAM_LAYOUT, name, data_namespace(data_dir))


def run_to_sink(df: DataFrame, base: str) -> DataFrame:
    """Run a streaming frame over all available input into ``base/out``
    (append) with checkpoint ``base/checkpoint``; return the sink contents."""
    spark = df.sparkSession
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start(f"{base}/out"))
    q.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def run_batches(df: DataFrame, base: str, apply: Callable[[DataFrame, str], None],
                mode: str = "append") -> None:
    """Hand every micro-batch of the available input to ``apply`` with a key that names it.
    Spark hands a batch over again when its run was stopped, under the same key."""
    (df.writeStream.outputMode(mode).foreachBatch(lambda batch, number: apply(batch, f"{number:012d}"))
     .option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def open_state(spark: SparkSession, base: str, key_field: str) -> DataFrame:
    """State rows of the stateful operator whose key has ``key_field``, at the last committed batch."""
    checkpoint = f"{base}/checkpoint"
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct()
    for row in operators.collect():
        state = spark.read.format("statestore").option("operatorId", row.operatorId).load(checkpoint)
        if key_field in state.schema["key"].dataType.fieldNames():
            return state
    raise LookupError(f"no stateful operator in {checkpoint} has the key {key_field}")


def _dedup_events(df: DataFrame, lateness: str) -> DataFrame:
    """One row per audit id: copies are identical, so (id, ts) is the key and
    the watermark lets the dedup state expire."""
    return df.withWatermark("ts", lateness).dropDuplicates(["id", "ts"])


def stream_request_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incoming requests turned into audit events under the newer rules and appended to the
    audit table."""
    rows = R.stream_request_audit_rows(stream_table(spark, data_dir, "request_log"))
    base = _stream_dir(spark, "request_audit", data_dir, root)
    out = CommittedStore(spark, f"{base}/out")

    def append(batch: DataFrame, key: str) -> None:
        out.commit(batch, key)
        events = R.with_event_id(out.read_batch(key).withColumnRenamed("path", "object_id"))
        append_events(spark, data_dir, events, f"request-stream-{key}")

    run_batches(rows, base, append)
    return out.read_flat(rows.schema)


def stream_dedup_audit(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The audit stream without repeated deliveries, however late they come.

    Each micro-batch is compared with the clean table. All deliveries of an event have the same
    time, so only the months that the batch touches are read.
    """
    events = stream_table(spark, data_dir, "audit_trail", files_per_batch) \
        .select("id", "ts", "user_id", "username", "action", "object_id",
                F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("none")).alias("month"))
    base = _stream_dir(spark, "dedup_audit", data_dir, root)
    clean = CommittedStore(spark, f"{base}/out")

    def append(batch: DataFrame, key: str) -> None:
        months = [r.month for r in batch.select("month").distinct().collect()]
        stored = (clean.read_flat(events.schema).where(F.col("month").isin(months))
                  .select(F.col("id").alias("stored_id")))
        new = batch.dropDuplicates(["id"]).join(stored, F.col("id").eqNullSafe(F.col("stored_id")), "left_anti")
        clean.commit(new, key)

    run_batches(events, base, append)
    return clean.read_flat(events.schema).drop("month")


def stream_action_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly event counts per action; events over six hours late are dropped."""
    s = _dedup_events(stream_table(spark, data_dir, "audit_trail"), ACTION_COUNT_LATENESS)
    agg = (s.groupBy(F.window("ts", "1 hour"), "action").agg(F.count(F.lit(1)).alias("events"))
           .select(F.col("window.start").alias("window_start"),
                   F.col("window.end").alias("window_end"), "action", "events"))
    base = _stream_dir(spark, "action_counts", data_dir, root)
    final = run_to_sink(agg, base)
    st = open_state(spark, base, "window")
    pending = st.select(F.col("key.window.start").alias("window_start"),
                        F.col("key.window.end").alias("window_end"),
                        F.col("key.action").alias("action"),
                        F.col("value.count").alias("events"))
    return final.unionByName(pending.join(final, ["window_start", "action"], "left_anti"))


def stream_mass_delete_alerts(spark: SparkSession, data_dir: str, threshold: int = 5,
                              root: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Users with at least ``threshold`` deletions in a 10-minute window sliding every 5 minutes;
    every row counts (30 days lateness).

    An alert is sent in the micro-batch that reaches the threshold, and once: it is a row of the
    ``alerts`` folder. Later deletions in the same window only raise the returned count.
    """
    s = _dedup_events(stream_table(spark, data_dir, "audit_trail", files_per_batch)
                      .where(F.col("action") == "DELETE"), FULL_LATENESS)
    counts = (s.groupBy("username", F.window("ts", "10 minutes", "5 minutes"))
              .agg(F.count(F.lit(1)).alias("deletes"))
              .select("username", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "deletes"))
    base = _stream_dir(spark, f"mass_delete_alerts_{int(threshold)}", data_dir, root)
    reached, alerts = CommittedStore(spark, f"{base}/reached"), CommittedStore(spark, f"{base}/alerts")

    def alert(batch: DataFrame, key: str) -> None:
        reached.commit(batch.where(F.col("deletes") >= threshold), key)
        first, last = reached.read_batch(key).select(F.min("window_start"), F.max("window_start")).first()
        # of the alerts sent before, only those for the same time are looked up
        sent = alerts.read_flat(counts.schema).where(F.col("window_start").between(first, last)).select(
            F.col("username").alias("sent_to"), F.col("window_start").alias("sent_start"))
        known = F.col("username").eqNullSafe(F.col("sent_to")) & (F.col("window_start") == F.col("sent_start"))
        alerts.commit(reached.read_batch(key).join(sent, known, "left_anti"), key)

    run_batches(counts, base, alert, mode="update")
    return (reached.read_flat(counts.schema).groupBy("username", "window_start", "window_end")
            .agg(F.max("deletes").alias("deletes")))


def stream_failed_login_sessions(spark: SparkSession, data_dir: str, gap: str = "5 minutes",
                                 root: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Failed sign-ins per user name grouped into bursts separated by more
    than ``gap``; every row counts (30 days lateness).

    The stream keeps partial bursts: one per user name and time slot of the length of the gap.
    Attempts in one slot always belong together, and slots sum up before they are shuffled, so a
    user name under attack does not gather in one task. Bursts are partial ones that follow each
    other within the gap.
    """
    s = _dedup_events(stream_table(spark, data_dir, "audit_trail", files_per_batch)
                      .where(F.col("action") == "LOGIN_FAILED"), FULL_LATENESS)
    parts = (s.groupBy("username", F.window("ts", gap))
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("attempts"))
             .select("username", F.col("window.start").alias("slot"), "first_ts", "last_ts", "attempts"))
    base = _stream_dir(spark, "failed_login_slots", data_dir, root)
    slots = CommittedStore(spark, f"{base}/slots")
    run_batches(parts, base, slots.commit, mode="update")
    # a slot is written again whenever it grows
    grown = slots.read_flat(parts.schema).groupBy("username", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("attempts").alias("attempts"))
    return join_bursts(grown, gap)


def join_bursts(slots: DataFrame, gap: str) -> DataFrame:
    """Bursts from partial ones. A user name has at most one row per slot, however many attempts."""
    line = Window.partitionBy("username").orderBy("slot")
    length = F.expr(f"INTERVAL {gap}")
    begins = F.coalesce(F.col("first_ts") > F.lag("last_ts").over(line) + length, F.lit(True))
    return (slots.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(line))
            .groupBy("username", "_burst")
            .agg(F.min("first_ts").alias("session_start"), (F.max("last_ts") + length).alias("session_end"),
                 F.sum("attempts").alias("attempts"))
            .drop("_burst"))


def stream_unaudited_commands(spark: SparkSession, data_dir: str, within: str = "1 hour",
                              root: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Workflow commands that no audit event of their action and object confirms in time.

    Commands and audit events are joined as streams; both may be 30 days late, after which a
    command without an event is reported for good. Commands for which an event may still come
    wait in the join's state. They are added from there to the result, and not written.
    """
    commands = stream_table(spark, data_dir, "workflow_commands", files_per_batch) \
        .select("command_id", "object_type", "object_id", "action", "ts").withWatermark("ts", FULL_LATENESS)
    events = stream_table(spark, data_dir, "audit_trail", files_per_batch) \
        .select(F.col("object_id").alias("event_object"), F.col("action").alias("event_action"),
                F.col("ts").alias("event_ts")).withWatermark("event_ts", FULL_LATENESS)
    confirms = ((F.col("action") == F.col("event_action")) & (F.col("object_id") == F.col("event_object"))
                & (F.col("event_ts") >= F.col("ts"))
                & (F.col("event_ts") <= F.col("ts") + F.expr(f"INTERVAL {within}")))
    judged = commands.join(events, confirms, "left_outer").select(
        *commands.columns, F.col("event_ts").isNotNull().alias("confirmed"))
    base = _stream_dir(spark, "unaudited_commands", data_dir, root)
    verdicts = CommittedStore(spark, f"{base}/verdicts")
    run_batches(judged, base, lambda batch, key: verdicts.commit(batch.distinct(), key))
    known = verdicts.read_flat(judged.schema)
    waiting = (spark.read.format("statestore").option("joinSide", "left").load(f"{base}/checkpoint")
               .select("value.*"))
    return (known.where(~F.col("confirmed")).drop("confirmed")
            .unionByName(waiting.select(*commands.columns).join(known, "command_id", "left_anti")))


UNAUDITED_COMMANDS_SQL = """
SELECT command_id, object_type, object_id, action, ts FROM workflow_commands c
WHERE NOT EXISTS (SELECT 1 FROM audit_trail a WHERE a.action = c.action AND a.object_id = c.object_id
                    AND a.ts BETWEEN c.ts AND c.ts + INTERVAL 1 HOUR)
"""
