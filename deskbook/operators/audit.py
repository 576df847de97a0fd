"""Audit-log operators: search, counts, change text, latency and activity.

The audit trail is the largest table and arrives with repeated deliveries of
one event (same id, same values). Every operator that counts events first
keeps one row per id; copies are identical, so which one is kept is moot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType
from pyspark.sql.window import Window

from deskbook.functions.columns import contains_ci, given
from deskbook.functions.maps import change_text, changed_keys, drop_null_values
from deskbook.functions.ordering import next_in_sequence

# Actions an audit row may carry; anything else is a bad row on ingest.
AUDIT_ACTIONS = ["CREATE", "READ", "UPDATE", "DELETE", "APPROVE", "REJECT", "SUBMIT", "CLOSE",
                 "LOGIN", "LOGOUT", "LOGIN_FAILED", "ACCESS_DENIED", "EXPORT", "IMPORT"]


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per audit id (repeated deliveries are identical copies).

    Without map columns the copies collapse with ``distinct()``, a hash
    aggregate on the row; ``dropDuplicates`` keeps a first() buffer per
    string column, which falls back to a sort-based aggregate."""
    if any(isinstance(f.dataType, MapType) for f in log.schema.fields):
        return log.dropDuplicates(["id"])
    return log.distinct()


def _midnight(d) -> F.Column:
    return F.to_timestamp(F.lit(d.isoformat() if isinstance(d, dt.date) else str(d)))


# The columns that a text search looks at, next to the change text.
SEARCHED = ["username", "object_type", "description"]


def audit_search(log: DataFrame, search: str | None = None, action: str | None = None,
                 date_from=None, date_to=None) -> DataFrame:
    """Search by text, action and date range, newest first, each event once.

    ``date_from``/``date_to`` are dates meaning midnight: rows later on
    ``date_to`` are excluded. The search is a literal, case-insensitive
    substring of username, object type, description or the change text.
    """
    df = log
    if given(action):
        df = df.where(F.col("action") == action)
    if given(date_from):
        df = df.where(F.col("ts") >= _midnight(date_from))
    if given(date_to):
        df = df.where(F.col("ts") <= _midnight(date_to))
    if given(search):
        df = df.where(contains_ci([*SEARCHED, change_text("old_value", "new_value")], search))
    out = distinct_events(df.select("id", "ts", "username", "action", "object_type",
                                    "object_id", "description"))
    return out.orderBy(F.col("ts").desc(), F.col("id"))


def audit_actions(log: DataFrame) -> DataFrame:
    return (log.select("action").where(F.col("action").isNotNull()).distinct()
            .orderBy("action"))


def audit_change_text(log: DataFrame) -> DataFrame:
    ev = distinct_events(log.select("id", "old_value", "new_value"))
    return ev.select("id", changed_keys("old_value", "new_value").alias("changed_keys"),
                     change_text("old_value", "new_value").alias("changes_text"))


def recent_activity(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest events of every user.

    ``row_number() <= k`` over a user window is planned with a per-partition
    group limit before the shuffle, so a very active user sends at most
    ``k`` rows per map task, not all of its events.
    """
    ev = distinct_events(log.where(F.col("user_id").isNotNull())
                         .select("id", "ts", "user_id", "action", "object_id"))
    w = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("id").desc())
    return (ev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "id", "ts", "action", "object_id"))


def audit_action_counts(log: DataFrame) -> DataFrame:
    return (distinct_events(log.select("id", "action")).groupBy("action")
            .agg(F.count(F.lit(1)).alias("events")))


def failed_logins(log: DataFrame) -> DataFrame:
    ev = distinct_events(log.where(F.col("action") == "LOGIN_FAILED")
                         .select("id", "ts", "ip_address", "username"))
    return ev.groupBy("ip_address", "username").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def failed_actions(log: DataFrame) -> DataFrame:
    return distinct_events(log.where(F.col("success") == F.lit(False)).select(
        "id", "ts", "username", "action", "object_id", "error_message"))


def approval_pairs(log: DataFrame) -> DataFrame:
    """Each SUBMIT paired with the first APPROVE/REJECT after it on the same
    object, when no other SUBMIT comes between; latency in seconds."""
    ev = distinct_events(log.where(F.col("object_id").isNotNull()
                                   & F.col("action").isin("SUBMIT", "APPROVE", "REJECT"))
                         .select("id", "ts", "action", "category", "object_type", "object_id"))
    # the next event per object, without gathering a hot object in one task
    nxt = next_in_sequence(ev, ["object_type", "object_id"], "ts", "id", ["action", "ts"])
    return (nxt.where((F.col("action") == "SUBMIT")
                      & F.col("next_action").isin("APPROVE", "REJECT"))
            .select("object_type", "object_id", "category", F.col("ts").alias("submitted_at"),
                    F.col("next_ts").alias("decided_at"), "next_action",
                    ((F.unix_micros("next_ts") - F.unix_micros("ts")).cast("double") / 1e6)
                    .alias("latency")))


def approval_latency(log: DataFrame) -> DataFrame:
    """Per category: number of pairs, approximate median and 95th percentile."""
    return approval_pairs(log).groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("latency", 0.5, 10000).alias("median_seconds"),
        F.percentile_approx("latency", 0.95, 10000).alias("p95_seconds"))


# Size of the stored quantile sketches. Their error in rank is about 2.3 / size, here a tenth of a
# percent; a sketch of fewer values is exact.
SKETCH_SIZE = 2000


def daily_latency(log: DataFrame) -> DataFrame:
    """Per day of submission and category: the number of decided submissions, and a quantile
    sketch of the seconds that they waited. Sketches of several days merge."""
    return approval_pairs(log).groupBy(F.to_date("submitted_at").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("pairs"), F.kll_sketch_agg_double("latency", SKETCH_SIZE).alias("sketch"))


def latency_of_span(daily: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Median and 95th percentile of the waiting time per category, from the daily summaries of
    ``date_from`` to ``date_to``, both included."""
    merged = (daily.where(F.col("day").between(F.lit(date_from), F.lit(date_to))).groupBy("category")
              .agg(F.sum("pairs").alias("pairs"), F.kll_merge_agg_double("sketch").alias("_all")))
    return merged.select("category", "pairs", *[
        F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name)
        for q, name in ((0.5, "median_seconds"), (0.95, "p95_seconds"))])


def user_activity(log: DataFrame) -> DataFrame:
    ev = distinct_events(log.select("id", "username", "ts"))
    return (ev.groupBy("username", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def audit_date_drilldown(log: DataFrame) -> DataFrame:
    """Event counts per year, month and day. One pass over the log gives the
    day counts; months and years roll up from that small day table."""
    days = (distinct_events(log.where(F.col("ts").isNotNull()).select("id", "ts"))
            .groupBy(F.to_date("ts").alias("d")).agg(F.count(F.lit(1)).alias("events")))
    day = days.select(F.lit("day").alias("unit"), F.col("d").alias("period_start"), "events")
    month = (days.groupBy(F.trunc("d", "month").alias("period_start"))
             .agg(F.sum("events").alias("events"))
             .select(F.lit("month").alias("unit"), "period_start", "events"))
    year = (days.groupBy(F.trunc("d", "year").alias("period_start"))
            .agg(F.sum("events").alias("events"))
            .select(F.lit("year").alias("unit"), "period_start", "events"))
    return year.unionByName(month).unionByName(day).select(
        "unit", "period_start", F.col("events").cast("bigint"))


def audit_events_from_commands(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Audit events for workflow commands: actor's user name, object, action,
    severity INFO and the command's fields as the new value."""
    u = users.select(F.col("user_id").alias("actor"), "username")
    oid = F.coalesce(F.col("object_id"), F.lit(""))
    return commands.join(u, "actor", "left").select(
        "command_id", "ts",
        F.coalesce("username", F.lit("anonymous")).alias("username"),
        "action", F.lit("INFO").alias("severity"), "object_type", oid.alias("object_id"),
        F.concat_ws(" ", F.col("action"), F.col("object_type"), oid).alias("description"),
        drop_null_values("fields").alias("new_value"))


def retention_split(log: DataFrame, as_of: dt.datetime, days: int = 365) -> DataFrame:
    """One row per event: keep when within ``days`` of ``as_of`` (or no ts)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    ev = distinct_events(log)
    return ev.select("*", F.trunc(F.to_date("ts"), "month").alias("month"),
                     (F.col("ts").isNull() | (F.col("ts") >= cutoff)).alias("keep"))


def export_rows(log: DataFrame, action: str | None = None, ts_from=None, ts_to=None,
                search: str | None = None) -> DataFrame:
    """Filtered audit rows formatted as export text, newest first."""
    df = log
    if given(action):
        df = df.where(F.col("action") == action)
    if given(ts_from):
        df = df.where(F.col("ts") >= F.lit(ts_from).cast("timestamp"))
    if given(ts_to):
        df = df.where(F.col("ts") <= F.lit(ts_to).cast("timestamp"))
    if given(search):
        df = df.where(contains_ci(["username", "object_type", "description"], search))
    ev = distinct_events(df.select("id", "ts", "username", "action", "object_type",
                                   "object_id", "description", "ip_address", "success"))
    def e(c):
        return F.coalesce(F.col(c), F.lit(""))

    return ev.orderBy(F.col("ts").desc(), F.col("id")).select(
        "id", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        e("username").alias("username"), e("action").alias("action"),
        e("object_type").alias("object_type"), e("object_id").alias("object_id"),
        e("description").alias("description"), e("ip_address").alias("ip_address"),
        F.when(F.col("success"), "True").when(~F.col("success"), "False").otherwise("")
        .alias("success"))
