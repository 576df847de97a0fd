"""Audit-log jobs: search, counts, change text, latency, retention, export,
ingest, and audit events built from requests and workflow commands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.maps import change_text
from deskbook.operators import audit as A
from deskbook.operators import requests as R
from deskbook.sources.audit_table import append_events, append_export_event, appended_events
from deskbook.sources.schemas import AUDIT_TRAIL
from deskbook.sources.sinks import export_csv
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path
from deskbook.sources.text_index import files_with, index_files
from deskbook.session import new_run_id, work_dir

UTC = dt.timezone.utc


def _log(spark, d):
    return read_table(spark, d, "audit_trail")


# ---------------------------------------------------------------- searches

def audit_search(spark: SparkSession, data_dir: str, search: str | None = None,
                 action: str | None = None, date_from: dt.date | None = None,
                 date_to: dt.date | None = None, with_appended: bool = False) -> DataFrame:
    """Search the audit log by text, action and dates, newest first. ``with_appended`` also
    searches the events that jobs and streams have appended to the audit table."""
    log = _log(spark, data_dir)
    if with_appended:
        log = log.unionByName(appended_events(spark, data_dir))
    return A.audit_search(log, search, action, date_from, date_to)


AUDIT_SEARCH_SQL = """
SELECT * FROM (SELECT DISTINCT ON (id) id, ts, username, action, object_type, object_id,
                                       description FROM audit_trail)
ORDER BY ts DESC, id
"""


def audit_text_search(spark: SparkSession, data_dir: str, search: str = "reject") -> DataFrame:
    """Search the audit log by text like ``audit_search``, but open only files that can match.

    An index of the log's files is kept and extended when files were delivered.
    """
    path = table_path(data_dir, "audit_trail")
    index = CommittedStore.named(spark, "audit_text_index", data_namespace(data_dir))
    text = F.concat_ws("\n", *A.SEARCHED, change_text("old_value", "new_value"))
    index_files(index, _log(spark, data_dir), text, input_fingerprint(spark, path))
    files = files_with(spark, index, search)
    log = spark.read.schema(AUDIT_TRAIL).parquet(*files) if files else spark.createDataFrame([], AUDIT_TRAIL)
    return A.audit_search(log, search)


def audit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions in the log, sorted (the action filter's choices)."""
    return A.audit_actions(_log(spark, data_dir))


AUDIT_ACTIONS_SQL = """
SELECT DISTINCT action FROM audit_trail WHERE action IS NOT NULL ORDER BY action
"""


def audit_change_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed keys and readable change text of every event."""
    return A.audit_change_text(_log(spark, data_dir))


AUDIT_CHANGE_TEXT_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, old_value, new_value FROM audit_trail),
k AS (
  SELECT id, old_value, new_value,
         CASE WHEN old_value IS NULL OR new_value IS NULL OR cardinality(old_value) = 0
                   OR cardinality(new_value) = 0 THEN NULL
              ELSE list_sort(list_filter(list_distinct(map_keys(old_value) || map_keys(new_value)),
                                         lambda x: old_value[x] IS DISTINCT FROM new_value[x]))
         END AS changed_keys
  FROM e)
SELECT id, changed_keys,
       coalesce(array_to_string(list_transform(changed_keys, lambda x:
           x || ': ' || coalesce(old_value[x], 'None') || ' → ' || coalesce(new_value[x], 'None')),
           chr(10)), '') AS changes_text
FROM k
"""


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most recent events of every user."""
    return A.recent_activity(_log(spark, data_dir), 20)


RECENT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, ts, user_id, action, object_id FROM audit_trail
           WHERE user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS rank FROM e)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, ts, action, object_id FROM r WHERE rank <= 20
"""


def audit_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of events per action."""
    return A.audit_action_counts(_log(spark, data_dir))


AUDIT_ACTION_COUNTS_SQL = """
SELECT action, count(DISTINCT id) AS events FROM audit_trail GROUP BY action
"""


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed sign-ins per source address and attempted user name."""
    return A.failed_logins(_log(spark, data_dir))


FAILED_LOGINS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM audit_trail WHERE action = 'LOGIN_FAILED')
SELECT ip_address, username, count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY ip_address, username
"""


def failed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that did not succeed, with their error message."""
    return A.failed_actions(_log(spark, data_dir))


FAILED_ACTIONS_SQL = """
SELECT DISTINCT id, ts, username, action, object_id, error_message
FROM audit_trail WHERE success = false
"""


def approval_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit-to-decision latency per category: pairs, median and p95."""
    return A.approval_latency(_log(spark, data_dir))


SPAN_FROM, SPAN_TO = dt.date(2025, 4, 1), dt.date(2025, 6, 30)


def approval_latency_span(spark: SparkSession, data_dir: str, date_from: dt.date = SPAN_FROM,
                          date_to: dt.date = SPAN_TO) -> DataFrame:
    """Approval latency per category over any span of days.

    The log is read once: it leaves one summary per day and category, and every span is
    answered from these. A changed log is summarised again.
    """
    days = CommittedStore.named(spark, "approval_latency", data_namespace(data_dir))
    key = input_fingerprint(spark, table_path(data_dir, "audit_trail"))
    if not days.is_committed(key):
        days.commit(A.daily_latency(_log(spark, data_dir)), key)
    return A.latency_of_span(days.read_batch(key), date_from, date_to)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user name and day."""
    return A.user_activity(_log(spark, data_dir))


USER_ACTIVITY_SQL = """
SELECT username, CAST(ts AS DATE) AS day, count(DISTINCT id) AS events
FROM audit_trail GROUP BY username, CAST(ts AS DATE)
"""


def audit_date_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by year, month and day."""
    return A.audit_date_drilldown(_log(spark, data_dir))


AUDIT_DATE_DRILLDOWN_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, ts FROM audit_trail WHERE ts IS NOT NULL)
SELECT 'year' AS unit, CAST(date_trunc('year', ts) AS DATE) AS period_start, count(*) AS events
  FROM e GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', ts) AS DATE), count(*) FROM e GROUP BY 2
UNION ALL
SELECT 'day', CAST(ts AS DATE), count(*) FROM e GROUP BY 2
"""


# ------------------------------------------------- events appended to the log

def audit_events_from_commands(spark: SparkSession, data_dir: str,
                               append: bool = True) -> DataFrame:
    """Audit events for a batch of workflow commands, appended once to the
    audit table (a rerun of the same batch appends nothing)."""
    cmds = read_table(spark, data_dir, "workflow_commands")
    ev = A.audit_events_from_commands(cmds, read_table(spark, data_dir, "desk_users"))
    if append:
        key = "commands-" + input_fingerprint(spark, table_path(data_dir, "workflow_commands"))
        event_id = F.concat(F.lit("command-"), F.col("command_id").cast("string"))
        append_events(spark, data_dir, ev.withColumn("id", event_id), key)
    return ev


AUDIT_EVENTS_FROM_COMMANDS_SQL = """
SELECT c.command_id, c.ts, coalesce(u.username, 'anonymous') AS username, c.action,
       'INFO' AS severity, c.object_type, coalesce(c.object_id, '') AS object_id,
       c.action || ' ' || c.object_type || ' ' || coalesce(c.object_id, '') AS description,
       CASE WHEN c.fields IS NULL THEN NULL
            WHEN cardinality(map_from_entries(list_filter(map_entries(c.fields),
                                                          lambda e: e.value IS NOT NULL))) = 0
              THEN NULL
            ELSE map_from_entries(list_filter(map_entries(c.fields), lambda e: e.value IS NOT NULL))
       END AS new_value
FROM workflow_commands c LEFT JOIN desk_users u ON u.user_id = c.actor
"""


def audit_from_requests(spark: SparkSession, data_dir: str, append: bool = True) -> DataFrame:
    """Audit events from the request log under the newer middleware rules,
    appended once to the audit table."""
    ev = R.audit_from_requests(read_table(spark, data_dir, "request_log"))
    if append:
        key = "requests-" + input_fingerprint(spark, table_path(data_dir, "request_log"))
        append_events(spark, data_dir, R.with_event_id(ev), key)
    return ev


AUDIT_FROM_REQUESTS_SQL = """
SELECT ts, coalesce(username, 'anonymous') AS username,
       CASE WHEN contains(path, '/login/') THEN 'LOGIN'
            WHEN contains(path, '/logout/') THEN 'LOGOUT'
            WHEN method = 'POST' THEN 'CREATE'
            WHEN method IN ('PUT', 'PATCH') THEN 'UPDATE'
            WHEN method = 'DELETE' THEN 'DELETE' ELSE 'READ' END AS action,
       CASE WHEN status_code < 400 THEN 'INFO' ELSE 'WARNING' END AS severity,
       path AS object_id, method || ' request to ' || path AS description,
       CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
            THEN split_part(forwarded_for, ',', 1) ELSE remote_addr END AS ip_address,
       coalesce(substring(user_agent, 1, 500), '') AS user_agent, status_code
FROM request_log
WHERE NOT (starts_with(path, '/static/') OR starts_with(path, '/media/')
           OR starts_with(path, '/admin/jsi18n/') OR starts_with(path, '/__debug__/'))
  AND (method IN ('POST', 'PUT', 'PATCH', 'DELETE') OR contains(path, '/login/')
       OR contains(path, '/logout/'))
"""


def audit_from_requests_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit events from the request log under the older, stricter rules."""
    return R.audit_from_requests_strict(read_table(spark, data_dir, "request_log"))


def request_client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client address of every request."""
    return R.request_client_ip(read_table(spark, data_dir, "request_log"))


REQUEST_CLIENT_IP_SQL = """
SELECT ts, username, path,
       substring(CASE WHEN forwarded_for IS NOT NULL AND trim(forwarded_for) <> ''
                      THEN trim(split_part(forwarded_for, ',', 1)) ELSE remote_addr END,
                 1, 45) AS client_ip
FROM request_log
"""


# ------------------------------------------------------ retention and export

DEFAULT_RETENTION_AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)


def audit_retention(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = DEFAULT_RETENTION_AS_OF, days: int = 365,
                    write: bool = True) -> DataFrame:
    """Split the log at ``as_of`` − ``days`` into archived and kept rows.

    Both are partitions of one table, ``keep`` and then the month, so the log is read and made
    distinct once. An EXPORT event records the archived count. Returns the per-event keep decision."""
    split = A.retention_split(_log(spark, data_dir), as_of, days)
    if write:
        key = "retention-" + input_fingerprint(
            spark, table_path(data_dir, "audit_trail"), extra=f"{as_of.isoformat()}|{days}")
        store = CommittedStore.named(spark, "audit_retention", data_namespace(data_dir))
        path = store.commit(split, key, ["keep", "month"])
        split = spark.read.schema(split.schema).parquet(path)
        append_export_event(spark, data_dir, "audit_archive", split.where(~F.col("keep")).count(), key)
    return split.select("id", "ts", "month", "keep")


AUDIT_RETENTION_SQL = """
SELECT DISTINCT id, ts, CAST(date_trunc('month', ts) AS DATE) AS month,
       (ts IS NULL OR ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 365 DAY) AS keep
FROM audit_trail
"""

AUDIT_CSV_HEADERS = ["Timestamp", "User", "Action", "Object Type", "Object ID", "Description",
                     "IP Address", "Success"]


def export_audit_csv(spark: SparkSession, data_dir: str, action: str | None = None,
                     ts_from: dt.datetime | None = None, ts_to: dt.datetime | None = None,
                     search: str | None = None, write: bool = True) -> DataFrame:
    """Export a filtered audit search as one CSV file (id not written) and
    record one EXPORT event with the row count."""
    rows = A.export_rows(_log(spark, data_dir), action, ts_from, ts_to, search)
    if write:
        # sorted once and kept: the file, the count and the result read it
        rows = rows.checkpoint(eager=True)
        run = new_run_id()
        folder = work_dir(spark, "exports", "audit", run)
        export_csv(spark, rows.drop("id"), folder, AUDIT_CSV_HEADERS, "audit_log.csv")
        append_export_event(spark, data_dir, "audit_log", rows.count(), run)
    return rows


EXPORT_AUDIT_CSV_SQL = """
SELECT id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp, coalesce(username, '') AS username,
       coalesce(action, '') AS action, coalesce(object_type, '') AS object_type,
       coalesce(object_id, '') AS object_id, coalesce(description, '') AS description,
       coalesce(ip_address, '') AS ip_address,
       CASE WHEN success THEN 'True' WHEN NOT success THEN 'False' ELSE '' END AS success
FROM (SELECT DISTINCT ON (id) * FROM audit_trail)
ORDER BY ts DESC, id
"""


# ------------------------------------------------------------------ ingest

INGEST_COLUMNS = ["id", "ts", "month", "user_id", "username", "action", "object_type",
                  "object_id", "success"]


def ingest_audit_trail(spark: SparkSession, data_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Load delivered audit files into the month-partitioned audit store.

    Read with the declared schema; rows with no time or an unknown action go
    to quarantine with a reason; good rows keep one row per id and only ids
    not yet stored are appended. The append is committed once, so a rerun or
    a resume after a stop adds nothing twice and loses nothing. Returns the
    stored rows of this input's ids.
    """
    src = table_path(data_dir, "audit_trail")
    raw = spark.read.schema(AUDIT_TRAIL).parquet(src)
    reason = (F.when(F.col("ts").isNull(), "missing ts")
              .when(~F.coalesce(F.col("action").isin(*A.AUDIT_ACTIONS), F.lit(False)),
                    F.concat(F.lit("unknown action: "), F.coalesce("action", F.lit("NULL")))))
    tagged = raw.withColumn("reason", reason)
    good = (A.distinct_events(tagged.where(F.col("reason").isNull()))
            .withColumn("month", F.trunc(F.to_date("ts"), "month"))
            .select(*INGEST_COLUMNS))
    root = store_root or work_dir(spark, "audit_store", data_namespace(data_dir))
    store = CommittedStore(spark, root)
    quarantine = CommittedStore(spark, root + "_quarantine")
    key = "ingest-" + input_fingerprint(spark, src)
    if not store.is_committed(key):
        # copies share ts, hence month: compare ids only within the months
        # this delivery touches (a set bounded by the calendar), so the
        # month-partitioned store is pruned instead of read whole
        months = F.broadcast(good.select("month").distinct())
        seen = store.read(good.schema).select("month", "id").join(months, "month", "left_semi")
        new = good.join(seen, ["month", "id"], "left_anti")
        store.commit(new, key, ["month"])
    if not quarantine.is_committed(key):
        quarantine.commit(tagged.where(F.col("reason").isNotNull()), key)
    return (store.read(good.schema).join(good.select("month", "id"), ["month", "id"], "left_semi")
            .select(*INGEST_COLUMNS))


INGEST_AUDIT_TRAIL_SQL = """
SELECT DISTINCT ON (id) id, ts, CAST(date_trunc('month', ts) AS DATE) AS month, user_id,
       username, action, object_type, object_id, success
FROM audit_trail
WHERE ts IS NOT NULL AND action IN ('CREATE', 'READ', 'UPDATE', 'DELETE', 'APPROVE', 'REJECT',
      'SUBMIT', 'CLOSE', 'LOGIN', 'LOGOUT', 'LOGIN_FAILED', 'ACCESS_DENIED', 'EXPORT', 'IMPORT')
"""


AUDIT_FROM_REQUESTS_STRICT_SQL = """
WITH b AS (
  SELECT *, string_split(trim(path, '/'), '/') AS parts,
         CASE
           WHEN contains(path, '/login') THEN
             CASE WHEN method = 'POST' AND status_code IN (200, 302) THEN 'LOGIN' END
           WHEN contains(path, '/logout') THEN 'LOGOUT'
           WHEN method IN ('GET', 'HEAD', 'OPTIONS') THEN NULL
           WHEN method = 'POST' THEN
             CASE WHEN contains(path, '/create') THEN 'CREATE'
                  WHEN contains(path, '/submit') THEN 'SUBMIT'
                  WHEN contains(path, '/approve') THEN 'APPROVE'
                  WHEN contains(path, '/reject') THEN 'REJECT'
                  WHEN contains(path, '/edit') THEN 'UPDATE'
                  WHEN contains(path, '/delete') THEN 'DELETE' ELSE 'CREATE' END
           WHEN method IN ('PUT', 'PATCH') THEN 'UPDATE'
           WHEN method = 'DELETE' THEN 'DELETE' END AS action
  FROM request_log
  WHERE username IS NOT NULL AND NOT coalesce(is_xhr, false)
    AND NOT (starts_with(path, '/static/') OR starts_with(path, '/media/')
             OR starts_with(path, '/admin/jsi18n/') OR starts_with(path, '/__debug__/'))),
m AS (SELECT *, coalesce(parts[1], 'unknown') AS module,
             list_filter(parts, lambda x: length(x) = 36 AND contains(x, '-'))[1] AS record
      FROM b WHERE action IS NOT NULL)
SELECT ts, username, action,
       CASE WHEN contains(path, '/orders/') THEN 'orders'
            WHEN contains(path, '/portfolio/') THEN 'portfolio'
            WHEN contains(path, '/reference/') THEN 'reference_data'
            WHEN contains(path, '/udf/') THEN 'udf'
            WHEN contains(path, '/accounts/') OR contains(path, '/login') OR contains(path, '/logout')
              THEN 'accounts' ELSE 'system' END AS category,
       lower(action) || ' on ' || module || coalesce(' ' || record, '') AS description,
       coalesce(substring(CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
                               THEN split_part(forwarded_for, ',', 1) ELSE remote_addr END, 1, 45),
                '') AS ip_address,
       coalesce(substring(user_agent, 1, 500), '') AS user_agent, method AS request_method,
       substring(path, 1, 500) AS request_path, status_code >= 200 AND status_code < 400 AS success
FROM m
"""
