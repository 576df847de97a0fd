"""The audit table that every job and stream appends its events to.

All sources write the columns of the audit trail, so one search covers them.
Each append is a batch with its own key: a rerun with the same key adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.sources.schemas import AUDIT_TRAIL
from deskbook.sources.store import CommittedStore, data_namespace


def _table(spark: SparkSession, data_dir: str) -> CommittedStore:
    return CommittedStore.named(spark, "audit_table", data_namespace(data_dir))


def append_events(spark: SparkSession, data_dir: str, events: DataFrame, key: str) -> None:
    """Append ``events`` once per ``key``. Columns that the events lack stay NULL, and
    columns that the audit trail lacks are left out."""
    _table(spark, data_dir).commit(events.select(*[
        (F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in AUDIT_TRAIL]), key)


def appended_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events appended by the jobs over ``data_dir``."""
    return _table(spark, data_dir).read_flat(AUDIT_TRAIL)


def append_export_event(spark: SparkSession, data_dir: str, object_type: str, rows: int, key: str) -> None:
    """Record an export with its row count as one EXPORT event."""
    event = spark.createDataFrame(
        [(f"export-{key}", dt.datetime.now(dt.timezone.utc), "svc_batch_loader", "EXPORT", "INFO",
          object_type, "", f"Exported {rows} {object_type} rows", {"rows": str(rows)}, True)],
        "id string, ts timestamp, username string, action string, severity string, "
        "object_type string, object_id string, description string, "
        "new_value map<string,string>, success boolean")
    append_events(spark, data_dir, event, f"export-{key}")
