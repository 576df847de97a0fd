"""Cross-table jobs: record counts, audit completeness and the nightly batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.plans import audit, fields, valuation, workflow
from deskbook.session import work_dir
from deskbook.sources.schemas import BACK_OFFICE_TABLES
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every back-office table, for load reconciliation. Counts
    come from Parquet metadata where the reader can, without reading rows."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in BACK_OFFICE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in BACK_OFFICE_TABLES)


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow commands that left no audit row with the same action and object."""
    cmds = read_table(spark, data_dir, "workflow_commands")
    log = (read_table(spark, data_dir, "audit_trail")
           .where(F.col("object_id").isNotNull() & F.col("action").isNotNull())
           .select("action", "object_id").distinct())
    return (cmds.join(log, ["action", "object_id"], "left_anti")
            .select("command_id", "object_type", "object_id", "action", "ts"))


AUDIT_COMPLETENESS_SQL = """
SELECT c.command_id, c.object_type, c.object_id, c.action, c.ts FROM workflow_commands c
WHERE NOT EXISTS (SELECT 1 FROM audit_trail a WHERE a.action = c.action
                  AND a.object_id = c.object_id)
"""

# Nightly stages, in order.
BATCH_STAGES = ["ingest_audit_trail", "portfolio_commands", "order_commands",
                "field_value_upsert", "snapshot_positions"]
BATCH_INPUTS = ["audit_trail", "workflow_commands", "portfolios", "trade_orders", "holdings",
                "field_values", "field_definitions", "desk_users", "group_members",
                "group_rights"]


def _stage_counts(spark: SparkSession, stage: str, data_dir: str, tables: str) -> DataFrame:
    if stage == "ingest_audit_trail":
        n = audit.ingest_audit_trail(spark, data_dir, store_root=f"{tables}/audit_store").count()
        rows = [("audit_loaded", n)]
    elif stage in ("portfolio_commands", "order_commands"):
        job = workflow.portfolio_commands if stage == "portfolio_commands" \
            else workflow.order_commands
        prefix = "portfolio" if stage == "portfolio_commands" else "order"
        c = job(spark, data_dir).agg(F.count_if(F.col("accepted")).alias("a"),
                                     F.count_if(~F.col("accepted")).alias("r")).first()
        rows = [(f"{prefix}_accepted", c["a"]), (f"{prefix}_refused", c["r"])]
    elif stage == "field_value_upsert":
        c = fields.field_value_upsert(spark, data_dir).agg(
            F.count_if(F.col("action").isin("CREATE", "UPDATE")).alias("m"),
            F.count_if(F.col("action") == "ERROR").alias("e")).first()
        rows = [("field_values_merged", c["m"]), ("field_values_rejected", c["e"])]
    else:
        n = valuation.snapshot_positions(spark, data_dir,
                                         positions_path=f"{tables}/positions").count()
        rows = [("positions_written", n)]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def end_of_day_batch(spark: SparkSession, data_dir: str, batch_root: str | None = None,
                     stop_after: str | None = None) -> DataFrame:
    """Nightly entry point: load audit files, apply portfolio and order
    commands, merge custom-field values and snapshot positions.

    Each stage starts only after the previous one committed; its row counts
    are committed as the stage's marker, so a restart resumes at the first
    unfinished stage and a rerun changes nothing. A failing stage raises and
    nothing after it runs. ``stop_after`` ends the run early after a stage.
    """
    fp = input_fingerprint(spark, *[table_path(data_dir, t) for t in BATCH_INPUTS])
    # every night adds to the same tables; only the stage markers belong to one input
    tables = batch_root or work_dir(spark, "batch", data_namespace(data_dir))
    marks = CommittedStore(spark, f"{tables}/stages/{fp}")
    for i, stage in enumerate(BATCH_STAGES):
        key = f"{i}-{stage}"
        if not marks.is_committed(key):
            marks.commit(_stage_counts(spark, stage, data_dir, tables), key)
        if stage == stop_after:
            break
    return marks.read(schema=None)
