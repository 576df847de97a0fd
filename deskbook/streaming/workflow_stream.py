"""Maker-checker commands applied as they arrive.

Each micro-batch of workflow commands is folded with the rules of the batch jobs, from the
state in which the earlier micro-batches left its objects. A batch stores its verdicts and the
new state of the objects it touched; every ``COMPACT_EVERY`` batches, one stores the state of
all objects touched so far, so that no batch reads more than that many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import workflow as W
from deskbook.operators.access import holders
from deskbook.session import work_dir
from deskbook.sources.store import CommittedStore, data_namespace
from deskbook.sources.tables import read_table
from deskbook.streaming.audit_streams import FILES_PER_BATCH, STREAM_LAYOUT, run_batches, stream_table

VERDICT_SCHEMA = ("batch_id bigint, object_type string, command_id bigint, object_id string, "
                  "action string, accepted boolean, reason string, status_after string")

COMPACT_EVERY = 50


def _left_state(store: CommittedStore, name: str, batch_id: int) -> DataFrame | None:
    """The state in which the batches before ``batch_id`` left each object they touched."""
    if batch_id == 0:
        return None
    start = (batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
    paths = [f"{store.committed_path(f'{i:012d}')}/{name}" for i in range(start, batch_id)]
    rows = store.spark.read.parquet(*paths)
    return (rows.groupBy("object_id").agg(F.max_by(F.struct(*rows.columns), "batch_id").alias("s"))
            .select("s.*").drop("batch_id"))


def _fold_batch(commands: DataFrame, table_state: DataFrame, left: DataFrame | None,
                fields: list[W.StateField], step, extra: list, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(state to store, verdicts) of one kind of object."""
    columns = ["object_id", *[F.col(f.name).cast(f.type).alias(f.name) for f in fields]]
    touched = commands.select("object_id").distinct()
    start = table_state.select(*columns).join(touched, "object_id", "left_semi")
    if left is not None:
        known = left.join(touched, "object_id", "left_semi")
        start = start.join(known, "object_id", "left_anti").unionByName(known)
    state, verdicts = W.run_fold(commands, start, "object_id", fields, step, extra=extra)
    if left is not None and batch_id % COMPACT_EVERY == 0:
        state = state.unionByName(left.join(touched, "object_id", "left_anti"))
    return state.withColumn("batch_id", F.lit(batch_id)), verdicts


def _apply_batch(spark: SparkSession, data_dir: str, store: CommittedStore,
                 batch: DataFrame, key: str) -> None:
    if store.is_committed(key):
        return
    batch_id = int(key)
    portfolio_state, portfolio_verdicts = _fold_batch(
        batch.where(F.col("object_type") == "PORTFOLIO"),
        W.portfolio_initial(read_table(spark, data_dir, "portfolios")),
        _left_state(store, "portfolio_state", batch_id), W.PORTFOLIO_STATE, W.portfolio_step, [], batch_id)
    approvers = holders(*[read_table(spark, data_dir, t) for t in ("desk_users", "group_members", "group_rights")],
                        "order", "approve").select(F.col("user_id").alias("actor"), F.lit(True).alias("may_approve"))
    order_state, order_verdicts = _fold_batch(
        batch.where(F.col("object_type") == "ORDER").join(approvers, "actor", "left"),
        W.order_initial(read_table(spark, data_dir, "trade_orders")),
        _left_state(store, "order_state", batch_id), W.ORDER_STATE, W.order_step, [F.col("may_approve")], batch_id)
    verdicts = (portfolio_verdicts.select(F.lit("PORTFOLIO").alias("object_type"), "*")
                .unionByName(order_verdicts.select(F.lit("ORDER").alias("object_type"), "*"))
                .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*"))
    store.commit_many({"verdicts": verdicts, "portfolio_state": portfolio_state, "order_state": order_state}, key)


def stream_workflow(spark: SparkSession, data_dir: str, root: str | None = None,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Verdicts of every portfolio and order command processed so far."""
    base = (f"{root.rstrip('/')}/workflow" if root else
            work_dir(spark, "streams", STREAM_LAYOUT, "workflow", data_namespace(data_dir)))
    store = CommittedStore(spark, f"{base}/state")
    commands = stream_table(spark, data_dir, "workflow_commands", files_per_batch) \
        .where(F.col("object_type").isin("PORTFOLIO", "ORDER"))
    run_batches(commands, base, lambda batch, key: _apply_batch(spark, data_dir, store, batch, key))
    paths = [f"{p}/verdicts" for p in store.paths()]
    if not paths:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    return spark.read.schema(VERDICT_SCHEMA).parquet(*paths)
