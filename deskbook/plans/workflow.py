"""Maker-checker command jobs for portfolios and orders, and report requests.

Each job folds the batch of workflow commands over the current table, and
commits three outputs as one batch: the full new table (a new snapshot, never
written over the one being read), history rows and audit events. The batch is
keyed by the exact input files, so a rerun after a stop writes the same
snapshot once and no duplicate events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import contains_ci, given
from deskbook.operators import workflow as W
from deskbook.operators.access import holders
from deskbook.sources.audit_table import append_events
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path


def _r(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def _approvers(users, members, rights, obj) -> DataFrame:
    return holders(users, members, rights, obj, "approve") \
        .select(F.col("user_id").alias("actor"), F.lit(True).alias("may_approve"))


def _dec(text: Column, t: str) -> Column:
    return F.trim(text).try_cast(t)


def _audit_rows(v: DataFrame, object_type: str, only_accepted: bool,
                cmds: DataFrame) -> DataFrame:
    meta = cmds.select("command_id", "actor", "ts")
    rows = v.join(meta, "command_id")
    if only_accepted:
        rows = rows.where(F.col("accepted"))
    return rows.select(
        F.concat(F.lit("wf-"), F.col("command_id").cast("string")).alias("id"), "ts",
        F.col("actor").alias("user_id"), "action", F.lit(object_type).alias("object_type"),
        "object_id", F.col("accepted").alias("success"),
        F.col("reason").alias("error_message"),
        F.concat_ws(" ", "action", F.lit(object_type), "object_id").alias("description"))


def _commit(spark, data_dir, name, frames: dict[str, DataFrame], *inputs: str) -> None:
    key = name + "-" + input_fingerprint(spark, *[table_path(data_dir, t) for t in inputs])
    store = CommittedStore.named(spark, "workflow", name, data_namespace(data_dir))
    store.commit_many(frames, key)
    if "audit" in frames:
        # each job judges the commands by its own rules, so its events have ids of their own
        events = store.read_part(key, "audit").withColumn("id", F.concat(F.lit(f"{name}-"), "id"))
        append_events(spark, data_dir, events, key)


# -------------------------------------------------------------- portfolios

def _new_portfolio_table(portfolios: DataFrame, folded: DataFrame) -> DataFrame:
    """Current portfolios with the final state applied; created ones added;
    deleted ones removed."""
    st = folded.select(F.col("object_id").alias("code"), *[
        F.col(f.name).alias(f"_{f.name}") for f in W.PORTFOLIO_STATE])
    j = portfolios.join(st, "code", "left")
    touched = F.col("_exists").isNotNull()

    def upd(col: str, state: str) -> Column:
        return F.when(touched, F.col(f"_{state}")).otherwise(F.col(col))

    def fld(col: str, t: str | None = None) -> Column:
        v = F.col("_fields")[col]
        v = _dec(v, t) if t else v
        return F.when(touched & v.isNotNull(), v).otherwise(F.col(col))

    cols = {c: F.col(c) for c in portfolios.columns}
    cols.update({
        **{c: fld(c) for c in ("name", "description", "currency", "manager", "portfolio_client",
                               "portfolio_group")},
        "cash_balance": fld("cash_balance", "decimal(20,2)"),
        "status": upd("status", "status"), "is_active": upd("is_active", "is_active"),
        "submitted_by": upd("submitted_by", "submitted_by"),
        "submitted_for_approval_at": upd("submitted_for_approval_at", "submitted_at"),
        "reviewed_by": upd("reviewed_by", "reviewed_by"),
        "reviewed_at": upd("reviewed_at", "reviewed_at"),
        "review_comments": upd("review_comments", "review_comments"),
        "updated_at": upd("updated_at", "updated_at"),
    })
    kept = j.where(~touched | (F.col("_exists") & ~F.coalesce("_is_new", F.lit(False)))).select(
        *[cols[c].cast(portfolios.schema[c].dataType).alias(c) for c in portfolios.columns])
    created = folded.where("exists AND is_new")
    f = F.col("fields")
    cash = F.coalesce(_dec(f["cash_balance"], "decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    new_rows = created.select(
        F.abs(F.xxhash64("object_id")).alias("portfolio_id"), F.col("object_id").alias("code"),
        f["name"].alias("name"),
        F.coalesce(f["description"], F.lit("")).alias("description"), f["currency"].alias("currency"),
        f["manager"].alias("manager"),
        F.coalesce(f["portfolio_client"], F.lit("")).alias("portfolio_client"),
        f["portfolio_group"].alias("portfolio_group"),
        cash.cast("decimal(15,2)").alias("initial_capital"), cash.alias("cash_balance"),
        "status", "is_active", "created_by", "submitted_by",
        F.col("reviewed_by"), F.col("created_at"),
        F.col("submitted_at").alias("submitted_for_approval_at"), "reviewed_at",
        "review_comments", "updated_at")
    return kept.unionByName(new_rows.select(
        *[F.col(c).cast(portfolios.schema[c].dataType).alias(c) for c in portfolios.columns]))


def _history(v: DataFrame, cmds: DataFrame, object_type: str) -> DataFrame:
    meta = cmds.select("command_id", "actor", "ts", "comment")
    return (v.where(F.col("accepted")).join(meta, "command_id")
            .select("command_id", F.lit(object_type).alias("object_type"), "object_id", "action",
                    F.col("actor").alias("performed_by"), F.col("ts").alias("created_at"),
                    "status_after", "comment"))


def portfolio_commands(spark: SparkSession, data_dir: str, write: bool = True,
                       max_commands_per_row: int = W.MAX_COMMANDS_PER_ROW) -> DataFrame:
    """Apply portfolio commands under the lenient rules; one verdict per command.
    The folded state and verdicts are checkpointed once; every output reads them."""
    pf, cmds = _r(spark, data_dir, "portfolios", "workflow_commands")
    pc = cmds.where(F.col("object_type") == "PORTFOLIO")
    folded, v = W.run_fold(pc, W.portfolio_initial(pf), "object_id", W.PORTFOLIO_STATE,
                           W.portfolio_step, max_per_object=max_commands_per_row)
    if write:
        _commit(spark, data_dir, "portfolio_commands", {
            "portfolios": _new_portfolio_table(pf, folded),
            "history": _history(v, pc, "PORTFOLIO"),
            "audit": _audit_rows(v, "PORTFOLIO", True, pc),
        }, "portfolios", "workflow_commands")
    return v


def portfolio_commands_strict(spark: SparkSession, data_dir: str, write: bool = True,
                              max_commands_per_row: int = W.MAX_COMMANDS_PER_ROW) -> DataFrame:
    """Apply portfolio commands under the permission-checked rules."""
    pf, cmds, users, members, rights = _r(spark, data_dir, "portfolios", "workflow_commands",
                                          "desk_users", "group_members", "group_rights")
    pc = (cmds.where(F.col("object_type") == "PORTFOLIO")
          .join(_approvers(users, members, rights, "portfolio"), "actor", "left"))
    folded, v = W.run_fold(pc, W.portfolio_initial(pf), "object_id", W.PORTFOLIO_STATE,
                           W.portfolio_strict_step, extra=[F.col("may_approve")],
                           max_per_object=max_commands_per_row)
    if write:
        _commit(spark, data_dir, "portfolio_commands_strict", {
            "portfolios": _new_portfolio_table(pf, folded),
            "audit": _audit_rows(v, "PORTFOLIO", False, pc),
        }, "portfolios", "workflow_commands", "desk_users", "group_members", "group_rights")
    return v


# ------------------------------------------------------------------ orders

def _new_order_table(orders: DataFrame, folded: DataFrame) -> DataFrame:
    st = folded.select(F.col("object_id").alias("order_id"), *[
        F.col(f.name).alias(f"_{f.name}") for f in W.ORDER_STATE])
    j = orders.join(st, "order_id", "left")
    touched = F.col("_exists").isNotNull()

    def upd(col: str) -> Column:
        return F.when(touched, F.col(f"_{col}")).otherwise(F.col(col))

    def fld(col: str, t: str | None = None) -> Column:
        v = F.col("_fields")[col]
        v = _dec(v, t) if t else v
        return F.when(touched & v.isNotNull(), v).otherwise(F.col(col))

    cols = {c: F.col(c) for c in orders.columns}
    cols.update({c: fld(c) for c in ("symbol", "side", "order_type", "validity")})
    cols.update({"quantity": fld("quantity", "int"), "price": fld("price", "decimal(12,2)")})
    cols.update({c: upd(c) for c in ("status", "approved_by", "approved_at", "rejection_reason",
                                     "updated_at")})
    kept = j.where(~touched | (F.col("_exists") & ~F.coalesce("_is_new", F.lit(False)))).select(
        *[cols[c].cast(orders.schema[c].dataType).alias(c) for c in orders.columns])
    created = folded.where("exists AND is_new")
    f = F.col("fields")
    new_rows = created.select(
        F.col("object_id").alias("order_id"), F.lit(None).cast("bigint").alias("portfolio_id"),
        F.lit("").alias("client_id"), F.lit(None).cast("string").alias("broker_code"),
        f["symbol"].alias("symbol"), f["side"].alias("side"), f["order_type"].alias("order_type"),
        _dec(f["quantity"], "int").alias("quantity"),
        _dec(f["price"], "decimal(12,2)").alias("price"),
        F.lit(None).cast("decimal(12,2)").alias("stop_price"), f["validity"].alias("validity"),
        "status", "created_by", "approved_by", "rejection_reason", F.lit("").alias("notes"),
        "created_at", "updated_at", "approved_at")
    return kept.unionByName(new_rows.select(
        *[F.col(c).cast(orders.schema[c].dataType).alias(c) for c in orders.columns]))


def order_commands(spark: SparkSession, data_dir: str, write: bool = True,
                   max_commands_per_row: int = W.MAX_COMMANDS_PER_ROW) -> DataFrame:
    """Apply order commands (create, edit, submit, approve, reject, delete)."""
    orders, cmds, users, members, rights = _r(spark, data_dir, "trade_orders",
                                              "workflow_commands", "desk_users",
                                              "group_members", "group_rights")
    oc = (cmds.where(F.col("object_type") == "ORDER")
          .join(_approvers(users, members, rights, "order"), "actor", "left"))
    folded, v = W.run_fold(oc, W.order_initial(orders), "object_id", W.ORDER_STATE,
                           W.order_step, extra=[F.col("may_approve")],
                           max_per_object=max_commands_per_row)
    if write:
        # state change and audit events are committed together or not at all
        _commit(spark, data_dir, "order_commands", {
            "trade_orders": _new_order_table(orders, folded),
            "audit": _audit_rows(v, "ORDER", False, oc),
        }, "trade_orders", "workflow_commands", "desk_users", "group_members", "group_rights")
    return v


# ----------------------------------------------------------------- reports

def report_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status, file and requester of every report request."""
    return W.report_lifecycle(read_table(spark, data_dir, "workflow_commands"))


REPORT_LIFECYCLE_SQL = """
WITH ev AS (SELECT * FROM workflow_commands WHERE object_type = 'REPORT'),
c AS (SELECT object_id, arg_min({'v': actor}, (seq, command_id)).v AS actor,
             arg_min({'v': ts}, (seq, command_id)).v AS ts,
             arg_min({'v': fields}, (seq, command_id)).v AS fields,
             min((seq, command_id)) AS o
      FROM ev WHERE action = 'CREATE' GROUP BY object_id),
l AS (SELECT ev.object_id,
             arg_max(ev.action, (ev.seq, ev.command_id))
               FILTER (WHERE ev.action IN ('START', 'COMPLETE', 'FAIL')) AS last,
             arg_max({'v': ev.fields}, (ev.seq, ev.command_id))
               FILTER (WHERE ev.action = 'COMPLETE').v AS cf,
             arg_max({'v': ev.ts}, (ev.seq, ev.command_id))
               FILTER (WHERE ev.action = 'COMPLETE').v AS cts,
             arg_max({'v': ev.fields}, (ev.seq, ev.command_id))
               FILTER (WHERE ev.action = 'FAIL').v AS ff
      FROM ev JOIN c ON c.object_id = ev.object_id AND (ev.seq, ev.command_id) > c.o
      GROUP BY ev.object_id)
SELECT c.object_id AS report_id, c.fields['title'] AS title, c.fields['report_type'] AS report_type,
       c.fields['report_format'] AS report_format, c.actor AS requested_by, c.ts AS requested_at,
       CASE l.last WHEN 'START' THEN 'GENERATING' WHEN 'COMPLETE' THEN 'COMPLETED'
                   WHEN 'FAIL' THEN 'FAILED' ELSE 'PENDING' END AS status,
       l.cf['file_path'] AS file_path,
       CASE WHEN regexp_full_match(trim(l.cf['file_size']), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(l.cf['file_size']) AS BIGINT) END AS file_size,
       l.ff['error_message'] AS error_message, l.cts AS completed_at
FROM c LEFT JOIN l USING (object_id)
"""


def report_list(spark: SparkSession, data_dir: str, status=None, report_type=None,
                report_format=None, search=None) -> DataFrame:
    """Report requests with facets and text search, newest first."""
    rep = W.report_lifecycle(read_table(spark, data_dir, "workflow_commands"))
    for c, v in (("status", status), ("report_type", report_type),
                 ("report_format", report_format)):
        if given(v):
            rep = rep.where(F.col(c) == v)
    if given(search):
        rep = rep.where(contains_ci(["report_id", "title"], search))
    return (rep.select("report_id", "title", "report_type", "report_format", "status",
                       "requested_by", "requested_at")
            .orderBy(F.col("requested_at").desc(), "report_id"))


REPORT_LIST_SQL = f"""
SELECT report_id, title, report_type, report_format, status, requested_by, requested_at
FROM ({REPORT_LIFECYCLE_SQL}) ORDER BY requested_at DESC, report_id
"""
