"""Maker-checker workflows as an ordered fold per object.

The verdict on a command depends on the state left by the accepted commands
before it, so a join cannot decide it. Commands are grouped by object, sorted
by (seq, command_id), joined to the object's current row, and folded with the
SQL ``aggregate`` higher-order function over a struct accumulator that holds
the object's state and the verdicts so far. The fold runs in the JVM inside
one aggregation row per object; no Python runs per command.

Objects with more commands than ``MAX_COMMANDS_PER_ROW`` are folded in chunks
of that size by ``run_fold``, so no row holds an unbounded list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.functions.columns import blank
from deskbook.functions.ordering import with_global_position

RESULT_TYPE = ("array<struct<command_id:bigint,action:string,accepted:boolean,"
               "reason:string,status_after:string>>")


@dataclass
class StateField:
    name: str
    type: str


def _sorted_commands(commands: DataFrame, key: str, extra: list[Column]) -> DataFrame:
    c = F.struct(F.col("seq").cast("int").alias("seq"), F.col("command_id").alias("command_id"),
                 "action", "actor", "comment", "fields", "ts", *extra)
    grouped = commands.groupBy(F.col("object_id").alias(key)).agg(F.collect_list(c).alias("cs"))
    return grouped.select(key, F.array_sort(
        "cs", lambda a, b: F.when(a["seq"] < b["seq"], -1).when(a["seq"] > b["seq"], 1)
        .when(a["command_id"] < b["command_id"], -1)
        .when(a["command_id"] > b["command_id"], 1).otherwise(0)).alias("cs"))


def fold(commands: DataFrame, initial: DataFrame, key: str, fields: list[StateField],
         step: Callable[[Column, Column], tuple[Column, Column, dict[str, Column]]],
         extra: list[Column] | None = None) -> DataFrame:
    """Apply each object's commands in order.

    ``initial`` has ``key`` and one column per state field (missing objects
    start from NULLs with ``exists`` false). ``step(acc, x)`` returns
    (accepted, reason, new state columns); refused commands leave the state
    unchanged. Returns one row per object: ``key``, the final state fields,
    and ``results`` (one verdict per command, in order).
    """
    cmds = _sorted_commands(commands, key, extra or [])
    j = cmds.join(initial, key, "left")
    cache_key = (commands.sparkSession.sparkContext.applicationId, step,
                 tuple((f.name, f.type) for f in fields))
    folded = _FOLD_CACHE.get(cache_key)
    if folded is None:
        folded = _FOLD_CACHE[cache_key] = _fold_column(fields, step)
    out = j.select(key, folded.alias("s"))
    return out.select(key, *[F.col("s")[f.name].alias(f.name) for f in fields],
                      F.col("s")["results"].alias("results"))


# The fold expression depends only on the rules and the state fields; it is
# built once per Spark application (building it costs thousands of calls
# into the JVM) and reused by every job that folds with the same rules.
_FOLD_CACHE: dict = {}


def _fold_column(fields: list[StateField],
                 step: Callable[[Column, Column], tuple[Column, Column, dict[str, Column]]]
                 ) -> Column:
    init = F.struct(
        *[F.col(f.name).cast(f.type).alias(f.name) if f.name != "exists"
          else F.coalesce(F.col("exists"), F.lit(False)).alias("exists") for f in fields],
        F.array().cast(RESULT_TYPE).alias("results"))

    def merge(acc: Column, x: Column) -> Column:
        accepted, reason, new = step(acc, x)
        # The decision is computed once and bound to ``d`` through a
        # one-element transform (a let-binding), so the rule expressions
        # are not repeated for every state field.
        decision = F.struct(
            F.coalesce(accepted, F.lit(False)).alias("ok"), reason.cast("string").alias("why"),
            *[(new[f.name] if f.name in new else acc[f.name]).cast(f.type).alias(f.name)
              for f in fields])

        def apply(d: Column) -> Column:
            cols = [F.when(d["ok"], d[f.name]).otherwise(acc[f.name]).cast(f.type).alias(f.name)
                    for f in fields]
            exists_after = F.when(d["ok"], d["exists"]).otherwise(acc["exists"])
            status_after = F.when(d["ok"], d["status"]).otherwise(acc["status"])
            verdict = F.struct(x["command_id"].alias("command_id"), x["action"].alias("action"),
                               d["ok"].alias("accepted"),
                               F.when(~d["ok"], F.coalesce(d["why"], F.lit("refused")))
                               .cast("string").alias("reason"),
                               F.when(exists_after, status_after).cast("string")
                               .alias("status_after"))
            return F.struct(*cols, F.concat(acc["results"], F.array(verdict)).alias("results"))

        return F.element_at(F.transform(F.array(decision), apply), 1)

    return F.aggregate("cs", init, merge)


def verdicts(folded: DataFrame, key: str) -> DataFrame:
    return folded.select(key, F.explode("results").alias("r")).select(
        "r.command_id", F.col(key).alias("object_id"), "r.action", "r.accepted", "r.reason",
        "r.status_after")


def _merge_fields(old: Column, new: Column) -> Column:
    """Field map after an update: requested keys replace old ones."""
    return F.map_zip_with(F.coalesce(old, F.create_map().cast("map<string,string>")),
                          F.coalesce(new, F.create_map().cast("map<string,string>")),
                          lambda k, a, b: F.coalesce(b, a))


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a.eqNullSafe(b), F.lit(False))


def _refuse_unless(checks: list[tuple[Column, str]]) -> tuple[Column, Column]:
    """(accepted, reason): the first failing check names the reason."""
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason.isNull(), reason


# --------------------------------------------------------- portfolio rules

# ``is_new`` marks objects that a command created, also in place of a deleted one.
PORTFOLIO_STATE = [
    StateField("exists", "boolean"), StateField("is_new", "boolean"), StateField("status", "string"),
    StateField("created_by", "bigint"), StateField("is_active", "boolean"),
    StateField("submitted_by", "bigint"), StateField("submitted_at", "timestamp"),
    StateField("reviewed_by", "bigint"), StateField("reviewed_at", "timestamp"),
    StateField("review_comments", "string"), StateField("updated_at", "timestamp"),
    StateField("created_at", "timestamp"), StateField("fields", "map<string,string>"),
]

# Commands the lenient portfolio rules know.
PORTFOLIO_ACTIONS = ["CREATE", "UPDATE", "SUBMIT", "APPROVE", "REJECT", "CLOSE"]
# Commands the permission-checked portfolio rules know.
PORTFOLIO_STRICT_ACTIONS = ["CREATE", "EDIT", "SUBMIT", "APPROVE", "REJECT", "DELETE"]
# Fields a new portfolio must carry.
PORTFOLIO_CREATE_FIELDS = ["code", "name", "currency", "manager"]


def portfolio_initial(portfolios: DataFrame) -> DataFrame:
    """Current state per portfolio code (lowest id when a code repeats)."""
    one = (portfolios.groupBy("code")
           .agg(F.min_by(F.struct("status", "created_by", "is_active", "submitted_by",
                                  "submitted_for_approval_at", "reviewed_by", "reviewed_at",
                                  "review_comments", "updated_at", "created_at"),
                        F.col("portfolio_id"))
                .alias("p")))
    return one.select(
        F.col("code").alias("object_id"), F.lit(True).alias("exists"), F.lit(False).alias("is_new"), "p.status",
        "p.created_by", "p.is_active", "p.submitted_by",
        F.col("p.submitted_for_approval_at").alias("submitted_at"), "p.reviewed_by",
        "p.reviewed_at", "p.review_comments", "p.updated_at", "p.created_at",
        F.lit(None).cast("map<string,string>").alias("fields"))


def portfolio_step(acc: Column, x: Column):
    a, st, ex = x["action"], acc["status"], acc["exists"]
    fields_ok = F.lit(True)
    for f in PORTFOLIO_CREATE_FIELDS:
        fields_ok = fields_ok & ~blank(x["fields"][f])
    known = a.isin(*PORTFOLIO_ACTIONS)
    is_create = a == "CREATE"
    accepted, reason = _refuse_unless([
        (known, "unknown action"),
        (~is_create | ~ex, "portfolio already exists"),
        (~is_create | fields_ok, "required field missing"),
        (is_create | ex, "portfolio does not exist"),
        ((a != "UPDATE") | st.isin("DRAFT", "REJECTED"), "only DRAFT or REJECTED can be updated"),
        ((a != "SUBMIT") | (st == "DRAFT"), "only DRAFT can be submitted"),
        (~a.isin("APPROVE", "REJECT") | (st == "PENDING_APPROVAL"), "not pending approval"),
        ((a != "APPROVE") | ~_same(x["actor"], acc["created_by"]), "creator cannot approve"),
        ((a != "REJECT") | ~blank(x["comment"]), "rejection needs a comment"),
        ((a != "CLOSE") | (st == "ACTIVE"), "only ACTIVE can be closed"),
    ])
    status = (F.when(is_create, "DRAFT").when(a == "SUBMIT", "PENDING_APPROVAL")
              .when(a == "APPROVE", "APPROVED").when(a == "REJECT", "REJECTED")
              .when(a == "CLOSE", "CLOSED").otherwise(st))
    new = {
        "exists": F.lit(True),
        "is_new": is_create | acc["is_new"],
        "status": status,
        "created_by": F.when(is_create, x["actor"]).otherwise(acc["created_by"]),
        "is_active": F.when(a == "APPROVE", True).when(a.isin("CREATE", "REJECT", "CLOSE"), False)
        .otherwise(acc["is_active"]),
        "submitted_by": F.when(a == "SUBMIT", x["actor"]).otherwise(acc["submitted_by"]),
        "submitted_at": F.when(a == "SUBMIT", x["ts"]).otherwise(acc["submitted_at"]),
        "reviewed_by": F.when(a.isin("APPROVE", "REJECT"), x["actor"]).otherwise(acc["reviewed_by"]),
        "reviewed_at": F.when(a.isin("APPROVE", "REJECT"), x["ts"]).otherwise(acc["reviewed_at"]),
        "review_comments": F.when(a.isin("APPROVE", "REJECT"), x["comment"])
        .otherwise(acc["review_comments"]),
        "updated_at": x["ts"],
        "created_at": F.when(is_create, x["ts"]).otherwise(acc["created_at"]),
        "fields": F.when(a.isin("CREATE", "UPDATE"), _merge_fields(acc["fields"], x["fields"]))
        .otherwise(acc["fields"]),
    }
    return accepted, reason, new


def portfolio_strict_step(acc: Column, x: Column):
    a, st, ex = x["action"], acc["status"], acc["exists"]
    is_create = a == "CREATE"
    creator = _same(x["actor"], acc["created_by"])
    accepted, reason = _refuse_unless([
        (a.isin(*PORTFOLIO_STRICT_ACTIONS), "unknown action"),
        (~is_create | ~ex, "portfolio already exists"),
        (is_create | ex, "portfolio does not exist"),
        (~a.isin("EDIT", "SUBMIT") | (st == "DRAFT"), "only DRAFT can be edited or submitted"),
        (~a.isin("EDIT", "SUBMIT", "DELETE") | creator, "only the creator may do this"),
        (~a.isin("APPROVE", "REJECT") | (st == "PENDING_APPROVAL"), "not pending approval"),
        (~a.isin("APPROVE", "REJECT") | ~creator, "creator cannot approve or reject"),
        (~a.isin("APPROVE", "REJECT") | F.coalesce(x["may_approve"], F.lit(False)),
         "no approve right on portfolios"),
        ((a != "REJECT") | ~blank(x["comment"]), "rejection needs a reason"),
        ((a != "DELETE") | st.isin("DRAFT", "REJECTED"), "only DRAFT or REJECTED can be deleted"),
    ])
    gone, reviewed = a == "DELETE", a.isin("APPROVE", "REJECT")
    status = (F.when(is_create, "DRAFT").when(a == "SUBMIT", "PENDING_APPROVAL")
              .when(a == "APPROVE", "ACTIVE").when(a == "REJECT", "REJECTED")
              .when(gone, F.lit(None)).otherwise(st))
    new = {
        "exists": ~gone,
        "is_new": is_create | acc["is_new"],
        "status": status,
        "created_by": F.when(is_create, x["actor"]).when(gone, F.lit(None))
        .otherwise(acc["created_by"]),
        "is_active": F.when(a == "APPROVE", True).when(a.isin("CREATE", "REJECT"), False)
        .otherwise(acc["is_active"]),
        "submitted_by": F.when(a == "SUBMIT", x["actor"]).when(~gone, acc["submitted_by"]),
        "submitted_at": F.when(a == "SUBMIT", x["ts"]).when(~gone, acc["submitted_at"]),
        "reviewed_by": F.when(reviewed, x["actor"]).when(~gone, acc["reviewed_by"]),
        "reviewed_at": F.when(reviewed, x["ts"]).when(~gone, acc["reviewed_at"]),
        "review_comments": F.when(reviewed, x["comment"]).when(~gone, acc["review_comments"]),
        "updated_at": x["ts"],
        "created_at": F.when(is_create, x["ts"]).otherwise(acc["created_at"]),
        "fields": F.when(is_create, x["fields"])
        .when(a == "EDIT", _merge_fields(acc["fields"], x["fields"]))
        .when(gone, F.lit(None)).otherwise(acc["fields"]),
    }
    return accepted, reason, new


# ------------------------------------------------------------- order rules

ORDER_STATE = [
    StateField("exists", "boolean"), StateField("is_new", "boolean"), StateField("status", "string"),
    StateField("created_by", "bigint"), StateField("approved_by", "bigint"),
    StateField("approved_at", "timestamp"), StateField("rejection_reason", "string"),
    StateField("created_at", "timestamp"), StateField("updated_at", "timestamp"),
    StateField("fields", "map<string,string>"),
]

# Commands the order rules know.
ORDER_ACTIONS = ["CREATE", "EDIT", "SUBMIT", "APPROVE", "REJECT", "DELETE"]
REJECT_REASON_MIN, REJECT_REASON_MAX = 10, 1000


def order_initial(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("object_id"), F.lit(True).alias("exists"), F.lit(False).alias("is_new"), "status",
        "created_by", "approved_by", "approved_at", "rejection_reason", "created_at",
        "updated_at", F.lit(None).cast("map<string,string>").alias("fields"))


def order_step(acc: Column, x: Column):
    a, st, ex = x["action"], acc["status"], acc["exists"]
    is_create = a == "CREATE"
    creator = _same(x["actor"], acc["created_by"])
    reason_len = F.length(F.trim(F.coalesce(x["comment"], F.lit(""))))
    accepted, reason = _refuse_unless([
        (a.isin(*ORDER_ACTIONS), "unknown action"),
        (~is_create | ~ex, "order already exists"),
        (is_create | ex, "order does not exist"),
        (~a.isin("EDIT", "SUBMIT", "DELETE") | (st == "DRAFT"), "order is not DRAFT"),
        (~a.isin("EDIT", "SUBMIT", "DELETE") | creator, "only the creator may do this"),
        (~a.isin("APPROVE", "REJECT") | (st == "PENDING_APPROVAL"), "order is not pending approval"),
        (~a.isin("APPROVE", "REJECT") | ~creator, "creator cannot approve or reject"),
        (~a.isin("APPROVE", "REJECT") | F.coalesce(x["may_approve"], F.lit(False)),
         "no approve right on orders"),
        ((a != "REJECT") | reason_len.between(REJECT_REASON_MIN, REJECT_REASON_MAX),
         "rejection reason must be 10 to 1000 characters"),
    ])
    gone = a == "DELETE"
    status = (F.when(is_create, "DRAFT").when(a == "SUBMIT", "PENDING_APPROVAL")
              .when(a == "APPROVE", "APPROVED").when(a == "REJECT", "REJECTED")
              .when(gone, F.lit(None)).otherwise(st))
    new = {
        "exists": ~gone,
        "is_new": is_create | acc["is_new"],
        "status": status,
        "created_by": F.when(is_create, x["actor"]).when(gone, F.lit(None))
        .otherwise(acc["created_by"]),
        "approved_by": F.when(a.isin("APPROVE", "REJECT"), x["actor"])
        .when(is_create | gone, F.lit(None)).otherwise(acc["approved_by"]),
        "approved_at": F.when(a == "APPROVE", x["ts"]).when(is_create | gone, F.lit(None))
        .otherwise(acc["approved_at"]),
        "rejection_reason": F.when(a == "REJECT", x["comment"]).when(is_create | gone, F.lit(None))
        .otherwise(acc["rejection_reason"]),
        "created_at": F.when(is_create, x["ts"]).otherwise(acc["created_at"]),
        "updated_at": x["ts"],
        "fields": F.when(is_create, x["fields"])
        .when(a == "EDIT", _merge_fields(acc["fields"], x["fields"]))
        .when(gone, F.lit(None)).otherwise(acc["fields"]),
    }
    return accepted, reason, new


# ------------------------------------------------------------ report events

REPORT_COLUMNS = ["report_id", "title", "report_type", "report_format", "requested_by",
                  "requested_at", "status", "file_path", "file_size", "error_message",
                  "completed_at"]


def report_lifecycle(commands: DataFrame) -> DataFrame:
    """Final state of every report request from its events.

    START, COMPLETE and FAIL have no guard beyond coming after the first
    CREATE, so no fold is needed: each attribute is the value of the latest
    qualifying event, found with ``max_by`` aggregations that combine
    partially on the map side.
    """
    ev = commands.where(F.col("object_type") == "REPORT").select(
        F.col("object_id").alias("report_id"), "seq", "command_id", "action", "actor",
        "fields", "ts", F.struct("seq", "command_id").alias("o"))
    first = (ev.where(F.col("action") == "CREATE").groupBy("report_id")
             .agg(F.min_by(F.struct("actor", "ts", "fields", "o"), F.col("o")).alias("c")))
    later = ev.join(first.select("report_id", F.col("c.o").alias("co")), "report_id") \
        .where(F.col("o") > F.col("co"))

    def last_of(action: str, value: Column, name: str) -> Column:
        return F.max_by(F.when(F.col("action") == action, value),
                        F.when(F.col("action") == action, F.col("o"))).alias(name)

    lifecycle = F.col("action").isin("START", "COMPLETE", "FAIL")
    agg = later.groupBy("report_id").agg(
        F.max_by(F.when(lifecycle, F.col("action")), F.when(lifecycle, F.col("o"))).alias("last"),
        last_of("COMPLETE", F.struct(F.col("fields")["file_path"].alias("file_path"),
                                     F.col("fields")["file_size"].alias("file_size"),
                                     F.col("ts").alias("completed_at")), "done"),
        last_of("FAIL", F.col("fields")["error_message"], "error_message"))
    j = first.join(agg, "report_id", "left")
    status = (F.when(F.col("last") == "START", "GENERATING")
              .when(F.col("last") == "COMPLETE", "COMPLETED")
              .when(F.col("last") == "FAIL", "FAILED").otherwise("PENDING"))
    size = F.col("done.file_size")
    return j.select(
        "report_id",
        F.col("c.fields")["title"].alias("title"),
        F.col("c.fields")["report_type"].alias("report_type"),
        F.col("c.fields")["report_format"].alias("report_format"),
        F.col("c.actor").alias("requested_by"),
        F.col("c.ts").alias("requested_at"),
        status.alias("status"),
        F.col("done.file_path").alias("file_path"),
        F.when(F.trim(size).rlike(r"^[+-]?[0-9]+$"), F.trim(size).try_cast("bigint"))
        .alias("file_size"),
        F.col("error_message"),
        F.col("done.completed_at").alias("completed_at"))


# Objects with more commands than this are folded in chunks of this size.
MAX_COMMANDS_PER_ROW = 100_000


def run_fold(commands: DataFrame, initial: DataFrame, key: str, fields: list[StateField],
             step: Callable[[Column, Column], tuple[Column, Column, dict[str, Column]]],
             extra: list[Column] | None = None,
             max_per_object: int = MAX_COMMANDS_PER_ROW) -> tuple[DataFrame, DataFrame]:
    """Fold every object's commands; returns (state, verdicts).

    ``state`` has one row per object with commands (``key`` and the state
    fields); ``verdicts`` one row per command. Objects with at most
    ``max_per_object`` commands fold in one aggregation row. Larger objects
    are cut, in command order, into chunks of that size (positions from a
    range-partitioned sort, so no object is gathered in one task) and folded
    chunk by chunk, each chunk starting from the state the previous one left;
    the number of rounds is the largest object's size divided by the chunk
    size. Every intermediate is checkpointed to the shared folder.
    """
    per = commands.groupBy("object_id").agg(F.count(F.lit(1)).alias("_n"))
    largest = per.agg(F.max("_n")).first()[0] or 0
    if largest <= max_per_object:
        folded = fold(commands, initial, key, fields, step, extra).checkpoint(eager=True)
        return folded.select(key, *[f.name for f in fields]), verdicts(folded, key)
    big = per.where(F.col("_n") > max_per_object).select("object_id").checkpoint(eager=True)
    small = commands.join(big, "object_id", "left_anti")
    folded = fold(small, initial, key, fields, step, extra).checkpoint(eager=True)
    state = folded.select(key, *[f.name for f in fields])
    out = verdicts(folded, key)
    hot = commands.join(big, "object_id", "left_semi")
    pos = with_global_position(hot, [F.col("object_id"), F.col("seq"), F.col("command_id")],
                               "_pos")
    first = pos.groupBy("object_id").agg(F.min("_pos").alias("_p0"))
    pos = (pos.join(first, "object_id")
           .withColumn("_chunk", F.floor((F.col("_pos") - F.col("_p0")) / F.lit(max_per_object)))
           .drop("_pos", "_p0").checkpoint(eager=True))
    rounds = pos.agg(F.max("_chunk")).first()[0] + 1
    big_keys = big.select(F.col("object_id").alias(key))
    cur = initial.join(big_keys, key, "left_semi")
    for r in range(int(rounds)):
        part = pos.where(F.col("_chunk") == r).drop("_chunk")
        f = fold(part, cur, key, fields, step, extra).checkpoint(eager=True)
        out = out.unionByName(verdicts(f, key))
        cur = (f.select(key, *[x.name for x in fields])
               .unionByName(cur.join(f.select(key), key, "left_anti"))).checkpoint(eager=True)
    return state.unionByName(cur), out
