import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskbook.operators import workflow as W
from deskbook.plans import workflow as P
from tests.oracle import assert_same, duck


def _blank(s):
    return s is None or s.strip(" ") == ""


def _rows(spark, d, name):
    return [r.asDict() for r in spark.read.parquet(f"{d}/{name}.parquet").collect()]


def _approvers(spark, d, obj):
    users = _rows(spark, d, "desk_users")
    members = _rows(spark, d, "group_members")
    rights = _rows(spark, d, "group_rights")
    groups = {r["group_id"] for r in rights if r["is_active"] and not r["is_deleted"]
              and r["permission_name"] == obj and r["can_approve"]}
    out = {u["user_id"] for u in users if u["is_superuser"]}
    out |= {m["user_id"] for m in members if m["is_active"] and not m["is_deleted"]
            and m["group_id"] in groups}
    return out


def simulate(cmds, initial, rules, approvers=frozenset()):
    """Brute-force reference: apply commands one by one in Python."""
    state = dict(initial)
    out = {}
    for c in sorted(cmds, key=lambda c: (c["object_id"], c["seq"], c["command_id"])):
        oid, a, actor = c["object_id"], c["action"], c["actor"]
        ex, st, cb = state.get(oid, (False, None, None))
        fields = c["fields"] or {}
        ok, new = rules(a, ex, st, cb, actor, c["comment"], fields, actor in approvers)
        if ok:
            ex, st, cb = new
            state[oid] = new
        out[c["command_id"]] = (oid, a, ok, st if ex else None)
    return out


def lenient(a, ex, st, cb, actor, comment, fields, may):
    if a not in W.PORTFOLIO_ACTIONS:
        return False, None
    if a == "CREATE":
        if ex or any(_blank(fields.get(f)) for f in W.PORTFOLIO_CREATE_FIELDS):
            return False, None
        return True, (True, "DRAFT", actor)
    if not ex:
        return False, None
    if a == "UPDATE":
        return st in ("DRAFT", "REJECTED"), (ex, st, cb)
    if a == "SUBMIT":
        return st == "DRAFT", (ex, "PENDING_APPROVAL", cb)
    if a == "APPROVE":
        return st == "PENDING_APPROVAL" and actor != cb, (ex, "APPROVED", cb)
    if a == "REJECT":
        return st == "PENDING_APPROVAL" and not _blank(comment), (ex, "REJECTED", cb)
    return st == "ACTIVE", (ex, "CLOSED", cb)


def strict(a, ex, st, cb, actor, comment, fields, may):
    if a not in W.PORTFOLIO_STRICT_ACTIONS:
        return False, None
    if a == "CREATE":
        return (not ex), (True, "DRAFT", actor)
    if not ex:
        return False, None
    if a in ("EDIT", "SUBMIT"):
        nxt = "PENDING_APPROVAL" if a == "SUBMIT" else st
        return st == "DRAFT" and actor == cb, (ex, nxt, cb)
    if a in ("APPROVE", "REJECT"):
        ok = st == "PENDING_APPROVAL" and actor != cb and may
        if a == "REJECT":
            ok = ok and not _blank(comment)
        return ok, (ex, "ACTIVE" if a == "APPROVE" else "REJECTED", cb)
    return st in ("DRAFT", "REJECTED") and actor == cb, (False, None, None)


def order_rules(a, ex, st, cb, actor, comment, fields, may):
    if a not in W.ORDER_ACTIONS:
        return False, None
    if a == "CREATE":
        return (not ex), (True, "DRAFT", actor)
    if not ex:
        return False, None
    if a in ("EDIT", "SUBMIT", "DELETE"):
        ok = st == "DRAFT" and actor == cb
        if a == "DELETE":
            return ok, (False, None, None)
        return ok, (ex, "PENDING_APPROVAL" if a == "SUBMIT" else st, cb)
    ok = st == "PENDING_APPROVAL" and actor != cb and may
    if a == "REJECT":
        ok = ok and 10 <= len((comment or "").strip(" ")) <= 1000
    return ok, (ex, "APPROVED" if a == "APPROVE" else "REJECTED", cb)


def _portfolio_initial(spark, d):
    first = {}
    for p in sorted(_rows(spark, d, "portfolios"), key=lambda p: p["portfolio_id"]):
        first.setdefault(p["code"], (True, p["status"], p["created_by"]))
    return first


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_portfolio_commands_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    cmds = [c for c in _rows(spark, d, "workflow_commands") if c["object_type"] == "PORTFOLIO"]
    want = simulate(cmds, _portfolio_initial(spark, d), lenient)
    got = {r["command_id"]: (r["object_id"], r["action"], r["accepted"], r["status_after"])
           for r in P.portfolio_commands(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_portfolio_commands_strict_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    cmds = [c for c in _rows(spark, d, "workflow_commands") if c["object_type"] == "PORTFOLIO"]
    want = simulate(cmds, _portfolio_initial(spark, d), strict,
                    _approvers(spark, d, "portfolio"))
    got = {r["command_id"]: (r["object_id"], r["action"], r["accepted"], r["status_after"])
           for r in P.portfolio_commands_strict(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_commands_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    cmds = [c for c in _rows(spark, d, "workflow_commands") if c["object_type"] == "ORDER"]
    init = {o["order_id"]: (True, o["status"], o["created_by"])
            for o in _rows(spark, d, "trade_orders")}
    want = simulate(cmds, init, order_rules, _approvers(spark, d, "order"))
    got = {r["command_id"]: (r["object_id"], r["action"], r["accepted"], r["status_after"])
           for r in P.order_commands(spark, d).collect()}
    assert got == want


def test_fold_on_built_rows(spark):
    t = dt.datetime(2025, 1, 1)
    schema = ("command_id bigint, object_type string, object_id string, seq int, action string, "
              "actor bigint, comment string, fields map<string,string>, ts timestamp")
    full = {"code": "P1", "name": "n", "currency": "USD", "manager": "m"}
    rows = [
        (1, "PORTFOLIO", "P1", 1, "CREATE", 10, None, full, t),
        (2, "PORTFOLIO", "P1", 2, "SUBMIT", 10, None, None, t),
        (3, "PORTFOLIO", "P1", 3, "APPROVE", 10, None, None, t),   # self-approval refused
        (5, "PORTFOLIO", "P1", 4, "APPROVE", 11, None, None, t),
        (4, "PORTFOLIO", "P1", 4, "REJECT", 11, "  ", None, t),    # tie on seq: id 4 first
        (6, "PORTFOLIO", "P1", 5, "submit", 10, None, None, t),    # lower case: unknown
        (7, "PORTFOLIO", "P2", 1, "CREATE", 10, None, {"code": "P2", "name": " "}, t),
        (8, "PORTFOLIO", "P2", 2, "SUBMIT", 10, None, None, t),    # no portfolio
    ]
    cmds = spark.createDataFrame(rows, schema)
    empty = spark.createDataFrame([], "object_id string")
    init = W.portfolio_initial(spark.createDataFrame(
        [], "portfolio_id bigint, code string, status string, created_by bigint, "
            "is_active boolean, submitted_by bigint, submitted_for_approval_at timestamp, "
            "reviewed_by bigint, reviewed_at timestamp, review_comments string, "
            "updated_at timestamp, created_at timestamp"))
    assert empty.count() == 0
    folded = W.fold(cmds, init, "object_id", W.PORTFOLIO_STATE, W.portfolio_step)
    got = {r["command_id"]: (r["accepted"], r["status_after"])
           for r in W.verdicts(folded, "object_id").collect()}
    assert got == {1: (True, "DRAFT"), 2: (True, "PENDING_APPROVAL"),
                   3: (False, "PENDING_APPROVAL"), 4: (False, "PENDING_APPROVAL"),
                   5: (True, "APPROVED"), 6: (False, "APPROVED"),
                   7: (False, None), 8: (False, None)}


def test_rerun_commits_once(spark, odd):
    P.portfolio_commands(spark, odd)
    P.portfolio_commands(spark, odd)
    from deskbook.sources.store import CommittedStore, data_namespace
    store = CommittedStore.named(spark, "workflow", "portfolio_commands", data_namespace(odd))
    assert len(store.keys()) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    assert_same(P.report_lifecycle(spark, d), con, P.REPORT_LIFECYCLE_SQL)
    assert_same(P.report_list(spark, d), con, P.REPORT_LIST_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chunked_fold_matches_brute_force(spark, request, which):
    # a bound of two commands per row sends every longer object through the
    # chunked path, chunk after chunk
    d = request.getfixturevalue(which)
    cmds = _rows(spark, d, "workflow_commands")
    pc = [c for c in cmds if c["object_type"] == "PORTFOLIO"]
    oc = [c for c in cmds if c["object_type"] == "ORDER"]
    init_o = {o["order_id"]: (True, o["status"], o["created_by"])
              for o in _rows(spark, d, "trade_orders")}

    def got(df):
        return {r["command_id"]: (r["object_id"], r["action"], r["accepted"], r["status_after"])
                for r in df.collect()}

    assert got(P.portfolio_commands(spark, d, write=False, max_commands_per_row=2)) == \
        simulate(pc, _portfolio_initial(spark, d), lenient)
    assert got(P.portfolio_commands_strict(spark, d, write=False, max_commands_per_row=2)) == \
        simulate(pc, _portfolio_initial(spark, d), strict, _approvers(spark, d, "portfolio"))
    assert got(P.order_commands(spark, d, write=False, max_commands_per_row=2)) == \
        simulate(oc, init_o, order_rules, _approvers(spark, d, "order"))


def test_chunked_fold_final_state_matches(spark, odd):
    from deskbook.operators import workflow as W
    cmds = spark.read.parquet(f"{odd}/workflow_commands.parquet").where("object_type = 'PORTFOLIO'")
    pf = spark.read.parquet(f"{odd}/portfolios.parquet")
    init = W.portfolio_initial(pf)
    a, _ = W.run_fold(cmds, init, "object_id", W.PORTFOLIO_STATE, W.portfolio_step)
    b, _ = W.run_fold(cmds, init, "object_id", W.PORTFOLIO_STATE, W.portfolio_step,
                      max_per_object=2)
    cols = ["object_id", "exists", "status", "created_by", "is_active", "reviewed_by"]
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_written_tables_hold_new_and_changed_objects(spark, sf001):
    # made-up commands for the test: one object deleted and created again, one changed
    t = dt.datetime(2026, 1, 1)
    schema = ("command_id bigint, object_id string, seq int, action string, actor bigint, "
              "comment string, fields map<string,string>, ts timestamp, may_approve boolean")
    orders = spark.read.parquet(f"{sf001}/trade_orders.parquet")
    old = orders.where("status = 'DRAFT'").orderBy("order_id").first()
    cmds = spark.createDataFrame(
        [(1, old["order_id"], 1, "DELETE", old["created_by"], None, None, t, False),
         (2, old["order_id"], 2, "CREATE", -5, None, {"symbol": "NEW", "quantity": "7"}, t, False),
         (3, old["order_id"], 3, "SUBMIT", -5, None, None, t, False)], schema)
    folded, v = W.run_fold(cmds, W.order_initial(orders), "object_id", W.ORDER_STATE, W.order_step,
                           extra=[F.col("may_approve")])
    assert all(r["accepted"] for r in v.collect())
    new = P._new_order_table(orders, folded)
    row = new.where(F.col("order_id") == old["order_id"]).collect()
    assert [(r["created_by"], r["created_at"], r["symbol"], r["quantity"], r["price"], r["client_id"],
             r["status"]) for r in row] == [(-5, t, "NEW", 7, None, "", "PENDING_APPROVAL")]
    assert new.count() == orders.count() and new.exceptAll(orders).count() == 1

    pf = spark.read.parquet(f"{sf001}/portfolios.parquet")
    code = pf.where("status = 'DRAFT'").groupBy("code").count().where("count = 1").orderBy("code").first()["code"]
    fields = {"description": "d", "portfolio_group": "g", "portfolio_client": "c"}
    cmds = spark.createDataFrame([(1, code, 1, "UPDATE", 1, None, fields, t, False)], schema)
    folded, _ = W.run_fold(cmds, W.portfolio_initial(pf), "object_id", W.PORTFOLIO_STATE, W.portfolio_step)
    row = P._new_portfolio_table(pf, folded).where(F.col("code") == code).first().asDict()
    before = pf.where(F.col("code") == code).first().asDict()
    assert row == before | fields | {"updated_at": t}
