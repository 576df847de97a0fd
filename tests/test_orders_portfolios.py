import pytest

from deskbook.operators import orders as OO
from deskbook.plans import orders as O
from deskbook.plans import portfolios as P
from tests.oracle import assert_same, duck

CASES = [
    (O.order_list, O.ORDER_LIST_SQL, True),
    (O.order_page, O.ORDER_PAGE_SQL, True),
    (O.order_action_flags, O.ORDER_ACTION_FLAGS_SQL, False),
    (O.order_checks, O.ORDER_CHECKS_SQL, False),
    (O.order_row_checks, O.ORDER_ROW_CHECKS_SQL, False),
    (O.actor_names, O.ACTOR_NAMES_SQL, False),
    (O.trade_costs, O.TRADE_COSTS_SQL, False),
    (O.trade_list, O.TRADE_LIST_SQL, True),
    (O.maker_dashboard, O.MAKER_DASHBOARD_SQL, False),
    (O.checker_dashboard, O.CHECKER_DASHBOARD_SQL, False),
    (O.admin_overview, O.ADMIN_OVERVIEW_SQL, False),
    (O.fill_rollup, O.FILL_ROLLUP_SQL, False),
    (O.order_status_breakdown, O.ORDER_STATUS_BREAKDOWN_SQL, False),
    (O.trade_history_report, O.TRADE_HISTORY_REPORT_SQL, True),
    (O.assign_order_numbers, O.ASSIGN_ORDER_NUMBERS_SQL, False),
    (O.order_stable_ids, O.ORDER_STABLE_IDS_SQL, False),
    (P.portfolio_list, P.PORTFOLIO_LIST_SQL, True),
    (P.pending_approvals, P.PENDING_APPROVALS_SQL, True),
    (P.approval_worklist, P.APPROVAL_WORKLIST_SQL, False),
    (P.dashboard_stats, P.DASHBOARD_STATS_SQL, False),
    (P.period_change, P.PERIOD_CHANGE_SQL, False),
    (P.recent_portfolios, P.RECENT_PORTFOLIOS_SQL, True),
    (P.four_eyes_breaches, P.FOUR_EYES_BREACHES_SQL, False),
    (P.portfolio_status_breakdown, P.PORTFOLIO_STATUS_BREAKDOWN_SQL, False),
    (P.portfolio_currencies, P.PORTFOLIO_CURRENCIES_SQL, True),
    (P.visible_portfolios, P.VISIBLE_PORTFOLIOS_SQL, False),
    (P.portfolio_status_counts, P.PORTFOLIO_STATUS_COUNTS_SQL, False),
    (P.portfolio_action_flags, P.PORTFOLIO_ACTION_FLAGS_SQL, False),
    (P.portfolio_checks, P.PORTFOLIO_CHECKS_SQL, False),
    (P.export_portfolios_csv, P.EXPORT_PORTFOLIOS_CSV_SQL, True),
    (P.new_portfolio_checks, P.NEW_PORTFOLIO_CHECKS_SQL, False),
    (P.portfolio_detail, P.PORTFOLIO_DETAIL_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES,
                         ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_sql(spark, request, which, job, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


def test_portfolio_history_is_newest_first(spark, odd):
    rows = P.portfolio_history(spark, odd).collect()
    assert rows and all(a["changed_at"] >= b["changed_at"] for a, b in zip(rows, rows[1:]))


def test_portfolio_update_diffs_text(spark, odd):
    rows = P.portfolio_update_diffs(spark, odd).collect()
    assert rows and all(r["n_changed"] == len(r["changes"].split("; ")) for r in rows)
    assert all(" → " in r["changes"] for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_broker_activity_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(O.broker_activity(spark, d), duck(d), O.BROKER_ACTIVITY_SQL)


def test_first_broken_rule_denies_an_order_action(spark):
    orders = spark.createDataFrame([("d", "DRAFT", 1), ("p", "PENDING_APPROVAL", 1), ("f", "FILLED", 1)],
                                   "order_id string, status string, created_by bigint")
    users = spark.createDataFrame([(1, False), (2, False), (3, True), (4, False)], "user_id bigint, is_superuser boolean")
    members = spark.createDataFrame([(2, 7, True, False), (4, 7, False, False)],
                                    "user_id bigint, group_id bigint, is_active boolean, is_deleted boolean")
    rights = spark.createDataFrame([(7, "order", True, True, False)], "group_id bigint, permission_name string, "
                                   "can_approve boolean, is_active boolean, is_deleted boolean")
    asked = [("d", "EDIT", 1, None), ("d", "EDIT", 2, "only the creator may do this"),
             ("f", "DELETE", 2, "order is FILLED, not DRAFT"), ("x", "SUBMIT", 1, "order not found"),
             ("p", "APPROVE", 2, None), ("p", "REJECT", 3, None),
             ("p", "APPROVE", 1, "the creator may not approve or reject"),
             # the membership is not active
             ("p", "APPROVE", 4, "no approve right on orders"),
             ("d", "REJECT", 1, "order is DRAFT, not PENDING_APPROVAL")]
    commands = spark.createDataFrame(
        [(i, "ORDER", o, a, u) for i, (o, a, u, _) in enumerate(asked)] + [(99, "PORTFOLIO", "d", "EDIT", 1)],
        "command_id int, object_type string, object_id string, action string, actor bigint")
    got = OO.order_denial_reasons(commands, orders, users, members, rights).collect()
    assert {r.command_id: (r.allowed, r.reason) for r in got} == {i: (x[3] is None, x[3]) for i, x in enumerate(asked)}
