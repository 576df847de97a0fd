"""Portfolio jobs: lists, dashboards, visibility, worklists, checks, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import portfolios as P
from deskbook.session import new_run_id, work_dir
from deskbook.sources.audit_table import append_export_event
from deskbook.sources.sinks import export_csv
from deskbook.sources.tables import read_table

# The user whose view is shown when no viewer is given.
DEFAULT_VIEWER = 3


def _r(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def portfolio_list(spark: SparkSession, data_dir: str, status=None, currency=None,
                   created_by=None, search=None) -> DataFrame:
    """Portfolios with optional filters, newest first, with user names."""
    pf, users = _r(spark, data_dir, "portfolios", "desk_users")
    return P.portfolio_list(pf, users, status, currency, created_by, search)


PORTFOLIO_LIST_SQL = """
SELECT p.portfolio_id, p.code, p.name, p.currency, p.manager, p.status, p.created_at,
       c.username AS created_by_name, s.username AS submitted_by_name,
       r.username AS reviewed_by_name
FROM portfolios p
LEFT JOIN desk_users c ON c.user_id = p.created_by
LEFT JOIN desk_users s ON s.user_id = p.submitted_by
LEFT JOIN desk_users r ON r.user_id = p.reviewed_by
ORDER BY p.created_at DESC, p.portfolio_id DESC
"""


def pending_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios waiting for approval, most recently submitted first."""
    pf, users = _r(spark, data_dir, "portfolios", "desk_users")
    return P.pending_approvals(pf, users)


PENDING_APPROVALS_SQL = """
SELECT p.portfolio_id, p.code, p.name, p.created_by, p.submitted_for_approval_at,
       s.username AS submitted_by_name
FROM portfolios p LEFT JOIN desk_users s ON s.user_id = p.submitted_by
WHERE p.status = 'PENDING_APPROVAL'
ORDER BY p.submitted_for_approval_at DESC NULLS LAST, p.portfolio_id
"""


def approval_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending portfolio paired with every checker allowed to approve it."""
    pf, members = _r(spark, data_dir, "portfolios", "group_members")
    return P.approval_worklist(pf, members)


APPROVAL_WORKLIST_SQL = """
WITH ck AS (SELECT DISTINCT user_id FROM group_members
            WHERE group_name = 'Checkers' AND is_active AND NOT is_deleted)
SELECT p.portfolio_id, p.code, ck.user_id AS checker_id
FROM portfolios p JOIN ck ON p.created_by IS DISTINCT FROM ck.user_id
WHERE p.status = 'PENDING_APPROVAL'
"""


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline portfolio figures."""
    return P.dashboard_stats(read_table(spark, data_dir, "portfolios"))


DASHBOARD_STATS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'ACTIVE' AND is_active) AS active,
       count(*) FILTER (WHERE status = 'PENDING_APPROVAL') AS pending,
       coalesce(round_even(sum(cash_balance) FILTER (WHERE status = 'ACTIVE' AND is_active)
                           / 1000000, 1), 0)::DOUBLE AS value_millions,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round_even(count(*) FILTER (WHERE status = 'ACTIVE' AND is_active) * 100.0
                            / count(*), 1)::DOUBLE END AS active_pct
FROM portfolios
"""


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in portfolios created."""
    return P.period_change(read_table(spark, data_dir, "portfolios"))


PERIOD_CHANGE_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS created
           FROM portfolios GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
             AS month FROM c),
j AS (SELECT m.month, coalesce(c.created, 0) AS created FROM m LEFT JOIN c USING (month)),
l AS (SELECT month, created, lag(created) OVER (ORDER BY month) AS previous FROM j)
SELECT month, created, previous,
       CASE WHEN previous IS NULL OR previous = 0 THEN NULL
            ELSE round((created - previous) * 100.0 / previous, 1)::DOUBLE END AS change_pct
FROM l
"""


def recent_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently created portfolios."""
    return P.recent_portfolios(read_table(spark, data_dir, "portfolios"))


RECENT_PORTFOLIOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, portfolio_id DESC) AS INTEGER) AS rank,
       portfolio_id, code, name, status, created_at
FROM portfolios ORDER BY created_at DESC, portfolio_id DESC LIMIT 10
"""


def four_eyes_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios reviewed by their own creator."""
    return P.four_eyes_breaches(read_table(spark, data_dir, "portfolios"))


FOUR_EYES_BREACHES_SQL = """
SELECT portfolio_id, code, status, created_by, reviewed_by, reviewed_at FROM portfolios
WHERE reviewed_by IS NOT NULL AND reviewed_by = created_by
"""


def portfolio_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios per status."""
    return P.portfolio_status_breakdown(read_table(spark, data_dir, "portfolios"))


PORTFOLIO_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS portfolios FROM portfolios GROUP BY status
"""


def portfolio_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct portfolio currencies, sorted."""
    return P.portfolio_currencies(read_table(spark, data_dir, "portfolios"))


PORTFOLIO_CURRENCIES_SQL = """
SELECT DISTINCT currency FROM portfolios WHERE currency IS NOT NULL AND currency <> ''
ORDER BY currency
"""


def visible_portfolios(spark: SparkSession, data_dir: str, viewer: int = DEFAULT_VIEWER,
                       status=None, search=None) -> DataFrame:
    """The portfolios one viewer may see."""
    pf, users, members, rights = _r(spark, data_dir, "portfolios", "desk_users",
                                    "group_members", "group_rights")
    return P.visible_portfolios(pf, users, members, rights, viewer, status, search)


def _holds_sql(obj: str, act: str, user_expr: str) -> str:
    return f"""(EXISTS (SELECT 1 FROM desk_users su WHERE su.user_id = {user_expr}
                        AND su.is_superuser)
              OR EXISTS (SELECT 1 FROM group_members m JOIN group_rights r
                           ON r.group_id = m.group_id AND r.is_active AND NOT r.is_deleted
                          AND r.permission_name = '{obj}' AND r.can_{act}
                         WHERE m.user_id = {user_expr} AND m.is_active AND NOT m.is_deleted))"""


VISIBLE_PORTFOLIOS_SQL = f"""
SELECT portfolio_id, code, name, status FROM portfolios
WHERE CASE WHEN {_holds_sql('portfolio', 'approve', DEFAULT_VIEWER)} THEN true
           WHEN {_holds_sql('portfolio', 'create', DEFAULT_VIEWER)}
             THEN coalesce(created_by = {DEFAULT_VIEWER}, false)
           ELSE coalesce(created_by = {DEFAULT_VIEWER} AND status = 'ACTIVE', false) END
"""


def portfolio_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, counts of the portfolios they can see."""
    pf, users, members, rights = _r(spark, data_dir, "portfolios", "desk_users",
                                    "group_members", "group_rights")
    return P.portfolio_status_counts(pf, users, members, rights)


PORTFOLIO_STATUS_COUNTS_SQL = f"""
WITH f AS (
  SELECT u.user_id, {_holds_sql('portfolio', 'approve', 'u.user_id')} AS a,
         {_holds_sql('portfolio', 'create', 'u.user_id')} AS c
  FROM desk_users u),
v AS (
  SELECT f.user_id, p.status FROM f JOIN portfolios p
    ON f.a OR (f.c AND p.created_by = f.user_id)
       OR (NOT f.c AND p.created_by = f.user_id AND p.status = 'ACTIVE'))
SELECT f.user_id, count(v.status) AS total,
       count(v.status) FILTER (WHERE v.status = 'DRAFT') AS draft,
       count(v.status) FILTER (WHERE v.status = 'PENDING_APPROVAL') AS pending,
       count(v.status) FILTER (WHERE v.status = 'ACTIVE') AS active
FROM f LEFT JOIN v USING (user_id) GROUP BY f.user_id
"""


def portfolio_action_flags(spark: SparkSession, data_dir: str,
                           viewer: int = DEFAULT_VIEWER) -> DataFrame:
    """For one viewer, which actions each portfolio offers."""
    pf, users, members, rights = _r(spark, data_dir, "portfolios", "desk_users",
                                    "group_members", "group_rights")
    return P.portfolio_action_flags(pf, users, members, rights, viewer)


PORTFOLIO_ACTION_FLAGS_SQL = f"""
SELECT portfolio_id, status,
       coalesce(status = 'DRAFT' AND created_by = {DEFAULT_VIEWER}, false) AS can_edit,
       coalesce(status = 'DRAFT' AND created_by = {DEFAULT_VIEWER}, false) AS can_submit,
       coalesce(status = 'PENDING_APPROVAL' AND created_by IS DISTINCT FROM {DEFAULT_VIEWER}
                AND {_holds_sql('portfolio', 'approve', DEFAULT_VIEWER)}, false) AS can_approve,
       coalesce(status = 'PENDING_APPROVAL' AND created_by IS DISTINCT FROM {DEFAULT_VIEWER}
                AND {_holds_sql('portfolio', 'approve', DEFAULT_VIEWER)}, false) AS can_reject
FROM portfolios
"""


def portfolio_history(spark: SparkSession, data_dir: str,
                      portfolio_id: int | None = None) -> DataFrame:
    """Recorded changes of portfolios (or of one), newest first, with actor names."""
    return P.portfolio_history(*_r(spark, data_dir, "change_history", "portfolios", "desk_users"),
                               portfolio_id)


def editable_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios that their creators may still edit."""
    return P.editable_portfolios(*_r(spark, data_dir, "portfolios", "desk_users"))


EDITABLE_PORTFOLIOS_SQL = """
SELECT p.portfolio_id, p.code, p.name, p.status, u.username AS editor, p.review_comments, p.updated_at
FROM portfolios p LEFT JOIN desk_users u ON u.user_id = p.created_by
WHERE p.status IN ('DRAFT', 'REJECTED')
"""


def portfolio_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative capital, negative quantities and stocks held twice."""
    pf, h = _r(spark, data_dir, "portfolios", "holdings")
    return P.portfolio_checks(pf, h)


PORTFOLIO_CHECKS_SQL = """
SELECT 'capital_negative' AS rule, portfolio_id, CAST(NULL AS VARCHAR) AS symbol,
       CAST(1 AS BIGINT) AS n_rows FROM portfolios WHERE initial_capital < 0
UNION ALL
SELECT 'quantity_negative', portfolio_id, symbol, count(*) FILTER (WHERE quantity < 0)
  FROM holdings GROUP BY portfolio_id, symbol HAVING count(*) FILTER (WHERE quantity < 0) > 0
UNION ALL
SELECT 'duplicate_holding', portfolio_id, symbol, count(*)
  FROM holdings GROUP BY portfolio_id, symbol HAVING count(*) > 1
"""

PORTFOLIO_CSV_HEADERS = ["Code", "Name", "Currency", "Manager", "Cash Balance", "Status",
                         "Created By", "Created At", "Approved By"]


def export_portfolios_csv(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The portfolio list as one CSV file, plus an EXPORT audit event."""
    pf, users = _r(spark, data_dir, "portfolios", "desk_users")
    rows = P.export_portfolio_rows(pf, users)
    if write:
        # sorted once and kept: the file, the count and the result read it
        rows = rows.checkpoint(eager=True)
        run = new_run_id()
        export_csv(spark, rows, work_dir(spark, "exports", "portfolios", run),
                   PORTFOLIO_CSV_HEADERS, "portfolios.csv")
        append_export_event(spark, data_dir, "portfolio", rows.count(), run)
    return rows


EXPORT_PORTFOLIOS_CSV_SQL = """
SELECT p.code, p.name, coalesce(p.currency, '') AS currency, coalesce(p.manager, '') AS manager,
       CAST(p.cash_balance AS VARCHAR) AS cash_balance, p.status,
       coalesce(c.username, '') AS created_by, strftime(p.created_at, '%Y-%m-%d %H:%M') AS created_at,
       coalesce(r.username, '') AS approved_by
FROM portfolios p LEFT JOIN desk_users c ON c.user_id = p.created_by
LEFT JOIN desk_users r ON r.user_id = p.reviewed_by
ORDER BY p.created_at DESC, p.portfolio_id
"""


def new_portfolio_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a batch of new-portfolio requests."""
    cmds, pf = _r(spark, data_dir, "workflow_commands", "portfolios")
    return P.new_portfolio_checks(cmds, pf)


NEW_PORTFOLIO_CHECKS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY seq, command_id) AS rn
           FROM workflow_commands WHERE object_type = 'PORTFOLIO' AND action = 'CREATE'),
e AS (
  SELECT command_id, object_id AS code,
         CASE WHEN fields['code'] IS NULL OR trim(fields['code']) = '' THEN 'missing: code'
              WHEN fields['name'] IS NULL OR trim(fields['name']) = '' THEN 'missing: name'
              WHEN fields['currency'] IS NULL OR trim(fields['currency']) = '' THEN 'missing: currency'
              WHEN fields['manager'] IS NULL OR trim(fields['manager']) = '' THEN 'missing: manager'
              WHEN EXISTS (SELECT 1 FROM portfolios p WHERE p.code = r.object_id) THEN 'exists'
              WHEN rn > 1 THEN 'duplicate' END AS error
  FROM r)
SELECT command_id, code, error IS NULL AS ok, error FROM e
"""


def portfolio_update_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields each portfolio update request would change."""
    cmds, pf = _r(spark, data_dir, "workflow_commands", "portfolios")
    return P.portfolio_update_diffs(cmds, pf)


_DIFF_FIELDS = ["name", "description", "currency", "manager", "portfolio_client",
                "portfolio_group"]

PORTFOLIO_UPDATE_DIFFS_SQL = """
WITH cur AS (SELECT code, arg_min({'name': name, 'description': description, 'currency': currency,
                                   'manager': manager, 'portfolio_client': portfolio_client,
                                   'portfolio_group': portfolio_group}, portfolio_id) AS c
             FROM portfolios GROUP BY code),
u AS (SELECT w.command_id, w.object_id, w.fields, cur.c FROM workflow_commands w
      JOIN cur ON cur.code = w.object_id
      WHERE w.object_type = 'PORTFOLIO' AND w.action = 'UPDATE'),
p AS (SELECT command_id, object_id, list_filter([%s], lambda x: x IS NOT NULL) AS ch FROM u)
SELECT command_id, object_id, array_to_string(ch, '; ') AS changes,
       CAST(len(ch) AS INTEGER) AS n_changed
FROM p WHERE len(ch) > 0
""" % ", ".join(
    f"CASE WHEN map_contains(fields, '{f}') AND (c.{f} IS DISTINCT FROM fields['{f}']) "
    f"THEN '{f}: ' || coalesce(c.{f}, 'None') || ' → ' || coalesce(fields['{f}'], 'None') END"
    for f in _DIFF_FIELDS)

PORTFOLIO_HISTORY_SQL = """
SELECT h.history_id, h.entity_id AS portfolio_id, p.code, h.action, h.status, h.changes, h.comments,
       h.changed_by, u.username AS actor_name, h.changed_at
FROM change_history h LEFT JOIN portfolios p ON p.portfolio_id = h.entity_id
LEFT JOIN desk_users u ON u.user_id = h.changed_by
WHERE h.kind = 'PORTFOLIO'
"""


def portfolio_detail(spark: SparkSession, data_dir: str, portfolio_id: int | None = None,
                     code: str | None = None) -> DataFrame:
    """Portfolios with all that their page shows; one by id or code."""
    return P.portfolio_detail(*_r(spark, data_dir, "portfolios", "holdings", "static_data", "desk_users"),
                              portfolio_id, code)


PORTFOLIO_DETAIL_SQL = """
WITH h AS (SELECT portfolio_id, count(*) AS holdings, coalesce(sum(quantity * last_price), 0) AS total_value,
                  sum(quantity * average_buy_price) AS total_cost FROM holdings GROUP BY portfolio_id),
k AS (SELECT code, arg_min(name, record_id) AS name FROM static_data WHERE kind = 'COUNTERPARTY' GROUP BY code)
SELECT p.portfolio_id, p.code, p.name, p.status, k.name AS client_name, c.username AS creator,
       s.username AS submitter, r.username AS reviewer, coalesce(h.holdings, 0) AS holdings,
       coalesce(h.total_value, 0) AS total_value, coalesce(h.total_cost, 0) AS total_cost,
       coalesce(h.total_value - h.total_cost, 0) AS total_pnl
FROM portfolios p LEFT JOIN k ON k.code = p.portfolio_client LEFT JOIN h USING (portfolio_id)
LEFT JOIN desk_users c ON c.user_id = p.created_by LEFT JOIN desk_users s ON s.user_id = p.submitted_by
LEFT JOIN desk_users r ON r.user_id = p.reviewed_by
"""
