"""Order and fill jobs: lists, pages, checks, names, dashboards, roll-ups,
reports and id assignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import orders as O
from deskbook.session import new_run_id, work_dir
from deskbook.sources.sinks import write_report
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path

# The user whose action flags are shown when no viewer is given.
DEFAULT_VIEWER = 3


def _r(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def order_list(spark: SparkSession, data_dir: str, status=None, side=None, order_type=None,
               symbol=None, client_id=None) -> DataFrame:
    """Orders with optional filters, newest first, with maker and checker names."""
    orders, users = _r(spark, data_dir, "trade_orders", "desk_users")
    return O.order_list(orders, users, status, side, order_type, symbol, client_id)


ORDER_LIST_SQL = """
SELECT o.order_id, o.symbol, o.side, o.order_type, o.quantity, o.price, o.status, o.client_id,
       o.created_at, mk.username AS maker_name, ck.username AS checker_name
FROM trade_orders o
LEFT JOIN desk_users mk ON mk.user_id = o.created_by
LEFT JOIN desk_users ck ON ck.user_id = o.approved_by
ORDER BY o.created_at DESC, o.order_id DESC
"""


def order_page(spark: SparkSession, data_dir: str, page: str = "1") -> DataFrame:
    """One page of 25 orders, page number clamped into range."""
    return O.order_page(read_table(spark, data_dir, "trade_orders"), page)


ORDER_PAGE_SQL = """
WITH r AS (SELECT order_id, status, created_at,
                  row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS position
           FROM trade_orders),
n AS (SELECT CAST(greatest(1, ceil(count(*) / 25.0)) AS INTEGER) AS pages FROM trade_orders)
SELECT position, order_id, status, created_at, 1 AS page, n.pages
FROM r, n WHERE position <= 25 ORDER BY position
"""


def order_action_flags(spark: SparkSession, data_dir: str,
                       viewer: int = DEFAULT_VIEWER) -> DataFrame:
    """For one user, which actions each order offers."""
    orders, users, members, rights = _r(spark, data_dir, "trade_orders", "desk_users",
                                        "group_members", "group_rights")
    return O.order_action_flags(orders, users, members, rights, viewer)


_HOLDS = """
WITH h AS (
  SELECT user_id FROM desk_users WHERE user_id = {v} AND is_superuser
  UNION
  SELECT m.user_id FROM group_members m
  JOIN group_rights r ON r.group_id = m.group_id AND r.is_active AND NOT r.is_deleted
   AND r.permission_name = '{obj}' AND r.can_{act}
  WHERE m.user_id = {v} AND m.is_active AND NOT m.is_deleted)
"""

ORDER_ACTION_FLAGS_SQL = _HOLDS.format(v=DEFAULT_VIEWER, obj="order", act="approve") + f"""
SELECT order_id, status,
       coalesce(status = 'DRAFT' AND created_by = {DEFAULT_VIEWER}, false) AS can_edit,
       coalesce(status = 'DRAFT' AND created_by = {DEFAULT_VIEWER}, false) AS can_submit,
       coalesce(status = 'PENDING_APPROVAL' AND created_by IS DISTINCT FROM {DEFAULT_VIEWER}
                AND (SELECT count(*) > 0 FROM h), false) AS can_approve,
       coalesce(status = 'PENDING_APPROVAL' AND created_by IS DISTINCT FROM {DEFAULT_VIEWER}
                AND (SELECT count(*) > 0 FROM h), false) AS can_reject,
       coalesce(status = 'DRAFT' AND created_by = {DEFAULT_VIEWER}, false) AS can_delete
FROM trade_orders
"""


def order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order form rules, one row per broken rule."""
    return O.order_checks(read_table(spark, data_dir, "trade_orders"))


def _blank(c):
    return f"({c} IS NULL OR trim({c}) = '')"


ORDER_CHECKS_SQL = f"""
SELECT order_id, 'symbol_required' AS rule FROM trade_orders WHERE {_blank('symbol')}
UNION ALL SELECT order_id, 'side_required' FROM trade_orders WHERE {_blank('side')}
UNION ALL SELECT order_id, 'order_type_required' FROM trade_orders WHERE {_blank('order_type')}
UNION ALL SELECT order_id, 'validity_required' FROM trade_orders WHERE {_blank('validity')}
UNION ALL SELECT order_id, 'quantity_required' FROM trade_orders WHERE quantity IS NULL
UNION ALL SELECT order_id, 'quantity_min' FROM trade_orders WHERE quantity < 1
UNION ALL SELECT order_id, 'side_invalid' FROM trade_orders
  WHERE NOT {_blank('side')} AND side NOT IN ('BUY', 'SELL')
UNION ALL SELECT order_id, 'order_type_invalid' FROM trade_orders
  WHERE NOT {_blank('order_type')}
    AND order_type NOT IN ('MARKET', 'LIMIT', 'STOP_LOSS', 'STOP_LOSS_LIMIT')
UNION ALL SELECT order_id, 'validity_invalid' FROM trade_orders
  WHERE NOT {_blank('validity')} AND validity NOT IN ('DAY', 'IOC', 'GTC')
UNION ALL SELECT order_id, 'price_required' FROM trade_orders
  WHERE order_type IN ('LIMIT', 'STOP_LOSS_LIMIT') AND (price IS NULL OR price <= 0)
UNION ALL SELECT order_id, 'stop_price_required' FROM trade_orders
  WHERE order_type IN ('STOP_LOSS', 'STOP_LOSS_LIMIT') AND (stop_price IS NULL OR stop_price <= 0)
"""


def order_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk pre-save checks of order rows."""
    return O.order_row_checks(read_table(spark, data_dir, "trade_orders"))


ORDER_ROW_CHECKS_SQL = """
SELECT order_id, 'order_type' AS field, 'Order Type is required' AS message FROM trade_orders
  WHERE order_type IS NULL OR order_type = ''
UNION ALL SELECT order_id, 'side', 'Side is required' FROM trade_orders
  WHERE side IS NULL OR side = ''
UNION ALL SELECT order_id, 'symbol', 'Symbol is required' FROM trade_orders
  WHERE symbol IS NULL OR symbol = ''
UNION ALL SELECT order_id, 'quantity', CASE WHEN quantity IS NULL THEN 'Quantity is required'
  ELSE 'Quantity must be greater than 0' END FROM trade_orders
  WHERE quantity IS NULL OR quantity <= 0
UNION ALL SELECT order_id, 'price', CASE WHEN price IS NULL THEN 'Price is required'
  ELSE 'Price must be greater than 0' END FROM trade_orders WHERE price IS NULL OR price <= 0
UNION ALL SELECT order_id, 'created_at', 'Created At is required' FROM trade_orders
  WHERE created_at IS NULL
"""


def actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker and checker display names of every order."""
    orders, users = _r(spark, data_dir, "trade_orders", "desk_users")
    return O.actor_names(orders, users)


_DISPLAY = """
  SELECT user_id, coalesce(employee_id, '') AS emp,
         CASE WHEN fn = '' THEN username
              WHEN employee_id IS NOT NULL AND employee_id <> '' THEN fn || ' (' || employee_id || ')'
              ELSE fn END AS disp
  FROM (SELECT *, concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''),
                            nullif(last_name, '')) AS fn FROM desk_users)
"""

ACTOR_NAMES_SQL = f"""
WITH u AS ({_DISPLAY})
SELECT o.order_id, coalesce(mk.disp, '') AS maker_display, coalesce(mk.emp, '') AS maker_employee_id,
       coalesce(ck.disp, '') AS checker_display, coalesce(ck.emp, '') AS checker_employee_id
FROM trade_orders o LEFT JOIN u mk ON mk.user_id = o.created_by
LEFT JOIN u ck ON ck.user_id = o.approved_by
"""


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross value and total cost with charges of every fill."""
    return O.trade_costs(read_table(spark, data_dir, "fills"))


TRADE_COSTS_SQL = """
SELECT DISTINCT trade_id, order_id, quantity * price AS trade_value,
       quantity * price + commission + tax + other_charges AS total_cost
FROM fills
"""


def trade_list(spark: SparkSession, data_dir: str, side=None, date_from=None, date_to=None,
               search=None) -> DataFrame:
    """Fills by side, execution period and text, newest first."""
    return O.trade_list(read_table(spark, data_dir, "fills"), side, date_from, date_to, search)


TRADE_LIST_SQL = """
SELECT * FROM (SELECT DISTINCT trade_id, order_id, symbol, side, quantity, price, executed_at,
                               executed_by_name FROM fills)
ORDER BY executed_at DESC, trade_id
"""


def maker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker: drafts, pending items and latest rejections."""
    orders, pf, members = _r(spark, data_dir, "trade_orders", "portfolios", "group_members")
    return O.maker_dashboard(orders, pf, members)


MAKER_DASHBOARD_SQL = """
WITH mk AS (SELECT DISTINCT user_id FROM group_members
            WHERE group_name = 'Makers' AND is_active AND NOT is_deleted),
ro AS (SELECT created_by, list(order_id ORDER BY updated_at DESC, order_id) AS l
       FROM trade_orders WHERE status = 'REJECTED' GROUP BY created_by),
rp AS (SELECT created_by, list(code ORDER BY updated_at DESC, code) AS l
       FROM portfolios WHERE status = 'REJECTED' GROUP BY created_by)
SELECT mk.user_id,
  (SELECT count(*) FROM trade_orders o WHERE o.created_by = mk.user_id AND o.status = 'DRAFT') AS draft_orders,
  (SELECT count(*) FROM trade_orders o WHERE o.created_by = mk.user_id
     AND o.status = 'PENDING_APPROVAL') AS pending_orders,
  (SELECT count(*) FROM portfolios p WHERE p.created_by = mk.user_id AND p.status = 'DRAFT') AS draft_portfolios,
  (SELECT count(*) FROM portfolios p WHERE p.created_by = mk.user_id
     AND p.status = 'PENDING_APPROVAL') AS pending_portfolios,
  coalesce(ro.l[1:5], []::VARCHAR[]) AS rejected_orders,
  coalesce(rp.l[1:5], []::VARCHAR[]) AS rejected_portfolios
FROM mk LEFT JOIN ro ON ro.created_by = mk.user_id LEFT JOIN rp ON rp.created_by = mk.user_id
"""


def checker_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checker: pending items by others and latest decisions."""
    orders, pf, members = _r(spark, data_dir, "trade_orders", "portfolios", "group_members")
    return O.checker_dashboard(orders, pf, members)


CHECKER_DASHBOARD_SQL = """
WITH ck AS (SELECT DISTINCT user_id FROM group_members
            WHERE group_name = 'Checkers' AND is_active AND NOT is_deleted),
ao AS (SELECT approved_by AS u, list(order_id ORDER BY approved_at DESC, order_id) AS l
       FROM trade_orders WHERE status = 'APPROVED' GROUP BY approved_by),
ro AS (SELECT approved_by AS u, list(order_id ORDER BY approved_at DESC, order_id) AS l
       FROM trade_orders WHERE status = 'REJECTED' GROUP BY approved_by),
ap AS (SELECT reviewed_by AS u, list(code ORDER BY reviewed_at DESC, code) AS l
       FROM portfolios WHERE status = 'ACTIVE' GROUP BY reviewed_by),
rp AS (SELECT reviewed_by AS u, list(code ORDER BY reviewed_at DESC, code) AS l
       FROM portfolios WHERE status = 'REJECTED' GROUP BY reviewed_by)
SELECT ck.user_id,
  (SELECT count(*) FROM trade_orders o WHERE o.status = 'PENDING_APPROVAL'
     AND o.created_by IS DISTINCT FROM ck.user_id) AS pending_orders,
  (SELECT count(*) FROM portfolios p WHERE p.status = 'PENDING_APPROVAL'
     AND p.created_by IS DISTINCT FROM ck.user_id) AS pending_portfolios,
  coalesce(ao.l[1:5], []::VARCHAR[]) AS approved_orders,
  coalesce(ro.l[1:5], []::VARCHAR[]) AS rejected_orders,
  coalesce(ap.l[1:5], []::VARCHAR[]) AS approved_portfolios,
  coalesce(rp.l[1:5], []::VARCHAR[]) AS rejected_portfolios
FROM ck LEFT JOIN ao ON ao.u = ck.user_id LEFT JOIN ro ON ro.u = ck.user_id
LEFT JOIN ap ON ap.u = ck.user_id LEFT JOIN rp ON rp.u = ck.user_id
"""


def admin_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview: orders, portfolios, active users, pending items."""
    orders, pf, users = _r(spark, data_dir, "trade_orders", "portfolios", "desk_users")
    return O.admin_overview(orders, pf, users)


ADMIN_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM trade_orders) AS total_orders,
       (SELECT count(*) FROM portfolios) AS total_portfolios,
       (SELECT count(*) FROM desk_users WHERE is_active) AS active_users,
       (SELECT count(*) FROM trade_orders WHERE status = 'PENDING_APPROVAL') AS pending_orders,
       (SELECT count(*) FROM portfolios WHERE status = 'PENDING_APPROVAL') AS pending_portfolios
"""


def fill_rollup(spark: SparkSession, data_dir: str, write_orphans: bool = True) -> DataFrame:
    """Roll fills up to orders; fills of unknown orders go to a separate output."""
    orders, fills = _r(spark, data_dir, "trade_orders", "fills")
    rollup, orphans = O.fill_rollup(orders, fills)
    if write_orphans:
        key = "orphans-" + input_fingerprint(spark, table_path(data_dir, "fills"),
                                             table_path(data_dir, "trade_orders"))
        CommittedStore.named(spark, "orphan_fills", data_namespace(data_dir)).commit(orphans, key)
    return rollup


FILL_ROLLUP_SQL = """
WITH f AS (SELECT DISTINCT * FROM fills),
a AS (SELECT order_id, sum(quantity) AS fq, sum(quantity * price) AS fv, sum(commission) AS fc
      FROM f GROUP BY order_id)
SELECT o.order_id, o.quantity, coalesce(a.fq, 0) AS filled_quantity,
       CASE WHEN a.fq IS NULL OR a.fq = 0 THEN NULL
            ELSE CAST((sign(a.fv * a.fq) * ((abs(CAST(a.fv * 100 AS HUGEINT)) * 2 + abs(a.fq))
                            // (2 * abs(a.fq)))) / 100 AS DECIMAL(12,2)) END AS average_price,
       coalesce(a.fc, 0) AS commission,
       CASE WHEN coalesce(a.fq, 0) >= o.quantity AND o.quantity > 0 THEN 'FILLED'
            WHEN coalesce(a.fq, 0) > 0 THEN 'PARTIALLY_FILLED' ELSE 'NONE' END AS fill_state
FROM trade_orders o LEFT JOIN a USING (order_id)
"""


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status."""
    return O.order_status_breakdown(read_table(spark, data_dir, "trade_orders"))


ORDER_STATUS_BREAKDOWN_SQL = "SELECT status, count(*) AS orders FROM trade_orders GROUP BY status"


def trade_history_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                         date_to: dt.date | None = None, fmt: str = "CSV",
                         write: bool = True) -> DataFrame:
    """Every fill in a date window with value, cost and order context; the
    report file is written as CSV or JSON."""
    fills, orders = _r(spark, data_dir, "fills", "trade_orders")
    rep = O.trade_history(fills, orders, date_from, date_to)
    if write:
        write_report(rep, work_dir(spark, "reports", "trade_history", new_run_id()), fmt)
    return rep


TRADE_HISTORY_REPORT_SQL = """
SELECT f.trade_id, f.order_id, o.portfolio_id, o.client_id, f.symbol, f.side, f.quantity, f.price,
       f.quantity * f.price AS trade_value,
       f.quantity * f.price + f.commission + f.tax + f.other_charges AS total_cost, f.executed_at
FROM (SELECT DISTINCT * FROM fills) f LEFT JOIN trade_orders o USING (order_id)
ORDER BY f.executed_at, f.trade_id
"""


def order_denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each order action request is allowed against the current orders."""
    cmds, orders, users, members, rights = _r(spark, data_dir, "workflow_commands",
                                              "trade_orders", "desk_users", "group_members",
                                              "group_rights")
    return O.order_denial_reasons(cmds, orders, users, members, rights)


def assign_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential ORD-nnnnnn numbers for new order requests."""
    cmds, orders = _r(spark, data_dir, "workflow_commands", "trade_orders")
    return O.assign_order_numbers(cmds, orders)


ASSIGN_ORDER_NUMBERS_SQL = """
WITH n AS (SELECT object_id, min(ts) AS first_ts, arg_min(command_id, (ts, command_id)) AS cid
           FROM workflow_commands WHERE object_type = 'ORDER' AND action = 'CREATE'
           GROUP BY object_id),
m AS (SELECT coalesce(max(CAST(substring(order_id, 5, 6) AS BIGINT)), 0) AS m FROM trade_orders
      WHERE regexp_full_match(order_id, 'ORD-[0-9]{6}'))
SELECT object_id,
       'ORD-' || lpad(CAST(m.m + row_number() OVER (ORDER BY first_ts, cid) AS VARCHAR), 6, '0')
         AS order_number,
       first_ts
FROM n, m
"""


def order_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable ORD-yyyyMMdd-XXXXXXXX ids for new order requests."""
    return O.order_stable_ids(read_table(spark, data_dir, "workflow_commands"))


ORDER_STABLE_IDS_SQL = """
SELECT object_id, min(ts) AS first_ts,
       'ORD-' || strftime(min(ts), '%Y%m%d') || '-' || upper(substring(sha256(object_id), 1, 8))
         AS order_id
FROM workflow_commands WHERE object_type = 'ORDER' AND action = 'CREATE'
GROUP BY object_id
"""


def record_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable ids for new portfolios, reports, trades and transactions."""
    return O.record_stable_ids(*_r(spark, data_dir, "workflow_commands", "fills", "transactions"))


RECORD_STABLE_IDS_SQL = """
WITH k AS (
  SELECT CASE object_type WHEN 'PORTFOLIO' THEN 'PF' ELSE 'RPT' END AS prefix,
         object_id AS source_key, ts FROM workflow_commands
    WHERE action = 'CREATE' AND object_type IN ('PORTFOLIO', 'REPORT')
  UNION ALL SELECT 'TRD', trade_id, executed_at FROM fills
  UNION ALL SELECT 'TXN', transaction_id, transaction_date FROM transactions)
SELECT prefix, source_key, min(ts) AS first_ts,
       prefix || '-' || strftime(min(ts), '%Y%m%d') || '-' || upper(substring(sha256(source_key), 1, 8))
         AS stable_id
FROM k GROUP BY prefix, source_key
"""


def order_detail(spark: SparkSession, data_dir: str, order_id: str | None = None) -> DataFrame:
    """Orders (or one) with the names of portfolio, client, broker, maker and checker."""
    return O.order_detail(*_r(spark, data_dir, "trade_orders", "portfolios", "static_data",
                              "desk_users"), order_id)


ORDER_DETAIL_SQL = """
WITH c AS (SELECT code, arg_min(name, record_id) AS name FROM static_data
           WHERE kind = 'COUNTERPARTY' GROUP BY code)
SELECT o.order_id, o.status, o.symbol, o.side, o.order_type, o.quantity, o.price,
       p.code AS portfolio_code, cl.name AS client_name, br.name AS broker_name,
       m.username AS maker, ch.username AS checker, o.created_at
FROM trade_orders o LEFT JOIN portfolios p USING (portfolio_id)
LEFT JOIN c cl ON cl.code = o.client_id LEFT JOIN c br ON br.code = o.broker_code
LEFT JOIN desk_users m ON m.user_id = o.created_by
LEFT JOIN desk_users ch ON ch.user_id = o.approved_by
"""


def broker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly execution totals per broker: orders, fills, quantity, notional, charges."""
    orders, fills = _r(spark, data_dir, "trade_orders", "fills")
    return O.broker_activity(orders, fills)


BROKER_ACTIVITY_SQL = """
SELECT o.broker_code, CAST(date_trunc('month', f.executed_at) AS DATE) AS month,
       count(DISTINCT f.order_id) AS orders, count(*) AS fills, sum(f.quantity) AS quantity,
       sum(f.quantity * f.price) AS notional, sum(f.commission) AS commission,
       sum(f.commission + f.tax + f.other_charges) AS charges
FROM (SELECT DISTINCT * FROM fills) f LEFT JOIN trade_orders o USING (order_id)
GROUP BY ALL
"""
