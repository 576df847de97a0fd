"""Ledger jobs: reconciliation with the fills, and the settlement schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import ledger as L
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose ledger postings are missing, unknown, repeated or different."""
    return L.reconcile_ledger(*[read_table(spark, data_dir, t)
                                for t in ("fills", "trade_orders", "transactions")])


RECONCILE_LEDGER_SQL = """
WITH f AS (SELECT DISTINCT f.*, o.portfolio_id FROM fills f LEFT JOIN trade_orders o USING (order_id)),
t AS (SELECT DISTINCT * FROM transactions WHERE transaction_type IN ('BUY', 'SELL')),
p AS (SELECT reference_id, count(*) AS postings, sum(amount) AS total FROM t GROUP BY reference_id),
known AS (
  SELECT f.trade_id,
         CASE WHEN coalesce(p.postings, 0) > 1 THEN 'REPEATED'
              WHEN p.postings IS NULL AND f.portfolio_id IS NOT NULL THEN 'MISSING'
              WHEN p.postings = 1 AND NOT EXISTS (
                SELECT 1 FROM t WHERE t.reference_id = f.trade_id AND t.portfolio_id = f.portfolio_id
                  AND t.transaction_type = f.side AND t.symbol = f.symbol
                  AND t.quantity = f.quantity AND t.amount = f.quantity * f.price) THEN 'DIFFERENT'
         END AS finding,
         coalesce(p.postings, 0) AS postings, f.quantity * f.price AS fill_amount,
         coalesce(p.total, 0) AS ledger_amount
  FROM f LEFT JOIN p ON p.reference_id = f.trade_id)
SELECT * FROM known WHERE finding IS NOT NULL
UNION ALL
SELECT reference_id, 'UNKNOWN', postings, NULL, total FROM p
WHERE reference_id IS NULL OR reference_id NOT IN (SELECT trade_id FROM fills)
"""


def settlement_schedule(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """When every fill settles; the amounts due per day, currency and side are written."""
    tables = ("fills", "trade_orders", "portfolios", "static_data")
    schedule = L.settlement_schedule(*[read_table(spark, data_dir, t) for t in tables])
    if write:
        key = input_fingerprint(spark, *[table_path(data_dir, t) for t in tables])
        CommittedStore.named(spark, "settlement", data_namespace(data_dir)).commit(
            L.amounts_due(schedule), key)
    return schedule


SETTLEMENT_SCHEDULE_SQL = r"""
WITH h AS (SELECT DISTINCT code, CAST(try_strptime(trim(holiday_date, ' '), '%Y%m%d') AS DATE) AS day
           FROM static_data
           WHERE kind = 'HOLIDAY' AND code <> '' AND regexp_full_match(trim(holiday_date, ' '), '[0-9]{8}')),
c AS (SELECT code, arg_max({'v': calendar}, record_id).v AS calendar,
             arg_max({'v': spot_schedule}, record_id).v AS spot
      FROM static_data WHERE kind = 'CURRENCY' GROUP BY code),
n AS (SELECT code, calendar, CAST(substring(spot, 3) AS INTEGER) AS n FROM c
      WHERE regexp_full_match(spot, 'T\+[1-9][0-9]*')),
b AS (SELECT min(CAST(executed_at AS DATE)) AS lo, max(CAST(executed_at AS DATE)) AS hi FROM fills),
d AS (SELECT CAST(unnest(generate_series(lo, hi + 400, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
s AS (SELECT n.code, n.n, d.day, row_number() OVER (PARTITION BY n.code ORDER BY d.day) AS i
      FROM n, d WHERE isodow(d.day) < 6
        AND NOT EXISTS (SELECT 1 FROM h WHERE h.code = n.calendar AND h.day = d.day)),
f AS (SELECT DISTINCT f.trade_id, f.side, p.currency, CAST(f.executed_at AS DATE) AS trade_date,
             f.quantity * f.price AS amount
      FROM fills f LEFT JOIN trade_orders o USING (order_id)
      LEFT JOIN portfolios p ON p.portfolio_id = o.portfolio_id),
k AS (SELECT DISTINCT currency, trade_date FROM f),
due AS (SELECT k.currency, k.trade_date, s.day AS settlement_date
        FROM k JOIN s ON s.code = k.currency
        WHERE s.i = s.n + (SELECT count(*) FROM s x WHERE x.code = k.currency AND x.day <= k.trade_date))
SELECT f.trade_id, f.side, f.currency, f.trade_date, due.settlement_date, f.amount
FROM f LEFT JOIN due ON due.currency = f.currency AND due.trade_date = f.trade_date
"""
