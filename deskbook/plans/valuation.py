"""Valuation jobs: holdings, portfolios, totals, position snapshots, P&L."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import valuation as V
from deskbook.session import work_dir
from deskbook.sources.sinks import replace_partitions
from deskbook.sources.store import data_namespace
from deskbook.sources.tables import read_table

UTC = dt.timezone.utc


def pct_sql(num: str, den: str) -> str:
    """Exact ``num × 100 / den`` rounded half up to 2 decimals, in integer
    arithmetic on cents (num and den are money with two decimals, den > 0)."""
    n = f"(({num}) * 100)::HUGEINT * 10000"
    d = f"(({den}) * 100)::HUGEINT"
    return f"(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})))::DOUBLE / 100"


def holding_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, market value, unrealized profit and its percentage of every holding."""
    return V.value_holdings(read_table(spark, data_dir, "holdings"))


HOLDING_VALUATION_SQL = """
SELECT portfolio_id, symbol, quantity, average_buy_price, last_price,
       quantity * average_buy_price AS cost,
       quantity * last_price AS value,
       quantity * last_price - quantity * average_buy_price AS pnl,
       CASE WHEN last_price IS NULL THEN NULL
            WHEN quantity * average_buy_price <= 0 THEN 0.0
            ELSE {pct} END AS pnl_pct
FROM holdings
""".format(pct=pct_sql("quantity * last_price - quantity * average_buy_price",
                      "quantity * average_buy_price"))


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invested amount, cash plus holdings value, and profit against initial capital."""
    return V.value_portfolios(read_table(spark, data_dir, "portfolios"),
                              read_table(spark, data_dir, "holdings"))


PORTFOLIO_VALUATION_SQL = """
WITH hv AS (
  SELECT portfolio_id, sum(quantity * last_price) AS hv
  FROM holdings WHERE last_price IS NOT NULL GROUP BY portfolio_id)
SELECT p.portfolio_id, p.code,
       p.initial_capital - p.cash_balance AS invested,
       coalesce(hv.hv, 0) AS holdings_value,
       p.cash_balance + coalesce(hv.hv, 0) AS total_value,
       p.cash_balance + coalesce(hv.hv, 0) - p.initial_capital AS pnl,
       CASE WHEN p.initial_capital <= 0 THEN 0.0
            ELSE {pct} END AS pnl_pct
FROM portfolios p LEFT JOIN hv USING (portfolio_id)
""".format(pct=pct_sql("p.cash_balance + coalesce(hv.hv, 0) - p.initial_capital",
                      "p.initial_capital"))


def holding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio: total market value, cost and unrealized profit of its holdings."""
    return V.holding_totals(read_table(spark, data_dir, "holdings"))


HOLDING_TOTALS_SQL = """
SELECT portfolio_id, count(*) AS holdings,
       coalesce(sum(CASE WHEN last_price IS NOT NULL THEN quantity * last_price END), 0)
         AS total_value,
       sum(quantity * average_buy_price) AS total_cost,
       coalesce(sum(CASE WHEN last_price IS NOT NULL THEN quantity * last_price END), 0)
         - sum(quantity * average_buy_price) AS total_pnl
FROM holdings GROUP BY portfolio_id
"""

DEFAULT_SNAPSHOT_DATE = dt.date(2025, 12, 31)


def snapshot_positions(spark: SparkSession, data_dir: str,
                       snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
                       positions_path: str | None = None) -> DataFrame:
    """Write the dated position snapshot from current holdings and return it.

    Each data set has its own position table, partitioned by ``snapshot_date``; a rerun for the
    same date replaces only that date's partition.
    """
    snap = V.snapshot_positions(read_table(spark, data_dir, "holdings"), snapshot_date)
    path = positions_path or work_dir(spark, "positions", data_namespace(data_dir))
    replace_partitions(snap, path, ["snapshot_date"])
    written = spark.read.parquet(path).where(f"snapshot_date = DATE'{snapshot_date.isoformat()}'")
    return written.select(*snap.columns)


SNAPSHOT_POSITIONS_SQL = """
SELECT portfolio_id, symbol, DATE '2025-12-31' AS snapshot_date, quantity,
       average_buy_price AS average_price, last_price AS market_price,
       quantity * last_price AS market_value,
       quantity * (last_price - average_buy_price) AS unrealized_pnl
FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id, symbol
                                   ORDER BY updated_at DESC, quantity DESC,
                                            average_buy_price DESC) AS rn
      FROM holdings) WHERE rn = 1
"""

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def positions_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest position snapshot at or before ``as_of`` per portfolio and symbol."""
    return V.positions_as_of(read_table(spark, data_dir, "position_snapshots"), as_of)


POSITIONS_AS_OF_SQL = """
SELECT DISTINCT portfolio_id, symbol, snapshot_date, quantity, average_price, market_price,
       quantity * market_price AS market_value
FROM position_snapshots WHERE snapshot_date <= DATE '2025-07-01'
QUALIFY rank() OVER (PARTITION BY portfolio_id, symbol ORDER BY snapshot_date DESC) = 1
"""

DEFAULT_PNL_FROM = dt.date(2025, 1, 1)
DEFAULT_PNL_TO = dt.date(2025, 12, 31)


def pnl_report(spark: SparkSession, data_dir: str, date_from: dt.date = DEFAULT_PNL_FROM,
               date_to: dt.date = DEFAULT_PNL_TO) -> DataFrame:
    """Profit and loss per portfolio: unrealized now plus realized in the window."""
    return V.pnl_statement(read_table(spark, data_dir, "holdings"),
                           read_table(spark, data_dir, "position_snapshots"), date_from, date_to)


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings concentration per symbol: holders, quantity, value and share."""
    return V.symbol_exposure(read_table(spark, data_dir, "holdings"))


SYMBOL_EXPOSURE_SQL = """
WITH t AS (SELECT sum(quantity * last_price) AS total FROM holdings WHERE last_price IS NOT NULL),
s AS (SELECT symbol, count(DISTINCT portfolio_id) AS portfolios, sum(quantity) AS quantity,
             coalesce(sum(CASE WHEN last_price IS NOT NULL THEN quantity * last_price END), 0)
               AS market_value
      FROM holdings GROUP BY symbol)
SELECT s.symbol, s.portfolios, s.quantity, s.market_value,
       CASE WHEN t.total > 0 THEN round(s.market_value * 100.0 / t.total, 2)::DOUBLE END AS share_pct
FROM s, t
"""


PNL_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM holdings
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, symbol
                             ORDER BY updated_at DESC, quantity DESC, average_buy_price DESC) = 1),
u AS (SELECT portfolio_id, count(*) AS positions,
             sum(quantity * (last_price - average_buy_price)) AS u FROM cur GROUP BY portfolio_id),
r AS (SELECT portfolio_id, sum(realized_pnl) AS r FROM (SELECT DISTINCT * FROM position_snapshots)
      WHERE snapshot_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY portfolio_id)
SELECT coalesce(u.portfolio_id, r.portfolio_id) AS portfolio_id,
       coalesce(u.positions, 0) AS positions,
       CAST(coalesce(u.u, 0) AS DECIMAL(38,2)) AS unrealized_pnl,
       CAST(coalesce(r.r, 0) AS DECIMAL(38,2)) AS realized_pnl,
       CAST(coalesce(u.u, 0) + coalesce(r.r, 0) AS DECIMAL(38,2)) AS total_pnl
FROM u FULL JOIN r USING (portfolio_id)
"""


def fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fill, the position snapshot that was valid when it was executed."""
    return V.fill_positions(*[read_table(spark, data_dir, t)
                              for t in ("fills", "trade_orders", "position_snapshots")])


FILL_POSITIONS_SQL = """
WITH f AS (SELECT DISTINCT f.trade_id, o.portfolio_id, f.symbol, f.executed_at, CAST(f.executed_at AS DATE) AS day
           FROM fills f LEFT JOIN trade_orders o USING (order_id)),
s AS (SELECT DISTINCT portfolio_id, symbol, snapshot_date, quantity, average_price FROM position_snapshots)
SELECT f.trade_id, f.portfolio_id, f.symbol, f.executed_at, s.snapshot_date,
       s.quantity AS position_quantity, s.average_price
FROM f ASOF LEFT JOIN s
  ON f.portfolio_id = s.portfolio_id AND f.symbol = s.symbol AND f.day >= s.snapshot_date
"""


def realized_profit(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Realized profit from the fills, first bought first sold, against the snapshots' record."""
    return V.realized_profit(*[read_table(spark, data_dir, t)
                               for t in ("fills", "trade_orders", "position_snapshots")], as_of)


REALIZED_PROFIT_SQL = """
WITH f AS (SELECT DISTINCT f.trade_id, f.side, f.symbol, f.quantity, f.price, f.executed_at, o.portfolio_id
           FROM fills f JOIN trade_orders o USING (order_id)
           WHERE o.portfolio_id IS NOT NULL AND f.quantity >= 1
             AND CAST(f.executed_at AS DATE) <= DATE '2025-12-31'),
n AS (SELECT *, sum(quantity) OVER (PARTITION BY portfolio_id, symbol, side ORDER BY executed_at, trade_id) AS upto
      FROM f),
lots AS (SELECT b.portfolio_id, b.symbol,
                sum((least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))
                    * (s.price - b.price)) AS realized
         FROM n b JOIN n s ON b.portfolio_id = s.portfolio_id AND b.symbol = s.symbol
           AND b.side = 'BUY' AND s.side = 'SELL'
           AND b.upto - b.quantity < s.upto AND s.upto - s.quantity < b.upto
         GROUP BY ALL),
o AS (SELECT portfolio_id, symbol, sum(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END) AS open_quantity
      FROM f GROUP BY ALL),
r AS (SELECT portfolio_id, symbol, sum(realized_pnl) AS recorded
      FROM (SELECT DISTINCT portfolio_id, symbol, snapshot_date, realized_pnl FROM position_snapshots
            WHERE snapshot_date <= DATE '2025-12-31') GROUP BY ALL)
SELECT portfolio_id, symbol, coalesce(open_quantity, 0) AS open_quantity, coalesce(realized, 0) AS realized,
       coalesce(recorded, 0) AS recorded, coalesce(realized, 0) - coalesce(recorded, 0) AS difference
FROM o FULL JOIN r USING (portfolio_id, symbol) LEFT JOIN lots USING (portfolio_id, symbol)
"""


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each portfolio's positions at every month end."""
    return V.portfolio_value_history(read_table(spark, data_dir, "position_snapshots"))


PORTFOLIO_VALUE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT portfolio_id, symbol, snapshot_date, quantity, market_price FROM position_snapshots),
m AS (SELECT portfolio_id, CAST(unnest(generate_series(date_trunc('month', min(snapshot_date)),
                                (SELECT max(snapshot_date) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s GROUP BY portfolio_id),
e AS (SELECT m.portfolio_id, last_day(m.month) AS month_end, s.quantity, s.market_price
      FROM m JOIN s ON s.portfolio_id = m.portfolio_id AND s.snapshot_date <= last_day(m.month)
      QUALIFY row_number() OVER (PARTITION BY m.portfolio_id, m.month, s.symbol
                                 ORDER BY s.snapshot_date DESC) = 1)
SELECT portfolio_id, month_end, count(*) FILTER (quantity <> 0) AS positions,
       coalesce(sum(quantity * market_price), 0) AS market_value
FROM e GROUP BY ALL
"""
