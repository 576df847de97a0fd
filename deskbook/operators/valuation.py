"""Valuation of holdings, portfolios and position snapshots.

All money stays decimal end to end; percentages are computed by multiplying
by 100 before dividing, so the decimal quotient keeps its precision, and only
the final rounded value becomes a double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.operators.orders import distinct_fills
from deskbook.operators.temporal import as_of_join, running_total


def _pct(numerator, denominator):
    """numerator × 100 / denominator, rounded half up to 2 decimals, as double;
    0 when the denominator is <= 0; NULL when the numerator is NULL."""
    # decimal(28,2) keeps the quotient's scale at 10 digits, so rounding to
    # two decimals is not disturbed by an earlier rounding of the quotient.
    scaled = (numerator * 100).cast("decimal(28,2)")
    return (F.when(numerator.isNull(), F.lit(None))
            .when(denominator <= 0, F.lit(0.0))
            .otherwise(F.round(scaled / denominator, 2).cast("double")))


def value_holdings(holdings: DataFrame) -> DataFrame:
    """Cost, market value, unrealized profit and its percentage, per holdings row."""
    q, avg, last = F.col("quantity"), F.col("average_buy_price"), F.col("last_price")
    cost = q * avg
    value = q * last
    pnl = value - cost
    return holdings.select(
        "portfolio_id", "symbol", "quantity", "average_buy_price", "last_price",
        cost.alias("cost"), value.alias("value"), pnl.alias("pnl"),
        _pct(pnl, cost).alias("pnl_pct"),
    )


def holdings_value_by_portfolio(holdings: DataFrame) -> DataFrame:
    """Σ quantity × last_price per portfolio over rows with a last price.

    A map-side partial aggregate, so the shuffle carries one row per
    portfolio and map task, whatever the symbol skew.
    """
    return (holdings.where(F.col("last_price").isNotNull())
            .groupBy("portfolio_id")
            .agg(F.sum(F.col("quantity") * F.col("last_price")).alias("holdings_value")))


def value_portfolios(portfolios: DataFrame, holdings: DataFrame) -> DataFrame:
    """Invested amount, total value (cash plus holdings) and profit against capital."""
    hv = holdings_value_by_portfolio(holdings)
    p = portfolios.select("portfolio_id", "code", "initial_capital", "cash_balance")
    j = p.join(hv, "portfolio_id", "left")
    holdings_value = F.coalesce(F.col("holdings_value"), F.lit(0).cast("decimal(33,2)"))
    total = F.col("cash_balance") + holdings_value
    pnl = total - F.col("initial_capital")
    return j.select(
        "portfolio_id", "code",
        (F.col("initial_capital") - F.col("cash_balance")).alias("invested"),
        holdings_value.alias("holdings_value"),
        total.alias("total_value"),
        pnl.alias("pnl"),
        _pct(pnl, F.col("initial_capital")).alias("pnl_pct"),
    )


def holding_totals(holdings: DataFrame) -> DataFrame:
    """Per portfolio: number of holdings rows, Σ value, Σ cost, Σ unrealized."""
    q = F.col("quantity")
    agg = holdings.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum(F.when(F.col("last_price").isNotNull(), q * F.col("last_price"))).alias("tv"),
        F.sum(q * F.col("average_buy_price")).alias("total_cost"),
    )
    tv = F.coalesce(F.col("tv"), F.lit(0).cast("decimal(33,2)"))
    return agg.select("portfolio_id", "holdings", tv.alias("total_value"), "total_cost",
                      (tv - F.col("total_cost")).alias("total_pnl"))


def latest_position_rows(holdings: DataFrame) -> DataFrame:
    """One row per (portfolio_id, symbol): latest updated_at, then larger
    quantity, then larger average price. ``max_by`` aggregates partially on
    the map side, so a hot pair never gathers in one task."""
    order_key = F.struct("updated_at", "quantity", "average_buy_price")
    row = F.struct("quantity", "average_buy_price", "last_price", "updated_at")
    return (holdings.groupBy("portfolio_id", "symbol")
            .agg(F.max_by(row, order_key).alias("r"))
            .select("portfolio_id", "symbol", "r.*"))


def snapshot_positions(holdings: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """A dated position per (portfolio, symbol) with market value and unrealized P&L."""
    pos = latest_position_rows(holdings)
    q, avg, mkt = F.col("quantity"), F.col("average_buy_price"), F.col("last_price")
    return pos.select(
        "portfolio_id", "symbol",
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        "quantity",
        avg.alias("average_price"),
        mkt.alias("market_price"),
        (q * mkt).alias("market_value"),
        (q * (mkt - avg)).alias("unrealized_pnl"),
    )


def positions_as_of(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest snapshot at or before ``as_of`` of every (portfolio, symbol)."""
    row = F.struct("snapshot_date", "quantity", "average_price", "market_price")
    return (snapshots.where(F.col("snapshot_date") <= F.lit(as_of))
            .groupBy("portfolio_id", "symbol").agg(F.max_by(row, "snapshot_date").alias("r"))
            .select("portfolio_id", "symbol", "r.*",
                    (F.col("r.quantity") * F.col("r.market_price")).alias("market_value")))


def pnl_statement(holdings: DataFrame, snapshots: DataFrame, date_from: dt.date,
                  date_to: dt.date) -> DataFrame:
    """Per portfolio: unrealized profit of current positions plus the profit that the snapshots
    within [date_from, date_to] report as realized."""
    money = "decimal(38,2)"
    current = latest_position_rows(holdings).select(
        "portfolio_id", F.lit(1).alias("position"),
        (F.col("quantity") * (F.col("last_price") - F.col("average_buy_price"))).cast(money)
        .alias("unrealized"), F.lit(None).cast(money).alias("realized"))
    # repeated deliveries of a snapshot are identical copies
    past = (snapshots.where(F.col("snapshot_date").between(F.lit(date_from), F.lit(date_to)))
            .select("portfolio_id", "symbol", "snapshot_date", "realized_pnl").distinct()
            .select("portfolio_id", F.lit(0).alias("position"), F.lit(None).cast(money).alias("unrealized"),
                    F.col("realized_pnl").cast(money).alias("realized")))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(money)

    return current.unionByName(past).groupBy("portfolio_id").agg(
        F.sum("position").alias("positions"), total("unrealized").alias("unrealized_pnl"),
        total("realized").alias("realized_pnl"),
        (total("unrealized") + total("realized")).cast(money).alias("total_pnl"))


def symbol_exposure(holdings: DataFrame) -> DataFrame:
    """Per symbol: portfolios holding it, total quantity, market value (rows
    with a last price) and its share of the total market value in percent.

    Popular symbols hold a large share of the rows; the sums combine on the
    map side, and the grand total is a scalar subquery, not a join."""
    q, last = F.col("quantity"), F.col("last_price")
    per = holdings.groupBy("symbol").agg(
        F.count_distinct("portfolio_id").alias("portfolios"),
        F.sum(q.cast("bigint")).alias("quantity"),
        F.coalesce(F.sum(F.when(last.isNotNull(), q * last)), F.lit(0).cast("decimal(33,2)"))
        .alias("market_value"))
    total = holdings.where(last.isNotNull()).select(F.sum(q * last)).scalar()
    share = F.when(total > 0, F.round((F.col("market_value") * 100).cast("decimal(38,2)")
                                      / total, 2).cast("double"))
    return per.select("symbol", "portfolios", "quantity", "market_value", share.alias("share_pct"))


def fill_positions(fills: DataFrame, orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each fill with the position snapshot that was valid on its day; NULL where there is none."""
    trades = distinct_fills(fills.select("trade_id", "order_id", "symbol", "executed_at")) \
        .join(orders.select("order_id", "portfolio_id"), "order_id", "left") \
        .withColumn("day", F.to_date("executed_at"))
    joined = as_of_join(trades, snapshots, ["portfolio_id", "symbol"], "day", "snapshot_date",
                        ["snapshot_date", "quantity", "average_price"], "position")
    return joined.select("trade_id", "portfolio_id", "symbol", "executed_at", "position.snapshot_date",
                         F.col("position.quantity").alias("position_quantity"), "position.average_price")


def closed_shares(trades: DataFrame) -> DataFrame:
    """Per fill, how many of its shares are closed when the first bought is the first sold.

    Bought shares of a portfolio and symbol are numbered in the order of execution, and so are
    sold ones; the k-th share sold closes the k-th share bought, whichever came first. So the
    closed shares of either side are those numbered up to the smaller of the two totals, and no
    purchase has to be compared with a sale.
    """
    pair = ["portfolio_id", "symbol"]
    bought, sold = (F.sum(F.when(F.col("side") == s, F.col("quantity").cast("long")).otherwise(0))
                    for s in ("BUY", "SELL"))
    both = trades.groupBy(*pair).agg(F.least(bought, sold).alias("_both"))
    numbered = running_total(trades, [*pair, "side"], ["executed_at", "trade_id"], "quantity", "last_share")
    rest = F.col("_both") - F.col("last_share") + F.col("quantity")
    return (numbered.join(both, pair)
            .select(*trades.columns, F.greatest(F.lit(0), F.least(F.col("quantity"), rest)).alias("closed")))


def realized_profit(fills: DataFrame, orders: DataFrame, snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Profit of closed shares per portfolio and symbol, against what the snapshots recorded.

    Fills and snapshots after ``as_of``, fills without a portfolio and quantities below 1 do not
    count. Shares sold and not bought yet make ``open_quantity`` negative.
    """
    trades = distinct_fills(
        fills.where((F.to_date("executed_at") <= F.lit(as_of)) & (F.col("quantity") >= 1))
        .select("trade_id", "order_id", "symbol", "side", "quantity", "price", "executed_at")) \
        .join(orders.where(F.col("portfolio_id").isNotNull()).select("order_id", "portfolio_id"), "order_id")
    sign = F.when(F.col("side") == "BUY", 1).otherwise(-1)
    money = "decimal(38,2)"
    executed = closed_shares(trades).select(
        "portfolio_id", "symbol", (sign * F.col("quantity")).cast("long").alias("shares"),
        (-sign * F.col("closed") * F.col("price")).cast(money).alias("profit"))
    recorded = (snapshots.where(F.col("snapshot_date") <= F.lit(as_of))
                .select("portfolio_id", "symbol", "snapshot_date", "realized_pnl").distinct()
                .select("portfolio_id", "symbol", F.col("realized_pnl").alias("recorded")))
    sums = executed.unionByName(recorded, allowMissingColumns=True).groupBy("portfolio_id", "symbol").agg(
        F.coalesce(F.sum("shares"), F.lit(0)).alias("open_quantity"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(money).alias("realized"),
        F.coalesce(F.sum("recorded"), F.lit(0)).cast("decimal(25,2)").alias("recorded"))
    return sums.withColumn("difference", (F.col("realized") - F.col("recorded")).cast(money))


def portfolio_value_history(snapshots: DataFrame) -> DataFrame:
    """Value of each portfolio's positions at every month end, the latest snapshots carried forward.

    A position changes the value only in the months in which it has a snapshot. So each such month
    gets the difference to the snapshot before, and the running sum of a portfolio's differences is
    its value; months without a snapshot need no copies of the positions.
    """
    value = F.coalesce(F.col("r.quantity") * F.col("r.market_price"), F.lit(0)).cast("decimal(33,2)")
    held = (F.col("r.quantity") != 0).cast("long")
    row = F.struct("snapshot_date", "quantity", "market_price")
    monthly = (snapshots.groupBy("portfolio_id", "symbol", F.last_day("snapshot_date").alias("month_end"))
               .agg(F.max(row).alias("r"))
               .select("portfolio_id", "symbol", "month_end", value.alias("value"), held.alias("held")))
    before = Window.partitionBy("portfolio_id", "symbol").orderBy("month_end")
    changes = monthly.select("portfolio_id", "month_end", *[
        (F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("value", "held")])
    changes = changes.groupBy("portfolio_id", "month_end").agg(F.sum("value").alias("value"),
                                                               F.sum("held").alias("held"))
    last = snapshots.select(F.last_day(F.max("snapshot_date"))).scalar()
    # last_day, as a month after 31 January is 28 February
    months = (changes.groupBy("portfolio_id").agg(F.min("month_end").alias("first"))
              .select("portfolio_id", F.explode(F.sequence(F.trunc("first", "month"), last, F.expr("INTERVAL 1 MONTH")))
                      .alias("month")).select("portfolio_id", F.last_day("month").alias("month_end")))
    so_far = Window.partitionBy("portfolio_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(changes, ["portfolio_id", "month_end"], "left").select(
        "portfolio_id", "month_end", F.sum("held").over(so_far).alias("positions"),
        F.sum("value").over(so_far).cast("decimal(33,2)").alias("market_value"))
