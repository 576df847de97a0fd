"""The transaction ledger against the executed fills, and when fills settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskbook.operators.orders import distinct_fills, trade_value
from deskbook.operators.reference import parse_yyyymmdd

# Ledger entries that post a fill; all others are cash entries.
POSTING_TYPES = ["BUY", "SELL"]
# Spot schedules such as T+2: settlement on the second settlement day after the trade.
SPOT_SCHEDULE = r"^T\+([1-9][0-9]*)\z"


def distinct_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction_id with the ``columns`` that are used (repeated deliveries are
    identical copies)."""
    return transactions.select("transaction_id", *columns).distinct()


def reconcile_ledger(fills: DataFrame, orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per trade at fault, with the first finding that applies: UNKNOWN (posted, but never
    executed), REPEATED, MISSING, DIFFERENT.

    Postings combine to one row per trade before they meet the fills, so that a trade posted very
    often, or many postings without a reference, never gather in one task.
    """
    posted = distinct_transactions(transactions.where(F.col("transaction_type").isin(*POSTING_TYPES)),
                                   "portfolio_id", "transaction_type", "symbol", "quantity", "amount",
                                   "reference_id")
    one = F.struct("portfolio_id", "transaction_type", "symbol", "quantity", "amount")
    per_trade = posted.groupBy("reference_id").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("ledger_amount"),
        F.any_value(one).alias("p"))
    trades = distinct_fills(fills.select("trade_id", "order_id", "side", "symbol", "quantity", "price")) \
        .join(orders.select("order_id", "portfolio_id"), "order_id", "left") \
        .select("trade_id", "portfolio_id", "side", "symbol", "quantity",
                trade_value().alias("fill_amount"), F.lit(True).alias("executed"))
    j = trades.join(per_trade, F.col("trade_id") == F.col("reference_id"), "full")

    def same(fill: str, posting: str) -> Column:
        return F.coalesce(F.col(fill) == F.col(posting), F.lit(False))

    agrees = (same("portfolio_id", "p.portfolio_id") & same("side", "p.transaction_type")
              & same("symbol", "p.symbol") & same("quantity", "p.quantity")
              & same("fill_amount", "p.amount"))
    n = F.coalesce("postings", F.lit(0))
    finding = (F.when(F.col("executed").isNull(), "UNKNOWN").when(n > 1, "REPEATED")
               .when((n == 0) & F.col("portfolio_id").isNotNull(), "MISSING")
               .when((n == 1) & ~agrees, "DIFFERENT"))
    return j.select(
        F.coalesce("trade_id", "reference_id").alias("trade_id"), finding.alias("finding"),
        n.cast("bigint").alias("postings"), "fill_amount",
        F.coalesce("ledger_amount", F.lit(0)).cast("decimal(25,2)").alias("ledger_amount")) \
        .where(F.col("finding").isNotNull())


def settlement_days(static: DataFrame, fills: DataFrame) -> DataFrame:
    """(currency, trade_date, settlement_date) for every day that the fills span.

    The open days of each currency are numbered once, and a trade settles on the open day whose
    number is ``n`` more than that of the trade date. The table is small, currencies times days.
    """
    closed = (static.where((F.col("kind") == "HOLIDAY") & (F.col("code") != ""))
              .select(F.col("code").alias("calendar"), parse_yyyymmdd(F.col("holiday_date")).alias("day"))
              .where(F.col("day").isNotNull()).distinct())
    currencies = (static.where(F.col("kind") == "CURRENCY").groupBy(F.col("code").alias("currency"))
                  .agg(F.max_by(F.struct("calendar", "spot_schedule"), "record_id").alias("c"))
                  .select("currency", "c.calendar",
                          F.regexp_extract("c.spot_schedule", SPOT_SCHEDULE, 1).try_cast("int").alias("n"))
                  .where(F.col("n").isNotNull()))
    span = fills.select(F.min(F.to_date("executed_at")).alias("lo"), F.max(F.to_date("executed_at")).alias("hi"))
    last = span.select("hi").scalar()
    # so many weeks hold n open days, even if every holiday of the calendar falls into them
    weeks = F.ceil((F.col("n") + F.coalesce("holidays", F.lit(0))) / 5).cast("int")
    days = (currencies.join(closed.groupBy("calendar").agg(F.count(F.lit(1)).alias("holidays")), "calendar", "left")
            .select("currency", "calendar", "n", F.explode(
                F.sequence(span.select("lo").scalar(), F.date_add(last, weeks * 7))).alias("day"))
            .join(closed.withColumn("closed", F.lit(True)), ["calendar", "day"], "left")
            .withColumn("open", (F.weekday("day") < 5) & F.col("closed").isNull())
            .withColumn("number", F.sum(F.col("open").cast("int")).over(Window.partitionBy("currency").orderBy("day"))))
    return (days.where(F.col("day") <= last)
            .select("currency", F.col("day").alias("trade_date"), (F.col("number") + F.col("n")).alias("number"))
            .join(days.where("open").select("currency", "number", F.col("day").alias("settlement_date")),
                  ["currency", "number"], "left").drop("number"))


def settlement_schedule(fills: DataFrame, orders: DataFrame, portfolios: DataFrame,
                        static: DataFrame) -> DataFrame:
    """Settlement date and amount of every fill; fills of unknown currencies have no date."""
    f = distinct_fills(fills.select("trade_id", "order_id", "side", "quantity", "price", "executed_at"))
    j = (f.join(orders.select("order_id", "portfolio_id"), "order_id", "left")
         .join(portfolios.select("portfolio_id", "currency"), "portfolio_id", "left")
         .withColumn("trade_date", F.to_date("executed_at")))
    return j.join(settlement_days(static, fills), ["currency", "trade_date"], "left").select(
        "trade_id", "side", "currency", "trade_date", "settlement_date", trade_value().alias("amount"))


def amounts_due(schedule: DataFrame) -> DataFrame:
    """Total amount per settlement date, currency and side."""
    return schedule.groupBy("settlement_date", "currency", "side").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("amount").alias("amount"))
