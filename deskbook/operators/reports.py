"""Reports: portfolio summary by group, the transaction ledger, and the classification
taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskbook.operators.ledger import distinct_transactions
from deskbook.operators.valuation import holdings_value_by_portfolio

# Transaction types that bring cash in; every other type takes cash out.
INFLOW_TYPES = ["DEPOSIT", "DIVIDEND"]


def portfolio_summary(portfolios: DataFrame, holdings: DataFrame, date_from=None,
                      date_to=None) -> DataFrame:
    """Valuation totals per portfolio group for portfolios created in the window."""
    pf = portfolios
    d = F.to_date("created_at")
    if date_from is not None:
        pf = pf.where(d >= F.lit(date_from).cast("date"))
    if date_to is not None:
        pf = pf.where(d <= F.lit(date_to).cast("date"))
    hv = holdings_value_by_portfolio(holdings)
    j = pf.select("portfolio_id", "portfolio_group", "initial_capital", "cash_balance") \
        .join(hv, "portfolio_id", "left")
    h = F.coalesce(F.col("holdings_value"), F.lit(0).cast("decimal(33,2)"))
    total = F.col("cash_balance") + h
    return j.groupBy("portfolio_group").agg(
        F.count(F.lit(1)).alias("portfolios"),
        F.sum("initial_capital").alias("initial_capital"),
        F.sum("cash_balance").alias("cash_balance"),
        F.sum(h).alias("holdings_value"),
        F.sum(total).alias("total_value"),
        F.sum(total - F.col("initial_capital")).alias("pnl"))


def signed_amount(kind: Column, amount: Column) -> Column:
    """+amount for deposits and dividends, −amount for every other type."""
    return F.when(kind.isin(*INFLOW_TYPES), amount).otherwise(-amount)


def recent_transactions(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest transactions of each portfolio, symbol or '-'.
    The per-portfolio limit is applied before the shuffle."""
    w = Window.partitionBy("portfolio_id").orderBy(F.col("transaction_date").desc(),
                                                   F.col("transaction_id"))
    rows = distinct_transactions(transactions, "portfolio_id", "transaction_type", "symbol",
                                 "quantity", "amount", "transaction_date")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("portfolio_id", F.col("rank").cast("int"), "transaction_id",
                    "transaction_type",
                    F.coalesce(F.nullif("symbol", F.lit("")), F.lit("-")).alias("symbol"),
                    "quantity", "amount", "transaction_date"))


def signed_cash_flow(transactions: DataFrame) -> DataFrame:
    """Cash in, cash out and their difference per portfolio and month."""
    month = F.trunc(F.to_date("transaction_date"), "month")
    s = signed_amount(F.col("transaction_type"), F.col("amount"))
    return distinct_transactions(transactions, "portfolio_id", "transaction_type", "amount",
                                 "transaction_date") \
        .groupBy("portfolio_id", month.alias("month")).agg(
            F.sum(F.when(s > 0, s).otherwise(0)).alias("inflow"),
            F.sum(F.when(s < 0, -s).otherwise(0)).alias("outflow"),
            F.sum(s).alias("net_flow"), F.count(F.lit(1)).alias("transactions"))


def transaction_type_report(transactions: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Count, gross and signed total per transaction type in a date window."""
    df, d = transactions, F.to_date("transaction_date")
    if date_from is not None:
        df = df.where(d >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(d <= F.lit(date_to).cast("date"))
    return distinct_transactions(df, "transaction_type", "amount").groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("gross_amount"),
        F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).alias("signed_total"))


# Subtypes of the PORTFOLIO type that classify a portfolio, over the columns that hold their codes.
CLASSIFIED_BY = {"GROUP": "portfolio_group", "MANAGER": "manager"}
BLANK_CHOICE = "--- Select ---"


def _level(static: DataFrame, kind: str, *columns: str) -> DataFrame:
    return static.where(F.col("kind") == kind).select("record_id", "parent_id", "code", "is_active",
                                                      *columns)


def taxonomy_counts(static: DataFrame) -> DataFrame:
    """Active subtypes of every type, and active and default values of every subtype."""
    types = _level(static, "TAXONOMY_TYPE")
    subtypes = _level(static, "TAXONOMY_SUBTYPE")
    values = _level(static, "TAXONOMY_VALUE", "is_default")

    def children(level: DataFrame, *counts) -> DataFrame:
        return level.groupBy(F.col("parent_id").alias("_parent")).agg(
            F.count_if("is_active").alias("active_entries"), *counts)

    def none(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)

    defaults = F.count_if(F.col("is_active") & F.col("is_default")).alias("default_entries")
    per_type = types.join(children(subtypes), F.col("record_id") == F.col("_parent"), "left").select(
        F.col("record_id").alias("type_id"), F.lit(None).cast("bigint").alias("subtype_id"), "code",
        none("active_entries"), F.lit(None).cast("bigint").alias("default_entries"))
    per_subtype = subtypes.join(children(values, defaults), F.col("record_id") == F.col("_parent"),
                                "left").select(
        F.col("parent_id").alias("type_id"), F.col("record_id").alias("subtype_id"), "code",
        none("active_entries"), none("default_entries"))
    return per_type.unionByName(per_subtype)


def _active_subtypes(static: DataFrame) -> DataFrame:
    types = _level(static, "TAXONOMY_TYPE").where("is_active").select(
        F.col("record_id").alias("type_id"), F.col("code").alias("taxonomy_type"))
    return (_level(static, "TAXONOMY_SUBTYPE").where("is_active")
            .join(types, F.col("parent_id") == F.col("type_id"))
            .select("taxonomy_type", F.col("code").alias("subtype"),
                    F.col("record_id").alias("subtype_id")))


def taxonomy_choices(static: DataFrame) -> DataFrame:
    """Active values of every active subtype in display order, after a blank first choice.
    When several are flagged default, the one saved last is the default."""
    subtypes = _active_subtypes(static)
    values = _level(static, "TAXONOMY_VALUE", "name", "display_order", "is_default", "updated_at") \
        .where("is_active")
    saved = F.when(F.col("is_default"), F.struct("updated_at", "record_id"))
    default = values.groupBy("parent_id").agg(F.max(saved)["record_id"].alias("_default"))
    blank_rows = subtypes.select(
        "taxonomy_type", "subtype_id", "subtype", F.lit(0).alias("sort_order"), F.lit("").alias("code"),
        F.lit(BLANK_CHOICE).alias("label"), F.lit(False).alias("is_default"))
    w = Window.partitionBy("subtype_id").orderBy("display_order", "code", "record_id")
    choices = (values.join(default, "parent_id")
               .join(subtypes, F.col("parent_id") == F.col("subtype_id"))
               .select("taxonomy_type", "subtype_id", "subtype", F.row_number().over(w).alias("sort_order"),
                       values["code"], F.col("name").alias("label"),
                       F.coalesce(F.col("record_id") == F.col("_default"), F.lit(False))
                       .alias("is_default")))
    return blank_rows.unionByName(choices).orderBy("taxonomy_type", "subtype", "subtype_id", "sort_order")


def taxonomy_findings(portfolios: DataFrame, static: DataFrame) -> DataFrame:
    """Portfolios whose group or manager is not exactly an active code of the taxonomy."""
    subtypes = _active_subtypes(static).where(F.col("taxonomy_type") == "PORTFOLIO")
    active = (_level(static, "TAXONOMY_VALUE").where("is_active")
              .join(subtypes, F.col("parent_id") == F.col("subtype_id"))
              .select("subtype", F.col("code").alias("value")).distinct())
    held = F.array(*[F.struct(F.lit(s).alias("subtype"), F.col(c).alias("value"))
                     for s, c in CLASSIFIED_BY.items()])
    return (portfolios.select("portfolio_id", F.inline(held))
            .join(active, ["subtype", "value"], "left_anti")
            .select("portfolio_id", "subtype", "value"))
