"""Reference data: countries, currencies, counterparties, holiday and trading
calendars, the staging-to-cache sync, and data-quality rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.functions.columns import contains_ci, given, like_ci

CURRENCY_CODE_PATTERN = r"^[A-Z]{3}\z"    # ISO 4217: three capital letters
# Values that a counterparty may carry.
COUNTERPARTY_TYPES = ["BANK", "BROKER", "CORPORATE", "INDIVIDUAL", "INSTITUTIONAL", "GOVERNMENT"]
COUNTERPARTY_STATUSES = ["ACTIVE", "INACTIVE", "SUSPENDED", "CLOSED"]
RISK_CATEGORIES = ["LOW", "MEDIUM", "HIGH"]


def countries(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Country staging: nations joined to their region."""
    return nation.join(region, nation.n_regionkey == region.r_regionkey).select(
        F.col("n_nationkey").cast("string").alias("code"), F.col("n_name").alias("name"),
        F.col("r_name").alias("region"), F.col("n_nationkey"))


def country_list(nation: DataFrame, region: DataFrame, search: str | None = None) -> DataFrame:
    """Countries with an optional LIKE search ('%' and '_' are wildcards) on
    code and name, ordered by code as text."""
    df = countries(nation, region)
    if given(search):
        df = df.where(like_ci(["code", "name"], search))
    return df.select("code", "name", "region").orderBy("code")


def sync_reference(cache: DataFrame | None, staging: DataFrame, key: str | list[str],
                   source_system: str, synced_at: dt.datetime, source_id: str) -> DataFrame:
    """New cache: staging rows (stamped with source and sync time) win over
    cached rows of the same key; cached keys absent from staging stay. The column that
    ``source_id`` names becomes the text column of that name."""
    kept_columns = [c for c in staging.columns if c != source_id]
    incoming = staging.select(*kept_columns, F.lit(source_system).alias("source_system"),
                              F.col(source_id).cast("string").alias("source_id"),
                              F.lit(synced_at).cast("timestamp").alias("last_synced_at"))
    if cache is None:
        return incoming
    kept = cache.join(incoming.select(key), key, "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def trading_days(start: Column, end: Column, exchange: str) -> Column:
    """An array of (day, exchange, flags) structs from start to end inclusive.
    Saturdays and Sundays are 'Weekend' holidays, neither trading nor
    settlement days."""
    def day_row(d: Column) -> Column:
        weekend = F.weekday(d) >= 5
        return F.struct(d.alias("day"), F.lit(exchange).alias("exchange"),
                        weekend.alias("is_holiday"),
                        F.when(weekend, F.lit("Weekend")).alias("holiday_name"),
                        (~weekend).alias("is_trading_day"), (~weekend).alias("is_settlement_day"))
    return F.transform(F.sequence(start, end), day_row)


def calendar_day_type(is_holiday: Column, is_trading: Column) -> Column:
    return F.when(is_holiday, "Holiday").when(is_trading, "Trading").otherwise("Closed")


def generate_trading_calendar(span: DataFrame, exchange: str,
                              existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for the days of ``span`` (one row with ``start``, ``end``
    dates); (day, exchange) rows already in ``existing`` are kept unchanged."""
    gen = span.select(F.explode(trading_days(F.col("start"), F.col("end"), exchange)).alias("r")) \
        .select("r.*")
    if existing is not None:
        old = existing.join(gen.select("day", "exchange"), ["day", "exchange"], "left_semi")
        gen = gen.join(existing.select("day", "exchange"), ["day", "exchange"], "left_anti") \
            .unionByName(old.select(*gen.columns))
    return gen.select("*", calendar_day_type(F.col("is_holiday"), F.col("is_trading_day"))
                      .alias("day_type"))


def parse_yyyymmdd(c: Column) -> Column:
    """A 'yyyyMMdd' text date without its outer spaces; anything but eight digits naming a
    real date gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def holiday_calendar_list(static: DataFrame, label: str | None = None,
                          start: dt.date | None = None, end: dt.date | None = None,
                          search: str | None = None) -> DataFrame:
    """Delivered holidays; bad dates read as missing. Label equality, inclusive range on the
    parsed date, LIKE search on the description; latest date first, missing dates before it."""
    df = static.where(F.col("kind") == "HOLIDAY").select(
        F.col("code").alias("calendar_label"), F.col("description").alias("calendar_description"),
        "holiday_date", parse_yyyymmdd(F.col("holiday_date")).alias("parsed_date"))
    if given(label):
        df = df.where(F.col("calendar_label") == label)
    if start is not None:
        df = df.where(F.col("parsed_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("parsed_date") <= F.lit(end))
    if given(search):
        df = df.where(like_ci(["calendar_description"], search))
    return df.orderBy(F.col("parsed_date").desc_nulls_first(), "calendar_label",
                      "calendar_description")


def currency_list(static: DataFrame, search: str | None = None) -> DataFrame:
    """Delivered currencies, LIKE search on name or code, ordered by code."""
    df = static.where(F.col("kind") == "CURRENCY")
    if given(search):
        df = df.where(like_ci(["name", "code"], search))
    return df.select("name", "full_name", "symbol", "code",
                     F.col("precision").alias("decimal_places"), "rate_precision", "calendar",
                     "spot_schedule").orderBy("code", "name")


def counterparty_list(static: DataFrame, search: str | None = None,
                      cp_type: str | None = None) -> DataFrame:
    """Active counterparties with search on code and name and a type filter. ``of_type`` counts
    the active counterparties of the row's type, whatever the search."""
    df = active = static.where((F.col("kind") == "COUNTERPARTY") & F.col("is_active"))
    if given(search):
        df = df.where(contains_ci(["code", "name"], search))
    if given(cp_type):
        df = df.where(F.col("counterparty_type") == cp_type)
    counts = active.groupBy(F.col("counterparty_type").alias("_type")).agg(
        F.count(F.lit(1)).alias("of_type"))
    return (df.join(counts, F.col("counterparty_type").eqNullSafe(F.col("_type")), "left")
            .select("code", "name", "counterparty_type", "status", "risk_category",
                    display_label(F.col("name"), F.col("code")).alias("display_label"), "of_type")
            .orderBy("code", "name"))


# Why a delivered row cannot become a reference row.
BAD_CURRENCY = "code is not three capital letters"
BAD_HOLIDAY = "date is not a real yyyyMMdd date"
BAD_COUNTERPARTY_CODE = "code is shorter than two characters"
BAD_COUNTERPARTY_TYPE = "unknown counterparty type"
BAD_COUNTERPARTY_STATUS = "unknown counterparty status"

# The columns that each reference table takes from its delivery.
REFERENCE_COLUMNS = {
    "CURRENCY": ["code", "name", "full_name", "symbol", "precision", "rate_precision", "calendar",
                 "spot_schedule"],
    "HOLIDAY": ["code", "day", "description"],
    "COUNTERPARTY": ["code", "name", "legal_name", "counterparty_type", "email", "phone", "city",
                     "country", "status", "risk_category", "is_active"],
}
REFERENCE_KEYS = {"CURRENCY": ["code"], "HOLIDAY": ["code", "day"], "COUNTERPARTY": ["code"]}


def judge_deliveries(static: DataFrame) -> DataFrame:
    """Currency, holiday and counterparty rows with ``day`` (the holiday's date) and
    ``reject_reason``, NULL for good rows."""
    kind, code = F.col("kind"), F.col("code")

    def unless(good: Column, reason: str) -> Column:
        return F.when(~F.coalesce(good, F.lit(False)), reason)

    rows = static.where(kind.isin(*REFERENCE_COLUMNS)).withColumn(
        "day", F.when(kind == "HOLIDAY", parse_yyyymmdd(F.col("holiday_date"))))
    return rows.withColumn(
        "reject_reason",
        F.when(kind == "CURRENCY", unless(code.rlike(CURRENCY_CODE_PATTERN), BAD_CURRENCY))
        .when(kind == "HOLIDAY", unless(F.col("day").isNotNull(), BAD_HOLIDAY))
        .otherwise(F.coalesce(
            unless(F.length(code) >= 2, BAD_COUNTERPARTY_CODE),
            unless(F.col("counterparty_type").isin(*COUNTERPARTY_TYPES), BAD_COUNTERPARTY_TYPE),
            unless(F.col("status").isin(*COUNTERPARTY_STATUSES), BAD_COUNTERPARTY_STATUS))))


def delivery_counts(judged: DataFrame) -> DataFrame:
    """Rows read, rejected and loaded (distinct keys of good rows) per delivery."""
    good = F.col("reject_reason").isNull()
    return judged.groupBy(F.col("kind").alias("table_name")).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~good).alias("rows_rejected"),
        F.count_distinct(F.when(good, F.struct("code", "day"))).alias("rows_loaded"))


def reference_rows(judged: DataFrame, kind: str) -> DataFrame:
    """One reference row per key of the good rows: that of the greatest record_id."""
    keys = REFERENCE_KEYS[kind]
    columns = [c for c in REFERENCE_COLUMNS[kind] if c not in keys]
    return (judged.where((F.col("kind") == kind) & F.col("reject_reason").isNull())
            .groupBy(*keys).agg(F.max_by(F.struct("record_id", *columns), "record_id").alias("r"))
            .select(*keys, "r.*"))


def reference_checks(static: DataFrame, nation: DataFrame) -> DataFrame:
    """Findings (rule, source, code, rows) on reference data: currency codes that are not three
    capital letters, codes shorter than two characters, values outside the allowed lists, and
    keys that several records share."""
    kind, code = F.col("kind"), F.col("code")
    is_cp = kind == "COUNTERPARTY"

    def outside(c: str, allowed: list[str]) -> Column:
        return is_cp & ~F.coalesce(F.col(c).isin(*allowed), F.lit(False))

    rules = {
        "currency_code_format": (kind == "CURRENCY")
        & ~F.coalesce(code.rlike(CURRENCY_CODE_PATTERN), F.lit(False)),
        "counterparty_code_length": is_cp & F.coalesce(F.length(code) < 2, F.lit(True)),
        "counterparty_type_allowed": outside("counterparty_type", COUNTERPARTY_TYPES),
        "counterparty_status_allowed": outside("status", COUNTERPARTY_STATUSES),
        "risk_category_allowed": outside("risk_category", RISK_CATEGORIES),
    }
    broken = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()]),
                      lambda x: x.isNotNull())
    rows = static.where(kind.isin("CURRENCY", "COUNTERPARTY"))
    per_row = rows.select(F.explode(broken).alias("rule"), kind.alias("source"), "code") \
        .groupBy("rule", "source", "code").agg(F.count(F.lit(1)).alias("rows"))
    keys = rows.select(kind.alias("source"), "code").unionByName(
        nation.select(F.lit("COUNTRY").alias("source"),
                      F.col("n_nationkey").cast("string").alias("code")))
    repeated = keys.groupBy("source", "code").agg(F.count(F.lit(1)).alias("rows")) \
        .where(F.col("rows") > 1).select(F.lit("repeated_key").alias("rule"), "source", "code", "rows")
    return per_row.unionByName(repeated)


def country_by_code(nation: DataFrame, region: DataFrame, code: str) -> DataFrame:
    return countries(nation, region).where(F.col("code") == code) \
        .select("code", "name", "region").limit(1)


def calendar_years(static: DataFrame, label: str | None = None, year: int | None = None) -> DataFrame:
    """Per holiday calendar and year, its distinct holidays in order. A calendar without a
    readable date has one row without a year, unless a year is asked for."""
    df = static.where((F.col("kind") == "HOLIDAY") & (F.col("code") != ""))
    if label is not None:
        df = df.where(F.col("code") == label)
    days = df.groupBy(F.col("code").alias("calendar_label")).agg(
        F.array_sort(F.collect_set(parse_yyyymmdd(F.col("holiday_date")))).alias("_days"))
    years = days.select("*", F.explode_outer(F.array_distinct(F.transform("_days", F.year))).alias("year"))
    if year is not None:
        years = years.where(F.col("year") == year)
    return years.select("calendar_label", "year",
                        F.filter("_days", lambda d: F.year(d) == F.col("year")).alias("holidays"))


def code_lookup(portfolios: DataFrame, orders: DataFrame, static: DataFrame,
                kind: str | None = None, code: str | None = None) -> DataFrame:
    """Currency, broker and client codes in use, how often, and the record that describes each;
    codes without a currency or active counterparty have none."""
    used = (portfolios.select(F.lit("CURRENCY").alias("kind"), F.col("currency").alias("code"))
            .unionByName(orders.select(F.lit("COUNTERPARTY").alias("kind"),
                                       F.explode(F.array("broker_code", "client_id")).alias("code")))
            .where(F.col("code").isNotNull()))
    known = static.where((F.col("kind") == "CURRENCY") | ((F.col("kind") == "COUNTERPARTY") & F.col("is_active")))
    if kind is not None:
        used = used.where(F.col("kind") == kind)
    if code is not None:
        used = used.where(F.col("code") == code)
    return (used.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("uses"))
            .join(known.groupBy("kind", "code").agg(F.max("record_id").alias("record_id"),
                                                    F.max_by("name", "record_id").alias("name")),
                  ["kind", "code"], "left"))


def display_label(name: Column, code: Column) -> Column:
    """'name (code)' for a counterparty or client."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))
