"""Reference-data jobs: countries, currencies, holidays and counterparties, their cached
copies and CSV files, the trading calendar, and data-quality checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import reference as R
from deskbook.session import new_run_id, work_dir
from deskbook.sources.audit_table import append_export_event
from deskbook.sources.sinks import csv_lines, export_csv
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path

UTC = dt.timezone.utc
DEFAULT_SYNCED_AT = dt.datetime(2025, 12, 31, tzinfo=UTC)
DEFAULT_EXCHANGE = "XSIM"


def country_list(spark: SparkSession, data_dir: str, search: str | None = None) -> DataFrame:
    """Countries from the nation and region tables, ordered by code."""
    return R.country_list(read_table(spark, data_dir, "nation"),
                          read_table(spark, data_dir, "region"), search)


COUNTRY_LIST_SQL = """
SELECT CAST(n.n_nationkey AS VARCHAR) AS code, n.n_name AS name, r.r_name AS region
FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
ORDER BY code
"""


class SnapshotChain:
    """A chain of committed snapshots: each run that sees new input commits
    the next generation; a run over input already synced returns that
    generation's snapshot unchanged."""

    def __init__(self, store: CommittedStore):
        self.store = store

    def find(self, fingerprint: str) -> str | None:
        for k in self.store.keys():
            if k.endswith("-" + fingerprint):
                return k
        return None

    def latest(self) -> DataFrame | None:
        keys = self.store.keys()
        return self.store.read_batch(keys[-1]) if keys else None

    def next_key(self, fingerprint: str) -> str:
        return f"{len(self.store.keys()):08d}-{fingerprint}"


def sync_country_reference(spark: SparkSession, data_dir: str,
                           synced_at: dt.datetime = DEFAULT_SYNCED_AT,
                           cache_root: str | None = None) -> DataFrame:
    """Refresh the cached country table from staging (nation joined to
    region) as a new snapshot; incoming rows win, other cached rows stay."""
    chain = SnapshotChain(CommittedStore(
        spark, cache_root or work_dir(spark, "reference", "country_cache",
                                      data_namespace(data_dir))))
    fp = input_fingerprint(spark, table_path(data_dir, "nation"), table_path(data_dir, "region"),
                           extra=synced_at.isoformat())
    done = chain.find(fp)
    if done is None:
        staging = R.countries(read_table(spark, data_dir, "nation"),
                              read_table(spark, data_dir, "region"))
        cache = chain.latest()
        new = R.sync_reference(cache, staging.select("code", "name", "region", "n_nationkey"),
                               "code", "STAGING", synced_at,
                               "n_nationkey")
        done = chain.next_key(fp)
        chain.store.commit(new, done)
    return chain.store.read_batch(done).select("code", "name", "region", "source_system",
                                               "source_id", "last_synced_at")


SYNC_COUNTRY_REFERENCE_SQL = """
SELECT CAST(n.n_nationkey AS VARCHAR) AS code, n.n_name AS name, r.r_name AS region,
       'STAGING' AS source_system, CAST(n.n_nationkey AS VARCHAR) AS source_id,
       TIMESTAMPTZ '2025-12-31 00:00:00+00' AS last_synced_at
FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def generate_trading_calendar(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                              n: int | None = None, exchange: str = DEFAULT_EXCHANGE,
                              calendar_root: str | None = None) -> DataFrame:
    """Trading calendar of ``n`` days from ``start`` for an exchange (default
    span: the execution dates of the fills). Existing (day, exchange) rows of
    the stored calendar are kept unchanged; the new calendar is committed as
    the next snapshot."""
    fills = read_table(spark, data_dir, "fills")
    bounds = fills.agg(F.min(F.to_date("executed_at")).alias("lo"),
                       F.max(F.to_date("executed_at")).alias("hi"))
    s = F.lit(start) if start is not None else F.col("lo")
    e = F.date_add(s, n - 1) if n is not None else F.col("hi")
    span = bounds.select(s.cast("date").alias("start"), e.cast("date").alias("end"))
    chain = SnapshotChain(CommittedStore(
        spark, calendar_root or work_dir(spark, "reference", "trading_calendar",
                                         data_namespace(data_dir))))
    fp = input_fingerprint(spark, table_path(data_dir, "fills"),
                           extra=f"{start}|{n}|{exchange}")
    done = chain.find(fp)
    if done is None:
        existing = chain.latest()
        cal = R.generate_trading_calendar(span, exchange, existing)
        merged = cal if existing is None else cal.unionByName(
            existing.join(cal.select("day", "exchange"), ["day", "exchange"], "left_anti")
            .select(*cal.columns))
        done = chain.next_key(fp)
        chain.store.commit(merged, done)
    snap = chain.store.read_batch(done)
    in_span = snap.where((F.col("day") >= span.select("start").scalar())
                         & (F.col("day") <= span.select("end").scalar())
                         & (F.col("exchange") == exchange))
    return in_span.select("day", "exchange", "is_holiday", "holiday_name", "is_trading_day",
                          "is_settlement_day", "day_type")


GENERATE_TRADING_CALENDAR_SQL = """
WITH b AS (SELECT min(CAST(executed_at AS DATE)) AS lo, max(CAST(executed_at AS DATE)) AS hi
           FROM fills),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, 'XSIM' AS exchange, isodow(day) >= 6 AS is_holiday,
       CASE WHEN isodow(day) >= 6 THEN 'Weekend' END AS holiday_name,
       isodow(day) < 6 AS is_trading_day, isodow(day) < 6 AS is_settlement_day,
       CASE WHEN isodow(day) >= 6 THEN 'Holiday' ELSE 'Trading' END AS day_type
FROM d
"""


def _static(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "static_data")


def currency_list(spark: SparkSession, data_dir: str, search: str | None = None) -> DataFrame:
    """Delivered currencies, ordered by code."""
    return R.currency_list(_static(spark, data_dir), search)


CURRENCY_LIST_SQL = """
SELECT name, full_name, symbol, code, precision AS decimal_places, rate_precision, calendar,
       spot_schedule
FROM static_data WHERE kind = 'CURRENCY'
"""


def holiday_calendar_list(spark: SparkSession, data_dir: str, label: str | None = None,
                          start: dt.date | None = None, end: dt.date | None = None,
                          search: str | None = None) -> DataFrame:
    """Delivered exchange holidays, latest first; bad dates read as missing."""
    return R.holiday_calendar_list(_static(spark, data_dir), label, start, end, search)


# A delivered holiday date in SQL: eight digits that name a real date, else NULL.
_DAY_SQL = """CASE WHEN regexp_full_match(trim(holiday_date, ' '), '[0-9]{8}')
                   THEN CAST(try_strptime(trim(holiday_date, ' '), '%Y%m%d') AS DATE) END"""

HOLIDAY_CALENDAR_LIST_SQL = f"""
SELECT code AS calendar_label, description AS calendar_description, holiday_date,
       {_DAY_SQL} AS parsed_date
FROM static_data WHERE kind = 'HOLIDAY'
"""


def counterparty_list(spark: SparkSession, data_dir: str, search: str | None = None,
                      cp_type: str | None = None) -> DataFrame:
    """Active counterparties, each with the number of active ones of its type."""
    return R.counterparty_list(_static(spark, data_dir), search, cp_type)


COUNTERPARTY_LIST_SQL = """
SELECT code, name, counterparty_type, status, risk_category,
       name || ' (' || code || ')' AS display_label,
       count(*) OVER (PARTITION BY counterparty_type) AS of_type
FROM static_data WHERE kind = 'COUNTERPARTY' AND is_active
"""


def reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken rules of the delivered currencies and counterparties, and repeated keys."""
    return R.reference_checks(_static(spark, data_dir), read_table(spark, data_dir, "nation"))


REFERENCE_CHECKS_SQL = """
WITH s AS (SELECT * FROM static_data WHERE kind IN ('CURRENCY', 'COUNTERPARTY')),
k AS (SELECT kind, code FROM s UNION ALL
      SELECT 'COUNTRY', CAST(n_nationkey AS VARCHAR) FROM nation),
f AS (
  SELECT 'currency_code_format' AS rule, kind AS source, code FROM s
    WHERE kind = 'CURRENCY' AND NOT coalesce(regexp_full_match(code, '[A-Z]{3}'), false)
  UNION ALL
  SELECT 'counterparty_code_length', kind, code FROM s
    WHERE kind = 'COUNTERPARTY' AND coalesce(length(code) < 2, true)
  UNION ALL
  SELECT 'counterparty_type_allowed', kind, code FROM s
    WHERE kind = 'COUNTERPARTY' AND coalesce(counterparty_type NOT IN
      ('BANK', 'BROKER', 'CORPORATE', 'INDIVIDUAL', 'INSTITUTIONAL', 'GOVERNMENT'), true)
  UNION ALL
  SELECT 'counterparty_status_allowed', kind, code FROM s
    WHERE kind = 'COUNTERPARTY'
      AND coalesce(status NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'CLOSED'), true)
  UNION ALL
  SELECT 'risk_category_allowed', kind, code FROM s
    WHERE kind = 'COUNTERPARTY' AND coalesce(risk_category NOT IN ('LOW', 'MEDIUM', 'HIGH'), true))
SELECT rule, source, code, count(*) AS rows FROM f GROUP BY ALL
UNION ALL
SELECT 'repeated_key', kind, code, count(*) FROM k GROUP BY kind, code HAVING count(*) > 1
"""


def refresh_reference_data(spark: SparkSession, data_dir: str,
                           synced_at: dt.datetime = DEFAULT_SYNCED_AT,
                           reference_root: str | None = None) -> DataFrame:
    """Load the currency, holiday and counterparty deliveries into their reference tables.

    Every table gets a new snapshot in which delivered rows win and other cached keys stay; bad
    rows go to the quarantine table with their reason. Returns the rows read, rejected and
    loaded per delivery. A rerun on the same delivery writes nothing.
    """
    judged = R.judge_deliveries(_static(spark, data_dir))
    root = reference_root or work_dir(spark, "reference", "deliveries", data_namespace(data_dir))
    key = input_fingerprint(spark, table_path(data_dir, "static_data"), extra=synced_at.isoformat())
    CommittedStore(spark, f"{root}/quarantine").commit(
        judged.where(F.col("reject_reason").isNotNull()), key)
    for kind, keys in R.REFERENCE_KEYS.items():
        chain = SnapshotChain(CommittedStore(spark, f"{root}/{kind.lower()}"))
        if chain.find(key) is None:
            chain.store.commit(
                R.sync_reference(chain.latest(), R.reference_rows(judged, kind), keys, "STAGING",
                                 synced_at, "record_id"),
                chain.next_key(key))
    return R.delivery_counts(judged)


REFRESH_REFERENCE_DATA_SQL = f"""
WITH s AS (SELECT kind, code, CASE WHEN kind = 'HOLIDAY' THEN {_DAY_SQL} END AS day,
                  counterparty_type, status FROM static_data
           WHERE kind IN ('CURRENCY', 'HOLIDAY', 'COUNTERPARTY')),
g AS (SELECT *, coalesce(CASE kind
        WHEN 'CURRENCY' THEN regexp_full_match(code, '[A-Z]{{3}}')
        WHEN 'HOLIDAY' THEN day IS NOT NULL
        ELSE length(code) >= 2 AND status IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'CLOSED')
             AND counterparty_type IN ('BANK', 'BROKER', 'CORPORATE', 'INDIVIDUAL',
                                       'INSTITUTIONAL', 'GOVERNMENT') END, false) AS good FROM s)
SELECT kind AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT good) AS rows_rejected,
       count(DISTINCT (code, day)) FILTER (WHERE good) AS rows_loaded
FROM g GROUP BY kind
"""

# Headers of the reference exports by file, over the columns that fill them.
REFERENCE_CSV = {
    "currencies": {"code": "Code", "name": "Name", "full_name": "Full Name", "symbol": "Symbol",
                   "precision": "Decimal Places", "rate_precision": "Rate Precision",
                   "calendar": "Calendar", "spot_schedule": "Spot Schedule"},
    "calendars": {"code": "Calendar Label", "description": "Description", "day": "Holiday Date"},
    "counterparties": {"code": "Code", "name": "Name", "legal_name": "Legal Name",
                       "counterparty_type": "Type", "email": "Email", "phone": "Phone",
                       "city": "City", "country": "Country", "status": "Status",
                       "risk_category": "Risk Category"},
}


def _export_list(spark: SparkSession, data_dir: str, rows: DataFrame, name: str,
                 headers: list[str]) -> str:
    """Write an ordered list as one CSV file and record one EXPORT event with its row count;
    returns the file path."""
    run = new_run_id()
    path = export_csv(spark, rows, work_dir(spark, "exports", name, run), headers, f"{name}.csv")
    append_export_event(spark, data_dir, name, rows.count(), run)
    return path


def write_countries_csv(spark: SparkSession, data_dir: str, search: str | None = None) -> str:
    """Write the country list (code, name) as one CSV file; returns its path."""
    return _export_list(spark, data_dir, country_list(spark, data_dir, search).select("code", "name"),
                        "countries", ["Code", "Name"])


def export_countries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list as a CSV file; returns its data lines."""
    write_countries_csv(spark, data_dir)
    return csv_lines(country_list(spark, data_dir).select("code", "name")).withColumnRenamed("value", "line")


def export_reference_csv(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Currencies, exchange holidays and active counterparties as three CSV files; returns their
    data lines."""
    static = _static(spark, data_dir).withColumn("day", R.parse_yyyymmdd(F.col("holiday_date")))
    kind = F.col("kind")
    ordered = {
        "currencies": static.where(kind == "CURRENCY").orderBy("code", "record_id"),
        "calendars": static.where(kind == "HOLIDAY").orderBy(F.col("day").desc_nulls_last(),
                                                             "code", "record_id"),
        "counterparties": static.where((kind == "COUNTERPARTY") & F.col("is_active"))
        .orderBy("code", "record_id"),
    }
    lines = []
    for name, columns in REFERENCE_CSV.items():
        rows = ordered[name].select(*columns)
        if write:
            _export_list(spark, data_dir, rows, name, list(columns.values()))
        lines.append(csv_lines(rows).select(F.lit(name).alias("file"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, lines)


def _csv_line_sql(columns: list[str]) -> str:
    def field(c: str) -> str:
        v = f"coalesce(CAST({c} AS VARCHAR), '')"
        return (f"CASE WHEN regexp_matches({v}, '[,\"\\r\\n]') "
                f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END")
    return " || ',' || ".join(field(c) for c in columns)


EXPORT_REFERENCE_CSV_SQL = f"""
WITH s AS (SELECT *, {_DAY_SQL} AS day FROM static_data)
SELECT 'currencies' AS file, {_csv_line_sql(list(REFERENCE_CSV["currencies"]))} AS line
  FROM s WHERE kind = 'CURRENCY'
UNION ALL
SELECT 'calendars', {_csv_line_sql(list(REFERENCE_CSV["calendars"]))} FROM s WHERE kind = 'HOLIDAY'
UNION ALL
SELECT 'counterparties', {_csv_line_sql(list(REFERENCE_CSV["counterparties"]))}
  FROM s WHERE kind = 'COUNTERPARTY' AND is_active
"""

EXPORT_COUNTRIES_CSV_SQL = f"""
SELECT {_csv_line_sql(["code", "name"])} AS line
FROM (SELECT CAST(n_nationkey AS VARCHAR) AS code, n_name AS name
      FROM nation JOIN region ON n_regionkey = r_regionkey)
ORDER BY code
"""


def calendar_years(spark: SparkSession, data_dir: str, calendar_label: str | None = None,
                   year: int | None = None) -> DataFrame:
    """Every holiday calendar with its holidays in each year."""
    return R.calendar_years(_static(spark, data_dir), calendar_label, year)


CALENDAR_YEARS_SQL = f"""
WITH h AS (SELECT code, {_DAY_SQL} AS day FROM static_data WHERE kind = 'HOLIDAY' AND code <> '')
SELECT code AS calendar_label, CAST(year(day) AS INTEGER) AS year, list_sort(list(DISTINCT day)) AS holidays
FROM h WHERE day IS NOT NULL GROUP BY ALL
UNION ALL
SELECT code, NULL, [] FROM h GROUP BY code HAVING count(day) = 0
"""


def code_lookup(spark: SparkSession, data_dir: str, kind: str | None = None, code: str | None = None) -> DataFrame:
    """Currency, broker and client codes in use, with the reference record of each."""
    return R.code_lookup(read_table(spark, data_dir, "portfolios"), read_table(spark, data_dir, "trade_orders"),
                         _static(spark, data_dir), kind, code)


CODE_LOOKUP_SQL = """
WITH u AS (SELECT 'CURRENCY' AS kind, currency AS code FROM portfolios
           UNION ALL SELECT 'COUNTERPARTY', broker_code FROM trade_orders
           UNION ALL SELECT 'COUNTERPARTY', client_id FROM trade_orders),
s AS (SELECT * FROM static_data WHERE kind = 'CURRENCY' OR (kind = 'COUNTERPARTY' AND is_active)
      QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY record_id DESC) = 1)
SELECT u.kind, u.code, count(*) AS uses, s.record_id, s.name
FROM u LEFT JOIN s ON s.kind = u.kind AND s.code = u.code
WHERE u.code IS NOT NULL GROUP BY ALL
"""
