"""Report jobs: portfolio summary, ledger reports, the taxonomy, and the queue of report
requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskbook.operators import reports as R
from deskbook.operators import workflow as W
from deskbook.plans.orders import trade_history_report
from deskbook.plans.valuation import holding_valuation, pnl_report
from deskbook.session import new_run_id, work_dir
from deskbook.sources.sinks import folder_size, write_report
from deskbook.sources.store import CommittedStore, data_namespace, input_fingerprint
from deskbook.sources.tables import read_table, table_path


# What a report request may ask for, and the job that makes it.
REPORT_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "PORTFOLIO_SUMMARY": lambda spark, d: portfolio_summary_report(spark, d, write=False),
    "TRADE_HISTORY": lambda spark, d: trade_history_report(spark, d, write=False),
    "PNL_STATEMENT": lambda spark, d: pnl_report(spark, d),
    "HOLDINGS": lambda spark, d: holding_valuation(spark, d),
    "TRANSACTIONS": lambda spark, d: transaction_type_report(spark, d),
}
REPORT_FORMATS = ["CSV", "JSON"]

# One row when a request is started and one when it ends.
QUEUE_EVENTS = (T.StructType().add("report_id", "string").add("report_type", "string")
                .add("report_format", "string").add("status", "string").add("at", "timestamp")
                .add("row_count", "long").add("file_path", "string").add("file_size", "long")
                .add("error_message", "string"))


def _queue(spark: SparkSession, data_dir: str) -> CommittedStore:
    return CommittedStore.named(spark, "reports", "queue", data_namespace(data_dir))


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without a start or an end among the workflow events."""
    return W.report_lifecycle(read_table(spark, data_dir, "workflow_commands")).where(
        F.col("status") == "PENDING").select("report_id", "report_type", "report_format")


def _ended(spark: SparkSession, data_dir: str) -> DataFrame:
    return _queue(spark, data_dir).read(QUEUE_EVENTS).where(F.col("status") != "STARTED").select(
        "report_id", "status", "row_count")


def _waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending requests that no run has served."""
    return _pending(spark, data_dir).join(_ended(spark, data_dir), "report_id", "left_anti")


def _record(store: CommittedStore, requests: DataFrame, status: str, **values) -> None:
    at = dt.datetime.now(dt.timezone.utc)
    row = {"status": status, "at": at} | values
    store.commit(requests.select(*[
        F.col(f.name) if f.name in requests.columns else F.lit(row.get(f.name)).cast(f.dataType).alias(f.name)
        for f in QUEUE_EVENTS]), new_run_id())


def _serve(spark: SparkSession, data_dir: str, requests: DataFrame, report: DataFrame,
           report_type: str, fmt: str) -> None:
    """Write one report file and record it as the answer to ``requests``."""
    store = _queue(spark, data_dir)
    _record(store, requests, "STARTED")
    report = report.checkpoint()
    path = write_report(report, work_dir(spark, "reports", report_type.lower(), new_run_id()), fmt)
    _record(store, requests, "COMPLETED", row_count=report.count(), file_path=path,
            file_size=folder_size(spark, path))


def run_report_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the reports that users wait for and record each request as completed or failed.

    Requests of one type and format share a file, so that at most ten reports are made however
    many requests there are. A resumed run serves only requests without a recorded end.
    """
    waiting = _waiting(spark, data_dir).checkpoint()
    known = (F.coalesce(F.col("report_type").isin(*REPORT_JOBS), F.lit(False))
             & F.coalesce(F.col("report_format").isin(*REPORT_FORMATS), F.lit(False)))
    for kind, fmt in waiting.where(known).select("report_type", "report_format").distinct().collect():
        same = waiting.where((F.col("report_type") == kind) & (F.col("report_format") == fmt))
        _serve(spark, data_dir, same, REPORT_JOBS[kind](spark, data_dir), kind, fmt)
    refused = waiting.where(~known)
    if not refused.isEmpty():
        _record(_queue(spark, data_dir), refused, "FAILED",
                error_message="unknown report type or format")
    return _pending(spark, data_dir).join(_ended(spark, data_dir), "report_id")


def portfolio_summary_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                             date_to: dt.date | None = None, report_id: str | None = None,
                             write: bool = True) -> DataFrame:
    """Valuation totals per portfolio group.

    The report is written for the request ``report_id``, or, when it covers all dates, for every
    summary request that waits: in the format asked for, with path and size recorded.
    """
    rep = R.portfolio_summary(read_table(spark, data_dir, "portfolios"),
                              read_table(spark, data_dir, "holdings"), date_from, date_to)
    if write and (report_id or date_from is date_to is None):
        asked = _waiting(spark, data_dir).where(F.col("report_type") == "PORTFOLIO_SUMMARY")
        if report_id:
            asked = asked.where(F.col("report_id") == report_id)
        asked = asked.checkpoint()
        for fmt in REPORT_FORMATS:
            same = asked.where(F.col("report_format") == fmt)
            if not same.isEmpty():
                _serve(spark, data_dir, same, rep, "PORTFOLIO_SUMMARY", fmt)
    return rep


PORTFOLIO_SUMMARY_REPORT_SQL = """
WITH hv AS (SELECT portfolio_id, sum(quantity * last_price) AS hv FROM holdings
            WHERE last_price IS NOT NULL GROUP BY portfolio_id),
p AS (SELECT p.portfolio_group, p.initial_capital, p.cash_balance, coalesce(hv.hv, 0) AS h
      FROM portfolios p LEFT JOIN hv USING (portfolio_id))
SELECT portfolio_group, count(*) AS portfolios, sum(initial_capital) AS initial_capital,
       sum(cash_balance) AS cash_balance, sum(h) AS holdings_value,
       sum(cash_balance + h) AS total_value, sum(cash_balance + h - initial_capital) AS pnl
FROM p GROUP BY portfolio_group
"""


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest ledger transactions of each portfolio."""
    return R.recent_transactions(read_table(spark, data_dir, "transactions"))


def signed_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed cash flow per portfolio and month."""
    return R.signed_cash_flow(read_table(spark, data_dir, "transactions"))


def transaction_type_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                            date_to: dt.date | None = None) -> DataFrame:
    """Signed totals and counts per transaction type in a date window."""
    return R.transaction_type_report(read_table(spark, data_dir, "transactions"), date_from, date_to)


def taxonomy_choices(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Active taxonomy choices with defaults and a blank first choice; portfolios that use
    inactive or unknown codes are written as findings."""
    static = read_table(spark, data_dir, "static_data")
    if write:
        key = input_fingerprint(spark, table_path(data_dir, "portfolios"),
                                table_path(data_dir, "static_data"))
        CommittedStore.named(spark, "taxonomy_findings", data_namespace(data_dir)).commit(
            R.taxonomy_findings(read_table(spark, data_dir, "portfolios"), static), key)
    return R.taxonomy_choices(static)


TAXONOMY_CHOICES_SQL = """
WITH s AS (SELECT t.code AS taxonomy_type, s.record_id AS subtype_id, s.code AS subtype
           FROM static_data s JOIN static_data t ON t.record_id = s.parent_id
           WHERE s.kind = 'TAXONOMY_SUBTYPE' AND t.kind = 'TAXONOMY_TYPE' AND s.is_active AND t.is_active),
v AS (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY display_order, code, record_id) AS n,
             is_default AND row_number() OVER (PARTITION BY parent_id, is_default
                                               ORDER BY updated_at DESC, record_id DESC) = 1 AS chosen
      FROM static_data WHERE kind = 'TAXONOMY_VALUE' AND is_active)
SELECT taxonomy_type, subtype_id, subtype, 0 AS sort_order, '' AS code, '--- Select ---' AS label,
       false AS is_default FROM s
UNION ALL
SELECT taxonomy_type, subtype_id, subtype, n, v.code, v.name, coalesce(v.chosen, false)
FROM s JOIN v ON v.parent_id = s.subtype_id
"""


def taxonomy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every taxonomy type and subtype."""
    return R.taxonomy_counts(read_table(spark, data_dir, "static_data"))


TAXONOMY_COUNTS_SQL = """
SELECT t.record_id AS type_id, CAST(NULL AS BIGINT) AS subtype_id, t.code,
       (SELECT count(*) FROM static_data s WHERE s.kind = 'TAXONOMY_SUBTYPE' AND s.is_active
          AND s.parent_id = t.record_id) AS active_entries,
       CAST(NULL AS BIGINT) AS default_entries
FROM static_data t WHERE t.kind = 'TAXONOMY_TYPE'
UNION ALL
SELECT s.parent_id, s.record_id, s.code,
       (SELECT count(*) FROM static_data v WHERE v.kind = 'TAXONOMY_VALUE' AND v.is_active
          AND v.parent_id = s.record_id),
       (SELECT count(*) FROM static_data v WHERE v.kind = 'TAXONOMY_VALUE' AND v.is_active
          AND v.is_default AND v.parent_id = s.record_id)
FROM static_data s WHERE s.kind = 'TAXONOMY_SUBTYPE'
"""

_LEDGER_SQL = "WITH ledger AS (SELECT DISTINCT * FROM transactions)"

RECENT_TRANSACTIONS_SQL = _LEDGER_SQL + """
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, transaction_id, transaction_type,
       coalesce(nullif(symbol, ''), '-') AS symbol, quantity, amount, transaction_date
FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id
                                   ORDER BY transaction_date DESC, transaction_id) AS rank
      FROM ledger)
WHERE rank <= 10
"""

SIGNED_CASH_FLOW_SQL = _LEDGER_SQL + """,
s AS (SELECT portfolio_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             CASE WHEN transaction_type IN ('DEPOSIT', 'DIVIDEND') THEN amount ELSE -amount END AS v
      FROM ledger)
SELECT portfolio_id, month, sum(CASE WHEN v > 0 THEN v ELSE 0 END) AS inflow,
       sum(CASE WHEN v < 0 THEN -v ELSE 0 END) AS outflow, sum(v) AS net_flow,
       count(*) AS transactions
FROM s GROUP BY portfolio_id, month
"""

TRANSACTION_TYPE_REPORT_SQL = _LEDGER_SQL + """
SELECT transaction_type, count(*) AS transactions, sum(amount) AS gross_amount,
       sum(CASE WHEN transaction_type IN ('DEPOSIT', 'DIVIDEND') THEN amount ELSE -amount END)
         AS signed_total
FROM ledger GROUP BY transaction_type
"""
