import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskbook.operators import ledger as L
from deskbook.operators import reference as RO
from deskbook.plans import batch as B
from deskbook.plans import ledger as LP
from deskbook.plans import reference as R
from deskbook.plans import reports as P
from deskbook.plans.workflow import report_lifecycle
from deskbook.sources.schemas import SCHEMAS
from deskbook.sources.store import CommittedStore
from tests.oracle import assert_same, duck

CASES = [
    (R.country_list, R.COUNTRY_LIST_SQL, True),
    (R.sync_country_reference, R.SYNC_COUNTRY_REFERENCE_SQL, False),
    (R.generate_trading_calendar, R.GENERATE_TRADING_CALENDAR_SQL, False),
    (R.reference_checks, R.REFERENCE_CHECKS_SQL, False),
    (R.currency_list, R.CURRENCY_LIST_SQL, False),
    (R.holiday_calendar_list, R.HOLIDAY_CALENDAR_LIST_SQL, False),
    (R.counterparty_list, R.COUNTERPARTY_LIST_SQL, False),
    (R.refresh_reference_data, R.REFRESH_REFERENCE_DATA_SQL, False),
    (R.export_reference_csv, R.EXPORT_REFERENCE_CSV_SQL, False),
    (LP.reconcile_ledger, LP.RECONCILE_LEDGER_SQL, False),
    (LP.settlement_schedule, LP.SETTLEMENT_SCHEDULE_SQL, False),
    (P.taxonomy_choices, P.TAXONOMY_CHOICES_SQL, False),
    (P.taxonomy_counts, P.TAXONOMY_COUNTS_SQL, False),
    (P.portfolio_summary_report, P.PORTFOLIO_SUMMARY_REPORT_SQL, False),
    (B.record_counts, B.RECORD_COUNTS_SQL, False),
    (B.audit_completeness, B.AUDIT_COMPLETENESS_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


def test_country_search_treats_percent_as_wildcard(spark, sf001):
    got = [r["code"] for r in R.country_list(spark, sf001, search="1%").collect()]
    assert got == sorted(c for c in got) and all(c.startswith("1") or "1" in c for c in got)
    assert "1" in got and "10" in got


def test_holiday_dates_bad_text_reads_as_missing(spark):
    # made-up delivered rows for the test: padded, blank, missing, bad and impossible dates
    rows = [("X", "a", " 20250101 "), ("X", "b", ""), ("X", "c", None), ("X", "d", "bad"),
            ("X", "e", "20250230"), ("X", "f", "202501011"), ("Y", "g", "20250102")]
    st = spark.createDataFrame(rows, "code string, description string, holiday_date string") \
        .withColumn("kind", F.lit("HOLIDAY"))
    got = [(r["calendar_description"], r["parsed_date"])
           for r in RO.holiday_calendar_list(st, label="X").collect()]
    assert got[-1] == ("a", dt.date(2025, 1, 1))
    assert {d for d, p in got[:-1]} == set("bcdef") and all(p is None for _, p in got[:-1])
    ranged = RO.holiday_calendar_list(st, start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 1))
    assert [r["calendar_description"] for r in ranged.collect()] == ["a"]


def test_reference_tables_keep_keys_that_a_delivery_lacks(spark, tmp_path):
    # made-up deliveries for the test: the second one lacks AAA, changes BBB and has a bad code
    def deliver(day, rows):
        df = spark.createDataFrame(rows, "record_id long, code string, name string")
        have = set(df.columns) | {"kind"}
        df.withColumn("kind", F.lit("CURRENCY")).select("*", *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["static_data"]
            if f.name not in have]).write.parquet(f"{tmp_path}/{day}/static_data.parquet")
        return f"{tmp_path}/{day}"

    root = f"{tmp_path}/reference"
    first = deliver("mon", [(1, "AAA", "a"), (2, "BBB", "b"), (3, "BBB", "later b")])
    second = deliver("tue", [(4, "BBB", "new b"), (5, "bbb", "bad")])
    assert R.refresh_reference_data(spark, first, reference_root=root).first()[1:] == (3, 0, 2)
    for _ in range(2):
        assert R.refresh_reference_data(spark, second, reference_root=root).first()[1:] == (2, 1, 1)
    store = CommittedStore(spark, f"{root}/currency")
    assert len(store.keys()) == 2
    got = {r["code"]: (r["name"], r["source_id"]) for r in store.read_batch(store.keys()[-1]).collect()}
    assert got == {"AAA": ("a", "1"), "BBB": ("new b", "4")}
    bad = CommittedStore(spark, f"{root}/quarantine").read().collect()
    assert [(r["code"], r["reject_reason"]) for r in bad] == [("bbb", RO.BAD_CURRENCY)]


def test_settlement_skips_weekends_and_holidays(spark):
    # made-up calendar for the test: Monday 6 January 2025 is closed
    st = spark.createDataFrame(
        [(1, "CURRENCY", "AAA", "CAL", "T+2", None), (2, "CURRENCY", "BBB", None, "T+1", None),
         (3, "CURRENCY", "CCC", "CAL", "T+0", None), (4, "HOLIDAY", "CAL", None, None, "20250106"),
         (5, "HOLIDAY", "CAL", None, None, "20250106")],
        "record_id long, kind string, code string, calendar string, spot_schedule string, holiday_date string")
    fills = spark.createDataFrame([(dt.datetime(2025, 1, 3, 9),)], "executed_at timestamp")
    got = {r["currency"]: r["settlement_date"] for r in L.settlement_days(st, fills).collect()}
    assert got == {"AAA": dt.date(2025, 1, 8), "BBB": dt.date(2025, 1, 6)}


def test_report_queue_serves_each_request_once(spark, sf001):
    waiting = {r["report_id"]: r for r in report_lifecycle(spark, sf001).where("status = 'PENDING'").collect()}
    for _ in range(2):
        served = {r["report_id"]: r for r in P.run_report_queue(spark, sf001).collect()}
        assert served.keys() == waiting.keys()
    events = P._queue(spark, sf001).read().where("status <> 'STARTED'")
    assert events.count() == len(waiting)
    for i, r in served.items():
        known = r["report_type"] in P.REPORT_JOBS and r["report_format"] in ("CSV", "JSON")
        assert (r["status"], r["row_count"] is not None) == (("COMPLETED", True) if known else ("FAILED", False))


def test_calendar_keeps_existing_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "cal")
    first = R.generate_trading_calendar(spark, sf001, start=dt.date(2025, 1, 1), n=10,
                                        calendar_root=root)
    assert first.count() == 10
    sat = [r for r in first.collect() if r["day"] == dt.date(2025, 1, 4)][0]
    assert sat["is_holiday"] and sat["holiday_name"] == "Weekend" and not sat["is_trading_day"]
    wider = R.generate_trading_calendar(spark, sf001, start=dt.date(2024, 12, 30), n=20,
                                        calendar_root=root)
    assert wider.count() == 20


def test_ledger_reports_are_consistent(spark, odd):
    flow = P.signed_cash_flow(spark, odd)
    types = P.transaction_type_report(spark, odd)
    total_flow = sum(r["net_flow"] for r in flow.collect())
    total_types = sum(r["signed_total"] for r in types.collect())
    assert total_flow == total_types
    recent = P.recent_transactions(spark, odd)
    per = recent.groupBy("portfolio_id").count().collect()
    assert max(r["count"] for r in per) <= 10


def test_end_of_day_batch_resumes(spark, odd, tmp_path):
    root = str(tmp_path / "eod")
    part = B.end_of_day_batch(spark, odd, batch_root=root, stop_after="portfolio_commands")
    assert {r["stage"] for r in part.collect()} == {"audit_loaded", "portfolio_accepted",
                                                    "portfolio_refused"}
    full = {r["stage"]: r["row_count"] for r in
            B.end_of_day_batch(spark, odd, batch_root=root).collect()}
    again = {r["stage"]: r["row_count"] for r in
             B.end_of_day_batch(spark, odd, batch_root=root).collect()}
    assert full == again and len(full) == 8


def test_country_csv_export_bytes(spark, sf001):
    path = R.write_countries_csv(spark, sf001)
    data = open(path.replace("file:", ""), "rb").read()
    lines = data.split(b"\r\n")
    assert lines[0] == b"Code,Name"
    assert len([x for x in lines[1:] if x]) == 25
    assert lines[1].startswith(b"0,")


def test_lookups_by_key(spark, sf001):
    from deskbook.operators import portfolios as PO
    pf = spark.read.parquet(f"{sf001}/portfolios.parquet")
    users = spark.read.parquet(f"{sf001}/desk_users.parquet")
    one = pf.orderBy("portfolio_id").first()
    assert PO.portfolio_by_code(pf, users, one["code"]).count() >= 1
    assert PO.portfolio_by_id(pf, users, one["portfolio_id"]).count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.recent_transactions, P.RECENT_TRANSACTIONS_SQL),
    (P.signed_cash_flow, P.SIGNED_CASH_FLOW_SQL),
    (P.transaction_type_report, P.TRANSACTION_TYPE_REPORT_SQL),
], ids=["recent_transactions", "signed_cash_flow", "transaction_type_report"])
def test_ledger_reports_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_csv_export_quoting_bytes(spark, tmp_path):
    from deskbook.sources.sinks import export_csv
    # made-up rows for the test: commas, quotes, line breaks, blanks and NULLs
    rows = [("plain", "a,b"), ('say "hi"', None), ("", "line\nbreak"), (" padded ", "x")]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    path = export_csv(spark, df, str(tmp_path / "out"), ["A", "B"], "t.csv")
    data = open(path.replace("file:", ""), "rb").read()
    assert data == (b'A,B\r\n'
                    b'plain,"a,b"\r\n'
                    b'"say ""hi""",\r\n'
                    b',"line\nbreak"\r\n'
                    b' padded ,x\r\n')


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (R.export_countries_csv, R.EXPORT_COUNTRIES_CSV_SQL),
    (R.calendar_years, R.CALENDAR_YEARS_SQL),
    (R.code_lookup, R.CODE_LOOKUP_SQL),
], ids=["export_countries_csv", "calendar_years", "code_lookup"])
def test_reference_lookups_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_one_code_can_be_looked_up(spark, sf001):
    every = {(r.kind, r.code): r for r in R.code_lookup(spark, sf001).collect()}
    kind, code = max(every)
    assert R.code_lookup(spark, sf001, kind, code).collect() == [every[kind, code]]


def test_taxonomy_findings_name_codes_that_are_not_active(spark):
    from deskbook.operators.reports import taxonomy_findings
    static = spark.createDataFrame([
        (1, "TAXONOMY_TYPE", None, "PORTFOLIO", True), (2, "TAXONOMY_TYPE", None, "OTHER", True),
        (3, "TAXONOMY_SUBTYPE", 1, "GROUP", True), (4, "TAXONOMY_SUBTYPE", 1, "MANAGER", True),
        (5, "TAXONOMY_SUBTYPE", 2, "GROUP", True),
        (6, "TAXONOMY_VALUE", 3, "EQ", True), (7, "TAXONOMY_VALUE", 3, "FX", False),
        (8, "TAXONOMY_VALUE", 4, "ann", True), (9, "TAXONOMY_VALUE", 5, "XX", True), (10, "TAXONOMY_VALUE", 4, "ann", True),
    ], "record_id bigint, kind string, parent_id bigint, code string, is_active boolean")
    portfolios = spark.createDataFrame([(1, "EQ", "ann"), (2, "FX", "Ann"), (3, "XX", None), (4, "eq", "ann")],
                                       "portfolio_id bigint, portfolio_group string, manager string")
    assert sorted(tuple(r) for r in taxonomy_findings(portfolios, static).collect() if r.value is not None) == [
        (2, "GROUP", "FX"), (2, "MANAGER", "Ann"), (3, "GROUP", "XX"), (4, "GROUP", "eq")]
