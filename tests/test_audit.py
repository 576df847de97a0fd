import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from deskbook.plans import audit as P
from deskbook.sources.text_index import character_runs
from tests.oracle import assert_same, duck

CASES = [
    (P.audit_actions, P.AUDIT_ACTIONS_SQL, True),
    (P.audit_change_text, P.AUDIT_CHANGE_TEXT_SQL, False),
    (P.recent_activity, P.RECENT_ACTIVITY_SQL, False),
    (P.audit_action_counts, P.AUDIT_ACTION_COUNTS_SQL, False),
    (P.failed_logins, P.FAILED_LOGINS_SQL, False),
    (P.failed_actions, P.FAILED_ACTIONS_SQL, False),
    (P.user_activity, P.USER_ACTIVITY_SQL, False),
    (P.audit_date_drilldown, P.AUDIT_DATE_DRILLDOWN_SQL, False),
    (P.audit_from_requests, P.AUDIT_FROM_REQUESTS_SQL, False),
    (P.request_client_ip, P.REQUEST_CLIENT_IP_SQL, False),
    (P.audit_retention, P.AUDIT_RETENTION_SQL, False),
    (P.audit_events_from_commands, P.AUDIT_EVENTS_FROM_COMMANDS_SQL, False),
    (P.ingest_audit_trail, P.INGEST_AUDIT_TRAIL_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, request, which, job, sql, ordered):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_search_default_and_export(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    assert_same(P.audit_search(spark, d), con, P.AUDIT_SEARCH_SQL, ordered=True)
    assert_same(P.export_audit_csv(spark, d), con, P.EXPORT_AUDIT_CSV_SQL, ordered=True)


def test_audit_search_filters(spark, odd):
    got = P.audit_search(spark, odd, search="%", action="UPDATE")
    for r in got.collect():
        assert r["action"] == "UPDATE"
    # '%' is literal: every match really contains a percent sign somewhere searched
    con = duck(odd)
    want = con.execute("""
      SELECT count(DISTINCT id) FROM audit_trail
      WHERE action = 'UPDATE' AND (contains(lower(username), '%') OR contains(lower(object_type), '%')
            OR contains(lower(description), '%'))""").fetchone()[0]
    assert got.count() >= want


@pytest.mark.parametrize("job,span", [
    (P.approval_latency, None),
    (P.approval_latency_span, (P.SPAN_FROM, P.SPAN_TO)),
    # answered from the summaries that the first span left
    (lambda s, d: P.approval_latency_span(s, d, dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
     (dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
], ids=["whole log", "one quarter", "one year"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approval_latency_within_rank_bounds(spark, request, which, job, span):
    d = request.getfixturevalue(which)
    got = {r["category"]: r for r in job(spark, d).collect()}
    within = f"AND CAST(ts AS DATE) BETWEEN DATE '{span[0]}' AND DATE '{span[1]}'" if span else ""
    con = duck(d)
    pairs = con.execute(f"""
      WITH e AS (SELECT DISTINCT ON (id) * FROM audit_trail
                 WHERE object_id IS NOT NULL AND action IN ('SUBMIT','APPROVE','REJECT')),
      n AS (SELECT *, lead(action) OVER w AS na, lead(ts) OVER w AS nts FROM e
            WINDOW w AS (PARTITION BY object_type, object_id ORDER BY ts, id))
      SELECT category, epoch_us(nts) - epoch_us(ts) FROM n
      WHERE action = 'SUBMIT' AND na IN ('APPROVE', 'REJECT') {within}""").fetchall()
    by = {}
    for c, us in pairs:
        by.setdefault(c, []).append(us / 1e6)
    assert set(by) == set(got)
    for c, lat in by.items():
        lat.sort()
        n = len(lat)
        assert got[c]["pairs"] == n
        for q, col in ((0.5, "median_seconds"), (0.95, "p95_seconds")):
            lo = min(max(math.floor(q * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(q * n + 0.01 * n), 1), n)
            assert lat[lo - 1] <= got[c][col] <= lat[hi - 1]


def test_ingest_rerun_adds_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "store")
    first = P.ingest_audit_trail(spark, odd, store_root=root).count()
    second = P.ingest_audit_trail(spark, odd, store_root=root).count()
    assert first == second
    assert spark.read.parquet(root + "/data/*").count() == first


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_strict_request_rules_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.audit_from_requests_strict(spark, d), duck(d), P.AUDIT_FROM_REQUESTS_STRICT_SQL)


def test_deliveries_with_shared_ids_give_one_row_per_id(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/audit_trail.parquet")
    ids = log.select("id").distinct().orderBy("id")
    low, mid = (r.id for r in ids.collect()[ids.count() // 3::ids.count() // 3][:2])
    root = str(tmp_path / "store")
    # the third delivery brings nothing new
    for name, part in (("a", log.where(log.id <= mid)), ("b", log.where(log.id > low)), ("c", log.where(log.id <= low))):
        part.write.parquet(f"{tmp_path}/{name}/audit_trail.parquet")
        P.ingest_audit_trail(spark, f"{tmp_path}/{name}", store_root=root)
    whole = P.ingest_audit_trail(spark, odd, store_root=str(tmp_path / "whole"))
    stored = P.CommittedStore(spark, root).read(whole.schema)
    assert sorted(r.id for r in stored.collect()) == sorted(r.id for r in whole.collect())


def test_store_of_many_deliveries_is_one_scan(spark, tmp_path):
    store = P.CommittedStore(spark, str(tmp_path / "store"))
    for n in range(12):
        day = dt.date(2025, 1 + n % 3, 1)
        store.commit(spark.createDataFrame([(n, day)], "id int, month date"), f"night-{n}", ["month"])
    whole = store.read(store.read_batch("night-0").schema)
    assert sorted(r.id for r in whole.collect()) == list(range(12))
    assert whole._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    assert whole.where("month = DATE'2025-02-01'").count() == 4
    assert store.read().columns == ["id", "month"]


def test_text_search_opens_only_files_that_can_match(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/audit_trail.parquet")
    folder = str(tmp_path)
    # one file per action, and the last one comes after the first search
    actions = sorted(r.action for r in log.select("action").distinct().collect())
    for action in actions[:-1]:
        log.where(F.col("action") == action).coalesce(1).write.mode("append").parquet(f"{folder}/audit_trail.parquet")
    for late in (False, True):
        if late:
            log.where(F.col("action") == actions[-1]).coalesce(1).write.mode("append").parquet(f"{folder}/audit_trail.parquet")
        for text in ("REJECT", "reject", "%", "zz no such text", "e"):
            got = P.audit_text_search(spark, folder, text)
            assert got.collect() == P.audit_search(spark, folder, text).collect(), text
        files = len(spark.read.parquet(f"{folder}/audit_trail.parquet").inputFiles())
        assert files == len(actions) - (not late)
        assert len(P.audit_text_search(spark, folder, "login_failed").inputFiles()) < files


def test_character_runs(spark):
    texts = {"abcab": ["abc", "bca", "cab"], "ÄBC": ["äbc"], "ab": [], "": [], None: [], "aaaa": ["aaa"]}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.runs for r in df.select("t", character_runs(F.col("t")).alias("runs")).collect()} == texts
