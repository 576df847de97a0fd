import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskbook.plans import audit as A
from deskbook.plans import fields as C
from deskbook.plans import workflow as WF
from deskbook.sources.audit_table import appended_events
from deskbook.sources.store import CommittedStore
from deskbook.streaming import audit_streams as S
from deskbook.streaming import workflow_stream as WS
from tests.oracle import assert_same, duck, rows_of


def _bag(df):
    return sorted(rows_of(df), key=repr)


@pytest.fixture(scope="module")
def fresh(tmp_path_factory):
    # a fresh folder for this module's stream checkpoints and sinks
    return str(tmp_path_factory.mktemp("streams"))


def test_request_stream_equals_batch(spark, odd, fresh):
    got = S.stream_request_audit(spark, odd, root=fresh)
    batch = A.audit_from_requests(spark, odd, append=False).select(
        "ts", "username", "action", "severity", "object_id", "ip_address", "status_code") \
        .withColumnRenamed("object_id", "path")
    assert _bag(got) == _bag(batch.select(*got.columns))
    again = S.stream_request_audit(spark, odd, root=fresh)
    assert again.count() == got.count()


def test_dedup_stream_keeps_each_id_once(spark, odd, fresh):
    got = S.stream_dedup_audit(spark, odd, root=fresh)
    con = duck(odd)
    n = con.execute("SELECT count(DISTINCT id) FROM audit_trail").fetchone()[0]
    assert got.count() == n == got.select("id").distinct().count()


def test_action_counts_cover_every_event(spark, odd, fresh):
    got = {(r["window_start"], r["action"]): r["events"]
           for r in S.stream_action_counts(spark, odd, root=fresh).collect()}
    con = duck(odd)
    want = con.execute("""
      SELECT time_bucket(INTERVAL 1 HOUR, ts) AS ws, action, count(DISTINCT id)
      FROM audit_trail GROUP BY ALL""").fetchall()
    want = {(w.replace(tzinfo=None), a): n for w, a, n in want}
    got = {(w.replace(tzinfo=None), a): n for (w, a), n in got.items()}
    assert set(got) <= set(want)
    for k, n in got.items():
        assert n <= want[k]
    # every row counts here: one file arrives as one micro-batch
    assert got == want


def test_mass_delete_alerts_match_batch(spark, odd, fresh):
    got = {(r["username"], r["window_start"].replace(tzinfo=None)): r["deletes"]
           for r in S.stream_mass_delete_alerts(spark, odd, root=fresh).collect()}
    con = duck(odd)
    want = con.execute("""
      WITH e AS (SELECT DISTINCT id, ts, username FROM audit_trail WHERE action = 'DELETE'),
      w AS (SELECT username, time_bucket(INTERVAL 5 MINUTE, ts) AS b, id FROM e
            UNION ALL
            SELECT username, time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE, id FROM e)
      SELECT username, b, count(*) FROM w GROUP BY ALL HAVING count(*) >= 5""").fetchall()
    want = {(u, b.replace(tzinfo=None)): n for u, b, n in want}
    assert got == want


def test_failed_login_sessions_match_gaps(spark, odd, fresh):
    got = sorted((r["username"], r["session_start"].replace(tzinfo=None), r["attempts"])
                 for r in S.stream_failed_login_sessions(spark, odd, root=fresh).collect())
    con = duck(odd)
    ev = con.execute("""SELECT DISTINCT id, username, ts FROM audit_trail
                        WHERE action = 'LOGIN_FAILED' ORDER BY username, ts""").fetchall()
    want, cur = [], None
    for _, u, ts in ev:
        ts = ts.replace(tzinfo=None)
        if cur and cur[0] == u and (ts - cur[3]).total_seconds() <= 300:
            cur[2] += 1
            cur[3] = ts
        else:
            if cur:
                want.append((cur[0], cur[1], cur[2]))
            cur = [u, ts, 1, ts]
    if cur:
        want.append((cur[0], cur[1], cur[2]))
    assert got == sorted(want)


def test_workflow_stream_equals_batch(spark, odd, fresh):
    got = {(r["object_type"], r["command_id"]): (r["accepted"], r["status_after"])
           for r in WS.stream_workflow(spark, odd, root=fresh).collect()}
    want = {("PORTFOLIO", r["command_id"]): (r["accepted"], r["status_after"])
            for r in WF.portfolio_commands(spark, odd, write=False).collect()}
    want.update({("ORDER", r["command_id"]): (r["accepted"], r["status_after"])
                 for r in WF.order_commands(spark, odd, write=False).collect()})
    assert got == want


def _delivered(data_dir, folder, name, parts):
    """A copy of ``data_dir`` in which ``parts``, in this order, are the delivered files of one table."""
    for table in os.listdir(data_dir):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(data_dir, table), folder / table)
    out = folder / f"{name}.parquet"
    out.mkdir()
    for i, part in enumerate(parts):
        path = out / f"part-{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 60,) * 2)
    return str(folder)


def test_workflow_state_carries_over_between_batches(spark, odd, tmp_path):
    commands = pq.read_table(os.path.join(odd, "workflow_commands.parquet"))
    seq = commands["seq"].to_numpy()
    middle = int(np.median(seq))
    data_dir = _delivered(odd, tmp_path, "workflow_commands",
                          [commands.filter(seq <= middle), commands.filter(seq == middle + 1),
                           commands.filter(seq > middle + 1)])
    out = WS.stream_workflow(spark, data_dir, root=str(tmp_path / "run"), files_per_batch=1)
    assert out.select("batch_id").distinct().count() == 3
    assert _bag(out.select("command_id", "accepted", "status_after")) == _bag(
        WF.portfolio_commands(spark, odd, write=False)
        .unionByName(WF.order_commands(spark, odd, write=False)).select("command_id", "accepted", "status_after"))


def _events(rows):
    """Made-up audit events: (id, minutes after a fixed time)."""
    start = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    return pa.table({"id": [r[0] for r in rows],
                     "ts": pa.array([start + dt.timedelta(minutes=r[1]) for r in rows], pa.timestamp("us", "UTC")),
                     "username": ["ann"] * len(rows), "action": ["DELETE"] * len(rows)})


def test_late_first_deliveries_are_kept_and_repeats_dropped(spark, tmp_path):
    year = 365 * 24 * 60
    (tmp_path / "in").mkdir()
    data_dir = _delivered(str(tmp_path / "in"), tmp_path, "audit_trail",
                          [_events([("a", year), ("a", year)]), _events([("b", 0), ("a", year)]),
                           _events([("b", 0), ("c", 1)])])
    for _ in range(2):
        out = S.stream_dedup_audit(spark, data_dir, root=str(tmp_path / "run"), files_per_batch=1)
        assert sorted(r["id"] for r in out.collect()) == ["a", "b", "c"]


def test_alert_goes_out_at_the_threshold_and_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    data_dir = _delivered(str(tmp_path / "in"), tmp_path, "audit_trail",
                          [_events([("a", 5), ("b", 5)]), _events([("b", 5), ("c", 6)]), _events([("d", 7)])])
    for _ in range(2):
        out = S.stream_mass_delete_alerts(spark, data_dir, 3, root=str(tmp_path / "run"), files_per_batch=1)
        assert [r["deletes"] for r in out.collect()] == [4, 4]
    alerts = CommittedStore(spark, str(tmp_path / "run" / "mass_delete_alerts_3" / "alerts"))
    assert [r["deletes"] for r in alerts.read_flat(out.schema).collect()] == [3, 3]
    assert alerts.read_batch("000000000001").count() == 2


def test_search_covers_events_of_every_source(spark, odd, tmp_path):
    data_dir = _delivered(odd, tmp_path, "change_history", [])
    A.audit_events_from_commands(spark, data_dir)
    A.audit_from_requests(spark, data_dir)
    A.export_audit_csv(spark, data_dir)
    C.field_value_purge(spark, data_dir)
    C.field_value_upsert(spark, data_dir)
    WF.order_commands(spark, data_dir)
    S.stream_request_audit(spark, data_dir, root=str(tmp_path / "run"))
    events = appended_events(spark, data_dir)
    assert events.where("id IS NULL OR action IS NULL").count() == 0
    assert events.count() == events.select("id").distinct().count()
    found = {r["id"].split("-")[0] for r in A.audit_search(spark, data_dir, with_appended=True)
             .join(events.select("id"), "id", "left_semi").collect()}
    assert found == {"command", "request", "export", "cf", "order_commands"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unaudited_commands_match_sql(spark, request, which, fresh):
    d = request.getfixturevalue(which)
    root = f"{fresh}/{which}"
    assert_same(S.stream_unaudited_commands(spark, d, root=root), duck(d), S.UNAUDITED_COMMANDS_SQL)
    # a restart finds nothing new and reports the same
    assert_same(S.stream_unaudited_commands(spark, d, root=root), duck(d), S.UNAUDITED_COMMANDS_SQL)


def _deliver(spark, folder, table, rows):
    """One more file of rows (dicts) in a table's folder; other columns stay NULL."""
    schema = S.SCHEMAS[table]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("commands_first", [True, False])
def test_confirmation_may_come_in_a_later_run(spark, tmp_path, commands_first):
    at, folder, root = dt.datetime(2025, 5, 1, 12), str(tmp_path / "in"), str(tmp_path / "out")

    def minutes(n):
        return at + dt.timedelta(minutes=n)

    commands = [{"command_id": n, "object_type": "ORDER", "object_id": f"o{n}", "action": "APPROVE", "ts": at}
                for n in range(5)]
    # in time, at the last moment, too late, too early; the last command has no event
    events = [{"id": f"e{n}", "object_id": f"o{n}", "action": "APPROVE", "ts": minutes(m)}
              for n, m in enumerate((5, 60, 61, -1))] * 2
    deliveries = [("workflow_commands", commands), ("audit_trail", events)]
    first, second = deliveries if commands_first else deliveries[::-1]
    _deliver(spark, folder, *first)
    _deliver(spark, folder, second[0], [])
    S.stream_unaudited_commands(spark, folder, root=root).count()
    _deliver(spark, folder, *second)
    # much later rows close the windows, so what was waiting is reported for good
    _deliver(spark, folder, "workflow_commands", [commands[0] | {"command_id": 9, "ts": minutes(99999)}])
    _deliver(spark, folder, "audit_trail", [events[0] | {"ts": minutes(99999)}])
    for _ in range(2):
        got = S.stream_unaudited_commands(spark, folder, root=root)
        assert sorted(r.command_id for r in got.collect()) == [2, 3, 4]


def test_bursts_join_across_slots(spark):
    pick, start = random.Random(1), dt.datetime(2025, 1, 1)
    times = {u: sorted({start + dt.timedelta(seconds=pick.randrange(90000)) for _ in range(300)}) for u in "ab"}
    want = []
    for u, line in times.items():
        for t in line:
            if want and want[-1][0] == u and t - want[-1][2] <= dt.timedelta(minutes=5):
                want[-1][2:] = [t, want[-1][3] + 1]
            else:
                want.append([u, t, t, 1])
    df = spark.createDataFrame([(u, t) for u in times for t in times[u]], "username string, ts timestamp")
    slots = df.groupBy("username", F.window("ts", "5 minutes").start.alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("attempts"))
    got = S.join_bursts(slots, "5 minutes").collect()
    assert sorted([r.username, r.session_start, r.session_end - dt.timedelta(minutes=5), r.attempts]
                  for r in got) == sorted(want)
