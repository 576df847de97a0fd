import datetime as dt

from pyspark.sql import functions as F

from deskbook.functions.columns import value_text
from deskbook.operators import access as A
from deskbook.operators import fields as C
from deskbook.operators import reference as R
from deskbook.operators import relational as L


def test_paginate_clamps_pages(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(1, 61)], "id int, g int")
    order = [F.col("g").desc(), F.col("id")]
    full = sorted([(i, i % 7) for i in range(1, 61)], key=lambda r: (-r[1], r[0]))
    for page, want_page in (("2", 2), ("x", 1), ("0", 3), ("99", 3), (" 3 ", 3)):
        rows = L.paginate(df, order, page, 25).collect()
        assert all(r["page"] == want_page and r["pages"] == 3 for r in rows)
        start = (want_page - 1) * 25
        assert [(r["id"], r["g"]) for r in rows] == full[start:start + 25]
        assert [r["position"] for r in rows] == list(range(start + 1, start + 1 + len(rows)))


def test_paginate_deep_pages_use_global_positions(spark, monkeypatch):
    monkeypatch.setattr(L, "TOP_K_PAGE_ROWS", 30)
    df = spark.createDataFrame([(i, i % 7) for i in range(1, 61)], "id int, g int")
    order = [F.col("g").desc(), F.col("id")]
    full = sorted([(i, i % 7) for i in range(1, 61)], key=lambda r: (-r[1], r[0]))
    for page, want_page in (("1", 1), ("2", 2), ("3", 3)):
        rows = L.paginate(df, order, page, 25).collect()
        start = (want_page - 1) * 25
        assert [(r["id"], r["g"]) for r in rows] == full[start:start + 25]
        assert [r["position"] for r in rows] == list(range(start + 1, start + 1 + len(rows)))


def test_paginate_empty_frame_has_one_page(spark):
    df = spark.createDataFrame([], "id int")
    assert L.paginate(df, [F.col("id")], "5").count() == 0


def test_search_and_facet_literal_percent(spark):
    rows = [("a", "50% off", "X"), ("b", "500 off", "X"), ("c", None, "X"), ("d", "50% off", "Y")]
    df = spark.createDataFrame(rows, "k string, text string, f string")
    got = [r["k"] for r in L.search_and_facet(df, ["text"], "0%", {"f": "X", "g": ""})
           .orderBy("k").collect()]
    assert got == ["a"]
    assert L.search_and_facet(df, ["text"], None, {"f": None}).count() == 4


def test_date_drilldown_matches_python(spark):
    ts = [dt.datetime(2025, 1, 1, 5), dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 2, 3, 1),
          dt.datetime(2024, 12, 31, 23), None]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = {(r["unit"], r["period_start"]): r["rows"] for r in L.date_drilldown(df, "ts").collect()}
    want = {}
    for t in ts:
        if t is None:
            continue
        d = t.date()
        for unit, start in (("year", d.replace(month=1, day=1)), ("month", d.replace(day=1)),
                            ("day", d)):
            want[(unit, start)] = want.get((unit, start), 0) + 1
    assert got == want


def test_upsert_modes(spark):
    cur = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    inc = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new")], "k int, v string")
    upd = {r["k"]: r["v"] for r in L.upsert(cur, inc, ["k"], "update").collect()}
    keep = {r["k"]: r["v"] for r in L.upsert(cur, inc, ["k"], "keep").collect()}
    assert upd == {1: "old", 2: "new", 3: "new"}
    assert keep == {1: "old", 2: "old", 3: "new"}
    assert L.upsert(cur, inc, ["k"], "update").count() == 3


def test_typed_values_round_trip(spark):
    defs = spark.createDataFrame(
        [(1, "NUMBER"), (2, "DATE"), (3, "DATETIME"), (4, "BOOLEAN"), (5, "TEXT"),
         (6, "MULTI_SELECT"), (7, "DROPDOWN")], "udf_id bigint, field_type string")
    raw = [(1, "75.500000"), (2, "2025-03-04"), (3, "2025-03-04 05:06:07"), (4, "True"),
           (4, "False"), (5, "hello"), (6, '["a","b"]'), (7, "opt")]
    df = spark.createDataFrame([(u, "PORTFOLIO", i, v) for i, (u, v) in enumerate(raw)],
                               "udf_id bigint, entity_type string, entity_id bigint, raw string")
    enc = C.set_typed_value(df, defs)
    back = {r["entity_id"]: r["v"] for r in enc.select("entity_id", value_text().alias("v")).collect()}
    assert back == {i: v for i, (u, v) in enumerate(raw)}


def test_typed_values_bad_input_is_null_not_an_error(spark):
    defs = spark.createDataFrame([(1, "NUMBER"), (2, "DATE"), (5, "TEXT"), (4, "BOOLEAN")],
                                 "udf_id bigint, field_type string")
    raw = [(1, "abc"), (2, "2025-02-30"), (5, ""), (4, " no "), (9, "unknown field")]
    df = spark.createDataFrame([(u, "PORTFOLIO", i, v) for i, (u, v) in enumerate(raw)],
                               "udf_id bigint, entity_type string, entity_id bigint, raw string")
    rows = {r["entity_id"]: r for r in C.set_typed_value(df, defs).collect()}
    assert rows[0]["value_number"] is None and rows[1]["value_date"] is None
    assert rows[2]["value_text"] is None and rows[3]["value_boolean"] is False
    assert rows[4]["value_text"] == "unknown field"


def test_parse_options_and_single_default(spark):
    df = spark.createDataFrame([(" a, b ,,c ,",)], "t string")
    assert df.select(C.parse_options(F.col("t")).alias("o")).first()["o"] == ["a", "b", "c"]
    f = spark.createDataFrame(
        [("S", "x", True, dt.datetime(2025, 1, 1)), ("S", "y", True, dt.datetime(2025, 2, 1)),
         ("S", "z", False, dt.datetime(2025, 3, 1)), ("T", "w", True, None)],
        "subtype string, code string, is_default boolean, updated_at timestamp")
    got = {r["code"]: r["is_default"] for r in C.enforce_single_default(f).collect()}
    assert got == {"x": False, "y": True, "z": False, "w": True}


def test_permission_and_role_checks_match_brute_force(spark, sf001):
    users = spark.read.parquet(f"{sf001}/desk_users.parquet")
    members = spark.read.parquet(f"{sf001}/group_members.parquet")
    rights = spark.read.parquet(f"{sf001}/group_rights.parquet")
    held = {}
    for r in A.effective_permissions(members, rights).collect():
        held.setdefault(r["user_id"], set()).add(r["code"])
    uids = [r["user_id"] for r in users.collect()]
    got = {r["user_id"]: r["allowed"]
           for r in A.has_any_permission(users, members, rights, ["approve_order", "view_report"])
           .collect()}
    assert got == {u: bool(held.get(u, set()) & {"approve_order", "view_report"}) for u in uids}
    assert not any(r["allowed"] for r in A.has_any_permission(users, members, rights, []).collect())
    checkers = {r["user_id"] for r in A.active_memberships(members)
                .where("group_name = 'Checkers'").collect()}
    got = {r["user_id"]: r["allowed"] for r in A.has_any_role(users, members, ["Checkers", "Checkers"]).collect()}
    assert got == {u: u in checkers for u in uids}
    assert not any(r["allowed"] for r in A.has_any_role(users, members, []).collect())


def test_text_helpers(spark):
    df = spark.createDataFrame([("Alpha Beta (AB) x", "abcdefghij"), (None, "")],
                               "a string, b string")
    r = df.select(L.text_before_paren(F.col("a")).alias("p"),
                  L.truncate_text(F.col("b"), 5).alias("t"),
                  L.truncate_words(F.col("a"), 2).alias("w"),
                  L.default_dash(F.col("b")).alias("d")).collect()
    assert (r[0]["p"], r[0]["t"], r[0]["w"], r[0]["d"]) == ("Alpha Beta", "abcde...",
                                                            "Alpha Beta", "abcdefghij")
    assert r[1]["d"] == "-" and r[1]["t"] == ""


def test_reference_lookups(spark, sf001):
    nation = spark.read.parquet(f"{sf001}/nation.parquet")
    region = spark.read.parquet(f"{sf001}/region.parquet")
    assert R.country_by_code(nation, region, "7").count() == 1
    assert R.country_by_code(nation, region, "zz").count() == 0
    st = spark.createDataFrame([("B", " 20250101"), ("B", "20250101"), ("B", "bad"), ("", "20250102"),
                                (None, "20250103"), ("A", "20241231"), ("C", "20250230")],
                               "code string, holiday_date string").withColumn("kind", F.lit("HOLIDAY"))
    days = {"A": (2024, [dt.date(2024, 12, 31)]), "B": (2025, [dt.date(2025, 1, 1)]), "C": (None, [])}
    assert {r[0]: (r[1], r[2]) for r in R.calendar_years(st).collect()} == days
    assert [r[0] for r in R.calendar_years(st, year=2025).collect()] == ["B"]
    assert [r[0] for r in R.calendar_years(st, label="C").collect()] == ["C"]
    assert R.calendar_years(st, label="C", year=2025).count() == 0


def test_next_in_sequence_matches_lead_across_buckets(spark):
    from deskbook.functions.ordering import next_in_sequence
    base = dt.datetime(2025, 1, 1)
    # one hot key spread over many minutes, ties on ts, and a key with a single row
    rows = [("A", base + dt.timedelta(seconds=17 * i), f"i{i:03d}", i) for i in range(200)]
    rows += [("A", base + dt.timedelta(seconds=17 * 50), "i050b", 999), ("B", base, "x", 1),
             (None, base, "n1", 5), (None, base + dt.timedelta(minutes=3), "n2", 6)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v int")
    got = {r["id"]: (r["next_v"], r["next_ts"]) for r in
           next_in_sequence(df, ["k"], "ts", "id", ["v", "ts"]).collect()}
    want = {}
    for k in ("A", "B", None):
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[a[2]] = (b[3], b[1]) if b else (None, None)
    assert got == want
