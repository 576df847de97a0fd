import datetime as dt
import random
from decimal import Decimal

import pytest

from deskbook.operators import temporal as T
from deskbook.operators import valuation as V
from deskbook.plans import valuation as P
from tests.oracle import assert_same, duck, rows_of

JOBS = [
    (P.fill_positions, P.FILL_POSITIONS_SQL),
    (P.realized_profit, P.REALIZED_PROFIT_SQL),
    (P.portfolio_value_history, P.PORTFOLIO_VALUE_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_as_of_join_matches_a_scan_of_all_versions(spark):
    pick, start = random.Random(7), dt.datetime(2025, 1, 1)

    def moment():
        return start + dt.timedelta(hours=pick.randrange(24 * 150))

    versions = [(pick.choice("ab"), moment(), n) for n in range(60)] + [("c", None, 1), (None, start, 2)]
    versions += versions[:5]
    rows = [(n, pick.choice("abbbbc"), moment()) for n in range(400)]
    # a row at the very start of a version, one without a key and one without a time
    rows += [(400, versions[0][0], versions[0][1]), (401, None, start), (402, "a", None)]
    got = T.as_of_join(spark.createDataFrame(rows, "n int, k string, at timestamp"),
                       spark.createDataFrame(versions, "k string, since timestamp, v int"),
                       ["k"], "at", "since", ["v"], "found")

    def valid(key, at):
        fits = [(s, v) for k, s, v in versions if k is not None and k == key and s and at and s <= at]
        return max(fits)[1] if fits else None

    assert {r.n: r.found and r.found.v for r in got.collect()} == {n: valid(k, at) for n, k, at in rows}


def test_points_outside_intervals_match_a_scan(spark):
    pick, start = random.Random(3), dt.datetime(2025, 1, 15)

    def day(n):
        return start + dt.timedelta(days=n)

    spans = [(k, day(a), None if b > 170 else day(b)) for k in "abc"
             for a, b in [(pick.randrange(-60, 180), pick.randrange(-60, 200)) for _ in range(4)]]
    points = [(n, pick.choice("aaaabcd"), day(pick.randrange(180))) for n in range(300)]
    # both ends belong to the interval
    points += [(300 + n, k, t) for n, (k, a, b) in enumerate(spans) for t in (a, b) if t]
    points += [(900, None, start)]
    got = T.outside_intervals(spark.createDataFrame(points, "n int, k string, at timestamp"),
                              spark.createDataFrame(spans + spans[:2], "k string, a timestamp, b timestamp"),
                              "k", "at", "a", "b")
    want = [p for p in points if not any(k == p[1] and a <= p[2] and (b is None or p[2] <= b) for k, a, b in spans)]
    assert sorted(rows_of(got), key=repr) == sorted(want, key=repr)


def _share_by_share(trades):
    """Pairs the k-th share bought with the k-th share sold."""
    shares = {}
    for _, p, s, side, n, price, _ in sorted(trades, key=lambda t: (t[6], t[0])):
        shares.setdefault((p, s), {"BUY": [], "SELL": []})[side] += [price] * n
    return {k: (len(v["BUY"]) - len(v["SELL"]), sum(b - a for a, b in zip(v["BUY"], v["SELL"])))
            for k, v in shares.items()}


def test_realized_profit_matches_single_shares(spark):
    pick, start = random.Random(5), dt.datetime(2025, 3, 1, 9)
    trades = [(f"t{n:03d}", 1 if n % 3 else 2, pick.choice("XXXY"), pick.choice(["BUY", "SELL"]), pick.randint(1, 9),
               Decimal(pick.randrange(100, 999)) / 100, start + dt.timedelta(minutes=pick.randrange(600)))
              for n in range(200)]
    fills = [(t[0], f"o{t[1]}", t[2], t[3], t[4], t[5], t[6]) for t in trades]
    fills += fills[:3] + [("late", "o1", "X", "SELL", 5, Decimal(1), dt.datetime(2026, 1, 1)),
                          ("none", "o1", "X", "SELL", 0, Decimal(1), start), ("lost", "o9", "X", "BUY", 5, Decimal(1), start)]
    snapshots = [(1, "X", dt.date(2025, 4, 1), Decimal("2.50"))] * 2 + [(7, "Z", dt.date(2025, 4, 1), Decimal(1))]
    got = V.realized_profit(
        spark.createDataFrame(fills, "trade_id string, order_id string, symbol string, side string, quantity int, "
                                     "price decimal(12,2), executed_at timestamp"),
        spark.createDataFrame([("o1", 1), ("o2", 2), ("o9", None)], "order_id string, portfolio_id bigint"),
        spark.createDataFrame(snapshots, "portfolio_id bigint, symbol string, snapshot_date date, "
                                         "realized_pnl decimal(15,2)"), dt.date(2025, 12, 31))
    found = {(r.portfolio_id, r.symbol): (r.open_quantity, r.realized) for r in got.collect()}
    assert found.pop((7, "Z")) == (0, 0)
    assert found == _share_by_share(trades)
    assert {r.portfolio_id: r.recorded for r in got.where("symbol IN ('X', 'Z')").collect()} == {
        1: Decimal("2.50"), 2: 0, 7: 1}
