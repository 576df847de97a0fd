import pytest

from deskbook.plans import valuation as P
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.holding_valuation, P.HOLDING_VALUATION_SQL),
    (P.portfolio_valuation, P.PORTFOLIO_VALUATION_SQL),
    (P.holding_totals, P.HOLDING_TOTALS_SQL),
    (P.positions_as_of, P.POSITIONS_AS_OF_SQL),
])
def test_valuation_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_snapshot_positions_rerun_replaces_date(spark, odd, tmp_path):
    path = str(tmp_path / "positions")
    first = P.snapshot_positions(spark, odd, positions_path=path).count()
    second = P.snapshot_positions(spark, odd, positions_path=path)
    assert first == second.count()
    assert spark.read.parquet(path).count() == second.count()
    assert_same(second, duck(odd), P.SNAPSHOT_POSITIONS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_symbol_exposure_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.symbol_exposure(spark, d), duck(d), P.SYMBOL_EXPOSURE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pnl_report_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.pnl_report(spark, d), duck(d), P.PNL_REPORT_SQL)


def test_snapshots_of_two_data_sets_stand_side_by_side(spark, sf001, odd):
    first, second = P.snapshot_positions(spark, sf001), P.snapshot_positions(spark, odd)
    assert_same(first, duck(sf001), P.SNAPSHOT_POSITIONS_SQL)
    assert_same(second, duck(odd), P.SNAPSHOT_POSITIONS_SQL)
