"""GPS jobs against SQL, plus the history sink's partition layout."""

import os

import pytest

from hirestack.plans import fleet
from hirestack.session import source_key, work_dir
from tests.compare import assert_same_rows


def test_latest_operator_position(spark, sf_dir, duck):
    assert_same_rows(fleet.latest_operator_position(spark, sf_dir), duck, fleet.LATEST_OPERATOR_POSITION_SQL)


def test_operator_position_trail(spark, sf_dir, duck):
    df = fleet.operator_position_trail(spark, sf_dir)
    assert df.count() > 0
    sql = fleet.OPERATOR_POSITION_TRAIL_SQL.format(operator_id=fleet.TRAIL_OPERATOR, start=fleet.TRAIL_START,
                                                   end=fleet.TRAIL_END)
    assert_same_rows(df, duck, sql, ordered_by=["seq"])


def test_operator_distance_by_day(spark, sf_dir, duck):
    assert_same_rows(fleet.operator_distance_by_day(spark, sf_dir), duck, fleet.OPERATOR_DISTANCE_BY_DAY_SQL)


def test_operator_trip_sessions(spark, sf_dir, duck):
    assert_same_rows(fleet.operator_trip_sessions(spark, sf_dir), duck, fleet.OPERATOR_TRIP_SESSIONS_SQL)


@pytest.mark.parametrize("split", [False, True])   # plain window, range-split pieces
def test_trip_sessions_gap_edges(spark, split):
    import datetime as dt
    base = dt.datetime(2024, 1, 1, 23, 40)
    rows = [  # exactly 30 minutes does not split; a silence across midnight does
        (1, 1, base), (2, 1, base + dt.timedelta(minutes=30)), (3, 1, base + dt.timedelta(minutes=61)),
        (3, 1, base + dt.timedelta(minutes=61)), (4, 2, base),
    ]
    df = spark.createDataFrame(rows, "position_id long, operator_id long, recorded_at timestamp")
    got = sorted((r.operator_id, r.session_no, r.readings) for r in fleet.trip_sessions(df, split=split).collect())
    assert got == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]


def test_trip_sessions_split_path_matches_sql(spark, sf_dir, duck):
    from hirestack.sources.catalog import Tables
    positions = Tables(spark, sf_dir).operator_positions
    assert_same_rows(fleet.trip_sessions(positions, split=True), duck, fleet.OPERATOR_TRIP_SESSIONS_SQL)


def test_positions_history_sink(spark, sf_dir, duck):
    df = fleet.positions_history_sink(spark, sf_dir)
    assert_same_rows(df, duck, fleet.POSITIONS_HISTORY_SINK_SQL)
    first = df.count()
    again = fleet.positions_history_sink(spark, sf_dir)
    assert again.count() == first
    folders = os.listdir(work_dir(spark, "history", "operator_positions", source_key(sf_dir)))
    assert any(f.startswith("year_month=") for f in folders)
