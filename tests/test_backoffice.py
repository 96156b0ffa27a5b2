"""Ledger, dispatch queue and idle stock against SQL."""

from hirestack.plans import backoffice as bo
from hirestack.plans.params import AS_OF
from tests.compare import assert_same_rows


def test_ledger_summary(spark, sf_dir, duck):
    df = bo.ledger_summary(spark, sf_dir)
    assert_same_rows(df, duck, bo.LEDGER_SUMMARY_SQL)
    assert df.where("category = 'expense_stock'").count() > 0


def test_dispatch_queue(spark, sf_dir, duck):
    df = bo.dispatch_queue(spark, sf_dir)
    assert_same_rows(df, duck, bo.DISPATCH_QUEUE_SQL.format(as_of=AS_OF), ordered_by=["booking_id"])


def test_equipment_idle_days(spark, sf_dir, duck):
    assert_same_rows(bo.equipment_idle_days(spark, sf_dir), duck, bo.EQUIPMENT_IDLE_DAYS_SQL.format(as_of=AS_OF))


def test_operator_on_time_rate(spark, sf_dir, duck):
    df = bo.operator_on_time_rate(spark, sf_dir)
    assert_same_rows(df, duck, bo.OPERATOR_ON_TIME_RATE_SQL.format(zone=bo.LOCAL_ZONE))
    row = df.selectExpr("sum(deliveries) AS n", "sum(on_time_deliveries) AS k").first()
    assert 0 < row.k < row.n


def test_operator_on_time_rate_rules(spark):
    import datetime as dt
    from hirestack.sources.catalog import Tables
    from hirestack.sources.schema import SCHEMAS

    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    def booking(bid, op_id, start, deleted=None):
        return (bid, f"B{bid}", 1, 1, "completed", "fully_paid", dt.date(2024, 6, 1), start, "party", None, None,
                None, None, None, None, None, None, None, None, None, op_id, None, None, None, deleted, None, None)

    def change(cid, bid, op, status, at):
        return (cid, bid, op, status, None, None, None, at, at)

    # 10:00 local on 2024-06-01 is 08:00 UTC.
    t = Tables.of(
        spark,
        bookings=frame("bookings", [booking(1, 7, "10:00:00"), booking(2, 7, "10:00:00"), booking(3, 7, None),
                                       booking(4, 7, "10:00:00", dt.datetime(2024, 6, 2)), booking(5, 8, "bad")]),
        booking_changes=frame("booking_changes", [
            change(1, 1, "update", "in_delivery", dt.datetime(2024, 6, 1, 7, 0)),
            change(2, 1, "update", "in_delivery", dt.datetime(2024, 6, 1, 7, 0)),   # repeated copy
            change(3, 1, "update", "in_delivery", dt.datetime(2024, 6, 1, 9, 0)),   # later re-entry
            change(4, 2, "update", "in_delivery", dt.datetime(2024, 6, 1, 8, 30)),
            change(5, 3, "update", "in_delivery", dt.datetime(2024, 6, 1, 6, 0)),
            change(6, 4, "update", "in_delivery", dt.datetime(2024, 6, 1, 6, 0)),   # deleted booking
            change(7, 5, "delete", "in_delivery", dt.datetime(2024, 6, 1, 6, 0)),   # delete is no departure
        ]),
        operator_profiles=frame("operator_profiles", [
            (7, "E7", "Ann", "Lee", 1, "available", "full_time", None, None, None, None, None, None)]),
    )
    rows = {r.operator_id: r for r in bo.operator_on_time_rate(spark, t).collect()}
    assert set(rows) == {7}
    r = rows[7]
    assert (r.deliveries, r.timed_deliveries, r.on_time_deliveries) == (3, 2, 1)
    assert float(r.on_time_rate) == 0.5
    assert r.avg_lead_minutes == 15.0   # (+60 and -30 minutes) / 2


def test_deposit_ageing(spark, sf_dir, duck):
    df = bo.deposit_ageing(spark, sf_dir)
    assert_same_rows(df, duck, bo.DEPOSIT_AGEING_SQL.format(as_of=AS_OF))
    assert df.count() > 0
