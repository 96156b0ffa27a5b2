"""Settled invoices, service days, dispatch plans and refreshed rows, against SQL, stated rules and full runs."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from hirestack.plans import changed_rows, planning, settlement
from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import SCHEMAS
from hirestack.sources.sinks import current_path
from tests.compare import assert_same_rows


def test_settle_invoices(spark, sf_dir, duck):
    assert_same_rows(settlement.settle_invoices(spark, sf_dir), duck, settlement.SETTLE_INVOICES_SQL)


def test_refunds_reopen_invoices(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    invoices = spark.createDataFrame([
        {"invoice_id": i, "booking_id": 1, "total_amount": D(100), "is_paid": False, "created_at": day(1)} for i in (1, 2)], SCHEMAS["invoices"])
    payments = [(1, day(2), 100), (2, day(3), -50), (3, day(4), 50), (4, day(4), 60)]
    payments = spark.createDataFrame([{
        "payment_id": i, "booking_id": 1, "amount": D(n), "currency": " zar", "is_confirmed": True, "created_at": at} for i, at, n in payments], SCHEMAS["payments"])
    rows = settlement.settle_invoices(spark, Tables.of(spark, invoices=invoices, payments=payments)).orderBy("invoice_id").collect()
    assert [tuple(r) for r in rows] == [(1, D(100), True, day(4), True), (2, D(60), False, None, False)]


def test_schedule_services(spark, sf_dir, duck):
    assert_same_rows(planning.schedule_services(spark, sf_dir), duck, planning.SCHEDULE_SERVICES_SQL.format(as_of=AS_OF.isoformat()))


def assert_evenly_shared(plan, t):
    regions = {r.booking_id: r.region_id for r in t.bookings.select("booking_id", "region_id").collect()}
    ready = {}
    for o in t.operator_profiles.collect():
        if o.current_status != "on_leave" and o.region_id is not None:
            ready.setdefault(o.region_id, set()).add(o.operator_id)
    load = Counter((r.event_date, r.operator_id) for r in plan)
    for r in plan:
        team = ready.get(regions[r.booking_id], set())
        if r.is_new:
            assert r.operator_id in team and load[r.event_date, r.operator_id] <= 1 + min(load[r.event_date, o] for o in team)
        else:
            assert r.operator_id is not None or not team


def test_plan_dispatch(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = planning.plan_dispatch(spark, t).collect()
    wanted = t.bookings.where("deleted_at IS NULL AND status IN ('confirmed', 'scheduled')").where(f"event_date >= DATE '{AS_OF}'")
    kept = {r.booking_id: r.assigned_operator_id for r in wanted.collect()}
    assert len(plan) == len(kept) and all(kept[r.booking_id] in (None, r.operator_id) and r.is_new <= (kept[r.booking_id] is None) for r in plan)
    assert_evenly_shared(plan, t)


def test_uneven_loads_are_levelled(spark):
    operators = [{"operator_id": i, "region_id": 1 + i // 5, "current_status": "on_leave" if i == 4 else "available"} for i in range(8)]
    held = [0] * 5 + [1] * 2 + [4] * 9 + [5]
    booking = lambda i, day, operator, region: {
        "booking_id": i, "region_id": region, "status": "confirmed", "event_date": AS_OF + dt.timedelta(days=day), "assigned_operator_id": operator}
    rows = [booking(i, 0, o, None) for i, o in enumerate(held)] + [booking(100 + i, i % 2, None, 1 + (i % 7 == 0)) for i in range(15)] + [booking(200, 0, None, 9), booking(201, 0, None, None)]
    t = Tables.of(spark, bookings=spark.createDataFrame(rows, SCHEMAS["bookings"]), operator_profiles=spark.createDataFrame(operators, SCHEMAS["operator_profiles"]))
    plan = planning.plan_dispatch(spark, t).collect()
    assert len(plan) == len(rows) and sum(r.is_new for r in plan) == 15
    assert_evenly_shared(plan, t)


def test_refreshed_rows_equal_a_full_run(spark, sf_dir, duck):
    for since in (dt.datetime(2025, 6, 1), changed_rows.SINCE):
        changed = changed_rows.refresh_changed_rows(spark, sf_dir, since)
        assert changed.count() > 0
        assert_same_rows(changed, duck, changed_rows.CHANGED_ROWS_SQL.format(since=since.isoformat(sep=" ")))
    folder, whole = current_path(spark, "refreshed"), changed_rows.derive(Tables(spark, sf_dir))
    for table, rows in whole.items():
        found = spark.read.parquet(f"{folder}/{table}").select(*rows.columns)
        assert found.count() == rows.count() and found.exceptAll(rows).isEmpty()
