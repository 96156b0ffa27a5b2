"""Availability jobs against SQL over the same tables, plus plan shape."""

import datetime as dt

from hirestack.plans import availability as av
from hirestack.plans.params import AS_OF
from tests.compare import assert_same_rows


def test_check_availability(spark, sf_dir, duck):
    df = av.check_availability(spark, sf_dir)
    assert_same_rows(df, duck, av.CHECK_AVAILABILITY_SQL.format(d=AS_OF))


def test_available_equipment(spark, sf_dir, duck):
    df = av.available_equipment(spark, sf_dir)
    assert_same_rows(df, duck, av.AVAILABLE_EQUIPMENT_SQL.format(d=AS_OF), ordered_by=["name"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan


def test_available_equipment_filters(spark, sf_dir):
    all_rows = av.available_equipment(spark, sf_dir).collect()
    some = av.available_equipment(spark, sf_dir, category_type="generator").collect()
    assert {r.equipment_id for r in some} <= {r.equipment_id for r in all_rows}
    assert all(r.type == "generator" for r in some)


def test_availability_calendar(spark, sf_dir, duck):
    end = AS_OF + dt.timedelta(days=av.CALENDAR_DAYS - 1)
    df = av.availability_calendar(spark, sf_dir)
    assert_same_rows(df, duck, av.AVAILABILITY_CALENDAR_SQL.format(start=AS_OF, end=end))


def test_available_by_region(spark, sf_dir, duck):
    assert_same_rows(av.available_by_region(spark, sf_dir), duck, av.AVAILABLE_BY_REGION_SQL)


def test_equipment_double_bookings(spark, sf_dir, duck):
    assert_same_rows(av.equipment_double_bookings(spark, sf_dir), duck, av.EQUIPMENT_DOUBLE_BOOKINGS_SQL)
