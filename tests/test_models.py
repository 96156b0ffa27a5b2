"""Cancellation model hold-out quality and forecast shape."""

import datetime as dt

from pyspark.sql import functions as F

from hirestack.plans import models
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import SCHEMAS


def test_cancellation_risk_model(spark, sf_dir):
    df = models.cancellation_risk_model(spark, sf_dir)
    rows = df.collect()
    b = spark.read.parquet(f"{sf_dir}/bookings.parquet").where(
        "deleted_at IS NULL AND status NOT IN ('completed', 'cancelled')")
    assert {r.booking_id for r in rows} == {r.booking_id for r in b.select("booking_id").collect()}
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    assert 0 <= models.holdout_auc(spark) <= 1
    decided = spark.read.parquet(f"{sf_dir}/bookings.parquet").where("deleted_at IS NULL AND status IN ('completed', 'cancelled')")
    share = decided.selectExpr("avg(cast(status = 'cancelled' AS int))").first()[0]
    assert abs(sum(r.cancel_probability for r in rows) / len(rows) - share) < 0.05


def test_payments_after_the_booking_leave_the_features_unchanged(spark, sf_dir):
    t = Tables(spark, sf_dir)
    later = t.with_table("payments", t.payments.limit(0)).with_table("bookings", t.bookings.withColumn("deposit_paid", F.col("total_amount")))
    assert models.booking_features(t).exceptAll(models.booking_features(later)).isEmpty()


def test_weekly_demand_forecast(spark, sf_dir):
    df = models.weekly_demand_forecast(spark, sf_dir)
    rows = df.collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == models.HORIZON_WEEKS
    assert all(w.weekday() == 0 for w in weeks)
    assert all(r.forecast >= 0 for r in rows)
    regions = {r.region_id for r in rows}
    assert len(rows) == len(regions) * models.HORIZON_WEEKS


def test_forecast_starts_after_the_last_fully_booked_week(spark):
    made = [dt.datetime(2024, 3, 3, 9), dt.datetime(2024, 3, 6, 9)]  # a Sunday and the Wednesday after it
    rows = [{"booking_id": i, "region_id": 1, "status": "confirmed", "event_date": dt.date(2024, 2, 26 + i), "created_at": at} for i, at in enumerate(made)]
    for count, first in ((1, dt.date(2024, 2, 26)), (2, dt.date(2024, 3, 4))):
        history = spark.createDataFrame([{**rows[0], "event_date": dt.date(2024, 2, 19)}, *rows[:count]], SCHEMAS["bookings"])
        weeks = [r.week_start for r in models.weekly_demand_forecast(spark, Tables.of(spark, bookings=history)).collect()]
        assert min(weeks) == first


def test_moving_average_known_series(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(1, monday + dt.timedelta(weeks=i), 4) for i in range(8)] + [(2, monday + dt.timedelta(weeks=7), 8)]
    counts = spark.createDataFrame(rows, "region_id long, week_start date, bookings long")
    out = {(r.region_id, r.week_start): r.forecast
           for r in models.moving_average_forecast(counts, monday + dt.timedelta(weeks=7)).collect()}
    assert out[(1, monday + dt.timedelta(weeks=8))] == 4.0
    assert out[(2, monday + dt.timedelta(weeks=11))] == 1.0
    assert len(out) == 8
