"""Published versions, table streams over both file layouts, and rows that used to be missed."""

import datetime as dt

import pytest

from hirestack.plans import models
from hirestack.sources.sinks import publish, published


def test_an_earlier_version_stays_readable(spark):
    first = publish(spark.range(3), "tests", "versions")
    second = publish(spark.range(5), "tests", "versions")
    assert (first.count(), second.count(), published(spark, "tests", "versions").count()) == (3, 5, 5)
    with pytest.raises(Exception):
        publish(spark.range(2).selectExpr("raise_error('made to fail') AS x"), "tests", "versions")
    assert published(spark, "tests", "versions").count() == 5


def test_demand_of_the_unknown_region_is_forecast(spark):
    monday = dt.date(2025, 3, 3)
    counts = spark.createDataFrame([(None, monday - dt.timedelta(weeks=k), 16) for k in range(8)], "region_id long, week_start date, bookings long")
    assert {r.forecast for r in models.moving_average_forecast(counts, monday).collect()} == {16.0}
