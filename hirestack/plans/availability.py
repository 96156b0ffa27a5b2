"""Set-based availability: conflicts are computed once and anti/left-joined to requests.

A conflict is a line item on a live booking (not deleted, not cancelled) for an
equipment item on an event date. Instead of asking per request whether such a
line exists (a nested query per row), every job derives the conflict set with
one join of lines to bookings, with the date predicate pushed into the scan,
and then joins requests to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import tables_of
from hirestack.operators.lookup import region_names


def conflicts(t, date_filter=None, distinct: bool = True) -> DataFrame:
    """(equipment_id, event_date, booking_id) held by live bookings, distinct unless ``distinct=False``.

    Semi and anti joins ignore repeats, so their callers skip the distinct and its shuffle.
    """
    b = t.bookings.where(F.col("deleted_at").isNull() & (F.col("status") != "cancelled"))
    if date_filter is not None:
        b = b.where(date_filter)
    lines = t.booking_line_items.select("booking_id", "equipment_id")
    held = lines.join(b.select("booking_id", "event_date"), "booking_id", "inner").select(
        "equipment_id", "event_date", "booking_id")
    return held.distinct() if distinct else held


def check_availability(spark: SparkSession, source, d: dt.date = AS_OF, requests: DataFrame | None = None) -> DataFrame:
    """Answer many (equipment_id, event_date, exclude_booking_id) requests at once.

    Requests default to every (equipment, date, booking) of the line items plus
    every equipment item on date ``d`` without exclusion. Conflicts are reduced
    to one row per (equipment, date) holding their count and smallest booking;
    a request is free when there is none, or the only one is its own booking.
    """
    t = tables_of(spark, source)
    if requests is None:
        from_lines = (
            t.booking_line_items.select("booking_id", "equipment_id")
            .join(t.bookings.select("booking_id", "event_date"), "booking_id")
            .select("equipment_id", "event_date", F.col("booking_id").alias("exclude_booking_id"))
        )
        on_day = t.equipment.select(
            "equipment_id", F.lit(d).alias("event_date"), F.lit(None).cast("bigint").alias("exclude_booking_id"))
        requests = from_lines.unionByName(on_day).distinct()
    per_slot = (
        conflicts(t)
        .groupBy("equipment_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n_conflicts"), F.min("booking_id").alias("only_booking"))
    )
    free = F.col("n_conflicts").isNull() | (
        (F.col("n_conflicts") == 1) & F.col("only_booking").eqNullSafe(F.col("exclude_booking_id"))
    )
    return requests.join(per_slot, ["equipment_id", "event_date"], "left").select(
        "equipment_id", "event_date", "exclude_booking_id", free.alias("is_available"))


CHECK_AVAILABILITY_SQL = """
WITH req AS (
  SELECT DISTINCT l.equipment_id, b.event_date, l.booking_id AS exclude_booking_id
  FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
  UNION
  SELECT equipment_id, DATE '{d}', NULL::BIGINT FROM equipment
)
SELECT r.equipment_id, r.event_date, r.exclude_booking_id,
       NOT EXISTS (
         SELECT 1 FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
         WHERE l.equipment_id = r.equipment_id AND b.event_date = r.event_date AND b.deleted_at IS NULL
           AND b.status <> 'cancelled' AND b.booking_id IS DISTINCT FROM r.exclude_booking_id
       ) AS is_available
FROM req r
"""


def available_equipment(spark: SparkSession, source, event_date: dt.date = AS_OF,
                        region_id: int | None = None, category_type: str | None = None) -> DataFrame:
    """Equipment free for hire on ``event_date``, optionally in one region and of one type, by name."""
    t = tables_of(spark, source)
    e = t.equipment.where((F.col("status") == "available") & F.col("deleted_at").isNull())
    if region_id is not None:
        e = e.where(F.col("region_id") == F.lit(region_id))
    if category_type is not None:
        e = e.where(F.col("category_type") == F.lit(category_type))
    busy = conflicts(t, F.col("event_date") == F.lit(event_date), distinct=False).select("equipment_id")
    regions = region_names(t.regions)
    return (
        e.join(busy, "equipment_id", "left_anti")
        .join(regions, "region_id", "left")
        .select("equipment_id", "asset_id", "name", F.col("category_type").alias("type"), "daily_rate",
                "condition", "region_name")
        .orderBy(F.col("name").asc_nulls_last())
    )


AVAILABLE_EQUIPMENT_SQL = """
SELECT e.equipment_id, e.asset_id, e.name, e.category_type AS type, e.daily_rate, e.condition, r.name AS region_name
FROM equipment e LEFT JOIN regions r ON r.region_id = e.region_id
WHERE e.status = 'available' AND e.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
                  WHERE l.equipment_id = e.equipment_id AND b.event_date = DATE '{d}'
                    AND b.deleted_at IS NULL AND b.status <> 'cancelled')
ORDER BY e.name
"""

CALENDAR_DAYS = 14


def availability_calendar(spark: SparkSession, source, start: dt.date = AS_OF,
                          end: dt.date = AS_OF + dt.timedelta(days=CALENDAR_DAYS - 1)) -> DataFrame:
    """Every hireable item for every day of [start, end], with the smallest booking holding it.

    Days are generated per item with ``explode(sequence(...))`` (no cross join);
    conflicts are restricted to the range in the scan and reduced to one row per
    (item, day) before the left join.
    """
    t = tables_of(spark, source)
    e = t.equipment.where((F.col("status") == "available") & F.col("deleted_at").isNull())
    grid = e.select("equipment_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    held = (
        conflicts(t, F.col("event_date").between(F.lit(start), F.lit(end)))
        .groupBy("equipment_id", F.col("event_date").alias("day"))
        .agg(F.min("booking_id").alias("booked_by"))
    )
    return grid.join(held, ["equipment_id", "day"], "left").select(
        "equipment_id", "day", F.col("booked_by").isNull().alias("is_available"), "booked_by")


AVAILABILITY_CALENDAR_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE AS day),
held AS (
  SELECT l.equipment_id, b.event_date AS day, MIN(b.booking_id) AS booked_by
  FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
  WHERE b.deleted_at IS NULL AND b.status <> 'cancelled'
  GROUP BY 1, 2
)
SELECT e.equipment_id, d.day, h.booked_by IS NULL AS is_available, h.booked_by
FROM equipment e CROSS JOIN days d
LEFT JOIN held h ON h.equipment_id = e.equipment_id AND h.day = d.day
WHERE e.status = 'available' AND e.deleted_at IS NULL
"""


def available_by_region(spark: SparkSession, source) -> DataFrame:
    """Live equipment counted by region, category and status as stored."""
    t = tables_of(spark, source)
    regions = region_names(t.regions)
    return (
        t.equipment.where(F.col("deleted_at").isNull())
        .groupBy("region_id", "category_type", "status")
        .agg(F.count(F.lit(1)).alias("equipment_count"))
        .join(regions, "region_id", "left")
        .select("region_id", "region_name", "category_type", "status", "equipment_count")
    )


AVAILABLE_BY_REGION_SQL = """
SELECT e.region_id, r.name AS region_name, e.category_type, e.status, COUNT(*) AS equipment_count
FROM equipment e LEFT JOIN regions r ON r.region_id = e.region_id
WHERE e.deleted_at IS NULL
GROUP BY e.region_id, r.name, e.category_type, e.status
"""


def equipment_double_bookings(spark: SparkSession, source) -> DataFrame:
    """(equipment, event date) slots held by two or more distinct live bookings, with their ids."""
    t = tables_of(spark, source)
    return (
        conflicts(t)
        .groupBy("equipment_id", "event_date")
        .agg(F.count(F.lit(1)).alias("booking_count"), F.sort_array(F.collect_list("booking_id")).alias("booking_ids"))
        .where(F.col("booking_count") >= 2)
    )


EQUIPMENT_DOUBLE_BOOKINGS_SQL = """
SELECT l.equipment_id, b.event_date, COUNT(DISTINCT b.booking_id) AS booking_count,
       list_sort(list(DISTINCT b.booking_id)) AS booking_ids
FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
WHERE b.deleted_at IS NULL AND b.status <> 'cancelled'
GROUP BY 1, 2
HAVING COUNT(DISTINCT b.booking_id) >= 2
"""
