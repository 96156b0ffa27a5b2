"""Plans for the days ahead: operators for deliveries, and days for servicing equipment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.operators.neighbours import with_neighbours
from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish


def shared_evenly(groups: DataFrame, helpers: DataFrame) -> DataFrame:
    """How many new jobs each helper gets, so that all end up with loads as equal as can be.

    ``groups``: (team, day, jobs); ``helpers``: (team, day, helper, load), one row for each helper who may work that day. Returns (team, day, helper, quota, before),
    ``before`` being the jobs given to helpers ahead of this one. The least busy helpers are filled up to a common level, like
    water in a tank with an uneven floor; no job is given out one by one.
    """
    order = Window.partitionBy("team", "day").orderBy("load", "helper")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ranked = helpers.join(groups, ["team", "day"]).withColumn("rank", F.row_number().over(order)).withColumn("sum", F.sum("load").over(so_far))
    filled = ranked.where(F.col("rank") * F.col("load") - F.col("sum") <= F.col("jobs"))  # those whose floor the water reaches
    all_rows = Window.partitionBy("team", "day")
    filled = filled.withColumn("size", F.max("rank").over(all_rows)).withColumn("volume", F.col("jobs") + F.max("sum").over(all_rows))
    level, extra = F.floor(F.col("volume") / F.col("size")), F.col("volume") % F.col("size")
    quota = filled.withColumn("quota", (level - F.col("load") + F.when(F.col("rank") <= extra, 1).otherwise(0)).cast("long"))
    return quota.select("team", "day", "helper", "quota", (F.sum("quota").over(so_far) - F.col("quota")).alias("before"))


def plan_dispatch(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Give every upcoming booking without an operator one of its region, so that each day's deliveries are shared evenly.

    Covers live bookings that are confirmed or scheduled for ``as_of`` or later. Those with an operator keep it and count for that operator's load. Operators on
    leave get nothing new. Publishes ``bookings`` with the operators assigned.
    """
    t = tables_of(spark, source)
    due = t.bookings.where("deleted_at IS NULL AND status IN ('confirmed', 'scheduled')").where(F.col("event_date") >= F.lit(as_of)).select(
        "booking_id", "event_date", "region_id", "assigned_operator_id")
    load = due.groupBy(F.col("assigned_operator_id").alias("helper"), F.col("event_date").alias("day")).agg(F.count("*").alias("load"))
    open_jobs = due.where("assigned_operator_id IS NULL AND region_id IS NOT NULL")
    groups = open_jobs.groupBy(F.col("region_id").alias("team"), F.col("event_date").alias("day")).agg(F.count("*").alias("jobs"))
    ready = t.operator_profiles.where("current_status IS DISTINCT FROM 'on_leave'").select(F.col("region_id").alias("team"), F.col("operator_id").alias("helper"))
    helpers = groups.select("team", "day").join(ready, "team").join(load, ["helper", "day"], "left").select(
        "team", "day", "helper", F.coalesce("load", F.lit(0)).alias("load"))
    places = shared_evenly(groups, helpers).where("quota > 0").select(
        "team", "day", "helper", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("quota"))).alias("place"))
    keyed = open_jobs.select("booking_id", F.struct(F.col("region_id").alias("team"), F.col("event_date").alias("day")).alias("team_day"))
    numbered = with_neighbours(keyed, "team_day", ["booking_id"], seq="place").select("booking_id", "team_day.team", "team_day.day", "place")
    given = numbered.join(places, ["team", "day", "place"]).select("booking_id", "helper")
    plan = publish(due.join(given, "booking_id", "left").select(
        "booking_id", "event_date", F.coalesce("assigned_operator_id", "helper").alias("operator_id"), F.col("helper").isNotNull().alias("is_new")), "derived", "dispatch_plan")
    new = plan.where("is_new").select("booking_id", F.col("operator_id").alias("__operator"))
    columns = [F.coalesce(c, "__operator").alias(c) if c == "assigned_operator_id" else F.col(c) for c in t.bookings.columns]
    publish(t.bookings.join(new, "booking_id", "left").select(*columns), "tables", "bookings_dispatched")
    return plan


def schedule_services(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """For every live, not retired item with a service date, the first day from then on, and from ``as_of`` on, when it isn't hired.

    An item's hired days are reduced to different days before they are ordered, so even the most wanted item has few.
    """
    t = tables_of(spark, source)
    items = t.equipment.where("deleted_at IS NULL AND status IS DISTINCT FROM 'retired' AND next_service_date IS NOT NULL").select(
        "equipment_id", F.greatest("next_service_date", F.lit(as_of)).alias("due_on"))
    live = t.bookings.where("deleted_at IS NULL AND status IS DISTINCT FROM 'cancelled'").select("booking_id", "event_date")
    hired = t.booking_line_items.select("booking_id", "equipment_id").join(live, "booking_id").select("equipment_id", "event_date").distinct()
    nth = F.row_number().over(Window.partitionBy("equipment_id").orderBy("event_date")) - 1
    from_due = hired.join(items, "equipment_id").where("event_date >= due_on").select("equipment_id", F.date_diff("event_date", "due_on").alias("offset"), nth.alias("nth"))
    runs = from_due.where(F.col("offset") == F.col("nth")).groupBy("equipment_id").agg(F.count("*").cast("int").alias("days"))
    days = F.coalesce("days", F.lit(0))
    return items.join(runs, "equipment_id", "left").select(
        "equipment_id", "due_on", F.date_add("due_on", days).alias("service_on"), days.alias("days_postponed"))


SCHEDULE_SERVICES_SQL = """
WITH RECURSIVE e AS (SELECT equipment_id, GREATEST(next_service_date, DATE '{as_of}') AS due_on FROM equipment
      WHERE deleted_at IS NULL AND status IS DISTINCT FROM 'retired' AND next_service_date IS NOT NULL),
h AS (SELECT DISTINCT l.equipment_id, b.event_date AS day FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
      WHERE b.deleted_at IS NULL AND b.status IS DISTINCT FROM 'cancelled'),
s AS (SELECT equipment_id, due_on, due_on AS day FROM e
      UNION ALL SELECT s.equipment_id, s.due_on, s.day + 1 FROM s JOIN h ON h.equipment_id = s.equipment_id AND h.day = s.day)
SELECT equipment_id, due_on, MAX(day) AS service_on, (MAX(day) - due_on)::INT AS days_postponed FROM s GROUP BY 1, 2
"""
