"""Back-office views derived from the booking, payment and stock facts.

The financial ledger and the dispatch list are not stored tables here, so they
are built from the facts that record the same events: confirmed rand payments
are income (refunds negative) with the VAT share of their booking's rate, and
costed stock receipts are expenses; a dispatch is a live booking with an
assigned operator that has not yet gone out for delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import tables_of
from hirestack.operators.lookup import region_names

PRE_DELIVERY = ["confirmed", "scheduled"]


def ledger_entries(t) -> DataFrame:
    """Ledger lines (region_id, category, month, income, expense, vat) from payments and stock receipts."""
    pays = t.payments.where(F.col("is_confirmed") & (F.upper(F.trim("currency")) == "ZAR"))
    b = t.bookings.select("booking_id", "region_id", "vat_rate")
    income = pays.join(b, "booking_id", "left").select(
        "region_id", F.col("payment_type").alias("category"),
        F.trunc(F.to_date(F.coalesce("confirmed_at", "created_at")), "month").alias("month"),
        F.col("amount").cast("decimal(22,2)").alias("income"),
        F.lit(0).cast("decimal(22,2)").alias("expense"),
        F.round(F.col("amount") * F.coalesce("vat_rate", F.lit(0)) / (F.lit(100) + F.coalesce("vat_rate", F.lit(0))),
                2).cast("decimal(22,2)").alias("vat"))
    stock = t.inventory_movements.where((F.col("movement_type") == "stock_in") & F.col("unit_cost").isNotNull())
    expense = stock.select(
        "region_id", F.lit("expense_stock").alias("category"), F.trunc(F.to_date("created_at"), "month").alias("month"),
        F.lit(0).cast("decimal(22,2)").alias("income"),
        F.round(F.col("quantity") * F.col("unit_cost"), 2).cast("decimal(22,2)").alias("expense"),
        F.lit(0).cast("decimal(22,2)").alias("vat"))
    return income.unionByName(expense)


def ledger_summary(spark: SparkSession, source) -> DataFrame:
    """Income, expense, net and VAT by region, category and month."""
    t = tables_of(spark, source)
    return ledger_entries(t).groupBy("region_id", "category", "month").agg(
        F.sum("income").alias("income"), F.sum("expense").alias("expense"),
        (F.sum("income") - F.sum("expense")).alias("net"), F.sum("vat").alias("vat"))


LEDGER_SUMMARY_SQL = """
WITH e AS (
  SELECT b.region_id, p.payment_type AS category,
         date_trunc('month', timezone('UTC', COALESCE(p.confirmed_at, p.created_at)))::DATE AS month,
         p.amount AS income, 0::DECIMAL(22,2) AS expense,
         ROUND(p.amount * COALESCE(b.vat_rate, 0) / (100 + COALESCE(b.vat_rate, 0)), 2) AS vat
  FROM payments p LEFT JOIN bookings b ON b.booking_id = p.booking_id
  WHERE p.is_confirmed AND upper(trim(p.currency)) = 'ZAR'
  UNION ALL
  SELECT region_id, 'expense_stock', date_trunc('month', timezone('UTC', created_at))::DATE, 0,
         ROUND(quantity * unit_cost, 2), 0
  FROM inventory_movements WHERE movement_type = 'stock_in' AND unit_cost IS NOT NULL
)
SELECT region_id, category, month, SUM(income)::DECIMAL(38,2) AS income, SUM(expense)::DECIMAL(38,2) AS expense,
       (SUM(income) - SUM(expense))::DECIMAL(38,2) AS net, SUM(vat)::DECIMAL(38,2) AS vat
FROM e GROUP BY 1, 2, 3
"""


def dispatch_queue(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Live bookings assigned to an operator and not yet out for delivery, earliest scheduled first."""
    t = tables_of(spark, source)
    b = t.bookings.where(F.col("deleted_at").isNull() & F.col("assigned_operator_id").isNotNull()
                         & F.col("status").isin(*PRE_DELIVERY))
    o = t.operator_profiles.select(
        F.col("operator_id").alias("assigned_operator_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("operator_name"))
    regions = region_names(t.regions)
    scheduled = F.try_to_timestamp(F.concat(F.col("event_date").cast("string"), F.lit(" "), F.col("event_start_time")))
    return (
        b.join(o, "assigned_operator_id", "left").join(regions, "region_id", "left")
        .select("booking_id", "booking_number", "assigned_operator_id", "operator_name", "region_name", "status",
                "event_date", "event_start_time", scheduled.alias("scheduled_at"),
                (F.col("event_date") < F.lit(as_of)).alias("overdue"))
        .orderBy(F.col("event_date").asc(), F.col("event_start_time").asc_nulls_last(), F.col("booking_id"))
    )


DISPATCH_QUEUE_SQL = """
SELECT b.booking_id, b.booking_number, b.assigned_operator_id, o.first_name || ' ' || o.last_name AS operator_name,
       r.name AS region_name, b.status, b.event_date, b.event_start_time,
       TRY_CAST(CAST(b.event_date AS VARCHAR) || ' ' || b.event_start_time AS TIMESTAMP) AS scheduled_at,
       b.event_date < DATE '{as_of}' AS overdue
FROM bookings b LEFT JOIN operator_profiles o ON o.operator_id = b.assigned_operator_id
LEFT JOIN regions r ON r.region_id = b.region_id
WHERE b.deleted_at IS NULL AND b.assigned_operator_id IS NOT NULL AND b.status IN ('confirmed', 'scheduled')
ORDER BY b.event_date, b.event_start_time NULLS LAST, b.booking_id
"""

IDLE_WINDOW_DAYS = 90


def equipment_idle_days(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Per live item: last live hire on or before ``as_of``, idle days since, and hires in the last 90 days."""
    t = tables_of(spark, source)
    live = t.bookings.where(F.col("deleted_at").isNull() & (F.col("status") != "cancelled")
                            & (F.col("event_date") <= F.lit(as_of))).select("booking_id", "event_date")
    hires = t.booking_line_items.select("booking_id", "equipment_id").join(live, "booking_id").select(
        "equipment_id", "booking_id", "event_date").distinct()
    since = F.lit(as_of - dt.timedelta(days=IDLE_WINDOW_DAYS))
    per_item = hires.groupBy("equipment_id").agg(
        F.max("event_date").alias("last_hire_date"),
        F.count(F.when(F.col("event_date") > since, 1)).alias("hires_90d"))
    e = t.equipment.where(F.col("deleted_at").isNull()).select("equipment_id", "asset_id", "category_type", "status")
    return e.join(per_item, "equipment_id", "left").select(
        "equipment_id", "asset_id", "category_type", "status", "last_hire_date",
        F.datediff(F.lit(as_of), F.col("last_hire_date")).alias("idle_days"),
        F.coalesce("hires_90d", F.lit(0).cast("bigint")).alias("hires_90d"))


EQUIPMENT_IDLE_DAYS_SQL = """
WITH h AS (SELECT DISTINCT l.equipment_id, b.booking_id, b.event_date
           FROM booking_line_items l JOIN bookings b ON b.booking_id = l.booking_id
           WHERE b.deleted_at IS NULL AND b.status <> 'cancelled' AND b.event_date <= DATE '{as_of}'),
a AS (SELECT equipment_id, MAX(event_date) AS last_hire_date,
             COUNT(*) FILTER (WHERE event_date > DATE '{as_of}' - 90) AS hires_90d FROM h GROUP BY 1)
SELECT e.equipment_id, e.asset_id, e.category_type, e.status, a.last_hire_date,
       (DATE '{as_of}' - a.last_hire_date)::INT AS idle_days, COALESCE(a.hires_90d, 0) AS hires_90d
FROM equipment e LEFT JOIN a ON a.equipment_id = e.equipment_id WHERE e.deleted_at IS NULL
"""

# Zone of the event dates and start times (the business's local time); change times are instants.
LOCAL_ZONE = "Africa/Johannesburg"


def delivery_departures(t, zone: str = LOCAL_ZONE) -> DataFrame:
    """Live assigned bookings that went out for delivery: first ``in_delivery`` change and the scheduled start.

    The first departure is a ``min`` per booking over the change feed, so it
    combines map-side and repeated copies of a change make no difference. A
    delete row records the status at deletion, not a transition, and is skipped.
    """
    left = t.booking_changes.where((F.col("status") == "in_delivery") & (F.col("op") != "delete")).groupBy(
        "booking_id").agg(F.min("changed_at").alias("departed_at"))
    local = F.try_to_timestamp(F.concat(F.col("event_date").cast("string"), F.lit(" "), F.col("event_start_time")))
    b = t.bookings.where(F.col("deleted_at").isNull() & F.col("assigned_operator_id").isNotNull()).select(
        "booking_id", "assigned_operator_id", F.to_utc_timestamp(local, zone).alias("scheduled_at"))
    return b.join(left, "booking_id")


def operator_on_time_rate(spark: SparkSession, source, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per operator: deliveries, how many left before the event's scheduled start, and the share on time.

    A delivery is on time when its booking first entered ``in_delivery`` at or
    before the event start (event date and start time in ``zone``). Deliveries
    without a readable start time count in ``deliveries`` but not in the rate.
    ``avg_lead_minutes`` is the mean time from departure to the scheduled start
    (negative when late). The per-operator grouping is a partial aggregate, so
    an operator holding a large share of deliveries is combined map-side.
    """
    t = tables_of(spark, source)
    d = delivery_departures(t, zone)
    lead = (F.unix_timestamp("scheduled_at") - F.unix_timestamp("departed_at")) / F.lit(60.0)
    per_op = d.groupBy(F.col("assigned_operator_id").alias("operator_id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("scheduled_at").alias("timed_deliveries"),
        F.count(F.when(F.col("departed_at") <= F.col("scheduled_at"), 1)).alias("on_time_deliveries"),
        F.round(F.avg(lead), 1).alias("avg_lead_minutes"))
    o = t.operator_profiles.select(
        "operator_id", "region_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("operator_name"))
    rate = F.when(F.col("timed_deliveries") > 0,
                  F.round(F.col("on_time_deliveries") / F.col("timed_deliveries"), 4))
    return per_op.join(o, "operator_id", "left").select(
        "operator_id", "operator_name", "region_id", "deliveries", "timed_deliveries", "on_time_deliveries",
        rate.alias("on_time_rate"), "avg_lead_minutes")


OPERATOR_ON_TIME_RATE_SQL = """
WITH d AS (
  SELECT booking_id, MIN(changed_at) AS departed_at FROM booking_changes
  WHERE status = 'in_delivery' AND op <> 'delete' GROUP BY 1
), j AS (
  SELECT b.assigned_operator_id AS operator_id, d.departed_at,
         timezone('{zone}', TRY_CAST(CAST(b.event_date AS VARCHAR) || ' ' || b.event_start_time AS TIMESTAMP))
           AS scheduled_at
  FROM bookings b JOIN d ON d.booking_id = b.booking_id
  WHERE b.deleted_at IS NULL AND b.assigned_operator_id IS NOT NULL
), a AS (
  SELECT operator_id, COUNT(*) AS deliveries, COUNT(scheduled_at) AS timed_deliveries,
         COUNT(*) FILTER (WHERE departed_at <= scheduled_at) AS on_time_deliveries,
         ROUND(AVG(epoch(scheduled_at) - epoch(departed_at)) / 60.0, 1) AS avg_lead_minutes
  FROM j GROUP BY 1
)
SELECT a.operator_id, o.first_name || ' ' || o.last_name AS operator_name, o.region_id, a.deliveries,
       a.timed_deliveries, a.on_time_deliveries,
       CASE WHEN a.timed_deliveries > 0 THEN ROUND(a.on_time_deliveries / a.timed_deliveries, 4) END AS on_time_rate,
       a.avg_lead_minutes
FROM a LEFT JOIN operator_profiles o ON o.operator_id = a.operator_id
"""

# Statuses in which a booking is expected to carry a deposit before its event.
DEPOSIT_DUE = ["awaiting_payment", "confirmed", "scheduled"]
# Upper ends (inclusive) of the days-to-event bands of the deposit ageing report; the last band is open.
AGEING_BANDS = [3, 7, 14, 30]
# Payment types that settle a deposit when confirmed.
DEPOSIT_SETTLING = ["booking_deposit", "booking_payment"]


def _band(days: F.Column, bands: list[int]) -> F.Column:
    expr = None
    lower = 0
    for upper in bands:
        label = F.lit(f"{lower}-{upper}")
        expr = F.when(days <= upper, label) if expr is None else expr.when(days <= upper, label)
        lower = upper + 1
    return expr.otherwise(F.lit(f">{bands[-1]}"))


def deposit_ageing(spark: SparkSession, source, as_of: dt.date = AS_OF, bands: list[int] | None = None) -> DataFrame:
    """Upcoming live bookings still without a confirmed deposit, by region and days-to-event band.

    A booking counts when it is live, awaiting payment or confirmed or
    scheduled, its event is on or after ``as_of``, and no confirmed deposit or
    full payment is recorded for it. Bands are ``0-3``, ``4-7``, ``8-14``,
    ``15-30`` and ``>30`` days to the event unless ``bands`` gives other upper
    ends. The settled bookings are removed by an anti join on ``booking_id``
    (both sides shuffle on the key, no side is collected), and the counts are a
    partial aggregate over (region, band).
    """
    bands = sorted(bands or AGEING_BANDS)
    t = tables_of(spark, source)
    upcoming = t.bookings.where(F.col("deleted_at").isNull() & F.col("status").isin(*DEPOSIT_DUE)
                                & (F.col("event_date") >= F.lit(as_of)))
    settled = t.payments.where(F.col("is_confirmed") & F.col("payment_type").isin(*DEPOSIT_SETTLING)).select(
        "booking_id")
    owing = upcoming.join(settled, "booking_id", "left_anti").withColumn(
        "days_to_event", F.datediff(F.col("event_date"), F.lit(as_of)))
    per_band = owing.groupBy("region_id", _band(F.col("days_to_event"), bands).alias("days_band")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("days_to_event").alias("nearest_days"),
        F.sum("total_amount").alias("total_amount"))
    return per_band.join(region_names(t.regions), "region_id", "left").select(
        "region_id", "region_name", "days_band", "bookings", "nearest_days", "total_amount")


DEPOSIT_AGEING_SQL = """
WITH o AS (
  SELECT b.region_id, b.total_amount, (b.event_date - DATE '{as_of}')::INT AS days_to_event
  FROM bookings b
  WHERE b.deleted_at IS NULL AND b.status IN ('awaiting_payment', 'confirmed', 'scheduled')
    AND b.event_date >= DATE '{as_of}'
    AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id AND p.is_confirmed
                    AND p.payment_type IN ('booking_deposit', 'booking_payment'))
)
SELECT o.region_id, r.name AS region_name,
       CASE WHEN days_to_event <= 3 THEN '0-3' WHEN days_to_event <= 7 THEN '4-7'
            WHEN days_to_event <= 14 THEN '8-14' WHEN days_to_event <= 30 THEN '15-30' ELSE '>30' END AS days_band,
       COUNT(*) AS bookings, MIN(days_to_event) AS nearest_days, SUM(o.total_amount) AS total_amount
FROM o LEFT JOIN regions r ON r.region_id = o.region_id
GROUP BY 1, 2, 3
"""
