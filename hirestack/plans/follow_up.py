"""Work lists for the office: money and quotes to chase, equipment to mend, messages to read or send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.operators.dedup import distinct_copies
from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import tables_of

TICKETS_OPEN = ["open", "in_progress", "awaiting_parts"]


def overdue_balances(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Live bookings whose event is over but whose balance is still due, oldest event first."""
    b = tables_of(spark, source).bookings.where(
        F.col("deleted_at").isNull() & ~F.col("status").eqNullSafe("cancelled") & (F.col("event_date") < F.lit(as_of))
        & (F.col("balance_due") > 0) & ~F.coalesce(F.col("payment_status").isin("fully_paid", "refunded"), F.lit(False)))
    return b.select("booking_id", "booking_number", "customer_id", "event_date", "payment_status", "balance_due",
                    F.datediff(F.lit(as_of), "event_date").alias("days_overdue")).orderBy(F.desc("days_overdue"))


def quoted_bookings_to_follow_up(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Live bookings that wait for an answer to their quote, with the days left to the event (negative once it is past)."""
    b = tables_of(spark, source).bookings.where(F.col("deleted_at").isNull() & (F.col("status") == "quote_sent"))
    return b.select("booking_id", "booking_number", "customer_id", "event_date", "total_amount",
                    F.datediff("event_date", F.lit(as_of)).alias("days_to_event")).orderBy("event_date")


def overdue_invoices(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Unpaid invoices past their due date, with their age in days. An invoice without a due date is never overdue."""
    i = tables_of(spark, source).invoices.where(~F.coalesce("is_paid", F.lit(False)) & (F.col("due_date") < F.lit(as_of)))
    return i.select("invoice_id", "invoice_number", "booking_id", "customer_id", "total_amount", "due_date",
                    F.datediff(F.lit(as_of), "due_date").alias("days_overdue")).orderBy(F.desc("days_overdue"), "invoice_id")


def open_quotations(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Quotations neither accepted nor rejected, with the days they stay valid and whether they have expired."""
    q = tables_of(spark, source).quotations.where(F.col("is_accepted").isNull())
    return q.select("quotation_id", "quote_number", "booking_id", "customer_id", "total_amount", "valid_until",
                    F.datediff("valid_until", F.lit(as_of)).alias("days_valid"),
                    (F.col("valid_until") < F.lit(as_of)).alias("expired")).orderBy("valid_until", "quotation_id")


def maintenance_queue(spark: SparkSession, source) -> DataFrame:
    """Tickets still to be finished, most urgent first and then by planned date (unplanned last)."""
    m = tables_of(spark, source).maintenance_tickets.where(F.col("status").isin(TICKETS_OPEN))
    return m.select("ticket_id", "ticket_number", "equipment_id", "priority", "status", "maintenance_type", "title",
                    "scheduled_date").orderBy(F.asc_nulls_last("priority"), F.asc_nulls_last("scheduled_date"), "ticket_id")


def maintenance_cost_per_equipment(spark: SparkSession, source) -> DataFrame:
    """Tickets, hours, labour and parts cost of each equipment item, from its tickets that were not cancelled."""
    m = tables_of(spark, source).maintenance_tickets.where(~F.col("status").eqNullSafe("cancelled"))
    labour, parts = (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)") for c in ("labour_cost", "parts_cost"))
    return m.groupBy("equipment_id").agg(
        F.count("*").alias("tickets"), F.sum("actual_hours").alias("hours"), labour.alias("labour_cost"), parts.alias("parts_cost"),
        (labour + parts).alias("total_cost"))


def unread_notifications_per_user(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The newest ``k`` unread notifications of each user. Rows exported twice count once."""
    n = tables_of(spark, source).notifications.where(~F.coalesce("is_read", F.lit(False)))
    newest = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("notification_id"))
    return distinct_copies(n, "notification_id").select("user_id", "notification_id", "channel", "title", "created_at").withColumn(
        "place", F.row_number().over(newest)).where(F.col("place") <= k)


def unsent_notification_queue(spark: SparkSession, source) -> DataFrame:
    """Notifications that were neither sent nor failed, oldest first. Rows exported twice count once."""
    n = tables_of(spark, source).notifications.where(~F.coalesce("is_sent", F.lit(False)) & F.col("failed_at").isNull())
    return distinct_copies(n, "notification_id").select(
        "notification_id", "user_id", "channel", "template_key", "retry_count", "created_at").orderBy("created_at", "notification_id")
