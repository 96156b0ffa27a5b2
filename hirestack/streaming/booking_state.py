"""The booking change feed, kept as it streams in, and what follows from the order of a booking's changes.

Each batch stores its rows as they are. The order-dependent results (status log, completions, transitions) are derived from all stored
rows by the operators that the batch jobs use, so a late row counts as if it had come in time, and no booking's history sits in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestack.operators.feed import transitions
from hirestack.operators.neighbours import has_hot_key

FEED_COLUMNS = ["booking_id", "change_id", "op", "status", "changed_by", "changed_at", "total_amount", "received_at"]
FEED_SCHEMA = ("booking_id long, change_id long, op string, status string, changed_by long, changed_at timestamp, "
               "total_amount decimal(12,2), received_at timestamp")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Stored feed ``rows`` (with ``batch_id``), each change once, as it first came."""
    first = F.min(F.struct("batch_id", "received_at", *[c for c in FEED_COLUMNS[2:] if c != "received_at"])).alias("first")
    return rows.groupBy("booking_id", "change_id").agg(first).select("booking_id", "change_id", "first.*")


def stored_transitions(rows: DataFrame) -> DataFrame:
    """Changes that follow an earlier one of their booking, with ``old_status`` and ``new_status``."""
    return transitions(first_deliveries(rows), has_hot_key(rows, "booking_id"))


def late_changes(rows: DataFrame) -> DataFrame:
    """Changes received after a later change of their booking, however the feed was cut into batches."""
    later = Window.partitionBy("booking_id").orderBy(F.desc("changed_at"), F.desc("change_id")).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = first_deliveries(rows).withColumn("overtaken", F.min("received_at").over(later))
    return overtaken.where(F.col("overtaken") < F.col("received_at")).select(
        "booking_id", "change_id", F.col("status").alias("new_status"), "changed_at", "batch_id")
