"""Ordered view of the booking change feed.

Rows delivered twice are dropped by (``booking_id``, ``change_id``). Without
a hot booking the rows are hash-partitioned by ``booking_id`` once and that
shuffle serves both the dedup and the window; with one, the dedup spreads the
booking's copies over all tasks and combines them map-side. Each row then
sees the previous row of its booking in (changed_at, change_id) order. The
previous row comes from ``with_neighbours``, which range-splits a booking with
a very long feed instead of ordering it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestack.operators.neighbours import has_hot_key, with_neighbours

FEED_ORDER = ["changed_at", "change_id"]


def ordered_feed(changes: DataFrame, split: bool | None = None) -> DataFrame:
    """Feed rows once each, with ``seq``, ``prev_status`` and ``has_prev`` (an earlier row exists).

    The path of ``with_neighbours`` is chosen from the booking sizes of the
    stored feed (copies included, an upper bound), which needs no dedup first.
    """
    if split is None:
        split = has_hot_key(changes, "booking_id")
    # without a hot booking, one shuffle by booking serves both the dedup and the window
    spread = changes if split else changes.repartition("booking_id")
    once = spread.dropDuplicates(["booking_id", "change_id"])
    return with_neighbours(once, "booking_id", FEED_ORDER, prev=["status"], split=split).withColumn(
        "has_prev", F.col("seq") > 1)


def transitions(changes: DataFrame, split: bool | None = None) -> DataFrame:
    """Feed rows that have a previous row, with ``old_status`` and ``new_status``; ``split`` as in ``ordered_feed``."""
    return (
        ordered_feed(changes, split)
        .where(F.col("has_prev"))
        .select("change_id", "booking_id", "changed_at", "changed_by", "total_amount", "op",
                F.col("prev_status").alias("old_status"), F.col("status").alias("new_status"))
    )


def last_change(changes: DataFrame) -> DataFrame:
    """The latest change of every booking: greatest (changed_at, change_id).

    A ``max`` over a struct led by the ordering keys is an ordinary aggregate, so
    it combines map-side and arrival order never matters.
    """
    latest = F.max(F.struct("changed_at", "change_id", "op", "status", "payment_status", "total_amount"))
    return changes.groupBy("booking_id").agg(latest.alias("last")).select("booking_id", "last.*")
