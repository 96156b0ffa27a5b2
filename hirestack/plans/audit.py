"""Audit trail assembled from the append-only facts: booking changes, stock movements, payments, reviews.

The tables carry no separate audit log, but every change to a booking, stock
item, payment or review leaves a fact row with its time and actor; their union
is the audit log (entity_type, entity_id, action, actor_id, created_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.operators.dedup import distinct_copies
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish


def audit_log(t) -> DataFrame:
    # booking_id is a key here too, so that a filter on one booking reaches the scan
    changes = distinct_copies(t.booking_changes, "change_id", "booking_id").select(
        F.lit("booking").alias("entity_type"), F.col("booking_id").alias("entity_id"),
        F.concat_ws(":", "op", "status").alias("action"), F.col("changed_by").alias("actor_id"),
        F.col("changed_at").alias("created_at"))
    moves = t.inventory_movements.select(
        F.lit("inventory_item").alias("entity_type"), F.col("item_id").alias("entity_id"),
        F.col("movement_type").alias("action"), F.col("performed_by").alias("actor_id"), "created_at")
    pays = t.payments.select(
        F.lit("payment").alias("entity_type"), F.col("payment_id").alias("entity_id"),
        F.concat_ws(":", F.lit("created"), "payment_type").alias("action"), F.col("customer_id").alias("actor_id"),
        "created_at").unionByName(
        t.payments.where(F.col("confirmed_at").isNotNull()).select(
            F.lit("payment").alias("entity_type"), F.col("payment_id").alias("entity_id"),
            F.lit("confirmed").alias("action"), F.lit(None).cast("bigint").alias("actor_id"),
            F.col("confirmed_at").alias("created_at")))
    reviews = t.reviews.select(
        F.lit("review").alias("entity_type"), F.col("review_id").alias("entity_id"), F.lit("created").alias("action"),
        F.col("customer_id").alias("actor_id"), "created_at")
    return changes.unionByName(moves).unionByName(pays).unionByName(reviews)


def actions_per_type_day(t) -> DataFrame:
    """Audit actions counted per entity type, action and UTC day."""
    return audit_log(t).groupBy("entity_type", "action", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"))


def audit_trail(spark: SparkSession, source, entity_type: str = "booking", entity_id: int = 1) -> DataFrame:
    """Newest-first trail of one entity; the per-type-and-day action counts are published beside it."""
    t = tables_of(spark, source)
    publish(actions_per_type_day(t), "reports", "audit_actions_per_day")
    return audit_log(t).where((F.col("entity_type") == entity_type) & (F.col("entity_id") == entity_id)).orderBy(
        F.col("created_at").desc(), F.col("action"))
