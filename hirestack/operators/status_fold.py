"""Equipment status after booking transitions, without a sequential fold.

Transitions touching an item, in (changed_at, change_id) order, are of three
kinds (first matching rule): U = into in_delivery (sets in_use from any state),
F = into completed/cancelled (in_use becomes available), R = into confirmed
(available becomes reserved). Let u be the last U (a stored ``in_use`` acts as
a U before everything). Then:

* no u: an ``available`` item ends ``reserved`` if any R occurred; every other
  state is unchanged;
* with u: no F after u leaves ``in_use``; otherwise, with f the first F after
  u, the item ends ``reserved`` if some R comes after f, else ``available``.

This needs three grouped aggregates (last U, last R, first F after u), each
combined map-side, and one join, so a heavily hired item is never a single
ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DONE = ["completed", "cancelled"]


def classify(transitions: DataFrame) -> DataFrame:
    """Adds ``kind`` (U, F, R or NULL) to transitions with ``old_status``/``new_status``."""
    old, new = F.col("old_status"), F.col("new_status")
    kind = (
        F.when(old.isNull(), F.lit(None))
        .when((new == "in_delivery") & (old != "in_delivery"), "U")
        .when(new.isin(*DONE) & ~old.isin(*DONE), "F")
        .when((new == "confirmed") & (old != "confirmed"), "R")
    )
    return transitions.withColumn("kind", kind).where(F.col("kind").isNotNull())


def final_status(items: DataFrame, events: DataFrame) -> DataFrame:
    """``items``: (equipment_id, stored_status); ``events``: (equipment_id, key, kind) with a sortable key.

    Returns (equipment_id, stored_status, final_status).
    """
    first = events.groupBy("equipment_id").agg(
        F.max(F.when(F.col("kind") == "U", F.col("key"))).alias("last_u"),
        F.max(F.when(F.col("kind") == "R", F.col("key"))).alias("last_r"),
        F.min(F.when(F.col("kind") == "F", F.col("key"))).alias("first_f_any"),
    )
    after_u = (
        events.where(F.col("kind") == "F")
        .join(first.where(F.col("last_u").isNotNull()).select("equipment_id", "last_u"), "equipment_id")
        .where(F.col("key") > F.col("last_u"))
        .groupBy("equipment_id")
        .agg(F.min("key").alias("first_f_after_u"))
    )
    s = F.col("stored_status")
    has_u = F.col("last_u").isNotNull() | (s == "in_use")
    f = F.when(F.col("last_u").isNotNull(), F.col("first_f_after_u")).otherwise(F.col("first_f_any"))
    with_u = (F.when(f.isNull(), F.lit("in_use"))
              .when(F.col("last_r").isNotNull() & (F.col("last_r") > f), F.lit("reserved"))
              .otherwise(F.lit("available")))
    without_u = F.when((s == "available") & F.col("last_r").isNotNull(), F.lit("reserved")).otherwise(s)
    return (
        items.join(first, "equipment_id", "left")
        .join(after_u, "equipment_id", "left")
        .select("equipment_id", "stored_status",
                F.when(has_u, with_u).otherwise(without_u).alias("final_status"))
    )
