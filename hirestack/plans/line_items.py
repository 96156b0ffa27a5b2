"""Changed line items, and the totals of the bookings they belong to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.money import money, vat_of
from hirestack.operators.dedup import distinct_copies
from hirestack.sources.sinks import publish_set

TOTALS = ["subtotal", "vat_amount", "total_amount", "balance_due"]


def changed_lines(lines: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``lines`` after ``changes`` (the columns of line items and ``op``: insert, update or delete).

    Updates are stamped with ``as_of``, also where no value changes; inserted lines keep their own time. Inserting a line that is there replaces it;
    updating or deleting one that isn't does nothing. Of several changes to a line the one with the newest ``updated_at`` counts.
    """
    others = [c for c in lines.columns if c != "line_id"]
    newest = changes.groupBy("line_id").agg(F.max(F.struct("updated_at", "op", *(c for c in others if c != "updated_at"))).alias("new"))
    stored = distinct_copies(lines, "line_id").select("line_id", F.struct(*others).alias("old"))
    op, known = F.col("new.op"), F.col("old").isNotNull()
    both = stored.join(newest, "line_id", "full_outer").where(F.coalesce(F.when(op == "insert", True).when(op == "update", known).when(op == "delete", False), known))
    values = {c: F.when(op.isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")) for c in others}
    values["updated_at"] = F.when(op == "update", F.lit(as_of)).otherwise(values["updated_at"])
    return both.select("line_id", *(values[c].alias(c) for c in others)).select(*lines.columns)


def concerned_bookings(bookings: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """(booking_id, changes) of each known booking that a change names or takes a line from; equal changes count once."""
    once = changes.select("line_id", "booking_id", F.xxhash64(*changes.columns).alias("change"))
    before = distinct_copies(lines, "line_id").select("line_id", "booking_id")
    named = once.select("change", "booking_id").union(once.select("line_id", "change").join(before, "line_id").select("change", "booking_id"))
    counts = named.groupBy("booking_id").agg(F.count_distinct("change").alias("changes"))
    return counts.join(bookings.select("booking_id"), "booking_id", "left_semi")


def apply_line_item_changes(spark: SparkSession, bookings: DataFrame, lines: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply ``changes`` to the line items and give the bookings concerned new totals; returns those bookings.

    Only their line items are summed up; all other bookings keep their stored totals. Publishes both tables as one set. Applying a batch to its
    own result changes nothing more.
    """
    after = publish_set(spark, {
        "booking_line_items": changed_lines(lines, changes, as_of), "concerned": concerned_bookings(bookings, lines, changes)}, "line_item_changes")
    concerned = after["concerned"]
    sums = after["booking_line_items"].join(concerned, "booking_id", "left_semi").groupBy("booking_id").agg(F.sum("line_total").alias("sum"))
    result = bookings.join(concerned, "booking_id").join(sums, "booking_id", "left").select(
        "booking_id", "changes", "vat_rate", "deposit_paid", money(F.coalesce("sum", F.lit(0))).alias("subtotal"))
    result = result.withColumn("vat_amount", vat_of(F.col("subtotal"), F.col("vat_rate")))
    result = result.withColumn("total_amount", money(F.col("subtotal") + F.col("vat_amount")))
    result = result.withColumn("balance_due", money(F.col("total_amount") - F.col("deposit_paid"))).select("booking_id", "changes", *TOTALS)
    new = result.select("booking_id", F.struct(*TOTALS, F.lit(as_of).alias("updated_at")).alias("__new"))
    updated = bookings.join(new, "booking_id", "left").select(*(
        F.when(F.col("__new").isNull(), F.col(c)).otherwise(F.col(f"__new.{c}")).alias(c) if c in (*TOTALS, "updated_at") else c for c in bookings.columns))
    tables = publish_set(spark, {"booking_line_items": after["booking_line_items"], "bookings": updated, "totals": result}, "tables_after_line_changes")
    return tables["totals"]
