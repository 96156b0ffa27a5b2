"""Load bookings from a sheet that names customers, regions and equipment in words.

A sheet has one row for each line item, with the booking's own columns repeated on each. ``order_no`` tells which rows make one booking.
An order is loaded whole or not at all, and never twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestack.functions.money import money, vat_of
from hirestack.functions.text import normal_email as plain
from hirestack.operators.lookup import small_lookup
from hirestack.operators.numbering import number_rows
from hirestack.sources.catalog import Tables
from hirestack.sources.ingest import DEFAULTS, fill_defaults
from hirestack.sources.schema import columns
from hirestack.sources.sinks import all_published, publish_set

NAMES = ["customer_email", "region_slug", "asset_id"]
# Columns that both tables have; the sheet's line items carry theirs with this prefix.
LINE_PREFIX = "line_"
SHARED = ["created_at", "updated_at"]
LINE_VALUES = {c: LINE_PREFIX + c if c in SHARED else c for c in columns("booking_line_items") if c not in ("line_id", "booking_id", "equipment_id")}
BOOKING_VALUES = [c for c in columns("bookings") if c not in ("booking_id", "customer_id", "region_id", "assigned_operator_id")]


def with_key(rows: DataFrame, text: str, named: DataFrame, name: str, key: str) -> DataFrame:
    """``rows`` with ``key``, the smallest one in ``named`` whose ``name`` equals ``text`` but for case, outer blanks and Unicode form.

    Null if there is none. A null or empty text matches nothing; such rows are spread by their order and not brought together.
    """
    known = named.select(plain(F.col(name)).alias("__name"), key).where("__name != ''").groupBy("__name").agg(F.min(key).alias(key))
    own = F.concat(F.lit("\0"), F.coalesce(F.col("order_no").cast("string"), F.lit("")))
    wanted = rows.withColumn("__name", plain(F.col(text))).withColumn("__name", F.when(F.col("__name") != "", F.col("__name")).otherwise(own))
    return wanted.join(small_lookup(known), "__name", "left").drop("__name")


def read_orders(lines: DataFrame, t: Tables) -> DataFrame:
    """One row for each order of ``lines`` (with their equipment_id): its booking's columns, keys found, totals and ``reject_reason``.

    Where rows of an order disagree on the booking's columns, the smallest set of values counts, so the order of the rows doesn't matter.
    """
    head = [c for c in (*NAMES[:2], *BOOKING_VALUES) if c in lines.columns and c != "subtotal"]
    orders = lines.groupBy("order_no").agg(
        F.min(F.struct(*head)).alias("head"), F.count("*").alias("line_count"), money(F.sum("line_total")).alias("subtotal"), F.bool_or(F.isnull("equipment_id")).alias("unknown"))
    orders = orders.select("order_no", "head.*", "line_count", "subtotal", "unknown")
    orders = with_key(orders, "customer_email", t.customer_profiles, "email", "customer_id")
    orders = with_key(orders, "region_slug", t.regions, "slug", "region_id")
    reason = F.when(F.isnull("order_no"), "missing_order_no").when(F.isnull("customer_id"), "unknown_customer").when(F.col("unknown"), "unknown_equipment")
    return orders.withColumn("reject_reason", reason).drop("unknown", "customer_email", "region_slug")


def import_booking_sheet(sheet: DataFrame, t: Tables, name: str, as_of: dt.datetime) -> DataFrame:
    """Load ``sheet`` and return its orders: keys found, number of lines, sum of line totals, and why an order was rejected.

    ``sheet`` has order_no, the columns in ``NAMES``, ``BOOKING_VALUES`` and those of line items named as in ``LINE_VALUES``; absent ones get the
    declared defaults, but line_total must be there. Loaded orders become bookings and line items under new keys, with totals made from their lines.
    ``name`` is where the sheet's orders come from: order numbers are compared with those loaded under it before, and known ones are
    left out. An order that was rejected is tried again. The outputs of a load (bookings, booking_line_items, orders, rejected) become
    visible together. Run one load of a ``name`` at a time.
    """
    spark, place = sheet.sparkSession, ("booking_sheets", name)
    known = all_published(spark, ["orders", "rejected", "bookings", "booking_line_items"], *place)

    def following(table: str, key: str) -> int:
        stored = [t.get(table).select(key), *([known[table].select(key)] if known else [])]
        return 1 + max(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] for df in stored)

    def new_orders(done: dict[str, DataFrame]) -> DataFrame:
        accepted = done["read"].where("reject_reason IS NULL")
        accepted = accepted.join(known["orders"].select("order_no"), "order_no", "left_anti") if known else accepted
        return number_rows(accepted, ["order_no"], following("bookings", "booking_id"), name="booking_id")

    def bookings(done: dict[str, DataFrame]) -> DataFrame:
        rate = F.col("vat_rate") if "vat_rate" in sheet.columns else F.lit(DEFAULTS["bookings"]["vat_rate"])
        paid = F.coalesce("deposit_paid", F.lit(0)) if "deposit_paid" in sheet.columns else F.lit(0)
        rows = done["orders"].withColumn("vat_amount", vat_of(F.col("subtotal"), rate.cast("decimal(4,2)")))
        rows = rows.withColumn("total_amount", money(F.col("subtotal") + F.col("vat_amount"))).withColumn("balance_due", money(F.col("total_amount") - paid))
        return fill_defaults(rows, "bookings", as_of)

    def line_items(done: dict[str, DataFrame]) -> DataFrame:
        values = [F.col(c).alias(as_) for as_, c in LINE_VALUES.items() if c in sheet.columns]
        rows = done["lines"].select("order_no", "equipment_id", *values).join(done["orders"].select("order_no", "booking_id"), "order_no")
        numbered = number_rows(rows, ["booking_id", "equipment_id", "line_total"], following("booking_line_items", "line_id"), name="line_id")
        return fill_defaults(numbered, "booking_line_items", as_of)

    def rejected(done: dict[str, DataFrame]) -> DataFrame:
        rows = done["read"].where("reject_reason IS NOT NULL").select("order_no", "reject_reason")
        if not known:
            return rows
        told = known["rejected"].select(F.col("order_no").alias("told"), F.col("reject_reason").alias("why"))
        return rows.join(told, F.col("order_no").eqNullSafe(F.col("told")) & (F.col("reject_reason") == F.col("why")), "left_anti")

    written = publish_set(spark, {
        "lines": with_key(sheet, "asset_id", t.equipment, "asset_id", "equipment_id"), "read": lambda done: read_orders(done["lines"], t),
        "orders": new_orders, "bookings": bookings, "booking_line_items": line_items, "rejected": rejected}, *place)
    return written["read"].select("order_no", "customer_id", "region_id", "line_count", "subtotal", "reject_reason")
