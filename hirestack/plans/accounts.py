"""Accounts: the general ledger, customers' statements, and what each equipment item earns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.operators.dedup import distinct_copies
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish

HOME_CURRENCY = "ZAR"


def _paid_at():
    return F.coalesce("confirmed_at", "created_at")


def post_general_ledger(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Confirmed payments as income (refunds negative) and the cost of maintenance tickets as expenses, one entry each.

    Every run publishes the whole ledger as a new version, so posting again never doubles an entry.
    """
    t = tables_of(spark, source)
    regions = t.bookings.select("booking_id", "region_id")
    income = t.payments.where("is_confirmed").join(regions, "booking_id", "left").select(
        F.lit("payment").alias("reference_type"), F.col("payment_id").alias("reference_id"), F.col("payment_type").alias("transaction_type"),
        "region_id", F.upper(F.trim("currency")).alias("currency"), "amount", F.lit(True).alias("is_income"),
        F.to_date(_paid_at()).alias("transaction_date"))
    expenses = t.maintenance_tickets.select(
        F.lit("maintenance_ticket").alias("reference_type"), F.col("ticket_id").alias("reference_id"),
        F.lit("expense_maintenance").alias("transaction_type"), "region_id", F.lit(HOME_CURRENCY).alias("currency"),
        (F.col("labour_cost") + F.col("parts_cost")).alias("amount"), F.lit(False).alias("is_income"),
        F.to_date(F.coalesce("completed_at", "created_at")).alias("transaction_date"))
    ledger = income.unionByName(expenses).withColumn("amount", F.col("amount").cast("decimal(12,2)")).where("amount <> 0")
    return publish(ledger, "general_ledger") if write else ledger


def customer_account_statement(spark: SparkSession, source) -> DataFrame:
    """Invoices charged and payments received of each customer in order of time, with the balance after each.

    The balance is that of the days before plus the day's own entries so far. So the entries of a customer with very many
    are ordered day by day in many tasks, and only the daily sums are ordered in one.
    """
    t = tables_of(spark, source)
    invoices = t.invoices.select(
        "customer_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"), F.col("created_at").alias("entry_at"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)").alias("amount"))
    payments = t.payments.where(F.col("is_confirmed") & (F.upper(F.trim("currency")) == HOME_CURRENCY)).select(
        "customer_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"), _paid_at().alias("entry_at"),
        (-F.col("amount")).cast("decimal(12,2)").alias("amount"))
    entries = invoices.unionByName(payments).withColumn("day", F.to_date("entry_at"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = entries.groupBy("customer_id", "day").agg(F.sum("amount").alias("total")).select(
        F.col("customer_id").alias("owner"), F.col("day").alias("on_day"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("brought_forward"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("entry_at", "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    return entries.join(days, F.col("customer_id").eqNullSafe(F.col("owner")) & F.col("day").eqNullSafe(F.col("on_day"))).select(
        "customer_id", "entry_type", "entry_id", "entry_at", "amount",
        (F.col("brought_forward") + F.sum("amount").over(so_far)).cast("decimal(22,2)").alias("balance"))


def equipment_profitability(spark: SparkSession, source) -> DataFrame:
    """Revenue of completed hires less maintenance cost of every equipment item, ranked within its category."""
    t = tables_of(spark, source)
    completed = t.bookings.where((F.col("status") == "completed") & F.col("deleted_at").isNull()).select("booking_id")
    revenue = distinct_copies(t.booking_line_items, "line_id").join(completed, "booking_id", "left_semi").groupBy("equipment_id").agg(
        F.sum("line_total").alias("revenue"))
    cost = t.maintenance_tickets.groupBy("equipment_id").agg(F.sum(F.col("labour_cost") + F.col("parts_cost")).alias("maintenance_cost"))
    items = t.equipment.select("equipment_id", "category_type").join(revenue, "equipment_id", "left").join(cost, "equipment_id", "left")
    earned, spent = (F.coalesce(c, F.lit(0)).cast("decimal(22,2)") for c in ("revenue", "maintenance_cost"))
    best_first = Window.partitionBy("category_type").orderBy(F.desc("profit"))
    return items.select(
        "equipment_id", "category_type", earned.alias("revenue"), spent.alias("maintenance_cost"), (earned - spent).cast("decimal(23,2)").alias("profit")
    ).withColumn("profit_rank", F.rank().over(best_first).cast("long"))
