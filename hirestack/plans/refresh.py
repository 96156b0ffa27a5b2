"""Nightly refresh: apply the change set, then rebuild derived state and reports in dependency order.

Order: change feed -> bookings; line items -> booking totals; bookings and
feed -> status log, customer statistics, equipment status; movements -> stock;
reviews -> operator ratings. Each of these replaces the stored values of its
table before the six reports run. Each step writes its table under the working
root and later steps read what was written.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.operators.feed import last_change
from hirestack.plans import reports, state
from hirestack.plans.params import AS_OF
from hirestack.sources.catalog import Tables, tables_of
from hirestack.sources.sinks import publish, publish_set

CUSTOMER_COUNTERS = {c: c for c in ["total_bookings", "total_spent", "average_spend", "last_booking_at", "loyalty_tier"]}


def applied_bookings(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Full booking rows with the latest change applied; bookings whose latest change is a delete drop out."""
    last = last_change(changes).select(
        "booking_id", F.col("op").alias("__op"), F.col("status").alias("__status"),
        F.col("payment_status").alias("__pay"), F.col("total_amount").alias("__total"),
        F.col("changed_at").alias("__at"), F.col("change_id").alias("__cid"))
    j = bookings.join(last, "booking_id", "left").where(~F.coalesce(F.col("__op") == "delete", F.lit(False)))
    has = F.col("__cid").isNotNull()
    repl = {"status": "__status", "payment_status": "__pay", "total_amount": "__total", "updated_at": "__at"}
    return j.select(*[F.when(has, F.col(repl[c])).otherwise(F.col(c)).alias(c) if c in repl else F.col(c)
                      for c in bookings.columns])


def refresh_all_derived(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the nightly chain and return one row per step with its output rows and seconds taken."""
    t = tables_of(spark, source)
    log = []

    def step(name, fn):
        t0 = time.perf_counter()
        df = fn()
        n = df.count()
        log.append((len(log) + 1, name, n, round(time.perf_counter() - t0, 3)))
        return df

    bookings = step("bookings", lambda: publish(applied_bookings(t.bookings, t.booking_changes), "nightly", "bookings"))
    cur = Tables(spark, t.base, dict(t._frames)).with_table("bookings", bookings)
    totals = step("booking_totals", lambda: publish(state.booking_totals(cur), "nightly", "booking_totals"))
    with_totals = state._replace_columns(bookings, totals, "booking_id", {
        c: c for c in ["subtotal", "vat_amount", "total_amount", "balance_due"]})
    bookings = step("bookings_totalled", lambda: publish(with_totals, "nightly", "bookings_totalled"))
    cur = cur.with_table("bookings", bookings)
    step("status_history", lambda: publish(state.status_history(cur.booking_changes), "nightly", "status_history"))
    derived = {
        "customer_stats": (state.customer_stats_refresh, "customer_profiles", "customer_id", CUSTOMER_COUNTERS),
        "equipment_status": (state.equipment_status_sync, "equipment", "equipment_id", {"status": "final_status"}),
        "stock_final": (state.stock_ledger_final, "inventory_items", "item_id", {"quantity_in_stock": "final_stock"}),
        "operator_ratings": (state.operator_rating_refresh, "operator_profiles", "operator_id", {"average_rating": "average_rating"}),
    }
    for name, (job, table, key, columns) in derived.items():
        found = step(name, lambda: publish(job(spark, cur, write=False), "nightly", name))
        cur = cur.with_table(table, state._replace_columns(cur.get(table), found, key, columns))
    for name, report in dashboard_reports(spark, cur, as_of).items():
        step(name, lambda: publish(report, "nightly", name))
    return spark.createDataFrame(log, "step int, output string, row_count bigint, seconds double")


def dashboard_reports(spark: SparkSession, source, as_of: dt.date) -> dict[str, DataFrame]:
    """The six reports of the dashboard, by name."""
    return {
        "revenue_by_region_month": reports.revenue_by_region_month(spark, source, publish_table=False),
        "today_bookings": reports.today_bookings(spark, source, as_of, publish_table=False),
        "equipment_utilization": reports.equipment_utilization(spark, source),
        "operator_performance": reports.operator_performance(spark, source, as_of),
        "low_stock_alerts": reports.low_stock_alerts(spark, source),
        "maintenance_due": reports.maintenance_due(spark, source, as_of),
    }


def publish_reports(spark: SparkSession, source, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish the six reports as one set, so that readers never mix old and new ones; returns the rows of each."""
    tables = publish_set(spark, dashboard_reports(spark, tables_of(spark, source), as_of), "reports")
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "report string, row_count bigint")
