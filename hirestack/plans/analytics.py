"""Business analytics: conversion funnel, cohort retention and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.enums import BOOKING_STATUS
from hirestack.operators.dedup import distinct_copies
from hirestack.sources.catalog import tables_of


def booking_funnel_by_month(spark: SparkSession, source) -> DataFrame:
    """Per creation month and declared status: bookings that ever reached it, and their share.

    A booking reached a status if its feed or its stored status shows it. Zero
    rows come from exploding the status list per month (no cross join).
    """
    t = tables_of(spark, source)
    b = t.bookings.select("booking_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "status")
    feed = distinct_copies(t.booking_changes, "change_id").select("booking_id", "status")
    reached = (
        feed.unionByName(b.select("booking_id", "status"))
        .where(F.col("status").isin(*BOOKING_STATUS))
        .distinct()
        .join(b.select("booking_id", "month"), "booking_id")
        .groupBy("month", "status").agg(F.count(F.lit(1)).alias("reached"))
    )
    months = b.groupBy("month").agg(F.count(F.lit(1)).alias("created"))
    grid = months.select("month", "created", F.explode(F.array(*[F.lit(s) for s in BOOKING_STATUS])).alias("status"))
    return grid.join(reached, ["month", "status"], "left").select(
        "month", "status", F.coalesce("reached", F.lit(0).cast("bigint")).alias("reached"),
        (F.coalesce("reached", F.lit(0)) / F.col("created")).alias("share"))


BOOKING_FUNNEL_BY_MONTH_SQL = """
WITH b AS (SELECT booking_id, date_trunc('month', timezone('UTC', created_at))::DATE AS month, status FROM bookings),
r AS (SELECT DISTINCT booking_id, status FROM (SELECT booking_id, status FROM booking_changes UNION ALL
                                                SELECT booking_id, status FROM b)),
m AS (SELECT month, COUNT(*) AS created FROM b GROUP BY 1),
s AS (SELECT unnest({statuses}) AS status),
c AS (SELECT b.month, r.status, COUNT(*) AS reached FROM r JOIN b ON b.booking_id = r.booking_id GROUP BY 1, 2)
SELECT m.month, s.status, COALESCE(c.reached, 0) AS reached, COALESCE(c.reached, 0) / m.created AS share
FROM m CROSS JOIN s LEFT JOIN c ON c.month = m.month AND c.status = s.status
""".replace("{statuses}", "[" + ", ".join(f"'{s}'" for s in BOOKING_STATUS) + "]")


def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Share of each first-booking month's customers who book again N months later (zeros included).

    Customer-months are reduced to distinct pairs first, so the cohort join and
    the counts work on one row per customer and month whatever the booking volume.
    """
    t = tables_of(spark, source)
    live = t.bookings.where(F.col("deleted_at").isNull() & (F.col("status") != "cancelled"))
    cm = live.select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    cohorts = cm.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    last_month = live.agg(F.max(F.trunc(F.to_date("created_at"), "month"))).first()[0]
    if last_month is None:
        return spark.createDataFrame([], "cohort date, offset int, cohort_size bigint, active bigint, retention double")
    active = (
        cm.join(cohorts, "customer_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("offset"))
        .groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last_month), F.col("cohort")).cast("int"))).alias("offset"))
    return grid.join(active, ["cohort", "offset"], "left").select(
        "cohort", F.col("offset").cast("int").alias("offset"), "cohort_size",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT customer_id, date_trunc('month', timezone('UTC', created_at))::DATE AS month FROM bookings
           WHERE deleted_at IS NULL AND status <> 'cancelled'),
cm AS (SELECT DISTINCT customer_id, month FROM l),
co AS (SELECT customer_id, MIN(month) AS cohort FROM cm GROUP BY 1),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM co GROUP BY 1),
lm AS (SELECT MAX(month) AS last_month FROM cm),
g AS (SELECT sz.cohort, sz.cohort_size, unnest(range(0, (date_diff('month', sz.cohort, lm.last_month) + 1)::BIGINT)) AS off
      FROM sz, lm),
a AS (SELECT co.cohort, date_diff('month', co.cohort, cm.month) AS off, COUNT(*) AS active
      FROM cm JOIN co ON co.customer_id = cm.customer_id GROUP BY 1, 2)
SELECT g.cohort, g.off::INT AS "offset", g.cohort_size, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.off = g.off
"""


def approx_distinct_customers_by_region_month(spark: SparkSession, source, lg_k: int = 14) -> DataFrame:
    """Distinct customers per region and event month from mergeable HLL sketches.

    ``hll_sketch_agg`` builds one small sketch per group and partition, so the
    shuffle carries sketches, not customer ids; small groups are counted
    exactly (the sketch keeps exact coupons until it fills), large ones within
    about 1% at ``lg_k=14``. Sketches of days or regions can be merged later with
    ``hll_union_agg``.
    """
    t = tables_of(spark, source)
    live = t.bookings.where(F.col("deleted_at").isNull())
    return live.groupBy("region_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))


APPROX_DISTINCT_EXACT_SQL = """
SELECT region_id, date_trunc('month', event_date)::DATE AS month, COUNT(*) AS bookings,
       COUNT(DISTINCT customer_id) AS customers
FROM bookings WHERE deleted_at IS NULL GROUP BY 1, 2
"""

QUANTILES = (0.5, 0.9, 0.99)


def approx_booking_value_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of completed booking value per region (rank error <= n/accuracy).

    ``percentile_approx`` keeps a bounded summary per group and returns values
    that occur in the data.
    """
    t = tables_of(spark, source)
    done = t.bookings.where((F.col("status") == "completed") & F.col("deleted_at").isNull())
    q = F.percentile_approx("total_amount", list(QUANTILES), accuracy)
    return done.groupBy("region_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "region_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
