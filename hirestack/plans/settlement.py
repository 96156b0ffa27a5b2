"""Which invoices are paid, from the payments received for their booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.plans.accounts import HOME_CURRENCY
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish


def settled(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """(invoice_id, settled_amount, is_paid, paid_at) of each of ``invoices`` (amounts above 0), given confirmed ``payments`` (booking_id, amount, at).

    A booking's money covers its oldest invoice first. An invoice is paid once the money received covers it and all older ones for good: a refund
    that takes it below that makes the invoice unpaid until more comes in.
    """
    by_age = Window.partitionBy("booking_id").orderBy("created_at", "invoice_id").rowsBetween(Window.unboundedPreceding, 0)
    owed = invoices.select("invoice_id", "booking_id", "total_amount", F.sum("total_amount").over(by_age).alias("level"))

    by_time = Window.partitionBy("booking_id").orderBy("at")
    received = payments.groupBy("booking_id", "at").agg(F.sum("amount").alias("amount")).select(
        "booking_id", "at", F.sum("amount").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"))
    # from each time on, the balance never falls below this level again
    lasting = received.select("booking_id", "at", F.min("balance").over(by_time.rowsBetween(0, Window.unboundedFollowing)).alias("level"))
    totals = payments.groupBy("booking_id").agg(F.sum("amount").alias("received"))

    # highest level first, payments before invoices: the earliest time seen so far is when the money came to cover the invoice
    from_top = Window.partitionBy("booking_id").orderBy(F.desc("level"), F.col("invoice_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = owed.select("booking_id", "level", "invoice_id", "total_amount", F.lit(None).cast("timestamp").alias("at")).unionByName(
        lasting.select("booking_id", "level", "at"), allowMissingColumns=True)
    covered = both.withColumn("paid_at", F.min("at").over(from_top)).where("invoice_id IS NOT NULL").join(totals, "booking_id", "left")
    left = F.coalesce("received", F.lit(0)) - (F.col("level") - F.col("total_amount"))
    amount = F.greatest(F.lit(0), F.least(left, "total_amount")).cast("decimal(12,2)")
    return covered.select("invoice_id", amount.alias("settled_amount"), (amount == F.col("total_amount")).alias("is_paid"), "paid_at")


def settle_invoices(spark: SparkSession, source) -> DataFrame:
    """Mark invoices as paid from the confirmed payments of their booking, oldest invoice first; publishes ``invoices`` with the result.

    Only payments in the home currency count. Invoices over nothing take no part and stay as they are. ``changed`` tells where the stored mark was wrong.
    """
    t = tables_of(spark, source)
    payments = t.payments.where(F.col("is_confirmed") & (F.upper(F.trim("currency")) == HOME_CURRENCY)).select(
        "booking_id", "amount", F.coalesce("confirmed_at", "created_at").alias("at"))
    found = publish(settled(t.invoices.where("total_amount > 0"), payments), "derived", "settled_invoices")
    new = found.select("invoice_id", F.struct("is_paid", "paid_at").alias("__new"))
    marked = t.invoices.join(new, "invoice_id", "left").select(*(
        F.when(F.col("__new").isNull(), F.col(c)).otherwise(F.col(f"__new.{c}")).alias(c) if c in ("is_paid", "paid_at") else c for c in t.invoices.columns))
    publish(marked, "tables", "invoices")
    stored = t.invoices.select("invoice_id", F.col("is_paid").alias("stored"))
    return found.join(stored, "invoice_id").select("invoice_id", "settled_amount", "is_paid", "paid_at", (~F.col("is_paid").eqNullSafe(F.col("stored"))).alias("changed"))


SETTLE_INVOICES_SQL = """
WITH i AS (SELECT *, SUM(total_amount) OVER (PARTITION BY booking_id ORDER BY created_at, invoice_id ROWS UNBOUNDED PRECEDING) AS upto
           FROM invoices WHERE total_amount > 0),
p AS (SELECT booking_id, amount, COALESCE(confirmed_at, created_at) AS got FROM payments WHERE is_confirmed AND upper(trim(currency)) = 'ZAR'),
b AS (SELECT q.booking_id, q.got, (SELECT SUM(amount) FROM p WHERE p.booking_id = q.booking_id AND p.got <= q.got) AS balance
      FROM (SELECT DISTINCT booking_id, got FROM p) q),
r AS (SELECT i.*, COALESCE((SELECT SUM(amount) FROM p WHERE p.booking_id = i.booking_id), 0) AS received FROM i)
SELECT invoice_id, GREATEST(0, LEAST(total_amount, received - (upto - total_amount)))::DECIMAL(12,2) AS settled_amount, received >= upto AS is_paid,
       CASE WHEN received >= upto THEN (
         SELECT MIN(got) FROM b WHERE b.booking_id = r.booking_id
         AND got > COALESCE((SELECT MAX(got) FROM b WHERE b.booking_id = r.booking_id AND balance < upto), TIMESTAMPTZ '1900-01-01 00:00:00+00')) END AS paid_at,
       (received >= upto) IS DISTINCT FROM is_paid AS changed
FROM r
"""
