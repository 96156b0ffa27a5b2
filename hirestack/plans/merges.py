"""One customer, several profiles: keep one profile and move everything to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.text import normal_email
from hirestack.plans.params import AS_OF_TS
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish_set

MOVED_TABLES = ["bookings", "payments", "reviews", "invoices", "quotations"]
COUNTED_TABLES = ["bookings", "payments", "reviews"]


def merged_profiles(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_customer_id) of every profile whose e-mail address another profile stands for.

    The profile kept is the smallest live one, or the smallest of all if every one is deleted. An empty e-mail belongs to nobody.
    """
    known = customers.select("customer_id", "deleted_at", normal_email(F.col("email")).alias("email_norm")).where("email_norm != ''")
    live = F.when(F.col("deleted_at").isNull(), F.col("customer_id"))
    kept = known.groupBy("email_norm").agg(F.coalesce(F.min(live), F.min("customer_id")).alias("kept_customer_id"), F.count("*").alias("n"))
    return known.join(kept.where("n > 1"), "email_norm").where("customer_id != kept_customer_id").select("customer_id", "kept_customer_id")


def moved_to(rows: DataFrame, merged: DataFrame, at: dt.datetime) -> DataFrame:
    """``rows`` with merged customers replaced by the kept ones; replaced rows are stamped if they have an ``updated_at``."""
    keys = merged.select(F.col("customer_id").alias("__old"), F.col("kept_customer_id").alias("__new"))
    moved = {"customer_id": F.coalesce("__new", "customer_id"), "updated_at": F.when(F.col("__new").isNull(), F.col("updated_at")).otherwise(F.lit(at))}
    return rows.join(keys, F.col("customer_id") == F.col("__old"), "left").select(*(moved[c].alias(c) if c in moved else c for c in rows.columns))


def merge_duplicate_customers(spark: SparkSession, source, merged_at: dt.datetime = AS_OF_TS) -> DataFrame:
    """Merge profiles that share a normal e-mail address; returns each merged profile with the rows moved from it.

    Merged profiles are soft-deleted at ``merged_at``, and their bookings, payments, reviews, invoices and quotations name the kept profile from then
    on. The six tables are published as one set, so no reader sees a booking moved and its payments not. Merging the result again moves nothing.
    """
    t = tables_of(spark, source)
    customers, merged = t.customer_profiles, merged_profiles(t.customer_profiles)
    newly = F.col("__merged").isNotNull() & F.col("deleted_at").isNull()
    marked = customers.join(merged.select(F.col("customer_id").alias("__merged")), F.col("customer_id") == F.col("__merged"), "left").select(
        *(F.when(newly, F.lit(merged_at)).otherwise(F.col(c)).alias(c) if c in ("deleted_at", "updated_at") else c for c in customers.columns))
    tables = {"customer_profiles": marked} | {name: moved_to(t.get(name), merged, merged_at) for name in MOVED_TABLES}
    publish_set(spark, tables | {"merged_profiles": merged}, "tables_after_merge")
    result = merged
    for name in COUNTED_TABLES:
        counts = t.get(name).join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias(f"{name}_moved"))
        result = result.join(counts, "customer_id", "left")
    return result.select("customer_id", "kept_customer_id", *(F.coalesce(f"{n}_moved", F.lit(0)).alias(f"{n}_moved") for n in COUNTED_TABLES))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH n AS (SELECT customer_id, deleted_at, lower(nfc_normalize(trim(email))) AS e FROM customer_profiles WHERE trim(email) <> ''),
k AS (SELECT e, COALESCE(MIN(customer_id) FILTER (WHERE deleted_at IS NULL), MIN(customer_id)) AS kept FROM n GROUP BY e),
m AS (SELECT n.customer_id, k.kept FROM n JOIN k ON k.e = n.e WHERE n.customer_id <> k.kept)
SELECT customer_id, kept AS kept_customer_id,
       (SELECT COUNT(*) FROM bookings b WHERE b.customer_id = m.customer_id) AS bookings_moved,
       (SELECT COUNT(*) FROM payments p WHERE p.customer_id = m.customer_id) AS payments_moved,
       (SELECT COUNT(*) FROM reviews r WHERE r.customer_id = m.customer_id) AS reviews_moved
FROM m
"""
