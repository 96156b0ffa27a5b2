"""Lookups, dashboards and operational queues over bookings, customers, payments, reviews and stock.

Top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a global sort; the
rank is numbered over the k survivors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.functions.enums import LOYALTY_TIER, NOTIFICATION_CHANNELS, ordinal
from hirestack.operators.dedup import distinct_copies
from hirestack.sources.catalog import tables_of

OPEN_EXCLUDED = ["completed", "cancelled"]


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def active_bookings_per_operator(spark: SparkSession, source) -> DataFrame:
    """Open (live, not completed or cancelled) bookings per operator, zero included."""
    t = tables_of(spark, source)
    open_b = t.bookings.where(F.col("deleted_at").isNull() & ~F.col("status").isin(*OPEN_EXCLUDED))
    per_op = open_b.groupBy(F.col("assigned_operator_id").alias("operator_id")).agg(
        F.count(F.lit(1)).alias("n"))
    return t.operator_profiles.select("operator_id").join(per_op, "operator_id", "left").select(
        "operator_id", F.coalesce("n", F.lit(0).cast("bigint")).alias("active_bookings"))


ACTIVE_BOOKINGS_PER_OPERATOR_SQL = """
SELECT o.operator_id, COUNT(b.booking_id) AS active_bookings
FROM operator_profiles o LEFT JOIN bookings b ON b.assigned_operator_id = o.operator_id
  AND b.deleted_at IS NULL AND b.status NOT IN ('completed', 'cancelled')
GROUP BY o.operator_id
"""

DEFAULT_NEEDLE = "gate"


def address_substring_search(spark: SparkSession, source, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Bookings whose delivery address or notes contain ``needle``, ignoring case (blanks significant)."""
    if not needle:
        raise ValueError("needle must be non-empty")
    t = tables_of(spark, source)
    n = F.lit(needle.lower())
    in_addr = F.coalesce(F.lower("delivery_address").contains(n), F.lit(False))
    in_notes = F.coalesce(F.lower("delivery_notes").contains(n), F.lit(False))
    return t.bookings.where(in_addr | in_notes).select(
        "booking_id", "booking_number",
        F.when(in_addr & in_notes, "both").when(in_addr, "address").otherwise("notes").alias("matched_in"))


ADDRESS_SUBSTRING_SEARCH_SQL = """
SELECT booking_id, booking_number,
       CASE WHEN COALESCE(contains(lower(delivery_address), lower('{needle}')), false)
             AND COALESCE(contains(lower(delivery_notes), lower('{needle}')), false) THEN 'both'
            WHEN COALESCE(contains(lower(delivery_address), lower('{needle}')), false) THEN 'address'
            ELSE 'notes' END AS matched_in
FROM bookings
WHERE COALESCE(contains(lower(delivery_address), lower('{needle}')), false)
   OR COALESCE(contains(lower(delivery_notes), lower('{needle}')), false)
"""

DEFAULT_TAGS = ("outdoor", "wet")


def equipment_tag_search(spark: SparkSession, source, tags=DEFAULT_TAGS, mode: str = "all") -> DataFrame:
    """Equipment whose tags contain all (``mode='all'``) or any of the given tags, exact text.

    A null tag list never matches. Without given tags, all other items match in mode 'all' and none in mode 'any'.
    """
    if mode not in ("all", "any"):
        raise ValueError("mode is 'all' or 'any'")
    t = tables_of(spark, source)
    wanted = sorted(set(tags))
    q = F.array(*[F.lit(x) for x in wanted]) if wanted else F.array().cast("array<string>")
    matched = F.size(F.array_intersect(F.col("tags"), q))
    hit = (matched == len(wanted)) if mode == "all" else (matched > 0)
    return t.equipment.where(F.col("tags").isNotNull() & hit).select("equipment_id", "asset_id", matched.cast("int").alias("matched"))


EQUIPMENT_TAG_SEARCH_SQL = """
SELECT equipment_id, asset_id, len(list_intersect(list_distinct(tags), {tags}))::INT AS matched
FROM equipment
WHERE tags IS NOT NULL AND len(list_intersect(list_distinct(tags), {tags})) = len({tags})
"""


def top_customers_by_spend(spark: SparkSession, source, k: int = 100) -> DataFrame:
    """The k live customers with the highest stored spend (ties by id)."""
    t = tables_of(spark, source)
    live = t.customer_profiles.where(F.col("deleted_at").isNull()).select(
        "customer_id", "email", "total_spent", "loyalty_tier")
    return _ranked(live, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], k).select(
        "rank", "customer_id", "email", "total_spent", "loyalty_tier")


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id)::INT AS rank, customer_id, email,
         total_spent, loyalty_tier
  FROM customer_profiles WHERE deleted_at IS NULL) WHERE rank <= {k}
"""


def recent_customers(spark: SparkSession, source, k: int = 50) -> DataFrame:
    """The k live customers who booked most recently (stored time), never-bookers last."""
    t = tables_of(spark, source)
    live = t.customer_profiles.where(F.col("deleted_at").isNull()).select("customer_id", "last_booking_at")
    return _ranked(live, [F.col("last_booking_at").desc_nulls_last(), F.col("customer_id").asc()], k).select(
        "rank", "customer_id", "last_booking_at")


RECENT_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY last_booking_at DESC NULLS LAST, customer_id)::INT AS rank, customer_id,
         last_booking_at
  FROM customer_profiles WHERE deleted_at IS NULL) WHERE rank <= {k}
"""


def customers_per_tier(spark: SparkSession, source) -> DataFrame:
    """Live customers per stored loyalty tier, in tier order (unknown tiers last)."""
    t = tables_of(spark, source)
    return (
        t.customer_profiles.where(F.col("deleted_at").isNull())
        .groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("customer_count"))
        .select("loyalty_tier", ordinal("loyalty_tier", LOYALTY_TIER).alias("tier_order"), "customer_count")
        .orderBy(F.col("tier_order").asc_nulls_last(), F.col("loyalty_tier"))
    )


CUSTOMERS_PER_TIER_SQL = """
SELECT loyalty_tier,
       CASE loyalty_tier WHEN 'bronze' THEN 1 WHEN 'silver' THEN 2 WHEN 'gold' THEN 3 WHEN 'platinum' THEN 4 END AS tier_order,
       COUNT(*) AS customer_count
FROM customer_profiles WHERE deleted_at IS NULL GROUP BY 1 ORDER BY 2 NULLS LAST, 1
"""


def recent_public_reviews(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The newest k public reviews with booking number and rating."""
    t = tables_of(spark, source)
    r = t.reviews.where(F.col("is_public")).select("review_id", "booking_id", "overall_rating", "title", "created_at")
    order = [F.col("created_at").desc_nulls_last(), F.col("review_id").desc()]
    top = _ranked(r, order, k)
    named = t.bookings.select("booking_id", "booking_number").join(F.broadcast(top.select("booking_id")), "booking_id", "left_semi")
    return top.join(named, "booking_id", "left").select(
        "rank", "review_id", "booking_number", "overall_rating", "title", "created_at").orderBy("rank")


RECENT_PUBLIC_REVIEWS_SQL = """
SELECT r.rank, r.review_id, b.booking_number, r.overall_rating, r.title, r.created_at FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, review_id DESC)::INT AS rank, *
  FROM reviews WHERE is_public) r LEFT JOIN bookings b ON b.booking_id = r.booking_id
WHERE r.rank <= {k} ORDER BY r.rank
"""


def rating_distribution(spark: SparkSession, source) -> DataFrame:
    """Review counts per overall rating, per operator and for all reviews (operator NULL), with shares.

    One rollup pass: the (rating, operator) and (rating) grouping sets come from a
    single Expand + aggregate; the detail rows of reviews without an operator are
    dropped so the NULL operator means "all reviews".
    """
    t = tables_of(spark, source)
    cube = (
        t.reviews.rollup("overall_rating", "operator_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.grouping("operator_id").alias("g_op"),
             F.grouping("overall_rating").alias("g_rating"))
        .where((F.col("g_rating") == 0) & ((F.col("g_op") == 1) | F.col("operator_id").isNotNull()))
    )
    w = Window.partitionBy("g_op", "operator_id")
    return cube.select(
        "operator_id", "overall_rating", "review_count",
        (F.col("review_count") / F.sum("review_count").over(w)).alias("share"))


RATING_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT operator_id, overall_rating, COUNT(*) AS review_count FROM reviews WHERE operator_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT NULL, overall_rating, COUNT(*) FROM reviews GROUP BY 2
)
SELECT operator_id, overall_rating, review_count,
       review_count / SUM(review_count) OVER (PARTITION BY operator_id) AS share
FROM d
"""


def bookings_by_date_region_status(spark: SparkSession, source) -> DataFrame:
    """Live bookings counted and valued per event date, region and status."""
    t = tables_of(spark, source)
    return t.bookings.where(F.col("deleted_at").isNull()).groupBy("event_date", "region_id", "status").agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("total_amount").alias("total_value"))


BOOKINGS_BY_DATE_REGION_STATUS_SQL = """
SELECT event_date, region_id, status, COUNT(*) AS booking_count, SUM(total_amount)::DECIMAL(22,2) AS total_value
FROM bookings WHERE deleted_at IS NULL GROUP BY 1, 2, 3
"""


def bookings_by_source_payment(spark: SparkSession, source) -> DataFrame:
    """Live bookings and value by normalised lead source and payment status."""
    t = tables_of(spark, source)
    src = F.lower(F.trim("source"))
    norm = F.when(src.isNull() | (src == ""), F.lit("unknown")).otherwise(src)
    return t.bookings.where(F.col("deleted_at").isNull()).groupBy(norm.alias("source"), "payment_status").agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("total_amount").alias("total_value"),
        F.sum("balance_due").alias("balance_outstanding"))


BOOKINGS_BY_SOURCE_PAYMENT_SQL = """
SELECT CASE WHEN source IS NULL OR trim(source) = '' THEN 'unknown' ELSE lower(trim(source)) END AS source,
       payment_status, COUNT(*) AS booking_count, SUM(total_amount)::DECIMAL(22,2) AS total_value,
       SUM(balance_due)::DECIMAL(22,2) AS balance_outstanding
FROM bookings WHERE deleted_at IS NULL GROUP BY 1, 2
"""


def confirmed_payments_by_period(spark: SparkSession, source) -> DataFrame:
    """Confirmed payments by confirmation month, type, method and normalised currency."""
    t = tables_of(spark, source)
    p = t.payments.where(F.col("is_confirmed"))
    return p.groupBy(
        F.trunc(F.to_date("confirmed_at"), "month").alias("month"), "payment_type", "method",
        F.upper(F.trim("currency")).alias("currency"),
    ).agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("amount_total"))


CONFIRMED_PAYMENTS_BY_PERIOD_SQL = """
SELECT date_trunc('month', timezone('UTC', confirmed_at))::DATE AS month, payment_type, method,
       upper(trim(currency)) AS currency, COUNT(*) AS payment_count, SUM(amount)::DECIMAL(22,2) AS amount_total
FROM payments WHERE is_confirmed GROUP BY 1, 2, 3, 4
"""


def inventory_movement_summary(spark: SparkSession, source) -> DataFrame:
    """Movement count, quantity and value per item, movement type and UTC day."""
    t = tables_of(spark, source)
    m = t.inventory_movements
    return m.groupBy("item_id", "movement_type", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.sum("quantity").alias("quantity_total"),
        F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("quantity") * F.col("unit_cost"))).alias("value_total"),
    )


INVENTORY_MOVEMENT_SUMMARY_SQL = """
SELECT item_id, movement_type, timezone('UTC', created_at)::DATE AS day, COUNT(*) AS movement_count,
       SUM(quantity)::DECIMAL(22,2) AS quantity_total, SUM(quantity * unit_cost)::DECIMAL(33,4) AS value_total
FROM inventory_movements GROUP BY 1, 2, 3
"""


def movements_by_booking(spark: SparkSession, source) -> DataFrame:
    """Stock used per booking from movements that reference an existing booking by id."""
    t = tables_of(spark, source)
    ref = F.trim("reference_id")
    m = t.inventory_movements.where(
        (F.lower(F.trim("reference_type")) == "booking") & ref.rlike("^[0-9]+$")
    ).withColumn("booking_id", F.expr("try_cast(trim(reference_id) AS BIGINT)"))
    m = m.join(t.bookings.select("booking_id"), "booking_id", "left_semi")
    return m.groupBy("booking_id", "item_id", "movement_type").agg(
        F.count(F.lit(1)).alias("movement_count"), F.sum("quantity").alias("quantity_total"))


MOVEMENTS_BY_BOOKING_SQL = """
SELECT TRY_CAST(trim(m.reference_id) AS BIGINT) AS booking_id, m.item_id, m.movement_type,
       COUNT(*) AS movement_count, SUM(m.quantity)::DECIMAL(22,2) AS quantity_total
FROM inventory_movements m
WHERE lower(trim(m.reference_type)) = 'booking' AND regexp_full_match(trim(m.reference_id), '[0-9]+')
  AND TRY_CAST(trim(m.reference_id) AS BIGINT) IN (SELECT booking_id FROM bookings)
GROUP BY 1, 2, 3
"""


def channel_opt_in(spark: SparkSession, source) -> DataFrame:
    """Live customers opted in, opted out or unknown for each notification channel (JSON booleans only)."""
    t = tables_of(spark, source)
    v = F.expr("try_parse_json(notification_prefs)")
    c = t.customer_profiles.where(F.col("deleted_at").isNull()).select(v.alias("v"))
    aggs = []
    for ch in NOTIFICATION_CHANNELS:
        typ = F.expr(f"schema_of_variant(variant_get(v, '$.{ch}'))")
        val = F.expr(f"try_variant_get(v, '$.{ch}', 'boolean')")
        is_bool = F.coalesce(typ == "BOOLEAN", F.lit(False))
        aggs += [F.count(F.when(is_bool & val, 1)).alias(f"{ch}_in"),
                 F.count(F.when(is_bool & ~val, 1)).alias(f"{ch}_out"),
                 F.count(F.when(~is_bool, 1)).alias(f"{ch}_unknown")]
    wide = c.agg(*aggs)
    stack = ", ".join(f"'{ch}', `{ch}_in`, `{ch}_out`, `{ch}_unknown`" for ch in NOTIFICATION_CHANNELS)
    return wide.selectExpr(
        f"stack({len(NOTIFICATION_CHANNELS)}, {stack}) AS (channel, opted_in, opted_out, unknown)")


CHANNEL_OPT_IN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ch}' AS channel,
       COUNT(*) FILTER (WHERE t = 'BOOLEAN' AND json_extract(p, '$.{ch}')::BOOLEAN) AS opted_in,
       COUNT(*) FILTER (WHERE t = 'BOOLEAN' AND NOT json_extract(p, '$.{ch}')::BOOLEAN) AS opted_out,
       COUNT(*) FILTER (WHERE t IS DISTINCT FROM 'BOOLEAN') AS unknown
FROM (SELECT CASE WHEN json_valid(notification_prefs) THEN notification_prefs END AS p,
             CASE WHEN json_valid(notification_prefs) THEN json_type(notification_prefs, '$.{ch}') END AS t
      FROM customer_profiles WHERE deleted_at IS NULL)"""
    for ch in NOTIFICATION_CHANNELS
)


def payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Per booking: confirmed rand payments received against the booked total, and a settlement state."""
    t = tables_of(spark, source)
    p = t.payments.where(F.col("is_confirmed") & (F.upper(F.trim("currency")) == "ZAR")).groupBy("booking_id").agg(
        F.sum("amount").alias("paid_sum"))
    b = t.bookings.select("booking_id", "total_amount").join(p, "booking_id", "left")
    paid = F.coalesce(F.col("paid_sum"), F.lit(0).cast("decimal(22,2)"))
    total = F.col("total_amount")
    state = (F.when(paid > total, "overpaid").when(paid == total, "settled")
             .when((paid == 0) & (total > 0), "unpaid").otherwise("partial"))
    return b.select("booking_id", "total_amount", paid.alias("paid"), (total - paid).alias("outstanding"),
                    state.alias("state"))


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT booking_id, SUM(amount) AS s FROM payments
           WHERE is_confirmed AND upper(trim(currency)) = 'ZAR' GROUP BY 1)
SELECT b.booking_id, b.total_amount, COALESCE(p.s, 0)::DECIMAL(22,2) AS paid,
       (b.total_amount - COALESCE(p.s, 0))::DECIMAL(23,2) AS outstanding,
       CASE WHEN COALESCE(p.s, 0) > b.total_amount THEN 'overpaid'
            WHEN COALESCE(p.s, 0) = b.total_amount THEN 'settled'
            WHEN COALESCE(p.s, 0) = 0 AND b.total_amount > 0 THEN 'unpaid' ELSE 'partial' END AS state
FROM bookings b LEFT JOIN p ON p.booking_id = b.booking_id
"""


def late_arrival_report(spark: SparkSession, source) -> DataFrame:
    """How late change-feed and GPS rows arrive: rows, rows over an hour late and worst lag per day."""
    t = tables_of(spark, source)

    def lags(df, name, event):
        lag = F.floor((F.unix_micros("received_at") - F.unix_micros(event)) / F.lit(1_000_000)).cast("bigint")
        return df.select(F.lit(name).alias("source"), F.to_date(event).alias("day"), lag.alias("lag"))

    rows = lags(distinct_copies(t.booking_changes, "change_id"), "booking_changes", "changed_at").unionByName(
        lags(distinct_copies(t.operator_positions, "position_id"), "operator_positions", "recorded_at"))
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lag") > 3600, 1)).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"))


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT 'booking_changes' AS source, timezone('UTC', changed_at)::DATE AS day,
         (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS lag FROM (SELECT DISTINCT * FROM booking_changes)
  UNION ALL
  SELECT 'operator_positions', timezone('UTC', recorded_at)::DATE,
         (epoch_us(received_at) - epoch_us(recorded_at)) // 1000000 FROM (SELECT DISTINCT * FROM operator_positions)
)
SELECT source, day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 3600) AS late_rows, MAX(lag)::BIGINT AS max_lag_seconds
FROM l GROUP BY 1, 2
"""
