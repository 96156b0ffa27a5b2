"""Derived state, recomputed from facts: totals, status log, merged feed, stats, ratings, stock, status.

Each job returns its result and, where the derived table replaces a stored
one, writes the updated table under the working root. Writes overwrite a
whole table (or one new version of it), so a rerun after a failure replaces
its own output and never applies a change twice.
"""

from __future__ import annotations

from functools import reduce

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirestack.functions.enums import loyalty_tier
from hirestack.functions.money import money, round2, vat_of
from hirestack.operators.dedup import distinct_copies
from hirestack.operators.feed import FEED_ORDER, last_change, ordered_feed, transitions
from hirestack.operators.neighbours import has_hot_key, with_neighbours
from hirestack.operators.ledger import final_stock, running_stock
from hirestack.operators.status_fold import classify, final_status
from hirestack.session import source_key, work_dir
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish, published


def _replace_columns(base: DataFrame, updates: DataFrame, key: str, mapping: dict[str, str]) -> DataFrame:
    """``base`` with the columns in ``mapping`` taken from ``updates`` (matched on ``key``); rows that change get a new ``updated_at``."""
    u = updates.select(key, *[F.col(src).alias(f"__new_{dst}") for dst, src in mapping.items()])
    joined = base.join(u, key, "left")
    new = {c: F.col(f"__new_{c}").cast(base.schema[c].dataType) for c in mapping}
    if "updated_at" in base.columns and "updated_at" not in mapping:
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(value) for c, value in new.items()])
        new["updated_at"] = F.when(same, F.col("updated_at")).otherwise(F.current_timestamp())
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in base.columns))


def sql_round_div(num: str, den: str) -> str:
    """SQL text: num / den rounded half away from zero to cents, exactly (num has 2 decimals)."""
    cents = f"(abs({num}) * 100)::HUGEINT"
    return f"(sign({num}) * (({cents} * 2 + ({den})) // (2 * ({den}))))::DECIMAL(38,0) * 0.01::DECIMAL(3,2)"


# --------------------------------------------------------------------------- status history

def status_history(changes: DataFrame) -> DataFrame:
    """One row per feed row whose status differs (null-safe) from the previous row of its booking."""
    return (
        transitions(changes)
        .where(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .select("change_id", "booking_id", "old_status", "new_status", "changed_by", "changed_at",
                F.lit(None).cast("string").alias("notes"))
    )


def booking_status_history(spark: SparkSession, source, append: bool = True) -> DataFrame:
    """Status-change log of bookings, merged into the published history table (key change_id).

    The history of every booking in the feed is replaced, as a late change also alters the ``old_status`` of the change after
    it; bookings that the feed no longer holds keep the history they have.
    """
    t = tables_of(spark, source)
    log = status_history(t.booking_changes)
    if append:
        name = "history", "booking_status_history", source_key(source)
        try:
            kept = published(spark, *name).join(t.booking_changes.select("booking_id"), "booking_id", "left_anti")
        except AnalysisException:
            kept = log.limit(0)
        publish(log.unionByName(kept), *name)
    return log


BOOKING_STATUS_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM booking_changes),
o AS (SELECT *, LAG(status) OVER w AS prev_status, ROW_NUMBER() OVER w AS rn
      FROM f WINDOW w AS (PARTITION BY booking_id ORDER BY changed_at, change_id))
SELECT change_id, booking_id, prev_status AS old_status, status AS new_status, changed_by, changed_at,
       NULL::VARCHAR AS notes
FROM o WHERE rn > 1 AND prev_status IS DISTINCT FROM status
"""


def booking_status_dwell(spark: SparkSession, source) -> DataFrame:
    """Closed stays of each booking in each status, with entry, exit and whole seconds spent.

    Consecutive feed rows with the same status form one stay; a stay ends at the
    first later row with another status; the last stay of a booking is open and
    left out. ``change_id``, that of a stay's first row, tells apart stays that start at the same time.
    """
    t = tables_of(spark, source)
    # a booking has no more stays than stored feed rows, so one size check serves both steps
    split = has_hot_key(t.booking_changes, "booking_id")
    firsts = ordered_feed(t.booking_changes, split).where(
        ~F.col("prev_status").eqNullSafe(F.col("status")) | ~F.col("has_prev")).select(
        "booking_id", "status", "changed_at", "change_id")
    starts = with_neighbours(firsts, "booking_id", FEED_ORDER, nxt=["changed_at"], seq="stay",
                             split=split).withColumnRenamed(
        "next_changed_at", "left_at").where(F.col("left_at").isNotNull())
    micros = F.unix_micros("left_at") - F.unix_micros("changed_at")
    return starts.select(
        "change_id", "booking_id", "status", F.col("changed_at").alias("entered_at"), "left_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("dwell_seconds"),
    )


BOOKING_STATUS_DWELL_SQL = """
WITH f AS (SELECT DISTINCT * FROM booking_changes),
o AS (SELECT *, LAG(status) OVER w AS prev_status, ROW_NUMBER() OVER w AS rn
      FROM f WINDOW w AS (PARTITION BY booking_id ORDER BY changed_at, change_id)),
s AS (SELECT booking_id, status, changed_at, change_id,
             LEAD(changed_at) OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS left_at
      FROM o WHERE rn = 1 OR prev_status IS DISTINCT FROM status)
SELECT change_id, booking_id, status, changed_at AS entered_at, left_at,
       ((epoch_us(left_at) - epoch_us(changed_at)) // 1000000)::BIGINT AS dwell_seconds
FROM s WHERE left_at IS NOT NULL
"""


# --------------------------------------------------------------------------- booking totals

def booking_totals(t) -> DataFrame:
    lines = distinct_copies(t.booking_line_items, "line_id").select("booking_id", "line_total")
    sums = lines.groupBy("booking_id").agg(F.sum("line_total").alias("line_sum"))
    b = t.bookings.select("booking_id", "vat_rate", "deposit_paid", "subtotal", "vat_amount", "total_amount",
                          "balance_due")
    sub = money(F.coalesce(F.col("line_sum"), F.lit(0)))
    out = b.join(sums, "booking_id", "left").select(
        "booking_id",
        sub.alias("n_subtotal"),
        F.col("vat_rate"), F.col("deposit_paid"),
        F.col("subtotal").alias("s_subtotal"), F.col("vat_amount").alias("s_vat"),
        F.col("total_amount").alias("s_total"), F.col("balance_due").alias("s_balance"),
    )
    out = out.withColumn("n_vat", vat_of(F.col("n_subtotal"), F.col("vat_rate")))
    out = out.withColumn("n_total", money(F.col("n_subtotal") + F.col("n_vat")))
    out = out.withColumn("n_balance", money(F.col("n_total") - F.col("deposit_paid")))
    changed = (
        ~F.col("n_subtotal").eqNullSafe(F.col("s_subtotal")) | ~F.col("n_vat").eqNullSafe(F.col("s_vat"))
        | ~F.col("n_total").eqNullSafe(F.col("s_total")) | ~F.col("n_balance").eqNullSafe(F.col("s_balance"))
    )
    return out.select(
        "booking_id", F.col("n_subtotal").alias("subtotal"), F.col("n_vat").alias("vat_amount"),
        F.col("n_total").alias("total_amount"), F.col("n_balance").alias("balance_due"), changed.alias("changed"))


def booking_totals_refresh(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Subtotal, VAT, total and balance recomputed from line items; ``changed`` flags drift.

    Writes ``bookings`` with the recomputed values replacing the stored ones.
    """
    t = tables_of(spark, source)
    res = booking_totals(t)
    if not write:
        return res
    res = publish(res, "derived", "booking_totals")
    updated = _replace_columns(t.bookings, res, "booking_id", {
        "subtotal": "subtotal", "vat_amount": "vat_amount", "total_amount": "total_amount",
        "balance_due": "balance_due"})
    publish(updated, "tables", "bookings")
    return res


BOOKING_TOTALS_REFRESH_SQL = """
WITH l AS (SELECT booking_id, SUM(line_total) AS s FROM (SELECT DISTINCT * FROM booking_line_items) GROUP BY 1),
n AS (
  SELECT b.booking_id, b.subtotal AS s_sub, b.vat_amount AS s_vat, b.total_amount AS s_tot, b.balance_due AS s_bal,
         b.deposit_paid, b.vat_rate, COALESCE(l.s, 0)::DECIMAL(12,2) AS subtotal
  FROM bookings b LEFT JOIN l ON l.booking_id = b.booking_id
),
v AS (SELECT *, ROUND(subtotal * vat_rate * 0.01::DECIMAL(3,2), 2)::DECIMAL(12,2) AS vat_amount FROM n),
t AS (SELECT *, (subtotal + vat_amount)::DECIMAL(12,2) AS total_amount FROM v)
SELECT booking_id, subtotal, vat_amount, total_amount, (total_amount - deposit_paid)::DECIMAL(12,2) AS balance_due,
       (subtotal IS DISTINCT FROM s_sub OR vat_amount IS DISTINCT FROM s_vat OR total_amount IS DISTINCT FROM s_tot
        OR (total_amount - deposit_paid) IS DISTINCT FROM s_bal) AS changed
FROM t
"""


# --------------------------------------------------------------------------- change feed merge

def merge_change_feed(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Bookings carrying the status, payment status and total of their latest change.

    Bookings whose latest change is a delete drop out; ids only the feed knows
    appear with NULL booking attributes.
    """
    last = last_change(changes)
    base = bookings.select("booking_id", "booking_number", "customer_id", "event_date",
                           F.col("status").alias("b_status"), F.col("payment_status").alias("b_payment"),
                           F.col("total_amount").alias("b_total"), F.col("updated_at").alias("b_updated"))
    has_feed = F.col("change_id").isNotNull()
    return (
        base.join(last, "booking_id", "full_outer")
        .where(~F.coalesce(F.col("op") == "delete", F.lit(False)))
        .select(
            "booking_id", "booking_number", "customer_id", "event_date",
            F.when(has_feed, F.col("status")).otherwise(F.col("b_status")).alias("status"),
            F.when(has_feed, F.col("payment_status")).otherwise(F.col("b_payment")).alias("payment_status"),
            F.when(has_feed, F.col("total_amount")).otherwise(F.col("b_total")).alias("total_amount"),
            F.when(has_feed, F.col("changed_at")).otherwise(F.col("b_updated")).alias("updated_at"),
        )
    )


def bookings_apply_change_feed(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Merge the change feed into bookings and write the result as one new table version.

    The merge is a pure function of (bookings, feed): the latest change per
    booking wins whatever the arrival order, so rerunning after a stop writes
    the same version content and applies nothing twice.
    """
    t = tables_of(spark, source)
    merged = merge_change_feed(t.bookings, t.booking_changes)
    if not write:
        return merged
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}"
    path = work_dir(spark, "tables", "bookings_current", f"version={version}")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BOOKINGS_APPLY_CHANGE_FEED_SQL = """
WITH f AS (SELECT DISTINCT * FROM booking_changes),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) rn
                     FROM f) WHERE rn = 1)
SELECT COALESCE(b.booking_id, l.booking_id) AS booking_id, b.booking_number, b.customer_id, b.event_date,
       CASE WHEN l.change_id IS NOT NULL THEN l.status ELSE b.status END AS status,
       CASE WHEN l.change_id IS NOT NULL THEN l.payment_status ELSE b.payment_status END AS payment_status,
       CASE WHEN l.change_id IS NOT NULL THEN l.total_amount ELSE b.total_amount END AS total_amount,
       CASE WHEN l.change_id IS NOT NULL THEN l.changed_at ELSE b.updated_at END AS updated_at
FROM bookings b FULL OUTER JOIN l ON l.booking_id = b.booking_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


# --------------------------------------------------------------------------- customer stats

def completions(t) -> DataFrame:
    """Feed rows that move a booking into completed from another non-null status, with the customer."""
    tr = transitions(t.booking_changes).where(
        (F.col("new_status") == "completed") & F.col("old_status").isNotNull() & (F.col("old_status") != "completed"))
    return tr.join(t.bookings.select("booking_id", "customer_id"), "booking_id", "inner")


def customer_stats(t) -> DataFrame:
    """Per customer with completions: count, spend, average, last completion, tier."""
    agg = completions(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_bookings"),
        F.sum("total_amount").alias("spent"),
        F.max("changed_at").alias("last_booking_at"),
    )
    return agg.select(
        "customer_id", "total_bookings", money(F.col("spent")).alias("total_spent"),
        money(round2(F.col("spent") / F.col("total_bookings"))).alias("average_spend"),
        "last_booking_at", loyalty_tier(F.col("spent")).alias("loyalty_tier"),
    )


def customer_stats_refresh(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Booking counters, spend, average, last completion and tier of every customer from the feed.

    A completion counts each time it happens (a booking completed twice counts
    twice). Writes ``customer_profiles`` with the recomputed values.
    """
    t = tables_of(spark, source)
    stats = customer_stats(t)
    res = t.customer_profiles.select("customer_id").join(stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_bookings", F.lit(0)).cast("int").alias("total_bookings"),
        F.coalesce("total_spent", F.lit(0)).cast("decimal(12,2)").alias("total_spent"),
        F.coalesce("average_spend", F.lit(0)).cast("decimal(12,2)").alias("average_spend"),
        "last_booking_at",
        F.coalesce("loyalty_tier", F.lit("bronze")).alias("loyalty_tier"),
    )
    if not write:
        return res
    res = publish(res, "derived", "customer_stats")
    updated = _replace_columns(t.customer_profiles, res, "customer_id", {
        c: c for c in ["total_bookings", "total_spent", "average_spend", "last_booking_at", "loyalty_tier"]})
    publish(updated, "tables", "customer_profiles")
    return res


CUSTOMER_STATS_SQL = """
WITH f AS (SELECT DISTINCT * FROM booking_changes),
o AS (SELECT *, LAG(status) OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS prev_status FROM f),
c AS (SELECT b.customer_id, o.total_amount, o.changed_at FROM o JOIN bookings b ON b.booking_id = o.booking_id
      WHERE o.status = 'completed' AND o.prev_status IS NOT NULL AND o.prev_status <> 'completed'),
a AS (SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS s, MAX(changed_at) AS last_at FROM c GROUP BY 1)
SELECT {select_from} p.customer_id,
       COALESCE(a.n, 0)::INT AS total_bookings,
       COALESCE(a.s, 0)::DECIMAL(12,2) AS total_spent,
       COALESCE({avg}, 0)::DECIMAL(12,2) AS average_spend,
       a.last_at AS last_booking_at,
       CASE WHEN COALESCE(a.s, 0) >= 50000 THEN 'platinum' WHEN COALESCE(a.s, 0) >= 20000 THEN 'gold'
            WHEN COALESCE(a.s, 0) >= 5000 THEN 'silver' ELSE 'bronze' END AS loyalty_tier
FROM {customers} p {join} a ON a.customer_id = p.customer_id
"""
CUSTOMER_STATS_SQL = CUSTOMER_STATS_SQL.replace("{avg}", sql_round_div("a.s", "a.n"))
CUSTOMER_STATS_REFRESH_SQL = CUSTOMER_STATS_SQL.format(select_from="", customers="customer_profiles", join="LEFT JOIN")
STREAM_CUSTOMER_STATS_SQL = CUSTOMER_STATS_SQL.format(select_from="", customers="customer_profiles", join="JOIN")


def customer_loyalty_nightly(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Customers whose stored tier differs from the tier their stored spend implies.

    Writes ``customer_profiles`` with every tier set to the implied one.
    """
    t = tables_of(spark, source)
    p = t.customer_profiles.withColumn("new_tier", loyalty_tier(F.col("total_spent")))
    res = p.where(~F.col("loyalty_tier").eqNullSafe(F.col("new_tier"))).select(
        "customer_id", "total_spent", F.col("loyalty_tier").alias("old_tier"), "new_tier")
    if not write:
        return res
    res = publish(res, "derived", "loyalty_changes")
    publish(p.withColumn("loyalty_tier", F.col("new_tier")).drop("new_tier"), "tables", "customer_profiles_tiers")
    return res


CUSTOMER_LOYALTY_NIGHTLY_SQL = """
SELECT customer_id, total_spent, loyalty_tier AS old_tier, new_tier FROM (
  SELECT *, CASE WHEN total_spent >= 50000 THEN 'platinum' WHEN total_spent >= 20000 THEN 'gold'
                 WHEN total_spent >= 5000 THEN 'silver' ELSE 'bronze' END AS new_tier
  FROM customer_profiles)
WHERE loyalty_tier IS DISTINCT FROM new_tier
"""


# --------------------------------------------------------------------------- operator rating

def operator_ratings(reviews: DataFrame) -> DataFrame:
    """Per operator with reviews: count and the exact mean rating rounded half away from zero."""
    r = reviews.where(F.col("operator_id").isNotNull())
    agg = r.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(F.col("overall_rating").cast("decimal(10,0)")).alias("total"),
    )
    return agg.select("operator_id", "review_count",
                      F.round(F.col("total") / F.col("review_count"), 2).cast("decimal(3,2)").alias("average_rating"))


def operator_rating_refresh(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Average rating of every operator over all reviews naming it; writes ``operator_profiles``."""
    t = tables_of(spark, source)
    res = t.operator_profiles.select("operator_id", F.col("average_rating").alias("stored_rating")).join(
        operator_ratings(t.reviews), "operator_id", "left").select(
        "operator_id", F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
        "average_rating", "stored_rating")
    if not write:
        return res
    res = publish(res, "derived", "operator_ratings")
    publish(_replace_columns(t.operator_profiles, res, "operator_id", {"average_rating": "average_rating"}),
            "tables", "operator_profiles")
    return res


OPERATOR_RATINGS_SQL = """
SELECT operator_id, COUNT(*) AS review_count,
       (((SUM(overall_rating) * 200 + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 100)::DECIMAL(3,2) AS average_rating
FROM reviews WHERE operator_id IS NOT NULL GROUP BY 1
"""
OPERATOR_RATING_REFRESH_SQL = f"""
WITH a AS ({OPERATOR_RATINGS_SQL})
SELECT o.operator_id, COALESCE(a.review_count, 0) AS review_count, a.average_rating, o.average_rating AS stored_rating
FROM operator_profiles o LEFT JOIN a ON a.operator_id = o.operator_id
"""


# --------------------------------------------------------------------------- stock ledger

def _known_movements(t) -> DataFrame:
    return t.inventory_movements.join(t.inventory_items.select("item_id"), "item_id", "left_semi")


def stock_ledger_running(spark: SparkSession, source, opening: DataFrame | None = None) -> DataFrame:
    """Stock after each movement of a known item (clamped rules, opening stock default 0)."""
    t = tables_of(spark, source)
    return running_stock(_known_movements(t), opening).select(
        "movement_id", "item_id", "created_at", "movement_type", "quantity", "stock_after")


def stock_ledger_final(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Final stock of every item after all its movements, beside the stored value; writes ``inventory_items``."""
    t = tables_of(spark, source)
    fin = final_stock(_known_movements(t))
    res = t.inventory_items.select("item_id", F.col("quantity_in_stock").alias("stored_stock")).join(
        fin, "item_id", "left").select(
        "item_id", F.coalesce("movement_count", F.lit(0).cast("bigint")).alias("movement_count"),
        F.coalesce("final_stock", F.lit(0).cast("decimal(14,2)")).alias("final_stock"), "stored_stock")
    if not write:
        return res
    res = publish(res, "derived", "stock_final")
    publish(_replace_columns(t.inventory_items, res, "item_id", {"quantity_in_stock": "final_stock"}),
            "tables", "inventory_items")
    return res


STOCK_RUN_SQL = """
WITH RECURSIVE m AS (
  SELECT mv.*, ROW_NUMBER() OVER (PARTITION BY mv.item_id ORDER BY mv.created_at, mv.movement_id) AS rn
  FROM inventory_movements mv WHERE mv.item_id IN (SELECT item_id FROM inventory_items)
),
run AS (
  SELECT item_id, rn, movement_id,
         (CASE movement_type WHEN 'stock_in' THEN 0 + quantity
               WHEN 'stock_out' THEN GREATEST(0, 0 - quantity) WHEN 'write_off' THEN GREATEST(0, 0 - quantity)
               WHEN 'adjustment' THEN GREATEST(0, 0 + quantity) ELSE 0 END)::DECIMAL(18,2) AS stock
  FROM m WHERE rn = 1
  UNION ALL
  SELECT m.item_id, m.rn, m.movement_id,
         (CASE m.movement_type WHEN 'stock_in' THEN r.stock + m.quantity
               WHEN 'stock_out' THEN GREATEST(0, r.stock - m.quantity)
               WHEN 'write_off' THEN GREATEST(0, r.stock - m.quantity)
               WHEN 'adjustment' THEN GREATEST(0, r.stock + m.quantity) ELSE r.stock END)::DECIMAL(18,2)
  FROM run r JOIN m ON m.item_id = r.item_id AND m.rn = r.rn + 1
)
"""
STOCK_LEDGER_RUNNING_SQL = STOCK_RUN_SQL + """
SELECT m.movement_id, m.item_id, m.created_at, m.movement_type, m.quantity, r.stock::DECIMAL(14,2) AS stock_after
FROM m JOIN run r ON r.movement_id = m.movement_id
"""
STOCK_FINAL_SQL = STOCK_RUN_SQL + """,
last AS (SELECT item_id, MAX(rn) AS n FROM m GROUP BY 1)
SELECT {cols}
FROM {base} LEFT JOIN last l ON l.item_id = i.item_id
LEFT JOIN run r ON r.item_id = i.item_id AND r.rn = l.n
{where}
"""
STREAM_STOCK_LEDGER_SQL = STOCK_FINAL_SQL.format(
    cols="i.item_id, l.n::BIGINT AS movement_count, r.stock::DECIMAL(14,2) AS final_stock",
    base="inventory_items i", where="WHERE l.n IS NOT NULL")
STOCK_LEDGER_FINAL_SQL = STOCK_FINAL_SQL.format(
    cols="i.item_id, COALESCE(l.n, 0)::BIGINT AS movement_count, COALESCE(r.stock, 0)::DECIMAL(14,2) AS final_stock, "
         "i.quantity_in_stock AS stored_stock",
    base="inventory_items i", where="")


# --------------------------------------------------------------------------- equipment status

def equipment_events(t) -> DataFrame:
    """Classified transitions touching each equipment item on the transition's booking."""
    tr = classify(transitions(t.booking_changes))
    touched = distinct_copies(t.booking_line_items, "line_id").select("booking_id", "equipment_id").distinct()
    return tr.join(touched, "booking_id").select(
        "equipment_id", F.struct(*[F.col(c) for c in FEED_ORDER]).alias("key"), "kind")


def equipment_status_sync(spark: SparkSession, source, write: bool = True) -> DataFrame:
    """Status of every equipment item after replaying the booking transitions it is hired on.

    Writes ``equipment`` with the derived status.
    """
    t = tables_of(spark, source)
    items = t.equipment.select("equipment_id", F.col("status").alias("stored_status"))
    res = final_status(items, equipment_events(t)).withColumn(
        "changed", ~F.col("final_status").eqNullSafe(F.col("stored_status")))
    if not write:
        return res
    res = publish(res, "derived", "equipment_status")
    publish(_replace_columns(t.equipment, res, "equipment_id", {"status": "final_status"}), "tables", "equipment")
    return res


EQUIPMENT_STATUS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT * FROM booking_changes),
o AS (SELECT *, LAG(status) OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS old_status,
             ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS rn FROM f),
tr AS (SELECT * FROM o WHERE rn > 1 AND old_status IS NOT NULL),
eq AS (SELECT DISTINCT booking_id, equipment_id FROM booking_line_items),
ev AS (SELECT eq.equipment_id, tr.changed_at, tr.change_id, tr.old_status, tr.status AS new_status,
              ROW_NUMBER() OVER (PARTITION BY eq.equipment_id ORDER BY tr.changed_at, tr.change_id) AS k
       FROM tr JOIN eq ON eq.booking_id = tr.booking_id),
st AS (
  SELECT e.equipment_id, 0::BIGINT AS k, e.status AS s FROM equipment e
  UNION ALL
  SELECT st.equipment_id, ev.k,
         CASE WHEN ev.new_status = 'in_delivery' AND ev.old_status <> 'in_delivery' THEN 'in_use'
              WHEN ev.new_status IN ('completed', 'cancelled') AND ev.old_status NOT IN ('completed', 'cancelled')
                THEN CASE WHEN st.s = 'in_use' THEN 'available' ELSE st.s END
              WHEN ev.new_status = 'confirmed' AND ev.old_status <> 'confirmed'
                THEN CASE WHEN st.s = 'available' THEN 'reserved' ELSE st.s END
              ELSE st.s END
  FROM st JOIN ev ON ev.equipment_id = st.equipment_id AND ev.k = st.k + 1
),
fin AS (SELECT equipment_id, arg_max(s, k) AS final_status FROM st GROUP BY 1)
SELECT e.equipment_id, e.status AS stored_status, fin.final_status,
       fin.final_status IS DISTINCT FROM e.status AS changed
FROM equipment e JOIN fin ON fin.equipment_id = e.equipment_id
"""
