"""Ingest: declared-default fill, validated loading with quarantine, and name-to-key lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirestack.functions.enums import BOOKING_STATUS, PAYMENT_STATUS
from hirestack.session import source_key
from hirestack.sources.catalog import tables_of
from hirestack.sources.schema import SCHEMAS
from hirestack.sources.sinks import publish_set
from hirestack.operators.lookup import small_lookup

# Declared column defaults of the operational schema (NOW() becomes the load time).
NOW = "now"
DEFAULTS: dict[str, dict[str, object]] = {
    "bookings": {
        "status": "new_lead", "payment_status": "unpaid", "subtotal": 0, "discount_amount": 0, "delivery_fee": 0,
        "vat_amount": 0, "vat_rate": 15, "total_amount": 0, "deposit_paid": 0, "created_at": NOW, "updated_at": NOW,
    },
    "booking_line_items": {"quantity": 1, "discount_pct": 0, "created_at": NOW, "updated_at": NOW},
    "payments": {"currency": "ZAR", "is_confirmed": False, "created_at": NOW},
    "equipment": {"status": "available", "condition": "good", "service_interval_days": 30,
                  "created_at": NOW, "updated_at": NOW},
    "customer_profiles": {
        "loyalty_tier": "bronze", "total_bookings": 0, "total_spent": 0, "average_spend": 0,
        "marketing_consent": False, "created_at": NOW, "updated_at": NOW,
    },
}


def fill_defaults(incoming: DataFrame, table: str, load_time: dt.datetime) -> DataFrame:
    """``incoming`` shaped to the declared schema of ``table``.

    A column absent from the incoming rows gets its declared default (or NULL
    without one); a column that is present keeps its values, explicit NULLs
    included. Present columns are cast to the declared type.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    have = set(incoming.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = F.lit(load_time) if default == NOW else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return incoming.select(*cols)


def booking_reject_reason(customers: DataFrame) -> tuple[F.Column, DataFrame]:
    """The first failing rule of a booking row, in order, and the customer lookup it needs."""
    known = customers.select("customer_id", F.lit(True).alias("__known")).distinct()
    reason = (
        F.when(F.col("event_start_time").isNull(), "missing_start_time")
        .when(~F.coalesce(F.col("status").isin(*BOOKING_STATUS), F.lit(False)), "bad_status")
        .when(~F.coalesce(F.col("payment_status").isin(*PAYMENT_STATUS), F.lit(False)), "bad_payment_status")
        .when(F.col("__known").isNull(), "unknown_customer")
        .when(~F.col("balance_due").eqNullSafe(F.col("total_amount") - F.col("deposit_paid")), "balance_mismatch")
    )
    return reason, known


def validate_bookings(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw booking row with ``reject_reason`` (NULL when all rules pass)."""
    reason, known = booking_reject_reason(customers)
    return raw.join(known, "customer_id", "left").withColumn("reject_reason", reason).drop("__known")


def ingest_bookings_validated(spark: SparkSession, source, raw_path: str | None = None) -> DataFrame:
    """Load raw bookings with the declared schema; accepted rows to the table, the rest to quarantine.

    All outputs are published as one set: readers never see accepted and rejected rows of different runs, and what an earlier run
    returned stays readable.
    """
    t = tables_of(spark, source)
    raw = spark.read.schema(SCHEMAS["bookings"]).parquet(raw_path or t.path("bookings"))
    written = publish_set(spark, {
        "checked": validate_bookings(raw, t.customer_profiles),
        "accepted": lambda done: done["checked"].where(F.col("reject_reason").isNull()).drop("reject_reason"),
        "rejected": lambda done: done["checked"].where(F.col("reject_reason").isNotNull()),
    }, "ingest", "bookings", source_key(source))
    checked = written["checked"]
    return checked.select("booking_id", "reject_reason")


INGEST_BOOKINGS_VALIDATED_SQL = """
SELECT b.booking_id,
       CASE WHEN b.event_start_time IS NULL THEN 'missing_start_time'
            WHEN b.status IS NULL OR b.status NOT IN ({statuses}) THEN 'bad_status'
            WHEN b.payment_status IS NULL OR b.payment_status NOT IN ({payments}) THEN 'bad_payment_status'
            WHEN NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = b.customer_id) THEN 'unknown_customer'
            WHEN b.balance_due IS DISTINCT FROM b.total_amount - b.deposit_paid THEN 'balance_mismatch'
       END AS reject_reason
FROM bookings b
""".replace("{statuses}", ", ".join(f"'{s}'" for s in BOOKING_STATUS)).replace(
    "{payments}", ", ".join(f"'{s}'" for s in PAYMENT_STATUS))


def resolve_slugs(staged: DataFrame, regions: DataFrame, slug_col: str = "region_slug") -> DataFrame:
    """``staged`` with ``region_id`` looked up by slug (trimmed, lower case); smallest id on a tie, NULL if none.

    The lookup is reduced to one id per normalised slug and broadcast while it
    stays under the lookup size bound (the region table is tiny and fixed).
    """
    lookup = regions.groupBy(F.lower(F.trim("slug")).alias("__slug")).agg(F.min("region_id").alias("region_id"))
    keyed = staged.withColumn("__slug", F.lower(F.trim(F.col(slug_col))))
    return keyed.join(small_lookup(lookup), "__slug", "left").drop("__slug")
