"""Identifiers: stable UUID-shaped surrogate keys and sequential booking numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.keys import uuid_from_text
from hirestack.operators.numbering import number_rows
from hirestack.sources.catalog import tables_of


def stable_surrogate_keys(spark: SparkSession, source) -> DataFrame:
    """UUID-shaped key from MD5('booking:' || booking_number): the same in every run and partitioning."""
    t = tables_of(spark, source)
    return t.bookings.select("booking_id", "booking_number",
                             uuid_from_text("booking:", F.col("booking_number")).alias("uuid"))


STABLE_SURROGATE_KEYS_SQL = """
SELECT booking_id, booking_number,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS uuid
FROM (SELECT *, md5('booking:' || booking_number) AS h FROM bookings)
"""


def number_bookings(new_bookings: DataFrame, start: int = 1000) -> DataFrame:
    """JZ numbers continuing from ``start`` in (created_at, booking_id) order, without gaps or repeats."""
    numbered = number_rows(new_bookings.select("booking_id", "created_at"), ["created_at", "booking_id"], start)
    return numbered.select("booking_id", "seq", F.concat(F.lit("JZ-"), F.col("seq").cast("string")).alias("new_number"))


def booking_number_sequence(spark: SparkSession, source, start: int = 1000) -> DataFrame:
    """Number every booking as if it were new (the bookings table stands in for a batch of new ones)."""
    return number_bookings(tables_of(spark, source).bookings, start)


BOOKING_NUMBER_SEQUENCE_SQL = """
SELECT booking_id, {start} + ROW_NUMBER() OVER (ORDER BY created_at, booking_id) - 1 AS seq,
       'JZ-' || ({start} + ROW_NUMBER() OVER (ORDER BY created_at, booking_id) - 1) AS new_number
FROM bookings
"""
