"""Decimal money arithmetic with the rounding the business rules use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round to 2 decimals, halves away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, 2)


def money(c: Column, precision: int = 12, scale: int = 2) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def vat_of(subtotal: Column, rate: Column) -> Column:
    """VAT = subtotal x rate / 100, rounded half away from zero to cents."""
    return money(round2(subtotal * rate / F.lit(100)))
