"""Stable, run-independent surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_text(prefix: str, natural_key: Column) -> Column:
    """MD5 of ``prefix || key`` shaped as a UUID (8-4-4-4-12 lower-case hex)."""
    h = F.md5(F.concat(F.lit(prefix), natural_key))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
