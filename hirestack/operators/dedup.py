"""Removal of rows delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_copies(df: DataFrame, key: str, *co_keys: str) -> DataFrame:
    """Keep one row per ``key`` where equal keys are known to be identical copies.

    Deduplicating on the key instead of the whole row hashes one column; extra
    ``co_keys`` (functionally dependent on ``key``) let a following operator
    that partitions on one of them reuse this shuffle.
    """
    return df.dropDuplicates([*co_keys, key])
