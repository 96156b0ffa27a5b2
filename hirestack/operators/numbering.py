"""Consecutive numbering in a global order without a single-partition step.

Rows are range-partitioned on the order, sorted within each partition and
tagged with (partition, position); the tagged rows are checkpointed so the
assignment is fixed even if tasks rerun. Per-partition counts (one row per
partition, a proven-small table) give each partition's offset, which is
broadcast back. Only the counts table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestack.session import checkpointed


def number_rows(df: DataFrame, order: list[str], start: int = 0, partitions: int | None = None,
                name: str = "seq") -> DataFrame:
    """Adds ``name`` = start + 0-based position of the row in ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = checkpointed(ranged.select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", F.coalesce(
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("__offset"))
    # one row per partition: bounded by the partition count, safe to broadcast
    return tagged.join(F.broadcast(offsets), "__pid").withColumn(
        name, F.lit(start) + F.col("__offset") + local).drop("__pid", "__mid", "__offset")
