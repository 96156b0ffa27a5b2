"""Position and neighbouring rows within a key, without ordering one key's rows in one task.

A window ``partitionBy(key).orderBy(order)`` sorts and buffers all rows of a
key in one task, so a key holding a large share of the rows becomes one huge
task. Here rows are range-partitioned on (key, order) instead: a hot key's rows
spread over several partitions, each partition holding a contiguous run of the
key's order. The window then runs per (key, partition) piece, and a small table
with one row per piece (its row count, first and last row) carries positions
and neighbour values across piece boundaries. A key has at most one piece per
partition, so the cross-piece window is bounded by the partition count.

The range-partitioned rows are checkpointed before use, because range bounds
come from sampling and every later branch of the plan must see the same pieces.
That path costs a sampling job and a checkpoint, so it is taken only when the
largest key (counted by a partial aggregate, one small job) exceeds
``max_key_rows``; below the bound one task per key is cheap and the plain
window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestack.session import checkpointed

# Largest number of rows of one key ordered in one task by a plain window.
MAX_KEY_ROWS = 2_000_000


def with_neighbours(df: DataFrame, key: str, order: list[str], prev: list[str] = (), nxt: list[str] = (),
                    seq: str = "seq", partitions: int | None = None, max_key_rows: int = MAX_KEY_ROWS,
                    split: bool | None = None) -> DataFrame:
    """``df`` plus ``seq`` (1-based position in ``order`` within ``key``), ``prev_<c>`` and ``next_<c>``.

    ``order`` must be unique within a key. ``prev_<c>`` is NULL on a key's first
    row and ``next_<c>`` on its last row (and wherever the neighbour's value is NULL).
    ``split`` chooses the path when the caller already knows an upper bound of
    the key sizes (see ``has_hot_key``); by default the key sizes of ``df`` are counted.
    """
    if split is None:
        split = has_hot_key(df, key, max_key_rows)
    if not split:
        w = Window.partitionBy(key).orderBy(*order)
        return df.select(
            *df.columns, F.row_number().over(w).cast("bigint").alias(seq),
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
            *[F.lead(c).over(w).alias(f"next_{c}") for c in nxt])
    return _split_neighbours(df, key, order, prev, nxt, seq, partitions)


def has_hot_key(df: DataFrame, key, max_key_rows: int = MAX_KEY_ROWS) -> bool:
    """Whether some value of ``key`` (a column name, a Column or a list of them) has more than
    ``max_key_rows`` rows in ``df``; a partial aggregate, one small job."""
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    largest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).agg(F.max("__n")).first()[0]
    return (largest or 0) > max_key_rows


def _split_neighbours(df: DataFrame, key: str, order: list[str], prev, nxt, seq: str,
                      partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    tagged = checkpointed(df.repartitionByRange(n, key, *order).select("*", F.spark_partition_id().alias("__pid")))
    piece = Window.partitionBy(key, "__pid").orderBy(*order)
    local = tagged.select(
        "*", F.row_number().over(piece).alias("__lseq"),
        *[F.lag(c).over(piece).alias(f"__lp_{c}") for c in prev],
        *[F.lead(c).over(piece).alias(f"__ln_{c}") for c in nxt])
    pieces = tagged.groupBy(key, "__pid").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in nxt])).alias("__first"),
        F.max(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in prev])).alias("__last"))
    across = Window.partitionBy(key).orderBy("__pid")
    carried = pieces.select(
        F.col(key).alias("__key"), F.col("__pid").alias("__piece"), "__n",
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        *[F.lag(f"__last.v_{c}").over(across).alias(f"__cp_{c}") for c in prev],
        *[F.lead(f"__first.v_{c}").over(across).alias(f"__cn_{c}") for c in nxt])
    # null-safe on the key: rows with a NULL key form one group, as in a window
    j = local.join(carried, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__pid") == F.col("__piece")))
    first = F.col("__lseq") == 1
    last = F.col("__lseq") == F.col("__n")
    return j.select(
        *cols,
        (F.col("__before") + F.col("__lseq")).alias(seq),
        *[F.when(first, F.col(f"__cp_{c}")).otherwise(F.col(f"__lp_{c}")).alias(f"prev_{c}") for c in prev],
        *[F.when(last, F.col(f"__cn_{c}")).otherwise(F.col(f"__ln_{c}")).alias(f"next_{c}") for c in nxt])
