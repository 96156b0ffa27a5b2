"""Clamped stock ledger without a sequential fold.

A movement maps stock ``x`` to ``max(C, x + D)``: stock_in has ``D = +q`` and no
clamp (``C = -inf``); stock_out and write_off ``D = -q, C = 0``; adjustment
``D = +q, C = 0``; any other type is the identity. Maps of this shape compose
associatively, so after t movements with prefix sum ``P_t`` and ``M_t`` the
smallest prefix sum at a clamped movement so far,

    S_t = max(S_0 + P_t, P_t - M_t)          (second term absent without a clamp).

Both terms are running window aggregates. To keep one busy item from landing in
one task, the order is cut into chunks (calendar days of ``created_at``, which
are contiguous in the order): the in-chunk prefix is a window over
(item, chunk), each chunk is summarised as one map ``(D_K, C_K)``, and the state
entering chunk K is a short window over the item's chunk summaries:

    X_K = Q_{K-1} + max(S_0, max_{j<K} (C_j - Q_j)),  Q_j = D_1 + ... + D_j.

``NULL`` stands for minus infinity; ``greatest`` skips it.

When one item's single day passes the row bound of ``with_neighbours``, the
chunks are range partitions of (item, created_at, movement_id) instead of days:
they are contiguous in the order too, so the same composition applies, and no
chunk outgrows a partition. The range-partitioned rows are checkpointed so every
branch sees the same chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestack.operators.neighbours import has_hot_key
from hirestack.session import checkpointed

UNBOUNDED = Window.unboundedPreceding


def movement_effects(movements: DataFrame) -> DataFrame:
    """Adds ``d`` (signed change) and ``clamped`` (result floored at 0) by movement type."""
    mt = F.col("movement_type")
    q = F.col("quantity")
    d = (F.when(mt == "stock_in", q).when(mt.isin("stock_out", "write_off"), -q)
         .when(mt == "adjustment", q).otherwise(F.lit(0)))
    return movements.withColumn("d", d.cast("decimal(22,2)")).withColumn(
        "clamped", mt.isin("stock_out", "write_off", "adjustment"))


def _chunked(moves: DataFrame, split: bool | None) -> DataFrame:
    if split is None:
        split = has_hot_key(moves, ["item_id", F.to_date("created_at")])
    if not split:
        return moves.withColumn("chunk", F.to_date("created_at").cast("string"))
    n = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = moves.repartitionByRange(n, "item_id", "created_at", "movement_id")
    # zero-padded so that the string order of chunks is the partition order
    return checkpointed(ranged.withColumn("chunk", F.lpad(F.spark_partition_id().cast("string"), 10, "0")))


def _in_chunk(moves: DataFrame, split: bool | None = None) -> DataFrame:
    w = (Window.partitionBy("item_id", "chunk").orderBy("created_at", "movement_id")
         .rowsBetween(UNBOUNDED, Window.currentRow))
    return (
        movement_effects(_chunked(moves, split))
        .withColumn("p", F.sum("d").over(w))
        .withColumn("m", F.min(F.when(F.col("clamped"), F.col("p"))).over(w))
    )


def _chunk_entry(rows: DataFrame, opening: DataFrame | None) -> DataFrame:
    """State entering every chunk, per (item_id, chunk)."""
    summary = rows.groupBy("item_id", "chunk").agg(
        F.sum("d").alias("D"),
        (F.sum("d") - F.min(F.when(F.col("clamped"), F.col("p")))).alias("C"),
    )
    w = Window.partitionBy("item_id").orderBy("chunk")
    before = w.rowsBetween(UNBOUNDED, -1)
    upto = w.rowsBetween(UNBOUNDED, Window.currentRow)
    summary = summary.withColumn("Q", F.sum("D").over(upto))
    summary = summary.withColumn("Q_prev", F.coalesce(F.sum("D").over(before), F.lit(0)))
    summary = summary.withColumn("A_prev", F.max(F.col("C") - F.col("Q")).over(before))
    summary = _with_opening(summary, opening)
    return summary.withColumn("entry", F.col("Q_prev") + F.greatest(F.col("S0"), F.col("A_prev")))


def _with_opening(df: DataFrame, opening: DataFrame | None) -> DataFrame:
    if opening is None:
        return df.withColumn("S0", F.lit(0).cast("decimal(22,2)"))
    return df.join(opening.select("item_id", F.col("opening").alias("S0")), "item_id", "left").withColumn(
        "S0", F.coalesce(F.col("S0"), F.lit(0)).cast("decimal(22,2)"))


def running_stock(moves: DataFrame, opening: DataFrame | None = None, split: bool | None = None) -> DataFrame:
    """Every movement with ``stock_after`` (decimal(14,2)), ordered per item by (created_at, movement_id)."""
    rows = _in_chunk(moves, split)
    entry = _chunk_entry(rows, opening).select("item_id", "chunk", "entry")
    after = F.greatest(F.col("entry") + F.col("p"), F.col("p") - F.col("m"))
    return rows.join(entry, ["item_id", "chunk"]).withColumn("stock_after", after.cast("decimal(14,2)"))


def final_stock(moves: DataFrame, opening: DataFrame | None = None, split: bool | None = None) -> DataFrame:
    """Per item with movements: ``final_stock`` after the last one and ``movement_count``."""
    rows = _in_chunk(moves, split)
    chunks = _chunk_entry(rows, opening)
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("movement_count"))
    final = chunks.groupBy("item_id").agg(
        F.sum("D").alias("Q_total"),
        F.max(F.col("C") - F.col("Q")).alias("A"),
        F.first("S0").alias("S0"),
    ).select("item_id", (F.col("Q_total") + F.greatest(F.col("S0"), F.col("A"))).cast("decimal(14,2)").alias("final_stock"))
    return final.join(counts, "item_id")
