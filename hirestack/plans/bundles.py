"""Equipment that customers hire together, as suggestions for party packages."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.session import checkpointed
from hirestack.sources.catalog import tables_of

MIN_SHARE = 0.01


def hired_types(t) -> DataFrame:
    """(booking_id, items): the different equipment types on each live, not cancelled booking that has any."""
    live = t.bookings.where("deleted_at IS NULL AND status IS DISTINCT FROM 'cancelled'").select("booking_id")
    types = t.equipment.where("category_type IS NOT NULL").select("equipment_id", "category_type")
    lines = t.booking_line_items.select("booking_id", "equipment_id").join(types, "equipment_id").join(live, "booking_id", "left_semi")
    return lines.groupBy("booking_id").agg(F.collect_set("category_type").alias("items"))


def frequent_sets(baskets: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(types, bookings, share, lift) of all sets of two or more items that lie in at least ``min_share`` of ``baskets`` (items).

    The sets come from a prefix tree of the baskets, split by item over the tasks. ``lift`` compares a set's share with what it would be if its items were
    hired independently.
    """
    total = baskets.count()
    needed = max(1, ceil(Fraction(str(min_share)) * total))
    # half a basket less than needed, so that rounding can't lift the bound above it
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, (needed - 0.5) / max(total, 1))).fit(baskets).freqItemsets
    found = checkpointed(found.where(F.col("freq") >= needed).select(F.sort_array("items").alias("types"), F.col("freq").alias("bookings")))
    single = found.where(F.size("types") == 1).select(F.col("types")[0].alias("type"), (F.col("bookings") / total).alias("single"))
    parts = found.where(F.size("types") > 1).withColumn("type", F.explode("types")).join(single, "type")
    share = F.col("bookings") / total
    return parts.groupBy("types", "bookings").agg(F.product("single").alias("expected")).select(
        "types", "bookings", share.alias("share"), (share / F.col("expected")).alias("lift"))


def bundle_suggestions(spark: SparkSession, source, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of equipment types, of any size, that are hired together on at least ``min_share`` of the bookings."""
    baskets = checkpointed(hired_types(tables_of(spark, source)).select("items"))
    if baskets.isEmpty():
        return spark.createDataFrame([], "types array<string>, bookings bigint, share double, lift double")
    return frequent_sets(baskets, min_share)
