"""One search over the names and addresses that staff look up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.text import jaccard, trigram_set, trigrams
from hirestack.sources.catalog import tables_of

SEARCHED = {
    "equipment": ("equipment", "equipment_id", "name"),
    "booking": ("bookings", "booking_id", "delivery_address"),
    "inventory_item": ("inventory_items", "item_id", "name"),
}
DEFAULT_QUERY = "Jungel Bouncer"
THRESHOLD = 0.3


def fuzzy_text_search(spark: SparkSession, source, q: str = DEFAULT_QUERY, threshold: float = THRESHOLD) -> DataFrame:
    """Equipment, delivery addresses and stock items whose text resembles ``q``, most similar first.

    Similarity is the share of common trigrams. A query without letters or digits finds nothing.
    """
    t = tables_of(spark, source)
    wanted = F.array(*map(F.lit, trigram_set(q))).cast("array<string>")
    texts = reduce(DataFrame.unionByName, (
        t.get(table).select(F.lit(kind).alias("source"), F.col(key).alias("id"), F.col(text).alias("matched_text"))
        for kind, (table, key, text) in SEARCHED.items()))
    near = texts.withColumn("grams", trigrams(F.col("matched_text"))).where(F.arrays_overlap("grams", wanted))
    return near.select("source", "id", "matched_text", jaccard(F.col("grams"), wanted).alias("similarity")).where(
        F.col("similarity") >= threshold).orderBy(F.desc("similarity"), "source", "id")
