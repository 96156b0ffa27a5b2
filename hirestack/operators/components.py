"""Connected components by alternating star steps.

Every round rewires each link to a smaller member of its component. The large step sends a node's larger
neighbours to its smallest neighbour; the small step does the same for the smaller ones. Components turn into
stars around their smallest member in a number of rounds that grows with the logarithm of their size, however
their members are numbered. A round is a few grouped minima and joins, and the number of links never grows. Each round's links are
checkpointed, so a lost executor costs that round at most. Rounds end when only such stars are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestack.session import checkpointed


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour, which has none itself, or larger ones only."""
    ends = F.array(F.struct(F.col("high").alias("node"), "low"), F.struct(F.col("low").alias("node"), F.lit(None).alias("low")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most"), F.count_if(F.isnull("low")).alias("larger"))
    return nodes.where("least != most OR least IS NOT NULL AND larger > 0").isEmpty()


def linked_components(links: DataFrame) -> DataFrame:
    """``links``: (a, b), in any order and repeated at will. Returns (id, component) of every linked node.

    The component is its smallest member. Links with a null end and links of a node with itself count for nothing.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a IS NOT NULL AND b IS NOT NULL AND high != low")
    links = checkpointed(links.distinct())
    while not _only_stars(links):
        to_low = links.groupBy("high").agg(F.min("low").alias("target"))
        large = links.join(to_low.withColumnRenamed("high", "low"), "low", "left").select("high", F.coalesce("target", "low").alias("low"))
        large = large.union(to_low.select("high", F.col("target").alias("low"))).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("target"))
        both = F.array(F.struct("high", F.col("target").alias("low")), F.struct(F.col("low").alias("high"), F.col("target").alias("low")))
        links = checkpointed(large.join(least, "high").select(F.inline(both)).where("high != low").distinct())
    stars = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return stars.union(links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


def connected_components(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """``entities``: (id); ``edges``: (id, key); a shared key links entities. Returns (id, component) of all entities.

    Each key links its entities to the smallest of them, so a key held by millions costs millions of links, not their square.
    """
    edges = edges.select("id", "key").where("key IS NOT NULL")
    links = edges.join(edges.groupBy("key").agg(F.min("id").alias("b")), "key").select(F.col("id").alias("a"), "b")
    found = linked_components(links)
    return entities.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
