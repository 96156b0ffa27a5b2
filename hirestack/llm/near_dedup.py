"""Near-duplicate texts by consistent weighted sampling over weighted shingles.

Texts are sets of shingles of five words, weighted by how often they occur in the text and how rare they are in
the corpus. Improved consistent weighted sampling draws shingles so that two texts draw the same one with a chance
equal to their weighted Jaccard similarity. Draws are banded; texts that share a band are candidates.

Equal texts are one node throughout. In each band the nodes are compared with a pivot, the one that shares most bands with others, so a
group of any size costs one comparison a member. Members that are too far from the pivot may still be
close to each other or to a nearer member; these are compared among themselves by matrix products, in parts. So every pair of a band
that is similar enough ends in one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import local_roots, mix, row_words, shingles
from hirestack.operators.components import linked_components
from hirestack.session import checkpointed

SIMILARITY = 0.8
BANDS = 10
DRAWS = 4
RARITY_BUCKETS = 1 << 18
LEAST_RARITY = 0.7
PART = 1024
COLUMNS = 2048
_DICE = 1 << 16


def elements(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's shingles as a sorted set of 32-bit hashes; a shingle's second and later uses are elements of their own.

    The lowest bits name the shingle's rarity bucket, for repeated uses too.
    """
    low = np.uint64(RARITY_BUCKETS - 1)
    for words in row_words(texts):
        found = np.sort(shingles(words))
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
        use = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
        found = np.where(use > 0, (mix(found + use.astype(np.uint64)) & ~low) | (found & low), found)
        yield np.unique(found.astype(np.uint32))


def shingle_rarity(documents: DataFrame) -> np.ndarray:
    """Weight of each rarity bucket, from the share of all ``documents`` (text) that hold one of its shingles.

    The table has a fixed size and depends on shares only, so it serves any number of documents. A weight is 1 for
    all but frequent shingles, and ``LEAST_RARITY`` at least, so that edits in a much copied text don't outweigh the rest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(RARITY_BUCKETS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for found in elements(batch.column(0)):
                held[np.unique(found & np.uint32(RARITY_BUCKETS - 1))] += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(held[at], texts))], ["bucket", "n"])

    counts = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    held = np.ones(RARITY_BUCKETS + 1)
    held[counts["bucket"].to_numpy()] = np.maximum(counts["n"].to_numpy(), 1)
    return np.clip(-np.log2(held[:-1] / held[-1]) / 6, LEAST_RARITY, 1).astype(np.float32)


@lru_cache(1)
def _dice() -> tuple[np.ndarray, ...]:
    """For each die: r, 1/r, beta and ln c of the sampling scheme, and an odd multiplier for each draw."""
    rng = np.random.default_rng(20)
    r, c = rng.gamma(2, 1, (2, _DICE)).astype(np.float32)
    return r, 1 / r, rng.random(_DICE, np.float32), np.log(c), rng.integers(1 << 62, size=BANDS * DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_marks(found: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """One 64-bit mark a text and band; texts without a shingle have zeros."""
    r, per_r, beta, ln_c, factors = _dice()
    marks = np.zeros((len(found), BANDS), np.uint64)
    sizes = np.array([len(x) for x in found])
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return marks.view(np.int64)
    flat = np.concatenate(found)
    begin = np.cumsum(sizes[rows]) - sizes[rows]
    weight = np.log(rarity[flat & np.uint32(RARITY_BUCKETS - 1)])
    wide, place = mix(flat.astype(np.uint64)), np.arange(len(flat), dtype=np.uint64)
    for k, factor in enumerate(factors):
        die = (wide * factor) >> np.uint64(48)
        own_r, own_beta = r[die], beta[die]
        step = np.floor(weight * per_r[die] + own_beta)
        rank = ln_c[die] - own_r * (step - own_beta + 1) + np.float32(100)
        best = np.minimum.reduceat((rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | place, begin) & np.uint64(0xFFFFFFFF)
        draw = mix(wide[best] + step[best].astype(np.int64).view(np.uint64) * np.uint64(31))
        marks[rows, k // DRAWS] = mix(marks[rows, k // DRAWS] * np.uint64(3) + draw)
    return marks.view(np.int64)


def _marks(text: Column, rarity: Broadcast) -> Column:
    names = [f"b{k}" for k in range(BANDS)]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in names) + ">")
    def marks(texts: pa.Array) -> pa.Array:
        parts, batch, size = [np.zeros((0, BANDS), np.int64)], [], 0
        for found in elements(texts):
            batch.append(found)
            size += len(found)
            if size > 1 << 16:
                parts.append(band_marks(batch, rarity.value))
                batch, size = [], 0
        marked = np.concatenate([*parts, band_marks(batch, rarity.value)])
        return pa.StructArray.from_arrays([pa.array(marked[:, k]) for k in range(BANDS)], names)

    return marks(text)


def _element_set(text: Column) -> Column:
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([found.tobytes() for found in elements(texts)], pa.binary())

    return packed(text)


def weighted_distance(a: np.ndarray, b: np.ndarray, rarity: np.ndarray) -> float:
    """One less the weighted Jaccard similarity of two sets of elements; 1 for two empty sets."""
    weigh = lambda x: float(rarity[x & np.uint32(RARITY_BUCKETS - 1)].sum(dtype=np.float64))
    shared = weigh(np.intersect1d(a, b, assume_unique=True))
    return 1 - shared / max(weigh(a) + weigh(b) - shared, 1e-9)


def _distances(pairs: DataFrame, sets: DataFrame, rarity: Broadcast) -> DataFrame:
    """``pairs`` (a, b) with their distance."""

    @F.arrow_udf("double")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        read = lambda x: np.frombuffer(x.as_buffer(), np.uint32)
        return pa.array([weighted_distance(read(a), read(b), rarity.value) for a, b in zip(left, right)], pa.float64())

    both = pairs.join(sets.withColumnsRenamed({"copy": "a", "elements": "own"}), "a").join(sets.withColumnsRenamed({"copy": "b", "elements": "other"}), "b")
    return checkpointed(both.select("a", "b", distance("own", "other").alias("distance")))


def _digest() -> Column:
    """A digest of the text; for a null text, of the doc_id."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.concat(F.lit("\0null "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))))


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of ``documents`` (doc_id, text): (doc_id, copy, component, class_id), one row for each input row.

    ``copy`` is a digest of the text, ``component`` the smallest one of the class and ``class_id`` its smallest doc_id. Only the component tells
    classes apart where a doc_id is null or repeated. Equal texts, empty ones too, are always in one class.
    A null text is equal to no other row's text, so it makes a class with its own doc_id only.
    """
    documents = documents.select("doc_id", "text")
    rarity = spark.sparkContext.broadcast(shingle_rarity(documents))
    copy = _digest()
    marked = documents.select("doc_id", copy.alias("copy"), _marks(F.col("text"), rarity).alias("m")).select("doc_id", "copy", "m.*")
    bands = [F.first(f"b{k}").alias(f"b{k}") for k in range(BANDS)]
    nodes = checkpointed(marked.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), *bands))

    keys = nodes.select("copy", F.posexplode(F.array(*(f"b{k}" for k in range(BANDS)))).alias("band", "mark")).where("mark != 0")
    sizes = keys.groupBy("band", "mark").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(keys.join(sizes, ["band", "mark"]))
    company = shared.groupBy("copy").agg(F.sum("n").alias("company"))
    shared = shared.drop("n").join(company, "copy")
    pivots = shared.groupBy("band", "mark").agg(F.max_by("copy", F.struct("company", "copy")).alias("pivot"))
    members = checkpointed(shared.drop("company").join(pivots, ["band", "mark"]))
    pairs = checkpointed(members.where("copy != pivot").select(F.col("copy").alias("a"), F.col("pivot").alias("b")).distinct())

    needed = pairs.select(F.col("a").alias("copy")).union(pairs.select(F.col("b").alias("copy"))).distinct().join(nodes.select("copy", "doc_id"), "copy")
    held = documents.select("doc_id", copy.alias("copy"), _element_set(F.col("text")).alias("elements"))
    same = held["doc_id"].eqNullSafe(needed["doc_id"]) & (held["copy"] == needed["copy"])
    sets = checkpointed(held.join(needed, same, "left_semi").dropDuplicates(["doc_id", "copy"]).select("copy", "elements"))
    measured = _distances(pairs, sets, rarity)
    furthest = 1 - similarity + 1e-9
    links = measured.where(F.col("distance") <= furthest).select("a", "b")
    classes = linked_components(links)

    more = _links_beside_pivots(members, measured, classes, sets, rarity, furthest)
    if not more.isEmpty():
        classes = linked_components(more.union(classes.select("id", "component")))

    placed = nodes.select("copy", "doc_id").join(classes.withColumnRenamed("id", "copy"), "copy", "left").withColumn("component", F.coalesce("component", "copy"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = placed.join(least, "component").select("copy", "component", "class_id")
    return documents.select("doc_id", copy.alias("copy")).join(named, "copy").select("doc_id", "copy", "component", "class_id")


def _links_beside_pivots(members: DataFrame, measured: DataFrame, classes: DataFrame, sets: DataFrame, rarity: Broadcast, furthest: float) -> DataFrame:
    """Links (a, b) within bands that hold more than one class, where at least one end is too far from the pivot.

    The far members of a band, and the near ones that the distances to the pivot don't rule out, are dealt out in parts; each task
    compares two parts and returns one link a member.
    """
    away = measured.withColumnsRenamed({"a": "copy", "b": "pivot"})
    known = members.where("copy != pivot").join(away, ["copy", "pivot"])
    known = checkpointed(known.join(classes.withColumnRenamed("id", "copy"), "copy", "left").withColumn("class", F.coalesce("component", "copy")).drop("pivot", "component"))
    far = F.col("distance") > furthest
    count = lambda which: F.ceil(F.count_if(which) / PART).cast("int")
    bands = known.groupBy("band", "mark").agg(
        (F.min("class") != F.max("class")).alias("mixed"), F.min(F.when(far, F.col("distance"))).alias("reach"), count(far).alias("far_parts"), count(~far).alias("near_parts")
    )
    known = known.join(bands.where("mixed AND far_parts > 0"), ["band", "mark"]).where(F.col("distance") >= F.col("reach") - furthest)
    part, last = F.expr("cast(pmod(xxhash64(copy), if(distance > reach - 1e-12, far_parts, near_parts)) as int)"), F.col("far_parts") - 1
    cell = lambda low, high, near: F.struct(low.alias("low"), high.alias("high"), F.lit(near).alias("near"))
    with_far = F.transform(F.sequence(F.lit(0), last), lambda other: cell(F.least("part", other), F.greatest("part", other), False))
    with_near = F.transform(F.expr("if(near_parts > 0, sequence(0, near_parts - 1), array())"), lambda other: cell(F.col("part"), other, True))
    from_near = F.transform(F.sequence(F.lit(0), last), lambda other: cell(other, F.col("part"), True))
    dealt = known.withColumn("far", far).withColumn("part", part).withColumn("cell", F.explode(F.when(F.col("far"), F.concat(with_far, with_near)).otherwise(from_near)))

    def compare(rows: pa.Table) -> pa.Table:
        part, is_far = rows["part"].to_numpy(), rows["far"].to_numpy()
        low, high, near = (rows[name][0].as_py() for name in ("low", "high", "near"))
        left = np.flatnonzero(is_far & (part == low))
        right = np.flatnonzero(~is_far & (part == high) if near else is_far & (part == high))
        found = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["elements"].combine_chunks()]
        a, b = close_pairs([found[i] for i in left], [found[i] for i in right], rarity.value, furthest)
        roots = local_roots(len(rows), left[a], right[b])
        moved = np.flatnonzero(roots != np.arange(len(rows)))
        return pa.table({"a": rows["copy"].take(moved), "b": rows["copy"].take(roots[moved])})

    cells = dealt.select("band", "mark", "copy", "far", "part", "cell.*").join(sets, "copy")
    return checkpointed(cells.groupBy("band", "mark", "low", "high", "near").applyInArrow(compare, "a binary, b binary").distinct())


def close_pairs(left: list[np.ndarray], right: list[np.ndarray], rarity: np.ndarray, furthest: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the ``left`` and ``right`` sets whose weighted Jaccard distance is at most ``furthest``, by matrix products."""
    if not left or not right:
        return np.zeros((2, 0), np.int64)
    flat, sizes = np.concatenate(left + right), [len(x) for x in left + right]
    owner, weight = np.repeat(np.arange(len(sizes)), sizes), rarity[flat & np.uint32(RARITY_BUCKETS - 1)].astype(np.float64)
    total = np.bincount(owner, weight, len(sizes))
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, weight, column = owner[order], np.sqrt(weight[order]), column[order]
    shared, n = np.zeros((len(left), len(right))), len(left)
    for first in range(0, int(column[-1]) + 1, COLUMNS):
        begin, end = np.searchsorted(column, [first, first + COLUMNS])
        table = np.zeros((len(sizes), int(column[end - 1]) - first + 1))
        table[owner[begin:end], column[begin:end] - first] = weight[begin:end]
        shared += table[:n] @ table[n:].T
    return np.nonzero(shared >= (1 - furthest) * (total[:n, None] + total[None, n:] - shared))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each class: the one with the smallest doc_id, null last. All columns stay as they are."""
    rows = near_duplicates(spark, documents, similarity).groupBy("component", "doc_id", "copy").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "copy", "n")).alias("first")
    wanted = checkpointed(rows.groupBy("component").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.copy").alias("_copy"), "first.n"))
    kept = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["_id"]) & (_digest() == wanted["_copy"]), "left_semi")
    return kept if wanted.where("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document is the one to keep."""
    classes = near_duplicates(spark, spark.read.parquet(f"{source}/documents.parquet"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
