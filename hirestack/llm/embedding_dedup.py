"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Vectors become binary codes: principal components, turned by a learned rotation that moves them towards the corners
of the cube, cut at zero. Codes are cut into chunks, one table each; vectors with an equal chunk meet in that
table's bucket and are compared by exact cosine. The chunk width grows with the logarithm of the number of vectors and the
number of tables follows from the recall wanted, with further rotations where one code has too few bits. Vectors that
share a direction lie close to their mean, where a small distance is a wide angle: their chunks are narrower. Each length of vector
has codes of its own.

Equal vectors are one node. A bucket is dealt out in cells, one for each pair of its parts, so that no task gets a
large group whole. Links are counted and joined up inside a cell; only a count and one link a vector leave it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import local_roots, steady_sample
from hirestack.operators.components import linked_components
from hirestack.session import checkpointed

COSINE = 0.9
SAMPLE = 10_000
TURNS = 40
RECALL = 0.98
PART = 2048
MOST_TABLES = 150
STRIP = 512


@dataclass
class Codes:
    """``turns``: one matrix a rotation, vector to code before the cut at zero. ``width``: bits of a table's chunk."""

    mean: np.ndarray
    turns: list[np.ndarray]
    width: int
    tables: int

    def chunks(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number a vector and table."""
        if self.width == 0:
            return np.zeros((len(vectors), 1), np.int64)
        bits = np.hstack([(vectors - self.mean) @ turn > 0 for turn in self.turns])
        weight = 1 << np.arange(self.width, dtype=np.int64)
        per_turn = self.turns[0].shape[1] // self.width
        starts = [t // per_turn * self.turns[0].shape[1] + t % per_turn * self.width for t in range(self.tables)]
        return np.stack([bits[:, s : s + self.width] @ weight for s in starts], axis=1)


def table_plan(bit_agrees: float, widest: int) -> tuple[int, int]:
    """Width of a chunk and number of tables, given how likely the vectors of a link agree in one bit.

    Of the widths up to ``widest`` that ``MOST_TABLES`` tables can serve, the one that leaves the fewest pairs to compare. Width 0 puts all vectors in one bucket: it is
    taken where so many vectors link that codes can't part them.
    """
    def tables(width: int) -> int:
        alike = max(bit_agrees, 1e-6) ** width
        return 1 if alike >= 1 else math.ceil(math.log(1 - RECALL) / math.log1p(-max(alike, 1e-12)))

    width = min((w for w in range(widest + 1) if tables(w) <= MOST_TABLES), key=lambda w: tables(w) / 2**w)
    return width, tables(width)


def learn_codes(vectors: np.ndarray, count: int, cosine: float = COSINE) -> Codes:
    """Iterative quantisation on a sample of unit ``vectors``, for tables over ``count`` vectors."""
    mean = vectors.mean(0)
    centred = vectors - mean
    size = vectors.shape[1]
    # linked vectors are at most this far apart; seen from the mean, the nearest of them span the widest angle
    apart, near = math.sqrt(max(0.0, 2 - 2 * cosine)), float(np.quantile(np.linalg.norm(centred, axis=1), 0.05))
    angle = 2 * math.asin(min(1.0, apart / (2 * near))) if near > 0 else math.pi
    width, tables = table_plan(1 - max(angle, math.acos(min(1.0, cosine))) / math.pi, min(size, max(8, round(math.log2(max(2, count))) - 8)))
    if width == 0:
        return Codes(mean, [], 0, 1)
    _, axes = np.linalg.eigh(centred.T @ centred)
    turns, rng = [], np.random.default_rng(4)
    for _ in range(math.ceil(tables / (size // width))):
        main = axes[:, ::-1]
        turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
        for _ in range(TURNS):
            corners = np.where(centred @ main @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(corners.T @ (centred @ main))
            turn = (left @ right).T
        turns.append(main @ turn)
    return Codes(mean, turns, width, tables)


def unit_vectors(embedding: Column) -> Column:
    """Vectors of length one as packed doubles; null where a vector is null, empty, zero or holds null or non-finite parts."""

    @F.arrow_udf("binary")
    def unit(column: pa.Array) -> pa.Array:
        out = []
        for row in column:
            vector = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if row.is_valid and row.values.null_count == 0 else np.zeros(0)
            largest = np.abs(vector).max() if len(vector) and np.isfinite(vector).all() else 0
            vector = vector / largest if largest else vector
            out.append((vector / np.linalg.norm(vector) + 0.0).tobytes() if largest else None)
        return pa.array(out, pa.binary())

    return unit(embedding)


def _compare(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For the members of a cell: how many vectors they link with that no earlier table or cell counts, and their root."""
    vectors = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(len(rows), -1)
    chunks, copies, part = np.array(rows["chunks"].to_pylist()), rows["copies"].to_numpy(), rows["part"].to_numpy()
    table, (low, high) = rows["table"][0].as_py(), (rows["low"][0].as_py(), rows["high"][0].as_py())
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    counts, links = np.zeros(len(rows), np.int64), []
    for at in range(0, len(left), STRIP):
        a, b = np.nonzero(vectors[left[at : at + STRIP]] @ vectors[right].T >= cosine)
        a, b = left[at + a], right[b]
        once = (a < b) if low == high else np.ones(len(a), bool)
        a, b = a[once], b[once]
        new = ~(chunks[a, :table] == chunks[b, :table]).any(1)
        counts += np.bincount(a[new], copies[b[new]], len(rows)).astype(np.int64) + np.bincount(b[new], copies[a[new]], len(rows)).astype(np.int64)
        links.append((a, b))
    return counts, local_roots(len(rows), *(np.concatenate([x[k] for x in links] or [np.zeros(0, np.int64)]) for k in (0, 1)))


def embedding_links(spark: SparkSession, vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of ``vectors`` (vec_id, embedding): (vec_id, n_links, component_id), one row for each input row.

    Vectors link at a cosine of at least ``cosine``; ``n_links`` counts other rows, equal vectors too. The component
    is the smallest vec_id reachable. Null, zero and broken vectors link with nothing, and vectors of different lengths not with each other.
    """
    rows = checkpointed(vectors.select("vec_id", unit_vectors(F.col("embedding")).alias("unit")).withColumn("node", F.unhex(F.md5("unit"))))
    nodes = rows.where("unit IS NOT NULL").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = checkpointed(nodes)
    sizes = {row["bytes"]: row["count"] for row in nodes.groupBy(F.length("unit").alias("bytes")).count().collect()}
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    learned = {}
    for size, count in sizes.items():
        if count > PART:  # fewer vectors are compared in one bucket
            sample = steady_sample(nodes.where(F.length("unit") == size).select("node", "unit"), "node", SAMPLE).toArrow()
            learned[size] = learn_codes(np.frombuffer(b"".join(sample["unit"].to_pylist()), np.float64).reshape(len(sample), -1), count, cosine)
    codes = spark.sparkContext.broadcast(learned)

    @F.arrow_udf("array<long>")
    def chunks(units: pa.Array) -> pa.Array:
        sizes, found = pc.binary_length(units).to_numpy(), [None] * len(units)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            matrix = np.frombuffer(b"".join(units.take(pa.array(at)).to_pylist()), np.float64).reshape(len(at), -1)
            of_size = codes.value.get(int(size))
            for row, chunk in zip(at, of_size.chunks(matrix) if of_size else np.zeros((len(at), 1), np.int64)):
                found[row] = chunk
        return pa.array(found, pa.list_(pa.int64()))

    coded = checkpointed(nodes.select("node", "unit", "copies", F.length("unit").alias("size"), chunks("unit").alias("chunks")))
    places = coded.select("node", "size", F.posexplode("chunks").alias("table", "bucket"))
    parts = places.groupBy("size", "table", "bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = places.join(parts, ["size", "table", "bucket"]).withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("node", F.col("size").alias("length"), "table", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def cell(group: pa.Table) -> pa.Table:
        counts, roots = _compare(group, cosine)
        linked = np.flatnonzero((counts > 0) | (roots != np.arange(len(group))))
        return pa.table({"node": group["node"].take(linked), "n": counts[linked], "root": group["node"].take(roots[linked])})

    found = dealt.join(coded, "node").groupBy("length", "table", "bucket", "low", "high").applyInArrow(cell, "node binary, n long, root binary")
    found = checkpointed(found.groupBy("node", "root").agg(F.sum("n").alias("n")))
    classes = linked_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = nodes.select("node", "copies", "first_id").join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
    placed = placed.join(classes.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    named = named.select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(named, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Number of near-duplicate vectors and component of every embedding; the smallest id of a component is kept."""
    links = embedding_links(spark, spark.read.parquet(f"{source}/embeddings.parquet"))
    return links.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
