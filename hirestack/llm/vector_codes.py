"""Vectors stored as one small code for each part, with codebooks of whole numbers.

Each part position has a codebook. Rounds of assigning every part to its nearest entry and averaging the parts of
an entry fit it, all in whole numbers, so the same rows give the same codebooks on any cluster. The nearest entry is
found through memoised grid cells: a part's coarse cell is a box, and an entry whose smallest distance to the box
exceeds another entry's largest can't be nearest anywhere in it. What is left is remembered for the cell, and only those entries
are compared exactly. A round returns sums for each codebook entry, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestack.session import fresh_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
CELL_BITS = 9
MAX_CELLS = 1 << 16
LARGEST = 2**63 - 1


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """floor(``SCALE`` * x) of finite numbers: 64-bit, or Python integers where squared distances need more."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size == 0 or np.abs(scaled).max() < 2**26:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


class CellMemo:
    """Nearest entries of one codebook (entries x positions)."""

    def __init__(self, book: np.ndarray, cell_bits: int = CELL_BITS):
        self.book, self.side, self.cells = book, 1 << cell_bits, {}

    def _contenders(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (rows of its coordinates), which entries may be nearest to some point in it."""
        low = cells[:, None, :] * self.side
        below, above = low - self.book, self.book - (low + self.side - 1)
        nearest = np.maximum(np.maximum(below, above), 0)
        farthest = np.maximum(np.abs(below), np.abs(above))
        return (nearest * nearest).sum(2) <= (farthest * farthest).sum(2).min(1)[:, None]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row (the lower one on a tie), and the squared distance."""
        if parts.shape[1] == 0 or len(parts) == 0:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        cells = parts // self.side
        keys = [row.tobytes() for row in cells] if cells.dtype != object else [tuple(row) for row in cells]
        if len(self.cells) > MAX_CELLS:
            self.cells.clear()
        new = {key: i for i, key in enumerate(keys) if key not in self.cells}
        if new:
            self.cells.update(zip(new, self._contenders(cells[list(new.values())])))
        rows, entries = np.nonzero(np.array([self.cells[key] for key in keys]))
        apart = parts[rows] - self.book[entries]
        distance = (apart * apart).sum(1)
        least = np.minimum.reduceat(distance, np.searchsorted(rows, np.arange(len(parts))))
        hits = np.flatnonzero(distance == least[rows])
        return entries[hits[np.searchsorted(rows[hits], np.arange(len(parts)))]], least


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, parts as rows x ``PARTS`` x positions) for each length of vector in the column; zeros fill up the last part."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        wide = np.zeros((len(rows), -(-int(length) // PARTS) * PARTS))
        wide[:, :length] = flat[(ends[rows] - length)[:, None] + np.arange(length)]
        yield int(length), rows, whole_numbers(wide).reshape(len(rows), PARTS, -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` whose embedding isn't null and holds finite numbers only."""
    x = F.col("embedding")
    return vectors.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> dict[int, np.ndarray]:
    """Codebooks (``PARTS`` x entries x positions) for each length of vector among the usable rows of ``vectors`` (vec_id, embedding).

    They start as the vectors with the ``ENTRIES`` smallest vec_ids; fewer vectors make smaller codebooks. Rows that share a vec_id are
    taken in the order of their vectors, null vec_ids last. An entry without parts stays as it is.
    """
    first = Window.partitionBy("length").orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    starts = vectors.select("vec_id", "embedding", F.size("embedding").alias("length")).withColumn("place", F.row_number().over(first))
    books: dict[int, list] = {}
    for row in starts.where(F.col("place") <= ENTRIES).orderBy("length", "place").toLocalIterator():
        (_, _, parts), = _by_length(pa.array([row.embedding], pa.list_(pa.float64())))
        books.setdefault(row.length, []).append(parts[0])
    learned = {length: np.stack(entries, 1) for length, entries in books.items()}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = {length: [CellMemo(book) for book in codebooks] for length, codebooks in learned.items()}
        totals: dict[tuple[int, int, int], np.ndarray] = {}
        for batch in batches:
            for length, _, parts in _by_length(batch.column(0)):
                for part, memo in enumerate(memos[length]):
                    entries, _ = memo.assign(parts[:, part])
                    for entry in np.unique(entries):
                        chosen = parts[entries == entry, part]
                        found = np.append(chosen.sum(0), len(chosen)).astype(object)
                        key = length, part, int(entry)
                        totals[key] = totals[key] + found if key in totals else found
        rows = [(*key, place, Decimal(int(x))) for key, found in totals.items() for place, x in enumerate(found)]
        names, kinds = ["length", "part", "entry", "place", "total"], [pa.int32()] * 4 + [pa.decimal128(38, 0)]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for _ in range(rounds if learned else 0):
        found = vectors.select("embedding").mapInArrow(sums, "length int, part int, entry int, place int, total decimal(38,0)")
        totals: dict[tuple[int, int, int], dict[int, int]] = {}
        for row in found.groupBy("length", "part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            totals.setdefault((row.length, row.part, row.entry), {})[row.place] = int(row.total)
        updated = {length: book.astype(object) for length, book in learned.items()}
        for (length, part, entry), total in totals.items():
            size = len(total) - 1
            updated[length][part, entry] = [total[i] // total[size] for i in range(size)]
        small = {length: not book.size or max(map(abs, book.flat)) < 2**26 for length, book in updated.items()}
        learned = {length: book.astype(np.int64) if small[length] else book for length, book in updated.items()}
    return learned


def books_digest(book: np.ndarray) -> str:
    """SHA-256 of the entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: dict[int, np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) of usable ``vectors`` (vec_id, embedding, label).

    ``code`` holds two hexadecimal digits a part. ``error`` is the squared distance to the entries; one beyond the range of a long is given as its largest value.
    """
    digests = {length: books_digest(book) for length, book in books.items()}

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = {length: [CellMemo(book) for book in codebooks] for length, codebooks in books.items()}
        for batch in batches:
            code, error, digest = [""] * len(batch), [0] * len(batch), [""] * len(batch)
            for length, rows, parts in _by_length(batch.column(2)):
                found = [memo.assign(parts[:, part]) for part, memo in enumerate(memos[length])]
                indexes = np.stack([entries for entries, _ in found], 1).astype(np.uint8)
                for row, index, total in zip(rows.tolist(), indexes, sum(distance for _, distance in found).tolist()):
                    code[row], error[row], digest[row] = index.tobytes().hex(), min(total, LARGEST), digests[length]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(code, pa.string()), pa.array(error, pa.int64()), pa.array(digest, pa.string())],
                ["vec_id", "label", "code", "error", "codebooks_sha256"],
            )

    kinds = dict(vectors.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long, codebooks_sha256 string"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(codes, schema)


def compress_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Codes of all usable ``vectors`` (vec_id, embedding, label), with the error of each row and of all rows with its label.

    Vectors that are null or hold null or non-finite numbers have no row; repeated rows are all kept. Vectors of different lengths get
    codebooks of their own, and a length that isn't a multiple of ``PARTS`` is filled up with zeros. Null labels count as one label.
    """
    kept = usable(vectors.select("vec_id", "embedding", "label"))
    path = fresh_dir(spark, "vector-codes") + "/codes"
    encode_vectors(kept, learn_codebooks(kept)).write.parquet(path)
    coded = spark.read.parquet(path)
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", "codebooks_sha256", "label")


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Codes of all vectors in the table ``embeddings``."""
    return compress_vectors(spark, spark.read.parquet(f"{source}/embeddings.parquet"))
