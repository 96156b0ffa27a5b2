"""Text quality by the votes of the nearest labelled texts in a latent-semantic space.

The terms of a text are its words, its short runs of characters by kind (letters, digits, each sign) and the number of word
pairs that it repeats. Words tell what a text says; the others tell prose from tables, shouting, junk and repetition in any language. Terms are
weighted by their rarity in all documents and reduced by a truncated singular value decomposition. The labelled vectors are broadcast; their number
is a parameter. Each text is compared with all of them by exact cosine, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, mix, steady_sample, word_hashes

PATTERNS = 1 << 11
WORDS = 1 << 12
TERMS = PATTERNS + WORDS
SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 25
BATCH = 256
GOOD_FROM = 0.3
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(48, 58)]], _KIND[[*range(65, 91)]], _KIND[[*range(97, 123), *range(128, 256)]] = 48, 65, 97


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of each text's terms: bucket 0 has its repeated word pairs, the last ``WORDS`` its words."""
    for _, data, offsets in byte_slices(texts):
        words, at = word_hashes(data, offsets)
        pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
        kinds = _KIND[data].astype(np.uint64)
        runs = kinds[:-3] | (kinds[1:-2] << np.uint64(8)) | (kinds[2:-1] << np.uint64(16)) | (kinds[3:] << np.uint64(24))
        terms = (mix(runs) % np.uint64(PATTERNS - 1)).astype(np.int64) + 1
        named = (words % np.uint64(WORDS)).astype(np.int64) + PATTERNS
        for (a, b), (begin, end) in zip(zip(offsets[:-1], offsets[1:]), zip(at[:-1], at[1:])):
            counts = np.bincount(np.concatenate([terms[a : max(a, b - 3)], named[begin:end]]), minlength=TERMS)
            own = pairs[begin : max(begin, end - 1)]
            counts[0] = 4 * (len(own) - len(np.unique(own)))
            yield counts


@dataclass
class QualityModel:
    """``basis``: terms to latent dimensions; ``vectors`` and ``labels``: the labelled texts."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        weighed = np.log1p(counts).astype(np.float32) * rarity
        return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms has the zero vector."""
        vectors = self.weigh(counts, self.rarity) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of the nearest labelled texts' weight that is good; without any likeness, the share of good texts."""
        counts, out = term_counts(texts), np.zeros(len(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BATCH):
            batch = np.stack([next(counts) for _ in range(min(BATCH, len(texts) - at))])
            likeness = self.place(batch) @ self.vectors.T
            near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(likeness, near, 1), 0).astype(np.float64) ** 4
            good = (weight * self.labels[near]).sum(1) + 1e-6 * self.labels.mean()
            out[at : at + len(batch)] = good / (weight.sum(1) + 1e-6)
        return out

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Score from 0 to 1, higher for good texts. A null text counts as empty."""
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(np.clip(model.value.scores(texts), 0, 1))

        return quality(text)


def _leading(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Right singular vectors of the largest singular values, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).normal(size=(matrix.shape[1], min(dimensions, *matrix.shape))).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def term_rarity(documents: DataFrame) -> np.ndarray:
    """Weight of each term, from the share of ``documents`` (text) that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            held[-1] += len(batch)
            for counts in term_counts(batch.column(0)):
                held[:-1] += counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(held)], ["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(TERMS + 1)
    held[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return (np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1).astype(np.float32)


def fit_quality_model(labelled: DataFrame, documents: DataFrame | None = None) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, quality 0/1), all of which the driver and every worker hold.

    The rarity of terms comes from all ``documents`` (text), if given. Bound the labelled rows before. Rows with a null label or text teach nothing; without any row every text scores 0.5.
    """

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(x, 65535).astype("<u2").tobytes() for x in term_counts(texts)], pa.binary())

    rows = labelled.dropna(subset=["text", "quality"]).select(F.xxhash64("doc_id").alias("at"), counts("text").alias("terms"), "quality").toArrow().sort_by("at")
    if not len(rows):
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    matrix = np.frombuffer(b"".join(rows["terms"].to_pylist()), "<u2").reshape(-1, TERMS)
    rarity = term_rarity(labelled if documents is None else documents)
    model = QualityModel(rarity, _leading(QualityModel.weigh(matrix, rarity), DIMENSIONS), np.zeros(0), rows["quality"].to_numpy().astype(np.float64))
    model.vectors = model.place(matrix)
    return model


def document_quality(spark: SparkSession, source: str, sample: int = SAMPLE) -> DataFrame:
    """Every document's quality score; a fifth of the documents, by checksum of the id, is held out of training."""
    documents, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    chosen = steady_sample(labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", sample)
    model = fit_quality_model(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), documents)
    scored = documents.select("doc_id", held_out.alias("held_out"), model.predict(spark, F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
