"""Language identification with string kernels.

Two texts are as alike as their sets of character n-grams (all lengths up to ``LONGEST``): the number of shared
n-grams over the geometric mean of both numbers. Ridge regression in this kernel learns one score a language,
against all others, through a few landmark texts (the Nystroem method). A text's kernel values with the
landmarks and the regression on them are both linear in its n-gram set, so their product is taken once, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, list_array, mix

BUCKETS = 1 << 15
LONGEST = 4
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
BATCH = 64
UNKNOWN = "und"
_LETTER = np.full(256, 32, np.uint8)
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of the n-grams that each text holds; case, digits and signs don't count, white space does."""
    for _, data, offsets in byte_slices(pc.utf8_lower(texts)):
        codes, grams = _LETTER[data].astype(np.uint64), []
        gram = np.zeros(len(codes), np.uint64)
        for n in range(LONGEST):
            gram = (gram[: len(codes) - n] << np.uint64(8)) | codes[n:]
            grams.append((mix(gram + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int32))
        seen = np.zeros(BUCKETS, bool)
        for begin, end in zip(offsets[:-1], offsets[1:]):
            seen[:] = False
            for n, gram in enumerate(grams):
                seen[gram[begin : max(begin, end - n)]] = True
            yield np.flatnonzero(seen).astype(np.int32)


def _presence(sets: list[np.ndarray]) -> np.ndarray:
    """One row a text; rows have unit length."""
    rows = np.zeros((len(sets), BUCKETS), np.float32)
    for row, found in zip(rows, sets):
        row[found] = 1 / np.sqrt(max(1, len(found)))
    return rows


@dataclass
class LanguageModel:
    """``weights``: the landmarks' n-gram sets times their regression coefficients, one column a language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        sets, out = gram_sets(texts), np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(texts), BATCH):
            batch = [next(sets) for _ in range(min(BATCH, len(texts) - at))]
            out[at : at + len(batch)] = _presence(batch) @ self.weights
        return out

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """struct<language string, score double>; a null text, or one without a letter, is ``und`` with score 0."""
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<language: string, score: double>")
        def language(texts: pa.Array) -> pa.Array:
            scores = model.value.scores(texts)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
            names = pa.array(model.value.languages).take(pa.array(scores.argmax(1)))
            best = pa.array(np.clip(scores.max(1), 0, 1))
            return pa.StructArray.from_arrays([pc.if_else(known, names, UNKNOWN), pc.if_else(known, best, 0.0)], ["language", "score"])

        return language(text)


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang): ``per_language`` texts a language at most, chosen by hashed id.

    Rows without a text or language teach nothing. A model without any labelled row answers ``und`` to every text.
    """

    @F.arrow_udf("array<int>")
    def grams(texts: pa.Array) -> pa.Array:
        return list_array(list(gram_sets(texts)), pa.int32())

    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select(F.xxhash64("doc_id").alias("at"), "lang", grams("text").alias("grams")).toArrow()
    if not len(rows):
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32))
    rows = rows.sort_by("at")
    languages = sorted(set(rows["lang"].to_pylist()))
    sets = [np.asarray(x.values) for x in rows["grams"]]
    answers = (np.array(rows["lang"].to_pylist())[:, None] == np.array(languages)).astype(np.float64)
    marks = _presence(sets[:landmarks])
    kernel = np.concatenate([_presence(sets[i : i + BATCH]) @ marks.T for i in range(0, len(sets), BATCH)]).astype(np.float64)
    among = kernel[: len(marks)]
    ridge = RIDGE * len(sets) * (among + 1e-6 * np.eye(len(marks)))
    coefficients = np.linalg.solve(kernel.T @ kernel + ridge, kernel.T @ answers)
    return LanguageModel(languages, (marks.T @ coefficients).astype(np.float32))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by checksum of the id, is held out of training."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), model.predict(spark, F.col("text")).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
