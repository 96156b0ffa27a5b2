"""Toxicity by a chain of linear classifiers.

The categories are learned in order. Each is a logistic regression on the presence of telling words and on the
probabilities of the categories before it. Those probabilities come from models that did not see the row (one
model a fold), so a later model learns from inputs as good as those it will get on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, list_array, row_words, steady_sample, word_hashes

BUCKETS = 1 << 20
SAMPLE = 12_000
TERMS = 256
LEAST_TEXTS = 3
FOLDS = 3
RIDGE = 0.1
TOXIC_FROM = 0.5


def _logistic(inputs: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton steps; the last column of inputs is the constant."""
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(len(weights), RIDGE)
    ridge[-1] = 1e-3
    for _ in range(30):
        chance = _chance(inputs @ weights)
        slope = inputs.T @ (chance - answers) + ridge * weights
        curve = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _telling(words: np.ndarray, rows: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """The buckets whose presence differs most between the classes, in standard errors."""
    total = np.bincount(words, minlength=BUCKETS)
    hits = np.bincount(words, answers[rows], BUCKETS)
    share = answers.mean()
    score = np.abs(hits - total * share) / np.sqrt(total * share * (1 - share) + 1)
    score[total < LEAST_TEXTS] = 0
    best = np.argsort(-score, kind="stable")[:TERMS]
    return np.sort(best[score[best] > 0])


def _presence(words: np.ndarray, rows: np.ndarray, n: int, terms: np.ndarray) -> np.ndarray:
    out = np.zeros((n, len(terms)))
    if len(terms):
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        own = terms[at] == words
        out[rows[own], at[own]] = 1
    return out


@dataclass
class Link:
    """One category: its telling words, their weights, the weights of earlier categories, and the constant."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, words: np.ndarray, rows: np.ndarray, earlier: np.ndarray, answers: np.ndarray) -> Link:
        terms = _telling(words, rows, answers)
        return cls(terms, _logistic(cls._inputs(words, rows, earlier, terms), answers))

    @staticmethod
    def _inputs(words, rows, earlier, terms) -> np.ndarray:
        return np.hstack([_presence(words, rows, len(earlier), terms), earlier, np.ones((len(earlier), 1))])

    def predict(self, words: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _chance(self._inputs(words, rows, earlier, self.terms) @ self.weights)


@dataclass
class ToxicityChain:
    categories: list[str]
    links: list[Link]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One column of probabilities a category."""
        out = np.zeros((len(texts), len(self.links)))
        for first, data, offsets in byte_slices(pc.utf8_lower(texts)):
            words, at = word_hashes(data, offsets)
            words, rows = (words % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(at) - 1), np.diff(at))
            own = out[first : first + len(at) - 1]
            for k, link in enumerate(self.links):
                own[:, k] = link.predict(words, rows, own[:, :k])
        return out

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """A struct with one probability a category. A null text counts as empty."""
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<" + ", ".join(f"`{name}`: double" for name in self.categories) + ">")
        def chances(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays([pa.array(x) for x in model.value.scores(texts).T], model.value.categories)

        return chances(text)


def fit_toxicity_chain(labelled: DataFrame, categories: list[str]) -> ToxicityChain:
    """Learn from ``labelled`` (doc_id, text and a 0/1 column for each category, in the order of the chain).

    The driver holds the words of all rows, so bound them before. Rows with a null label or text teach nothing. A category
    that has one class only is predicted as about its share of rows. Without any row nothing counts as toxic.
    """

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return list_array([np.unique(w % np.uint64(BUCKETS)).astype(np.int32) for w in row_words(texts)], pa.int32())

    rows = labelled.dropna(subset=["text", *categories]).select(F.xxhash64("doc_id").alias("at"), buckets("text").alias("words"), *categories).toArrow().sort_by("at")
    if not len(rows):
        return ToxicityChain(categories, [Link(np.zeros(0, np.int64), np.append(np.zeros(k), -30.0)) for k in range(len(categories))])
    sets = [np.asarray(x.values, np.int64) for x in rows["words"]]
    owner, words = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    fold = np.arange(len(sets)) % FOLDS
    earlier, links = np.zeros((len(sets), 0)), []
    for category in categories:
        answers = rows[category].to_numpy().astype(float)
        links.append(Link.fit(words, owner, earlier, answers))
        unseen = np.zeros(len(sets))
        for k in range(FOLDS):
            learn, test = fold != k, fold == k
            place = np.cumsum(learn) - 1
            own = learn[owner]
            if learn.any() and test.any():
                link = Link.fit(words[own], place[owner[own]], earlier[learn], answers[learn])
                place = np.cumsum(test) - 1
                unseen[test] = link.predict(words[~own], place[owner[~own]], earlier[test])
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(categories, links)


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityChain:
    """The chain low quality, then toxic, from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality, toxic)."""
    chosen = steady_sample(labels.where("quality IS NOT NULL AND toxic IS NOT NULL"), "doc_id", sample)
    chosen = chosen.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic"))
    return fit_toxicity_chain(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["low_quality", "toxic"])


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Every document's chance of being toxic, and whether it counts as toxic."""
    documents, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    scored = documents.select("doc_id", learn_toxicity(documents, labels).predict(spark, F.col("text")).alias("chance"))
    return scored.select("doc_id", F.col("chance.low_quality").alias("low_quality_score"), F.col("chance.toxic").alias("score"), (F.col("chance.toxic") >= TOXIC_FROM).alias("toxic"))
