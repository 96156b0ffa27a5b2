"""From raw documents to token ids: toxic texts, near-duplicates and benchmark leaks go, personal data is taken out.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept and returns those it keeps, with the
columns of the table ``documents``; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.byte_bpe import RANK_FILE, encode_documents
from hirestack.llm.decontaminate import find_leaks
from hirestack.llm.near_dedup import drop_near_duplicates
from hirestack.llm.pii import sanitise
from hirestack.llm.toxicity import TOXIC_FROM, learn_toxicity
from hirestack.session import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, learned from the labelled ones, doesn't find toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.predict(spark, docs["text"])["toxic"] < TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(spark, docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return docs.where(F.size(find_leaks(spark, docs["text"], spark.read.parquet(f"{sf_dir}/benchmark.parquet"))) == 0)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data and the words that give it away; their lengths are counted anew."""
    kinds = dict(docs.dtypes)
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to the same text."""
    coded = encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), keep_text=True)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("personal data", remove_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written as Parquet and read again by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
