"""All stages of the corpus pipeline in a row, on given documents with odd rows among them, and on no documents at all."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def folder_with(spark, documents, tables, path):
    documents.write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_odd_documents_pass_all_stages(spark, tables, tmp_path):
    given = spark.read.parquet(f"{tables}/documents.parquet")
    # Made up for the test: null and empty texts, a row without an id, a repeated row and a very long text.
    texts = {-1: None, -2: "", -3: "A quiet harbour lies behind the old lighthouse.", None: "Nobody gave this short note a number.", -4: "lantern pebble orchard " * 20_000}
    odd = spark.createDataFrame([*texts.items(), (-3, texts[-3])], "doc_id long, text string")
    documents = given.unionByName(odd.withColumn("doc_id", F.col("doc_id").cast(given.schema["doc_id"].dataType)), allowMissingColumns=True)
    rows = corpus_pipeline.run(spark, folder_with(spark, documents, tables, tmp_path)).collect()
    found = [r.doc_id for r in rows]
    assert all(found.count(i) == 1 for i in texts)
    assert len(set(found)) == len(found) < documents.count()
    assert all(r.round_trip and len(r.ids) == r.n_tokens for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id in (-1, -2)} == {-1: 0, -2: 0}


def test_no_documents_give_no_tokens(spark, tables, tmp_path):
    nothing = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert corpus_pipeline.run(spark, folder_with(spark, nothing, tables, tmp_path)).isEmpty()
