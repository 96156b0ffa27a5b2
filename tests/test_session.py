"""Checkpoints of the shared working folder, and how many of them iterative jobs take."""

import os
import time

from pyspark.sql import functions as F

from hirestack.operators import components
from hirestack.session import checkpointed


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_shuffle_files_go_once_a_checkpoint_is_written(spark):
    before = shuffle_files(spark)
    rows = checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert sorted(r["count"] for r in rows.collect()) == [142, 143, 143, 143, 143, 143, 143]


def test_links_that_are_stars_take_no_round(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "checkpointed", lambda df: steps.append(df) or checkpointed(df))
    stars = spark.createDataFrame([(2, 1), (1, 3), (9, 8)], "a long, b long")
    assert {tuple(r) for r in components.linked_components(stars).collect()} == {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}
    assert len(steps) == 1
    assert {tuple(r) for r in components.linked_components(stars.union(spark.createDataFrame([(3, 8)], "a long, b long"))).collect()} == {(i, 1) for i in (1, 2, 3, 8, 9)}
