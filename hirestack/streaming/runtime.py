"""Stream plumbing: table streams with declared schemas, per-batch partial tables, runs to completion.

Every job writes, per micro-batch, one folder ``batch_id=N`` of each output it
keeps. A replayed batch (after a failure, Spark re-delivers the same batch id
with the same data) overwrites its own folder, so no change is applied twice;
progress lives in the query's checkpoint folder, so a restarted job resumes
after the last committed batch.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from hirestack.session import work_dir
from hirestack.sources.schema import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files ``<table>*.parquet`` in ``folder``, or the part files of folders of that name, as a stream with the declared schema.

    Raises an AnalysisException if there is no such file or folder.
    """
    path = f"{folder}/{table}*.parquet"
    spark.read.schema(SCHEMAS[table]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class StreamOutputs:
    """Folders of one streaming job: checkpoint plus named per-batch output tables."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None, source=None):
        self.spark = spark
        if root:
            self.root = root.rstrip("/")
        else:
            # one checkpoint per (job, source folder): streams over different inputs never share progress
            key = hashlib.md5(source_folder(source).encode("utf-8")).hexdigest()[:12] if source is not None else "default"
            self.root = work_dir(spark, "streams", name, key)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def path(self, output: str) -> str:
        return f"{self.root}/{output}"

    def write_batch(self, df: DataFrame, output: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(output)}/batch_id={batch_id}")

    def read(self, output: str, schema: str | None = None) -> DataFrame:
        """All batch partials of ``output`` (with a ``batch_id`` column); empty if none were written."""
        path = self.path(output)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema + ", batch_id int")


def run_to_completion(stream: DataFrame, on_batch, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def source_folder(source) -> str:
    """Folder holding the tables (a catalog's base folder or a path)."""
    base = getattr(source, "base", None) or str(source)
    return base[:-1] if base.endswith(os.sep) else base
