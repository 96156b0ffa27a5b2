"""Sinks: publish versions of a table for readers, replace month partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirestack.session import fresh_dir, work_dir


def publish(df: DataFrame, *name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table ``name`` under the working root and read it back.

    Each run writes a folder of its own, so what an earlier run returned stays readable, and a failed write leaves
    the version before it current. With ``partition_by`` there is one version, of which only the
    partitions present in ``df`` are replaced.
    """
    spark = df.sparkSession
    if partition_by:
        path = work_dir(spark, *name)
        df.write.mode("overwrite").partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)
        return spark.read.parquet(path)
    path = fresh_dir(spark, *name, "versions") + "/table"
    df.write.parquet(path)
    _make_current(spark, path, *name)
    return spark.read.parquet(path)


def publish_set(spark: SparkSession, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], *name: str) -> dict[str, DataFrame]:
    """Write ``tables`` as the newest version of the set ``name`` and read them back.

    The set becomes current only when all its tables are written, and earlier sets stay readable. A table may also be a function
    that makes it from the tables written before it.
    """
    folder, written = fresh_dir(spark, *name, "versions"), {}
    for table, df in tables.items():
        (df(written) if callable(df) else df).write.parquet(f"{folder}/{table}")
        written[table] = spark.read.parquet(f"{folder}/{table}")
    _make_current(spark, folder, *name)
    return written


def _make_current(spark: SparkSession, path: str, *name: str) -> None:
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(work_dir(spark, *name, "log"))


def current_path(spark: SparkSession, *name: str) -> str:
    """Folder of the newest published version of a table, or of a set, which holds one folder for each of its tables."""
    return spark.read.parquet(work_dir(spark, *name, "log")).orderBy(F.desc("published_at")).first()["path"]


def all_published(spark: SparkSession, tables: list[str], *name: str) -> dict[str, DataFrame]:
    """``tables`` with the rows of all published versions of a set, for sets of which each version adds rows. Empty if there is none yet."""
    try:
        folders = [row["path"] for row in spark.read.parquet(work_dir(spark, *name, "log")).select("path").collect()]
    except AnalysisException:
        return {}
    return {table: spark.read.parquet(*(f"{folder}/{table}" for folder in folders)) for table in tables}


def published(spark: SparkSession, *name: str) -> DataFrame:
    """The newest published version of the table ``name``."""
    return spark.read.parquet(current_path(spark, *name))
