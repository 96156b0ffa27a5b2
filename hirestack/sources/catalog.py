"""Table catalog: one DataFrame per table, read lazily with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestack.sources.schema import SCHEMAS


class Tables:
    """Named DataFrames of the rental-operations tables.

    ``Tables(spark, base)`` reads ``<base>/<name>.parquet`` on first use with the
    declared schema; ``Tables.of(spark, bookings=df, ...)`` wraps frames built in
    memory (tests, upstream jobs). Attribute access returns the DataFrame.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.base is None:
            raise KeyError(f"table {name} was not given and the catalog has no base folder")
        return f"{self.base}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A catalog equal to this one but with ``name`` replaced by ``df``."""
        out = Tables(self.spark, self.base, self._frames)
        out._frames[name] = df
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def tables_of(spark: SparkSession, source) -> Tables:
    """Accept a folder path or a ready ``Tables`` catalog."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
