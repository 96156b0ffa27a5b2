"""Deletion of rows with everything that refers to them, by declared rules.

A reference says what happens to a row when the row it names is deleted: ``cascade`` deletes it too, ``set_null`` clears the reference,
and ``restrict`` forbids the deletion as long as the referring row stays. So a row's fate may depend on rows below it (a booking whose
payments stay can't go, and then neither can its customer) and on rows above it. The tables are taken in an order in
which everything that decides a table is known before it, so each table is decided once, by joins on keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestack.operators.quality import union_all
from hirestack.session import checkpointed


@dataclass(frozen=True)
class Reference:
    """Column ``column`` of ``child`` names a key of ``parent``; ``rule`` is cascade, set_null or restrict."""

    child: str
    column: str
    parent: str
    rule: str


def decision_order(references: list[Reference]) -> list[str]:
    """Tables in the order in which their deleted rows can be settled; raises ``CycleError`` if two tables decide each other."""
    before: dict[str, set[str]] = {}
    for r in references:
        before.setdefault(r.child, set()).update({r.parent} if r.rule == "cascade" else ())
        before.setdefault(r.parent, set()).update({r.child} if r.rule == "restrict" else ())
    return list(TopologicalSorter(before).static_order())


class Deletion:
    """What deleting ``requests`` (table_name, row_key) does to ``tables``, given each one's key column and the references between them.

    Requests for rows that don't exist count for nothing. Only requested rows can be blocked: a table whose rows go by cascade must have no
    ``restrict`` reference to it from a table that stays.
    """

    def __init__(self, tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference], requests: DataFrame):
        self.tables, self.keys = tables, keys
        self.references = [r for r in references if r.child in tables and r.parent in tables]
        self.requests = checkpointed(requests.select("table_name", F.col("row_key").cast("bigint").alias("row_key")).distinct())
        self.deleted: dict[str, DataFrame] = {}
        self.blocked: dict[str, DataFrame] = {}
        for table in [*decision_order(self.references), *tables]:
            if table not in self.deleted:
                self._decide(table)

    def _naming(self, reference: Reference, parents: DataFrame) -> DataFrame:
        """(row_key, parent_key) of the child's rows that name one of ``parents`` (row_key)."""
        rows = self.tables[reference.child].select(F.col(self.keys[reference.child]).alias("row_key"), F.col(reference.column).alias("parent_key"))
        return rows.join(parents.select(F.col("row_key").alias("parent_key")), "parent_key", "left_semi")

    def _decide(self, table: str) -> None:
        known = self.tables[table].select(F.col(self.keys[table]).alias("row_key"))
        wanted = self.requests.where(F.col("table_name") == table).select("row_key").join(known, "row_key", "left_semi")
        holders = [
            self._naming(r, wanted).join(self.deleted[r.child], "row_key", "left_anti").select(F.col("parent_key").alias("row_key"))
            for r in self.references if r.parent == table and r.rule == "restrict"
        ]
        self.blocked[table] = checkpointed(reduce(DataFrame.union, holders).distinct()) if holders else wanted.limit(0)
        swept = [self._naming(r, self.deleted[r.parent]).select("row_key") for r in self.references if r.child == table and r.rule == "cascade"]
        free = wanted.join(self.blocked[table], "row_key", "left_anti") if holders else wanted
        self.deleted[table] = checkpointed(reduce(DataFrame.union, [free, *swept]).distinct())

    def report(self) -> DataFrame:
        """(table_name, row_key, action) of every affected row: deleted, blocked, or cleared of a reference."""
        def named(table: str, rows: DataFrame, action: str) -> DataFrame:
            return rows.select(F.lit(table).alias("table_name"), F.col("row_key").cast("bigint").alias("row_key"), F.lit(action).alias("action"))

        cleared = {}
        for r in self.references:
            if r.rule == "set_null":
                cleared.setdefault(r.child, []).append(self._naming(r, self.deleted[r.parent]).select("row_key"))
        return union_all([
            *(named(table, rows, "deleted") for table, rows in self.deleted.items()),
            *(named(table, rows, "blocked") for table, rows in self.blocked.items()),
            *(named(table, reduce(DataFrame.union, rows).distinct().join(self.deleted[table], "row_key", "left_anti"), "cleared")
              for table, rows in cleared.items()),
        ])

    def remaining(self, table: str) -> DataFrame:
        """``table`` after the deletions."""
        key, columns = self.keys[table], self.tables[table].columns
        rows = self.tables[table].join(self.deleted[table].select(F.col("row_key").alias(key)), key, "left_anti")
        for r in self.references:
            if r.child == table and r.rule == "set_null":
                gone = self.deleted[r.parent].select(F.col("row_key").alias("__gone"))
                rows = rows.join(gone, F.col(r.column) == F.col("__gone"), "left").withColumn(
                    r.column, F.when(F.col("__gone").isNull(), F.col(r.column))).drop("__gone")
        return rows.select(*columns)
