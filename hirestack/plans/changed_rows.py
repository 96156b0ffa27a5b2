"""Bring derived rows up to date from newly received feed rows alone.

A new change touches its booking, the customer who made it and the equipment hired on it. Only those rows are derived again, from all
changes that bear on them, so a change that arrives late still counts at the time it happened. All other rows are
taken over from the run before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.operators.dedup import distinct_copies
from hirestack.operators.quality import union_all
from hirestack.plans import state
from hirestack.session import checkpointed
from hirestack.sources.catalog import Tables, tables_of
from hirestack.sources.sinks import publish_set

SINCE = dt.datetime(2025, 12, 1)
DERIVED_KEYS = {"bookings": "booking_id", "customer_profiles": "customer_id", "equipment": "equipment_id"}


def derive(t: Tables) -> dict[str, DataFrame]:
    """The three derived tables, by the table they bring up to date."""
    return {
        "bookings": state.merge_change_feed(t.bookings, t.booking_changes),
        "customer_profiles": state.customer_stats_refresh(t.spark, t, write=False),
        "equipment": state.equipment_status_sync(t.spark, t, write=False).select("equipment_id", "final_status"),
    }


def touched_keys(t: Tables, since: dt.datetime) -> dict[str, DataFrame]:
    """Keys of the derived rows that changes received at or after ``since`` may alter."""
    bookings = t.booking_changes.where(F.col("received_at") >= F.lit(since)).select("booking_id").distinct()
    bookings = checkpointed(bookings)
    return {
        "bookings": bookings,
        "customer_profiles": checkpointed(t.bookings.join(bookings, "booking_id", "left_semi").select("customer_id").distinct()),
        "equipment": checkpointed(t.booking_line_items.join(bookings, "booking_id", "left_semi").select("equipment_id").distinct()),
    }


def narrowed(t: Tables, keys: dict[str, DataFrame]) -> dict[str, Tables]:
    """For each derived table, the source rows that its touched rows depend on."""
    own = t.bookings.join(keys["customer_profiles"], "customer_id", "left_semi")
    hired = t.booking_line_items.join(keys["equipment"], "equipment_id", "left_semi")
    changes = t.booking_changes
    return {
        "bookings": t.with_table("bookings", t.bookings.join(keys["bookings"], "booking_id", "left_semi")).with_table(
            "booking_changes", changes.join(keys["bookings"], "booking_id", "left_semi")),
        "customer_profiles": t.with_table("bookings", own).with_table("booking_changes", changes.join(own, "booking_id", "left_semi")).with_table(
            "customer_profiles", t.customer_profiles.join(keys["customer_profiles"], "customer_id", "left_semi")),
        "equipment": t.with_table("booking_line_items", hired).with_table("booking_changes", changes.join(hired, "booking_id", "left_semi")).with_table(
            "equipment", t.equipment.join(keys["equipment"], "equipment_id", "left_semi")),
    }


def received_before(t: Tables, since: dt.datetime) -> Tables:
    return t.with_table("booking_changes", t.booking_changes.where(F.col("received_at") < F.lit(since)))


def differences(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table_name, row_key, change) of rows that were added, removed or updated between two states of a derived table."""
    key = DERIVED_KEYS[table]
    values = [c for c in before.columns if c != key]
    old, new = (df.select(F.col(key).alias("row_key"), F.struct(*values).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    both = old.join(new, "row_key", "full_outer").select(F.lit(table).alias("table_name"), "row_key", change.alias("change"))
    return both.where("change IS NOT NULL")


def refresh_changed_rows(spark: SparkSession, source, since: dt.datetime = SINCE, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Refresh bookings, customer statistics and equipment status from the changes received since ``since``; returns the rows that changed.

    ``stored`` holds the three derived tables as the run before left them, by table name; without it, they are derived from the changes
    received before ``since``. The refreshed tables equal those of a full run and are published as one set, with the list of changed rows.
    """
    t = tables_of(spark, source)
    stored = stored or derive(received_before(t, since))
    keys = touched_keys(t, since)
    parts, refreshed, changed = narrowed(t, keys), {}, []
    for table, key in DERIVED_KEYS.items():
        after = checkpointed(derive(parts[table])[table])
        kept = stored[table].join(keys[table], key, "left_anti")
        before = derive(received_before(parts[table], since))[table]
        refreshed[table] = kept.unionByName(after)
        changed.append(differences(table, before, after))
    return publish_set(spark, refreshed | {"changed_rows": union_all(changed)}, "refreshed")["changed_rows"]


_AFTER = "booking_changes"
_BEFORE = "(SELECT * FROM booking_changes WHERE received_at < TIMESTAMPTZ '{since}+00')"


def _changed_sql(table: str, key: str, sql: str, columns: str = "*") -> str:
    old, new = (f"SELECT {columns} FROM ({sql.replace('FROM booking_changes', f'FROM {feed}')})" for feed in (_BEFORE, _AFTER))
    return f"""
SELECT '{table}' AS table_name, COALESCE(o.{key}, n.{key}) AS row_key,
       CASE WHEN o.{key} IS NULL THEN 'added' WHEN n.{key} IS NULL THEN 'removed' ELSE 'updated' END AS change
FROM ({old}) o FULL OUTER JOIN ({new}) n ON o.{key} = n.{key} WHERE o IS DISTINCT FROM n"""


CHANGED_ROWS_SQL = "\nUNION ALL\n".join((
    _changed_sql("bookings", "booking_id", state.BOOKINGS_APPLY_CHANGE_FEED_SQL),
    _changed_sql("customer_profiles", "customer_id", state.CUSTOMER_STATS_REFRESH_SQL),
    _changed_sql("equipment", "equipment_id", state.EQUIPMENT_STATUS_SQL, "equipment_id, final_status"),
))
