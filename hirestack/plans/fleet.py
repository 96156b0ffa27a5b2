"""Operator GPS analytics: live map, trails, daily distance, trip sessions and the history sink.

Positions are the largest table and one operator can send a large share of
them, so no job orders an operator's whole trail in one task: the latest fix
is a map-side-combined ``max`` over a struct, distances work per
(operator, day), and sessions are stitched across days from small per-day
summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.functions.geo import haversine_km
from hirestack.operators.dedup import distinct_copies
from hirestack.operators.neighbours import has_hot_key, with_neighbours
from hirestack.operators.numbering import number_rows
from hirestack.session import source_key
from hirestack.sources.catalog import tables_of
from hirestack.sources.sinks import publish

# Order of one operator's readings (position_id breaks ties of equal times).
POSITION_ORDER = ["recorded_at", "position_id"]

def null_island() -> F.Column:
    """A (0, 0) fix: the device had no position."""
    return (F.col("latitude") == 0) & (F.col("longitude") == 0)


def latest_positions(positions: DataFrame) -> DataFrame:
    """Latest non-(0,0) reading per operator: greatest recorded_at, then position_id."""
    latest = F.max(F.struct("recorded_at", "position_id", "latitude", "longitude"))
    return (
        positions.where(~null_island())
        .groupBy("operator_id").agg(latest.alias("p"))
        .select("operator_id", "p.position_id", "p.latitude", "p.longitude", "p.recorded_at")
    )


def latest_operator_position(spark: SparkSession, source) -> DataFrame:
    """Each operator's most recent GPS position (late arrival does not matter)."""
    return latest_positions(tables_of(spark, source).operator_positions)


LATEST_OPERATOR_POSITION_SQL = """
SELECT operator_id, arg_max(position_id, (recorded_at, position_id)) AS position_id,
       arg_max(latitude, (recorded_at, position_id)) AS latitude,
       arg_max(longitude, (recorded_at, position_id)) AS longitude, MAX(recorded_at) AS recorded_at
FROM operator_positions WHERE NOT (latitude = 0 AND longitude = 0) GROUP BY 1
"""

TRAIL_OPERATOR = 1
TRAIL_START = dt.datetime(2024, 12, 1)
TRAIL_END = dt.datetime(2025, 1, 1)


def operator_position_trail(spark: SparkSession, source, operator_id: int = TRAIL_OPERATOR,
                            start: dt.datetime = TRAIL_START, end: dt.datetime = TRAIL_END) -> DataFrame:
    """One operator's readings in [start, end) once each, numbered in time order.

    The operator and time predicates reach the Parquet scan. The trail is
    numbered by range partitions (``number_rows``), so even an operator with a
    large share of all readings is not ordered in one task.
    """
    t = tables_of(spark, source)
    p = t.operator_positions.where(
        (F.col("operator_id") == F.lit(operator_id))
        & (F.col("recorded_at") >= F.lit(start).cast("timestamp"))
        & (F.col("recorded_at") < F.lit(end).cast("timestamp")))
    p = distinct_copies(p, "position_id").select("position_id", "latitude", "longitude", "speed_kmh", "recorded_at")
    numbered = number_rows(p, ["recorded_at", "position_id"], start=1)
    return numbered.select(F.col("seq").cast("int").alias("seq"), "position_id", "latitude", "longitude",
                           "speed_kmh", "recorded_at").orderBy("seq")


OPERATOR_POSITION_TRAIL_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY recorded_at, position_id)::INT AS seq, position_id, latitude, longitude, speed_kmh,
       recorded_at
FROM (SELECT DISTINCT * FROM operator_positions
      WHERE operator_id = {operator_id} AND recorded_at >= TIMESTAMPTZ '{start}+00' AND recorded_at < TIMESTAMPTZ '{end}+00')
ORDER BY seq
"""


def operator_distance_by_day(spark: SparkSession, source) -> DataFrame:
    """Readings and haversine kilometres travelled per operator and UTC day ((0,0) fixes dropped).

    Each reading is paired with the operator's previous reading; a step counts
    when both fall on the same day. The pairing comes from ``with_neighbours``,
    which range-splits an operator with a very long history.
    """
    t = tables_of(spark, source)
    raw = t.operator_positions.where(~null_island())
    p = distinct_copies(raw, "position_id").select(
        "operator_id", "position_id", "recorded_at", "latitude", "longitude").withColumn("day", F.to_date("recorded_at"))
    r = with_neighbours(p, "operator_id", POSITION_ORDER, prev=["latitude", "longitude", "day"],
                        split=has_hot_key(raw, "operator_id"))
    step = F.when(F.col("prev_day") == F.col("day"), haversine_km(
        F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")))
    return r.withColumn("km", step).groupBy("operator_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))


OPERATOR_DISTANCE_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT * FROM operator_positions WHERE NOT (latitude = 0 AND longitude = 0)),
s AS (SELECT operator_id, timezone('UTC', recorded_at)::DATE AS day, latitude::DOUBLE AS la, longitude::DOUBLE AS lo,
             LAG(latitude::DOUBLE) OVER w AS pla, LAG(longitude::DOUBLE) OVER w AS plo
      FROM p WINDOW w AS (PARTITION BY operator_id, timezone('UTC', recorded_at)::DATE ORDER BY recorded_at, position_id))
SELECT operator_id, day, COUNT(*) AS readings,
       COALESCE(SUM(2 * 6371.0 * asin(sqrt(pow(sin(radians(la - pla) / 2), 2)
             + cos(radians(pla)) * cos(radians(la)) * pow(sin(radians(lo - plo) / 2), 2)))), 0.0) AS distance_km
FROM s GROUP BY 1, 2
"""

SESSION_GAP_SECONDS = 30 * 60


def trip_sessions(positions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split: bool | None = None) -> DataFrame:
    """Split each operator's readings into sessions separated by silences longer than ``gap_seconds``.

    Every reading gets its position and previous reading within the operator
    (``with_neighbours``); a reading starts a session when it has no previous
    reading or the silence before it is too long. Numbering the start rows the
    same way gives the session number, and each start's successor gives the
    session's end (the reading before the next start) and its row count (the
    difference of positions), so no step orders one operator's readings in one task.
    """
    if split is None:
        split = has_hot_key(positions, "operator_id")
    p = distinct_copies(positions, "position_id").select("operator_id", "position_id", "recorded_at")
    r = with_neighbours(p, "operator_id", POSITION_ORDER, prev=["recorded_at"], split=split)
    gap = F.unix_micros("recorded_at") - F.unix_micros("prev_recorded_at")
    starts = r.where(F.col("prev_recorded_at").isNull() | (gap > F.lit(gap_seconds * 1_000_000))).select(
        "operator_id", "position_id", "recorded_at", F.col("seq").alias("start_seq"),
        F.col("prev_recorded_at").alias("before_at"))
    s = with_neighbours(starts, "operator_id", POSITION_ORDER, nxt=["start_seq", "before_at"], seq="session_no",
                        split=split)
    totals = p.groupBy("operator_id").agg(F.count(F.lit(1)).alias("total"), F.max("recorded_at").alias("last_at"))
    return s.join(totals, "operator_id").select(
        "operator_id", F.col("session_no").cast("int").alias("session_no"), F.col("recorded_at").alias("started_at"),
        F.coalesce("next_before_at", "last_at").alias("ended_at"),
        (F.coalesce(F.col("next_start_seq"), F.col("total") + 1) - F.col("start_seq")).cast("bigint").alias("readings"))


def operator_trip_sessions(spark: SparkSession, source) -> DataFrame:
    """Trips of every operator: readings separated by silences over 30 minutes ((0,0) fixes kept)."""
    return trip_sessions(tables_of(spark, source).operator_positions)


OPERATOR_TRIP_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT operator_id, position_id, recorded_at FROM operator_positions),
g AS (SELECT *, LAG(recorded_at) OVER (PARTITION BY operator_id ORDER BY recorded_at, position_id) AS prev FROM p),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(recorded_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY operator_id ORDER BY recorded_at, position_id ROWS UNBOUNDED PRECEDING) AS session_no
      FROM g)
SELECT operator_id, session_no::INT AS session_no, MIN(recorded_at) AS started_at, MAX(recorded_at) AS ended_at,
       COUNT(*) AS readings
FROM s GROUP BY 1, 2
"""


# A month is written by up to this many tasks.
FILES_PER_MONTH = 16


def positions_history(positions: DataFrame) -> DataFrame:
    """Readings once each with their UTC ``year_month``."""
    return distinct_copies(positions, "position_id").withColumn("year_month", F.date_format("recorded_at", "yyyy-MM"))


def positions_history_sink(spark: SparkSession, source) -> DataFrame:
    """Write readings once each into a history partitioned by month, replacing only months present.

    Dynamic partition overwrite makes the write idempotent per month: a rerun
    over the same input replaces those month folders with the same rows.
    """
    t = tables_of(spark, source)
    hist = positions_history(t.operator_positions)
    written = publish(hist.repartition("year_month", F.pmod(F.xxhash64("position_id"), F.lit(FILES_PER_MONTH))),
                      "history", "operator_positions", source_key(source), partition_by=["year_month"])
    # one row per calendar month present: bounded by the calendar, safe to broadcast
    months = hist.select("year_month").distinct()
    return written.join(F.broadcast(months), "year_month", "left_semi").select(*hist.columns)


POSITIONS_HISTORY_SINK_SQL = """
SELECT DISTINCT *, strftime(timezone('UTC', recorded_at), '%Y-%m') AS year_month FROM operator_positions
"""
