"""Deletions against SQL over the tables, and against a plain walk over random references."""

import random

from hirestack.operators.deletes import Deletion
from hirestack.plans import deletes
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import PRIMARY_KEYS, SCHEMAS
from hirestack.sources.sinks import current_path
from tests.compare import assert_same_rows


def test_delete_records(spark, sf_dir, duck):
    df = deletes.delete_records(spark, sf_dir)
    assert {r.action for r in df.select("action").distinct().collect()} == {"deleted", "blocked", "cleared"}
    assert_same_rows(df, duck, deletes.DELETE_RECORDS_SQL)
    left = Tables(spark, None, {n: spark.read.parquet(f"{current_path(spark, 'tables_after_delete', 'records')}/{n}") for n in PRIMARY_KEYS if n in (
        "bookings", "customer_profiles", "equipment", "booking_line_items", "booking_changes", "payments", "reviews", "maintenance_tickets",
        "invoices", "quotations", "notifications")})
    again = deletes.delete_records(spark, left, write=False)
    assert again.where("action != 'blocked'").count() == 0  # nothing is left to delete
    gone = df.where("table_name = 'bookings' AND action = 'deleted'").count()
    assert left.bookings.count() == Tables(spark, sf_dir).bookings.count() - gone


def test_delete_master_records(spark, sf_dir, duck):
    assert_same_rows(deletes.delete_master_records(spark, sf_dir), duck, deletes.DELETE_MASTER_RECORDS_SQL)


def walk(rows, requests, references):
    """Rows to delete, found by deleting all requested rows and putting back what staying rows protect, until nothing changes."""
    asked = {r for r in requests if r[1] in rows[r[0]]}
    blocked = set()
    while True:
        deleted = asked - blocked
        while True:
            more = {(r.child, k) for r in references if r.rule == "cascade" for k, row in rows[r.child].items() if (r.parent, row.get(r.column)) in deleted}
            if more <= deleted:
                break
            deleted |= more
        held = {(r.parent, row.get(r.column)) for r in references if r.rule == "restrict" for k, row in rows[r.child].items() if (r.child, k) not in deleted}
        if (held & asked) <= blocked:
            cleared = {(r.child, k) for r in references if r.rule == "set_null" for k, row in rows[r.child].items() if (r.parent, row.get(r.column)) in deleted}
            return {(*x, "deleted") for x in deleted} | {(*x, "blocked") for x in blocked} | {(*x, "cleared") for x in cleared - deleted}
        blocked |= held & asked


def test_requests_for_any_table(spark):
    references, rnd = deletes.RECORD_REFERENCES, random.Random(4)
    names = sorted({n for r in references for n in (r.child, r.parent)})
    rows = {n: {k: {r.column: rnd.choice([None, None, *range(12)]) for r in references if r.child == n} for k in range(12)} for n in names}
    requests = [(n, k) for n in names for k in range(14) if rnd.random() < 0.9]
    frames = {n: spark.createDataFrame([{PRIMARY_KEYS[n]: k} | row for k, row in rows[n].items()] * 2, SCHEMAS[n]) for n in names}
    report = Deletion(frames, PRIMARY_KEYS, references, spark.createDataFrame(requests * 2, "table_name string, row_key int")).report()
    found = [tuple(r) for r in report.collect()]
    assert len(found) == len(set(found)) and set(found) == walk(rows, requests, references)
    assert {action for _, _, action in found} == {"deleted", "blocked", "cleared"}
