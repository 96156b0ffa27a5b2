"""Merged profiles, changed line items and bundles, against SQL and brute force."""

import datetime as dt
from decimal import Decimal as D
from itertools import combinations

from hirestack.plans import bundles, line_items, merges
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import SCHEMAS
from hirestack.sources.sinks import current_path
from tests.compare import assert_same_rows


def test_merge_duplicate_customers(spark, sf_dir, duck):
    df = merges.merge_duplicate_customers(spark, sf_dir)
    assert df.count() > 0
    assert_same_rows(df, duck, merges.MERGE_DUPLICATE_CUSTOMERS_SQL)
    folder, before = current_path(spark, "tables_after_merge"), Tables(spark, sf_dir)
    after = Tables(spark, None, {n: spark.read.parquet(f"{folder}/{n}") for n in ["customer_profiles", *merges.MOVED_TABLES]})
    for name in merges.MOVED_TABLES:
        assert after.get(name).drop("customer_id", "updated_at").exceptAll(before.get(name).drop("customer_id", "updated_at")).isEmpty()
        assert after.get(name).join(df, "customer_id", "left_semi").isEmpty()
    assert after.customer_profiles.join(df, "customer_id", "left_semi").where("deleted_at IS NULL").isEmpty()
    again = merges.merge_duplicate_customers(spark, after)
    assert again.where("bookings_moved + payments_moved + reviews_moved > 0").isEmpty()


def test_a_series_of_line_changes_gives_the_totals_of_all_lines(spark):
    start, at = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1)
    line = lambda i, booking, total: {"line_id": i, "booking_id": booking, "line_total": D(total), "updated_at": start}
    booking = lambda i: {"booking_id": i, "vat_rate": D("15.00"), "deposit_paid": D(1), "subtotal": D(99), "total_amount": D(99), "updated_at": start}
    bookings = spark.createDataFrame([booking(i) for i in (1, 2, 3)], SCHEMAS["bookings"])
    lines = spark.createDataFrame([line(1, 1, 10), line(1, 1, 10), line(2, 1, 5), line(3, 2, 7), line(4, 3, 8)], SCHEMAS["booking_line_items"])
    changes = spark.createDataFrame([
        line(1, 1, 20) | {"op": "update"}, line(2, 1, 5) | {"op": "delete"}, line(2, 1, 5) | {"op": "delete"}, line(5, 1, 3) | {"op": "insert"},
        line(3, 1, 7) | {"op": "update"}, line(8, 9, 1) | {"op": "insert"}, line(7, 3, 1) | {"op": "update"}], SCHEMAS["booking_line_items"] + ", op STRING")
    for _ in range(2):  # a second time changes nothing
        rows = {r.booking_id: (r.changes, r.subtotal, r.vat_amount, r.total_amount, r.balance_due)
                for r in line_items.apply_line_item_changes(spark, bookings, lines, changes, at).collect()}
        folder = current_path(spark, "tables_after_line_changes")
        bookings, lines = spark.read.parquet(f"{folder}/bookings"), spark.read.parquet(f"{folder}/booking_line_items")
        assert rows[1][1:] == (D(30), D("4.50"), D("34.50"), D("33.50")) and rows[3][:2] == (1, D(8)) and 9 not in rows
        assert {r.line_id: r.updated_at for r in lines.collect()} == {1: at, 3: at, 4: start, 5: start, 8: start}
    assert rows[1][0] == 4
    assert {r.booking_id: (r.subtotal, r.updated_at) for r in bookings.collect()} == {1: (D(30), at), 2: (D(0), at), 3: (D(8), at)}


def test_bundles_equal_all_subsets_counted(spark, sf_dir):
    baskets = [set(r["items"]) for r in bundles.hired_types(Tables(spark, sf_dir)).collect()]
    for share in (0.01, 0.002):
        types = sorted(set().union(*baskets))
        counts = {s: sum(set(s) <= b for b in baskets) for n in (2, 3, 4) for s in combinations(types, n)}
        found = {tuple(r.types): r for r in bundles.bundle_suggestions(spark, sf_dir, share).collect()}
        assert {s: r.bookings for s, r in found.items() if len(s) <= 4} == {s: n for s, n in counts.items() if n >= share * len(baskets)}
        for types_, row in found.items():
            expected = 1.0
            for name in types_:
                expected *= sum(name in b for b in baskets) / len(baskets)
            assert abs(row.lift - row.share / expected) < 1e-9 * row.lift
    assert bundles.bundle_suggestions(spark, Tables.of(spark, **{n: spark.createDataFrame([], SCHEMAS[n]) for n in ("bookings", "equipment", "booking_line_items")})).isEmpty()
