"""A sheet of orders becomes bookings and line items once, and what can't be loaded is told."""

import datetime as dt
from decimal import Decimal as D

from hirestack.plans.booking_sheet import import_booking_sheet
from hirestack.sources.catalog import Tables
from hirestack.sources.sinks import all_published

AT = dt.datetime(2026, 1, 5)
TABLES = ["orders", "rejected", "bookings", "booking_line_items"]
SHEET = "order_no long, customer_email string, region_slug string, asset_id string, line_total decimal(12,2), deposit_paid decimal(12,2), status string"
# Made up for the test: order 3 names no known customer, order 4 an unknown item, and one row has no order number.
ROWS = [
    (1, " ANNA@x.org ", "cape", "JC-1", D(100), D(15), "confirmed"),
    (1, " ANNA@x.org ", "cape", "jc-2 ", D(50), D(15), "confirmed"),
    (1, " ANNA@x.org ", "cape", "jc-2 ", D(50), D(15), "confirmed"),
    (2, "Jose\u0301@x.org", None, "JC-1", D(10), None, None),
    (3, "new@x.org", "cape", "JC-1", D(7), None, "confirmed"),
    (4, "anna@x.org", "nowhere", "JC-1", D(7), None, "confirmed"),
    (4, "anna@x.org", "nowhere", None, D(8), None, "confirmed"),
    (5, "", "", "", D(9), None, "confirmed"),
    (None, "anna@x.org", "cape", "JC-1", D(9), None, "confirmed"),
]


def tables(spark, *customers):
    return Tables.of(
        spark,
        customer_profiles=spark.createDataFrame([*customers, (12, "anna@x.org"), (11, "Anna@X.org"), (13, "jos\u00e9@x.org"), (9, ""), (8, None)], "customer_id long, email string"),
        regions=spark.createDataFrame([(1, "Cape"), (2, None)], "region_id long, slug string"),
        equipment=spark.createDataFrame([(21, "jc-1"), (22, "JC-2"), (23, None), (24, " ")], "equipment_id long, asset_id string"),
        bookings=spark.createDataFrame([(700,)], "booking_id long"),
        booking_line_items=spark.createDataFrame([], "line_id long"),
    )


def stored(spark, name):
    return {table: df.collect() for table, df in all_published(spark, TABLES, "booking_sheets", name).items()}


def test_orders_are_loaded_whole_and_once(spark):
    sheet = spark.createDataFrame(ROWS, SHEET)
    found = {r.order_no: tuple(r)[1:] for r in import_booking_sheet(sheet, tables(spark), "once", AT).collect()}
    assert found == {
        1: (11, 1, 3, D(200), None), 2: (13, None, 1, D(10), None), 3: (None, 1, 1, D(7), "unknown_customer"), 4: (11, None, 2, D(15), "unknown_equipment"),
        5: (None, None, 1, D(9), "unknown_customer"), None: (11, 1, 1, D(9), "missing_order_no"),
    }
    first = stored(spark, "once")
    bookings = {r.booking_id: r for r in first["bookings"]}
    assert sorted(bookings) == [701, 702] and {r.order_no: r.booking_id for r in first["orders"]} == {1: 701, 2: 702}
    assert (bookings[701].subtotal, bookings[701].vat_amount, bookings[701].total_amount, bookings[701].balance_due) == (D(200), D(30), D(230), D(215))
    assert sorted((r.booking_id, r.equipment_id) for r in first["booking_line_items"]) == [(701, 21), (701, 22), (701, 22), (702, 21)]
    assert len({r.line_id for r in first["booking_line_items"]}) == 4
    assert len(first["rejected"]) == 4

    import_booking_sheet(sheet.orderBy("line_total"), tables(spark), "once", AT)
    assert {k: len(v) for k, v in stored(spark, "once").items()} == {k: len(v) for k, v in first.items()}

    import_booking_sheet(sheet, tables(spark, (14, "new@x.org")), "once", AT)  # the customer of order 3 is known now
    later = stored(spark, "once")
    assert sorted(r.booking_id for r in later["bookings"]) == [701, 702, 703]
    assert {r.order_no for r in later["orders"]} == {1, 2, 3} and len(later["booking_line_items"]) == 5


def test_an_empty_sheet_loads_nothing(spark):
    assert import_booking_sheet(spark.createDataFrame([], SHEET), tables(spark), "empty", AT).isEmpty()
    assert not any(stored(spark, "empty").values())
