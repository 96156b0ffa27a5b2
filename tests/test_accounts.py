"""Ledger, statements, profitability, search and published reports, on rows made up for the test and over whole tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hirestack.plans import accounts, refresh, search
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import SCHEMAS
from hirestack.sources.sinks import current_path

AT = dt.datetime(2025, 3, 1, 12)


def frames(spark, **rows):
    return Tables.of(spark, **{name: spark.createDataFrame(table, SCHEMAS[name]) for name, table in rows.items()})


def payment(key, amount, **values):
    return {"payment_id": key, "booking_id": 1, "customer_id": 7, "is_confirmed": True, "currency": " zar", "payment_type": "deposit",
            "amount": D(amount), "created_at": AT, **values}


def test_ledger_posts_each_amount_once(spark):
    t = frames(
        spark,
        bookings=[{"booking_id": 1, "region_id": 4}],
        payments=[payment(1, "10"), payment(2, "-3", booking_id=99), payment(3, "0"), payment(4, "5", is_confirmed=False)],
        maintenance_tickets=[{"ticket_id": 1, "region_id": 5, "labour_cost": D(2), "parts_cost": D("0.50"), "created_at": AT},
                             {"ticket_id": 2, "labour_cost": D(0), "parts_cost": D(0), "created_at": AT}])
    for _ in range(2):
        rows = accounts.post_general_ledger(spark, t).orderBy("reference_type", "reference_id").collect()
        assert [(r.reference_type, r.reference_id, r.region_id, r.currency, r.amount, r.is_income) for r in rows] == [
            ("maintenance_ticket", 1, 5, "ZAR", D("2.50"), False), ("payment", 1, 4, "ZAR", D(10), True), ("payment", 2, None, "ZAR", D(-3), True)]


def test_statement_orders_equal_times(spark):
    t = frames(spark, invoices=[{"invoice_id": i, "customer_id": 7, "total_amount": D(100), "created_at": at} for i, at in ((1, AT), (2, AT - dt.timedelta(2)))],
               payments=[payment(1, "30"), payment(2, "-5", confirmed_at=AT + dt.timedelta(1)), payment(3, "9", currency="USD")])
    rows = accounts.customer_account_statement(spark, t).orderBy("entry_at", "entry_type", "entry_id").collect()
    assert [(r.entry_type, r.entry_id, r.balance) for r in rows] == [("invoice", 2, D(100)), ("invoice", 1, D(200)), ("payment", 1, D(170)), ("payment", 2, D(175))]


def test_statement_of_all_customers_adds_up(spark, sf_dir):
    balance = defaultdict(D)
    rows = accounts.customer_account_statement(spark, sf_dir).orderBy("customer_id", "entry_at", "entry_type", "entry_id").collect()
    assert rows
    for row in rows:
        balance[row.customer_id] += row.amount
        assert row.balance == balance[row.customer_id]


def test_profit_counts_lines_and_tickets_once(spark):
    line = {"booking_id": 1, "equipment_id": 1, "line_total": D(50)}
    t = frames(
        spark,
        equipment=[{"equipment_id": i, "category_type": "slide"} for i in (1, 2, 3)],
        bookings=[{"booking_id": 1, "status": "completed"}, {"booking_id": 2, "status": "completed", "deleted_at": AT}],
        booking_line_items=[{"line_id": 1, **line}, {"line_id": 1, **line}, {"line_id": 2, **line}, {"line_id": 3, **line, "booking_id": 2}],
        maintenance_tickets=[{"ticket_id": i, "equipment_id": 1, "labour_cost": D(10), "parts_cost": D(5)} for i in (1, 2, 3)])
    rows = accounts.equipment_profitability(spark, t).orderBy("equipment_id").collect()
    assert [(r.revenue, r.maintenance_cost, r.profit, r.profit_rank) for r in rows] == [(D(100), D(45), D(55), 1), (D(0), D(0), D(0), 2), (D(0), D(0), D(0), 2)]


def test_search_covers_all_three_texts(spark):
    t = frames(spark, equipment=[{"equipment_id": 1, "name": "Jungle Bouncer"}, {"equipment_id": 2, "name": None}], bookings=[{"booking_id": 1, "delivery_address": "bouncer, JUNGLE!"}],
               inventory_items=[{"item_id": 1, "name": "Rope"}, {"item_id": 2, "name": "Jungle net"}])
    rows = search.fuzzy_text_search(spark, t, " jungle bouncer ").collect()
    assert [(r.source, r.id) for r in rows] == [("booking", 1), ("equipment", 1), ("inventory_item", 2)]
    assert rows[0].similarity == 1.0
    assert search.fuzzy_text_search(spark, t, "?!").collect() == []


def test_reports_are_published_as_one_set(spark, sf_dir):
    first = refresh.publish_reports(spark, sf_dir)
    folder = current_path(spark, "reports")
    assert first.count() == 6
    refresh.publish_reports(spark, sf_dir, dt.date(1990, 1, 1))
    assert current_path(spark, "reports") != folder
    for row in first.collect():
        assert spark.read.parquet(f"{folder}/{row.report}").count() == row.row_count
    assert spark.read.parquet(f"{current_path(spark, 'reports')}/today_bookings").count() == 0
