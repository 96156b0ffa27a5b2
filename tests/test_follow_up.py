"""Work lists on rows made up for the test, and over the whole tables."""

import datetime as dt
from decimal import Decimal as D

from hirestack.plans import follow_up
from hirestack.sources.catalog import Tables
from hirestack.sources.schema import SCHEMAS

DAY = dt.date(2025, 6, 14)


def frames(spark, **rows):
    return Tables.of(spark, **{name: spark.createDataFrame(table, SCHEMAS[name]) for name, table in rows.items()})


def test_balances_and_quotes(spark):
    old = {"status": "completed", "event_date": DAY - dt.timedelta(3), "balance_due": D("5.00")}
    rows = [{"booking_id": 1, **old}, {"booking_id": 2, **old, "payment_status": "fully_paid"}, {"booking_id": 3, **old, "status": "cancelled"},
            {"booking_id": 4, **old, "event_date": DAY}, {"booking_id": 5, "status": "quote_sent", "event_date": DAY - dt.timedelta(1)}]
    t = frames(spark, bookings=rows)
    assert [(r.booking_id, r.days_overdue) for r in follow_up.overdue_balances(spark, t, DAY).collect()] == [(1, 3)]
    assert [(r.booking_id, r.days_to_event) for r in follow_up.quoted_bookings_to_follow_up(spark, t, DAY).collect()] == [(5, -1)]


def test_invoices_quotations_and_tickets(spark):
    t = frames(
        spark,
        invoices=[{"invoice_id": i, "is_paid": paid, "due_date": due} for i, paid, due in ((1, False, DAY - dt.timedelta(9)), (2, True, DAY - dt.timedelta(9)), (3, False, None), (4, False, DAY))],
        quotations=[{"quotation_id": i, "is_accepted": accepted, "valid_until": DAY - dt.timedelta(i)} for i, accepted in ((0, None), (1, None), (2, True), (3, False))],
        maintenance_tickets=[{"ticket_id": i, "equipment_id": 1, "status": status, "priority": p, "labour_cost": D("10.00"), "parts_cost": D("2.50")}
                             for i, status, p in ((1, "open", 3), (2, "awaiting_parts", 1), (3, "completed", 1), (4, "cancelled", 1))],
    )
    assert [(r.invoice_id, r.days_overdue) for r in follow_up.overdue_invoices(spark, t, DAY).collect()] == [(1, 9)]
    assert [(r.quotation_id, r.expired) for r in follow_up.open_quotations(spark, t, DAY).collect()] == [(1, True), (0, False)]
    assert [r.ticket_id for r in follow_up.maintenance_queue(spark, t).collect()] == [2, 1]
    assert [(r.tickets, r.total_cost) for r in follow_up.maintenance_cost_per_equipment(spark, t).collect()] == [(3, D("37.50"))]


def test_notifications(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [{"notification_id": i, "user_id": 1, "is_read": i == 3, "is_sent": i > 1, "created_at": at + dt.timedelta(hours=i)} for i in (0, 1, 2, 3, 2)]
    t = frames(spark, notifications=rows)
    assert sorted(r.notification_id for r in follow_up.unread_notifications_per_user(spark, t, 2).collect()) == [1, 2]
    assert [r.notification_id for r in follow_up.unsent_notification_queue(spark, t).collect()] == [0, 1]
