"""Deleting customers, equipment, bookings and master records with all that hangs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.operators.deletes import Deletion, Reference
from hirestack.operators.quality import union_all
from hirestack.sources.catalog import tables_of
from hirestack.sources.schema import PRIMARY_KEYS
from hirestack.sources.sinks import publish, publish_set

# What becomes of a row when the row it names is deleted. notifications.booking_id is a plain number and stays.
RECORD_REFERENCES = [
    Reference("payments", "booking_id", "bookings", "restrict"),
    Reference("payments", "customer_id", "customer_profiles", "restrict"),
    Reference("invoices", "booking_id", "bookings", "restrict"),
    Reference("invoices", "customer_id", "customer_profiles", "restrict"),
    Reference("bookings", "customer_id", "customer_profiles", "restrict"),
    Reference("quotations", "customer_id", "customer_profiles", "restrict"),
    Reference("booking_line_items", "equipment_id", "equipment", "restrict"),
    Reference("booking_line_items", "booking_id", "bookings", "cascade"),
    Reference("booking_changes", "booking_id", "bookings", "cascade"),
    Reference("reviews", "booking_id", "bookings", "cascade"),
    Reference("reviews", "customer_id", "customer_profiles", "cascade"),
    Reference("maintenance_tickets", "equipment_id", "equipment", "cascade"),
    Reference("notifications", "user_id", "customer_profiles", "cascade"),
    Reference("booking_changes", "changed_by", "customer_profiles", "set_null"),
    Reference("quotations", "booking_id", "bookings", "set_null"),
]
MASTER_REFERENCES = [
    Reference("inventory_movements", "item_id", "inventory_items", "restrict"),
    Reference("operator_positions", "operator_id", "operator_profiles", "cascade"),
    *(Reference(table, "region_id", "regions", "set_null") for table in (
        "operator_profiles", "customer_profiles", "equipment", "bookings", "inventory_items", "inventory_movements", "maintenance_tickets")),
    Reference("bookings", "assigned_operator_id", "operator_profiles", "set_null"),
    Reference("inventory_movements", "performed_by", "operator_profiles", "set_null"),
    Reference("reviews", "operator_id", "operator_profiles", "set_null"),
]


def _requests(t, conditions: dict[str, str]) -> DataFrame:
    """(table_name, row_key) of the rows that meet their table's SQL condition."""
    return union_all([
        t.get(table).where(condition).select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"))
        for table, condition in conditions.items()])


def _delete(t, references: list[Reference], requests: DataFrame, write: bool, name: str) -> DataFrame:
    names = sorted({n for r in references for n in (r.child, r.parent)})
    deletion = Deletion({n: t.get(n) for n in names}, PRIMARY_KEYS, references, requests)
    if not write:
        return deletion.report()
    publish_set(t.spark, {n: deletion.remaining(n) for n in names}, "tables_after_delete", name)
    return publish(deletion.report(), "quality", name)


def delete_records(spark: SparkSession, source, requests: DataFrame | None = None, write: bool = True) -> DataFrame:
    """Delete customers, equipment, bookings or rows that belong to them, and report every affected row.

    ``requests`` holds (table_name, row_key); by default all bookings, customers and equipment marked as deleted. Payments and
    invoices protect their booking and customer, bookings and quotations their customer, line items their equipment. Publishes all
    tables as they stand afterwards as one set.
    """
    t = tables_of(spark, source)
    if requests is None:
        requests = _requests(t, dict.fromkeys(("bookings", "customer_profiles", "equipment"), "deleted_at IS NOT NULL"))
    return _delete(t, RECORD_REFERENCES, requests, write, "records")


def delete_master_records(spark: SparkSession, source, requests: DataFrame | None = None, write: bool = True) -> DataFrame:
    """Delete regions, operators, stock items or stock movements, and report every affected row.

    ``requests`` holds (table_name, row_key); by default inactive regions and stock items, and casual operators. A stock item stays
    while a movement of it stays, an operator's positions go along, and all other references are cleared. Publishes all tables as they
    stand afterwards as one set.
    """
    t = tables_of(spark, source)
    if requests is None:
        requests = _requests(t, {"regions": "NOT is_active", "inventory_items": "NOT is_active", "operator_profiles": "employment_type = 'casual'"})
    return _delete(t, MASTER_REFERENCES, requests, write, "master_records")


DELETE_RECORDS_SQL = """
WITH paid AS (SELECT booking_id FROM payments UNION SELECT booking_id FROM invoices),
b AS (SELECT booking_id FROM bookings WHERE deleted_at IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM paid WHERE booking_id IS NOT NULL)),
busy AS (SELECT customer_id FROM payments UNION SELECT customer_id FROM invoices UNION SELECT customer_id FROM quotations
         UNION SELECT customer_id FROM bookings WHERE booking_id NOT IN (SELECT * FROM b)),
c AS (SELECT customer_id FROM customer_profiles WHERE deleted_at IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM busy WHERE customer_id IS NOT NULL)),
hired AS (SELECT equipment_id FROM booking_line_items WHERE equipment_id IS NOT NULL AND booking_id NOT IN (SELECT * FROM b)),
e AS (SELECT equipment_id FROM equipment WHERE deleted_at IS NOT NULL AND equipment_id NOT IN (SELECT * FROM hired))
SELECT 'bookings' AS table_name, booking_id AS row_key, CASE WHEN booking_id IN (SELECT * FROM b) THEN 'deleted' ELSE 'blocked' END AS action
FROM bookings WHERE deleted_at IS NOT NULL
UNION SELECT 'customer_profiles', customer_id, CASE WHEN customer_id IN (SELECT * FROM c) THEN 'deleted' ELSE 'blocked' END
FROM customer_profiles WHERE deleted_at IS NOT NULL
UNION SELECT 'equipment', equipment_id, CASE WHEN equipment_id IN (SELECT * FROM e) THEN 'deleted' ELSE 'blocked' END
FROM equipment WHERE deleted_at IS NOT NULL
UNION SELECT 'booking_line_items', line_id, 'deleted' FROM booking_line_items WHERE booking_id IN (SELECT * FROM b)
UNION SELECT 'booking_changes', change_id, 'deleted' FROM booking_changes WHERE booking_id IN (SELECT * FROM b)
UNION SELECT 'reviews', review_id, 'deleted' FROM reviews WHERE booking_id IN (SELECT * FROM b) OR customer_id IN (SELECT * FROM c)
UNION SELECT 'maintenance_tickets', ticket_id, 'deleted' FROM maintenance_tickets WHERE equipment_id IN (SELECT * FROM e)
UNION SELECT 'notifications', notification_id, 'deleted' FROM notifications WHERE user_id IN (SELECT * FROM c)
UNION SELECT 'booking_changes', change_id, 'cleared' FROM booking_changes
WHERE changed_by IN (SELECT * FROM c) AND booking_id NOT IN (SELECT * FROM b)
UNION SELECT 'quotations', quotation_id, 'cleared' FROM quotations WHERE booking_id IN (SELECT * FROM b)
"""

DELETE_MASTER_RECORDS_SQL = """
WITH r AS (SELECT region_id FROM regions WHERE NOT is_active),
o AS (SELECT operator_id FROM operator_profiles WHERE employment_type = 'casual'),
i AS (SELECT item_id FROM inventory_items WHERE NOT is_active AND item_id NOT IN (SELECT item_id FROM inventory_movements WHERE item_id IS NOT NULL))
SELECT 'regions' AS table_name, region_id AS row_key, 'deleted' AS action FROM r
UNION SELECT 'operator_profiles', operator_id, 'deleted' FROM o
UNION SELECT 'inventory_items', item_id, CASE WHEN item_id IN (SELECT * FROM i) THEN 'deleted' ELSE 'blocked' END FROM inventory_items WHERE NOT is_active
UNION SELECT 'operator_positions', position_id, 'deleted' FROM operator_positions WHERE operator_id IN (SELECT * FROM o)
UNION SELECT 'operator_profiles', operator_id, 'cleared' FROM operator_profiles WHERE region_id IN (SELECT * FROM r) AND operator_id NOT IN (SELECT * FROM o)
UNION SELECT 'inventory_items', item_id, 'cleared' FROM inventory_items WHERE region_id IN (SELECT * FROM r) AND item_id NOT IN (SELECT * FROM i)
UNION SELECT 'customer_profiles', customer_id, 'cleared' FROM customer_profiles WHERE region_id IN (SELECT * FROM r)
UNION SELECT 'equipment', equipment_id, 'cleared' FROM equipment WHERE region_id IN (SELECT * FROM r)
UNION SELECT 'maintenance_tickets', ticket_id, 'cleared' FROM maintenance_tickets WHERE region_id IN (SELECT * FROM r)
UNION SELECT 'bookings', booking_id, 'cleared' FROM bookings WHERE region_id IN (SELECT * FROM r) OR assigned_operator_id IN (SELECT * FROM o)
UNION SELECT 'inventory_movements', movement_id, 'cleared' FROM inventory_movements WHERE region_id IN (SELECT * FROM r) OR performed_by IN (SELECT * FROM o)
UNION SELECT 'reviews', review_id, 'cleared' FROM reviews WHERE operator_id IN (SELECT * FROM o)
"""
