"""Declared schemas of the rental-operations tables.

Every table is read with its schema stated, never inferred, so a file whose
columns drift fails at the scan instead of producing wrong numbers later.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "regions": (
        "region_id BIGINT, name STRING, slug STRING, province STRING, city STRING, "
        "latitude DECIMAL(10,7), longitude DECIMAL(10,7), is_active BOOLEAN, created_at TIMESTAMP"
    ),
    "operator_profiles": (
        "operator_id BIGINT, employee_number STRING, first_name STRING, last_name STRING, region_id BIGINT, "
        "current_status STRING, employment_type STRING, date_hired DATE, license_expiry DATE, "
        "average_rating DECIMAL(3,2), total_deliveries INT, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "customer_profiles": (
        "customer_id BIGINT, email STRING, first_name STRING, last_name STRING, phone STRING, region_id BIGINT, "
        "suburb STRING, city STRING, loyalty_tier STRING, total_bookings INT, total_spent DECIMAL(12,2), "
        "average_spend DECIMAL(12,2), last_booking_at TIMESTAMP, marketing_consent BOOLEAN, "
        "notification_prefs STRING, tags ARRAY<STRING>, source STRING, deleted_at TIMESTAMP, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "equipment": (
        "equipment_id BIGINT, asset_id STRING, category_type STRING, region_id BIGINT, name STRING, status STRING, "
        "condition STRING, daily_rate DECIMAL(10,2), deposit_amount DECIMAL(10,2), weight_kg DECIMAL(8,2), "
        "last_service_date DATE, next_service_date DATE, service_interval_days SMALLINT, tags ARRAY<STRING>, "
        "dimensions_cm STRING, deleted_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "bookings": (
        "booking_id BIGINT, booking_number STRING, customer_id BIGINT, region_id BIGINT, status STRING, "
        "payment_status STRING, event_date DATE, event_start_time STRING, event_type STRING, "
        "delivery_address STRING, delivery_suburb STRING, delivery_notes STRING, subtotal DECIMAL(12,2), "
        "discount_amount DECIMAL(12,2), delivery_fee DECIMAL(10,2), vat_rate DECIMAL(4,2), "
        "vat_amount DECIMAL(12,2), total_amount DECIMAL(12,2), deposit_paid DECIMAL(12,2), "
        "balance_due DECIMAL(12,2), assigned_operator_id BIGINT, source STRING, cancellation_reason STRING, "
        "cancelled_at TIMESTAMP, deleted_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "booking_line_items": (
        "line_id BIGINT, booking_id BIGINT, equipment_id BIGINT, quantity SMALLINT, unit_price DECIMAL(10,2), "
        "discount_pct DECIMAL(5,2), line_total DECIMAL(12,2), special_requests STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "booking_changes": (
        "change_id BIGINT, booking_id BIGINT, op STRING, status STRING, payment_status STRING, "
        "total_amount DECIMAL(12,2), changed_by BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "payments": (
        "payment_id BIGINT, booking_id BIGINT, customer_id BIGINT, payment_type STRING, method STRING, "
        "amount DECIMAL(12,2), currency STRING, reference_number STRING, gateway_response STRING, "
        "is_confirmed BOOLEAN, confirmed_at TIMESTAMP, paid_at TIMESTAMP, created_at TIMESTAMP"
    ),
    "reviews": (
        "review_id BIGINT, booking_id BIGINT, customer_id BIGINT, operator_id BIGINT, overall_rating SMALLINT, "
        "equipment_rating SMALLINT, service_rating SMALLINT, punctuality_rating SMALLINT, title STRING, "
        "body STRING, is_public BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "inventory_items": (
        "item_id BIGINT, sku STRING, name STRING, category STRING, region_id BIGINT, unit_of_measure STRING, "
        "quantity_in_stock DECIMAL(12,2), reorder_level DECIMAL(12,2), reorder_quantity DECIMAL(12,2), "
        "unit_cost DECIMAL(10,2), is_active BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "inventory_movements": (
        "movement_id BIGINT, item_id BIGINT, region_id BIGINT, movement_type STRING, quantity DECIMAL(12,2), "
        "unit_cost DECIMAL(10,2), reference_type STRING, reference_id STRING, notes STRING, "
        "performed_by BIGINT, created_at TIMESTAMP"
    ),
    "operator_positions": (
        "position_id BIGINT, operator_id BIGINT, latitude DECIMAL(10,7), longitude DECIMAL(10,7), "
        "speed_kmh DECIMAL(5,1), heading DECIMAL(5,1), accuracy_m DECIMAL(6,1), recorded_at TIMESTAMP, "
        "received_at TIMESTAMP"
    ),
    "maintenance_tickets": (
        "ticket_id BIGINT, ticket_number STRING, equipment_id BIGINT, region_id BIGINT, maintenance_type STRING, "
        "status STRING, priority SMALLINT, title STRING, scheduled_date DATE, started_at TIMESTAMP, "
        "completed_at TIMESTAMP, actual_hours DECIMAL(5,2), labour_cost DECIMAL(10,2), parts_cost DECIMAL(10,2), "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "invoices": (
        "invoice_id BIGINT, invoice_number STRING, booking_id BIGINT, customer_id BIGINT, subtotal DECIMAL(12,2), "
        "vat_amount DECIMAL(12,2), total_amount DECIMAL(12,2), is_paid BOOLEAN, due_date DATE, paid_at TIMESTAMP, "
        "sent_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "quotations": (
        "quotation_id BIGINT, quote_number STRING, booking_id BIGINT, customer_id BIGINT, subtotal DECIMAL(12,2), "
        "vat_amount DECIMAL(12,2), total_amount DECIMAL(12,2), valid_until DATE, is_accepted BOOLEAN, "
        "accepted_at TIMESTAMP, sent_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "notifications": (
        "notification_id BIGINT, user_id BIGINT, channel STRING, template_key STRING, title STRING, body STRING, "
        "is_read BOOLEAN, read_at TIMESTAMP, is_sent BOOLEAN, sent_at TIMESTAMP, failed_at TIMESTAMP, "
        "retry_count SMALLINT, booking_id BIGINT, created_at TIMESTAMP"
    ),
}

# Primary key (first column) of every table.
PRIMARY_KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}

# Append-only fact tables whose rows may be delivered twice; equal keys are copies.
COPY_PRONE: dict[str, str] = {
    "booking_line_items": "line_id",
    "booking_changes": "change_id",
    "operator_positions": "position_id",
}


def columns(table: str) -> list[str]:
    """Column names of ``table`` in declared order."""
    out = []
    depth = 0
    token = ""
    for ch in SCHEMAS[table] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token.strip().split(" ", 1)[0])
            token = ""
        else:
            token += ch
    return out
