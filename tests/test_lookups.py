"""Lookups and dashboards against SQL over the same tables."""

import pytest

from hirestack.plans import lookups as lk
from hirestack.sources.catalog import Tables
from tests.compare import assert_same_rows


def test_active_bookings_per_operator(spark, sf_dir, duck):
    assert_same_rows(lk.active_bookings_per_operator(spark, sf_dir), duck, lk.ACTIVE_BOOKINGS_PER_OPERATOR_SQL)


def test_address_substring_search(spark, sf_dir, duck):
    df = lk.address_substring_search(spark, sf_dir)
    assert df.count() > 0
    assert_same_rows(df, duck, lk.ADDRESS_SUBSTRING_SEARCH_SQL.format(needle=lk.DEFAULT_NEEDLE))
    upper = lk.address_substring_search(spark, sf_dir, needle=lk.DEFAULT_NEEDLE.upper())
    assert upper.count() == df.count()


def test_address_search_rejects_empty(spark, sf_dir):
    with pytest.raises(ValueError):
        lk.address_substring_search(spark, sf_dir, needle="")


def _tags_sql(tags):
    return "[" + ", ".join(f"'{t}'" for t in sorted(set(tags))) + "]::VARCHAR[]"


def test_equipment_tag_search_all(spark, sf_dir, duck):
    df = lk.equipment_tag_search(spark, sf_dir)
    assert_same_rows(df, duck, lk.EQUIPMENT_TAG_SEARCH_SQL.format(tags=_tags_sql(lk.DEFAULT_TAGS)))


def test_equipment_tag_search_any(spark, sf_dir):
    any_rows = {r.equipment_id: r.matched for r in lk.equipment_tag_search(spark, sf_dir, mode="any").collect()}
    all_rows = {r.equipment_id for r in lk.equipment_tag_search(spark, sf_dir, mode="all").collect()}
    assert all_rows <= set(any_rows)
    assert all(1 <= m <= 2 for m in any_rows.values())
    assert lk.equipment_tag_search(spark, sf_dir, tags=[], mode="any").count() == 0
    tagged = Tables(spark, sf_dir).equipment.where("tags IS NOT NULL").count()
    assert lk.equipment_tag_search(spark, sf_dir, tags=[]).count() == tagged  # empty lists too


def test_top_customers_by_spend(spark, sf_dir, duck):
    assert_same_rows(lk.top_customers_by_spend(spark, sf_dir), duck, lk.TOP_CUSTOMERS_BY_SPEND_SQL.format(k=100))


def test_recent_customers(spark, sf_dir, duck):
    assert_same_rows(lk.recent_customers(spark, sf_dir), duck, lk.RECENT_CUSTOMERS_SQL.format(k=50))


def test_customers_per_tier(spark, sf_dir, duck):
    df = lk.customers_per_tier(spark, sf_dir)
    assert_same_rows(df, duck, lk.CUSTOMERS_PER_TIER_SQL, ordered_by=["tier_order"])


def test_recent_public_reviews(spark, sf_dir, duck):
    assert_same_rows(lk.recent_public_reviews(spark, sf_dir), duck, lk.RECENT_PUBLIC_REVIEWS_SQL.format(k=20),
                     ordered_by=["rank"])


def test_rating_distribution(spark, sf_dir, duck):
    assert_same_rows(lk.rating_distribution(spark, sf_dir), duck, lk.RATING_DISTRIBUTION_SQL)


def test_bookings_by_date_region_status(spark, sf_dir, duck):
    assert_same_rows(lk.bookings_by_date_region_status(spark, sf_dir), duck, lk.BOOKINGS_BY_DATE_REGION_STATUS_SQL)


def test_bookings_by_source_payment(spark, sf_dir, duck):
    assert_same_rows(lk.bookings_by_source_payment(spark, sf_dir), duck, lk.BOOKINGS_BY_SOURCE_PAYMENT_SQL)


def test_confirmed_payments_by_period(spark, sf_dir, duck):
    assert_same_rows(lk.confirmed_payments_by_period(spark, sf_dir), duck, lk.CONFIRMED_PAYMENTS_BY_PERIOD_SQL)


def test_inventory_movement_summary(spark, sf_dir, duck):
    assert_same_rows(lk.inventory_movement_summary(spark, sf_dir), duck, lk.INVENTORY_MOVEMENT_SUMMARY_SQL)


def test_movements_by_booking(spark, sf_dir, duck):
    assert_same_rows(lk.movements_by_booking(spark, sf_dir), duck, lk.MOVEMENTS_BY_BOOKING_SQL)


def test_channel_opt_in(spark, sf_dir, duck):
    df = lk.channel_opt_in(spark, sf_dir)
    assert_same_rows(df, duck, lk.CHANNEL_OPT_IN_SQL)
    live = spark.read.parquet(f"{sf_dir}/customer_profiles.parquet").where("deleted_at IS NULL").count()
    assert all(r.opted_in + r.opted_out + r.unknown == live for r in df.collect())


def test_payment_reconciliation(spark, sf_dir, duck):
    assert_same_rows(lk.payment_reconciliation(spark, sf_dir), duck, lk.PAYMENT_RECONCILIATION_SQL)


def test_late_arrival_report(spark, sf_dir, duck):
    assert_same_rows(lk.late_arrival_report(spark, sf_dir), duck, lk.LATE_ARRIVAL_REPORT_SQL)
