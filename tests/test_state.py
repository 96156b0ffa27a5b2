"""Derived-state jobs against SQL (recursive SQL for the ordered folds)."""

import datetime as dt

from hirestack.plans import state
from hirestack.session import source_key
from hirestack.sources.schema import SCHEMAS
from hirestack.sources.sinks import published
from tests.compare import assert_same_rows


def test_booking_status_history(spark, sf_dir, duck):
    df = state.booking_status_history(spark, sf_dir)
    assert_same_rows(df, duck, state.BOOKING_STATUS_HISTORY_SQL)
    # appending again adds nothing
    state.booking_status_history(spark, sf_dir)
    hist = published(spark, "history", "booking_status_history", source_key(sf_dir))
    assert hist.count() == df.count() == hist.select("change_id").distinct().count()


def test_late_change_corrects_stored_history(spark, tmp_path):
    def arrive(*changes):
        rows = [{"booking_id": b, "change_id": i, "status": status, "changed_at": dt.datetime(2025, 1, i)} for b, i, status in changes]
        spark.createDataFrame(rows, SCHEMAS["booking_changes"]).write.mode("overwrite").parquet(f"{tmp_path}/booking_changes.parquet")
        state.booking_status_history(spark, str(tmp_path))
        stored = published(spark, "history", "booking_status_history", source_key(str(tmp_path))).orderBy("change_id")
        return [(r.change_id, r.old_status, r.new_status) for r in stored.collect()]

    other = (2, 8, "new_lead"), (2, 9, "cancelled")
    assert arrive((1, 1, "new_lead"), (1, 3, "confirmed"), *other) == [(3, "new_lead", "confirmed"), (9, "new_lead", "cancelled")]
    assert arrive((1, 1, "new_lead"), (1, 2, "quote_sent"), (1, 3, "confirmed")) == [
        (2, "new_lead", "quote_sent"), (3, "quote_sent", "confirmed"), (9, "new_lead", "cancelled")]


def test_booking_status_dwell(spark, sf_dir, duck):
    assert_same_rows(state.booking_status_dwell(spark, sf_dir), duck, state.BOOKING_STATUS_DWELL_SQL)


def test_booking_totals_refresh(spark, sf_dir, duck):
    df = state.booking_totals_refresh(spark, sf_dir)
    assert_same_rows(df, duck, state.BOOKING_TOTALS_REFRESH_SQL)


def test_bookings_apply_change_feed(spark, sf_dir, duck):
    assert_same_rows(state.bookings_apply_change_feed(spark, sf_dir), duck, state.BOOKINGS_APPLY_CHANGE_FEED_SQL)


def test_customer_stats_refresh(spark, sf_dir, duck):
    assert_same_rows(state.customer_stats_refresh(spark, sf_dir), duck, state.CUSTOMER_STATS_REFRESH_SQL)


def test_customer_loyalty_nightly(spark, sf_dir, duck):
    assert_same_rows(state.customer_loyalty_nightly(spark, sf_dir), duck, state.CUSTOMER_LOYALTY_NIGHTLY_SQL)


def test_operator_rating_refresh(spark, sf_dir, duck):
    assert_same_rows(state.operator_rating_refresh(spark, sf_dir), duck, state.OPERATOR_RATING_REFRESH_SQL)


def test_stock_ledger_running(spark, sf_dir, duck):
    assert_same_rows(state.stock_ledger_running(spark, sf_dir), duck, state.STOCK_LEDGER_RUNNING_SQL)


def test_stock_ledger_final(spark, sf_dir, duck):
    assert_same_rows(state.stock_ledger_final(spark, sf_dir), duck, state.STOCK_LEDGER_FINAL_SQL)


def test_equipment_status_sync(spark, sf_dir, duck):
    assert_same_rows(state.equipment_status_sync(spark, sf_dir), duck, state.EQUIPMENT_STATUS_SQL)
