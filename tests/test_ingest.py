"""Ingest: default fill keeps explicit NULLs, validation against SQL, slug lookup."""

import datetime as dt

from hirestack.sources import ingest
from hirestack.sources.schema import columns
from tests.compare import assert_same_rows

LOAD = dt.datetime(2026, 1, 1)


def test_fill_defaults_absent_vs_explicit_null(spark):
    rows = [(1, "JZ-1", 5, None), (2, "JZ-2", 6, "confirmed")]
    df = spark.createDataFrame(rows, "booking_id long, booking_number string, customer_id long, status string")
    out = ingest.fill_defaults(df, "bookings", LOAD)
    assert out.columns == columns("bookings")
    got = {r.booking_id: r for r in out.collect()}
    assert got[1].status is None  # explicit NULL stays
    assert got[2].status == "confirmed"
    assert got[1].payment_status == "unpaid" and str(got[1].vat_rate) == "15.00"
    assert got[1].created_at == LOAD and got[1].delivery_notes is None


def test_ingest_bookings_validated(spark, sf_dir, duck):
    df = ingest.ingest_bookings_validated(spark, sf_dir)
    assert_same_rows(df, duck, ingest.INGEST_BOOKINGS_VALIDATED_SQL)
    assert df.where("reject_reason IS NOT NULL").count() > 0


def test_resolve_slugs(spark):
    regions = spark.createDataFrame([(1, "cape_town"), (2, "durban"), (3, "Durban ")], "region_id long, slug string")
    staged = spark.createDataFrame([(10, " CAPE_TOWN "), (11, "DURBAN"), (12, None), (13, "nowhere")],
                                   "equipment_id long, region_slug string")
    got = {r.equipment_id: r.region_id for r in ingest.resolve_slugs(staged, regions).collect()}
    assert got == {10: 1, 11: 2, 12: None, 13: None}
