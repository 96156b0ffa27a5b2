"""The nightly chain runs every step and its booking table reflects the feed."""

from hirestack.plans import refresh, state
from hirestack.sources.sinks import published


def test_refresh_all_derived(spark, sf_dir):
    steps = refresh.refresh_all_derived(spark, sf_dir).collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert all(s.row_count >= 0 for s in steps)
    applied = published(spark, "nightly", "bookings")
    merged = state.bookings_apply_change_feed(spark, sf_dir, write=False).where("booking_number IS NOT NULL")
    a = {r.booking_id: (r.status, r.payment_status) for r in applied.select("booking_id", "status", "payment_status").collect()}
    m = {r.booking_id: (r.status, r.payment_status) for r in merged.collect()}
    assert a == m


def test_audit_trail(spark, sf_dir):
    from hirestack.plans import audit
    from hirestack.sources.catalog import Tables
    trail = audit.audit_trail(spark, sf_dir, "booking", 1).collect()
    feed = spark.read.parquet(f"{sf_dir}/booking_changes.parquet").where("booking_id = 1").dropDuplicates(["change_id"])
    assert len(trail) == feed.count()
    assert [r.created_at for r in trail] == sorted((r.created_at for r in trail), reverse=True)
    per_day = audit.actions_per_type_day(Tables(spark, sf_dir))
    total = per_day.agg({"actions": "sum"}).first()[0]
    assert total == audit.audit_log(Tables(spark, sf_dir)).count()
