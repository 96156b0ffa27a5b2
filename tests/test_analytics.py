"""Funnel, cohorts, approximate aggregates and keys."""

import math

from hirestack.plans import analytics as an
from hirestack.plans import keys
from tests.compare import assert_same_rows, rows_of_duck


def test_booking_funnel_by_month(spark, sf_dir, duck):
    assert_same_rows(an.booking_funnel_by_month(spark, sf_dir), duck, an.BOOKING_FUNNEL_BY_MONTH_SQL)


def test_customer_cohort_retention(spark, sf_dir, duck):
    assert_same_rows(an.customer_cohort_retention(spark, sf_dir), duck, an.CUSTOMER_COHORT_RETENTION_SQL)


def test_approx_distinct_within_bounds(spark, sf_dir, duck):
    got = {(r.region_id, r.month): (r.bookings, r.customers)
           for r in an.approx_distinct_customers_by_region_month(spark, sf_dir).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in rows_of_duck(duck, an.APPROX_DISTINCT_EXACT_SQL)}
    assert set(got) == set(want)
    for k, (n, exact) in want.items():
        b, est = got[k]
        assert b == n
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_approx_quantiles_rank_bound(spark, sf_dir):
    b = spark.read.parquet(f"{sf_dir}/bookings.parquet").where("status = 'completed' AND deleted_at IS NULL")
    groups = {}
    for r in b.select("region_id", "total_amount").collect():
        groups.setdefault(r.region_id, []).append(r.total_amount)
    res = an.approx_booking_value_quantiles(spark, sf_dir).collect()
    assert {r.region_id for r in res} == set(groups)
    for r in res:
        vals = sorted(groups[r.region_id])
        n = len(vals)
        assert r.n == n
        for q, v in zip(an.QUANTILES, (r.p50, r.p90, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "value must occur in the group"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_stable_surrogate_keys(spark, sf_dir, duck):
    assert_same_rows(keys.stable_surrogate_keys(spark, sf_dir), duck, keys.STABLE_SURROGATE_KEYS_SQL)


def test_booking_number_sequence(spark, sf_dir, duck):
    df = keys.booking_number_sequence(spark, sf_dir)
    assert_same_rows(df, duck, keys.BOOKING_NUMBER_SEQUENCE_SQL.format(start=1000))


def test_numbering_many_partitions(spark):
    from hirestack.operators.numbering import number_rows
    df = spark.range(0, 5000).selectExpr("id", "CAST(id % 97 AS BIGINT) AS k")
    out = number_rows(df, ["k", "id"], start=7, partitions=13).collect()
    order = sorted(out, key=lambda r: (r.k, r.id))
    assert [r.seq for r in order] == list(range(7, 7 + 5000))
