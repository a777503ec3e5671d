"""Physical-plan checks: filters reach the scan, no Python in report plans, no cross products."""

import os

import pytest

from adpulse.jobs import reports
from adpulse.plans import bootstrap

PYTHON_FREE = [
    "v2_yield_by_offer", "v1_yield_overall", "v2_accept_overall", "v1_accept_by_offer", "ab_v2_decisions",
    "ab_labelled_requests", "currency_views", "id_length_by_app", "offer_funnel", "persona_match",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    p = plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_day_filter_is_pushed_to_the_scan(spark, data_dir):
    p = plan(reports.currency_views(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(day), IsNotNull(library_version), GreaterThanOrEqual(day" in p or (
        "GreaterThanOrEqual(day" in p and "EqualTo(library_version,11.2.0)" in p
    )


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(reports.id_length_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<publisher_user_id:string,day:date>" in p


def test_broadcast_bound_by_a_small_table(spark):
    from adpulse.operators.sizing import bounded_broadcast

    facts = spark.range(1000).selectExpr("id % 10 AS k", "id AS v")
    keys = facts.select("k").distinct()
    dim = spark.range(10).selectExpr("id AS k")
    small = plan(facts.join(bounded_broadcast(keys, max_rows=20, bound_by=dim, per_row=2), "k"))
    assert "BroadcastExchange" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan(facts.join(bounded_broadcast(keys, max_rows=20, bound_by=dim, per_row=3), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in large


def test_lookup_join_gives_the_plain_join_on_every_path(spark):
    from adpulse.operators.sizing import lookup_join

    big = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5), ("c", 6), ("z", 7)], "k string, v int"
    )
    small = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C"), (None, "N")], "k string, name string")
    want = sorted(map(tuple, big.join(small, "k").collect()))
    hot = spark.createDataFrame([("a",), ("z",)], "k string")
    empty = spark.createDataFrame([], "k string")
    for hot_keys, max_hot in ((None, 10), (hot, 10), (hot, 1), (empty, 10)):
        got = lookup_join(big, small, "k", hot_keys, max_hot=max_hot)
        assert sorted(map(tuple, got.select("k", "v", "name").collect())) == want


@pytest.mark.parametrize("name, log, scans", [
    ("bucket_balance_check", "ad_requests", 1), ("offer_cvr_bootstrap", "ad_views", 1), ("offer_cvr_bootstrap", "ad_actions", 1),
    # What these need of the log has been stored when the plan is made.
    ("v1_accept_by_offer", "persona_decisions", 0), ("arm_yield", "ad_requests", 0), ("arm_yield", "targeting_decisions", 0), ("arm_yield", "ad_views", 1),
])
def test_no_log_is_scanned_twice(spark, data_dir, name, log, scans):
    report = getattr(reports, name, None) or getattr(bootstrap, name)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(report(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert p.count(f"/{log}.parquet]") == scans
