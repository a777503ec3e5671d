"""Hand-worked cases for the semantic traps of the reports (all rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.arms import arm
from adpulse.functions.columns import currency_type, persona_match, user_type
from adpulse.plans import currency_reports as cur
from adpulse.plans import experiment_reports as exp
from adpulse.plans import quality_reports as qual
from adpulse.plans import yield_reports as yld
from tests.builders import DAY, persona_offer, table

LOOKUP = [
    {"opt_soa_type": "exp.offerwall.new", "control_test": str(b), "user_type": "new_user",
     "targeting_version": "2.0" if b >= 7 else "1.0", "control_type": "test" if b >= 7 else "control"}
    for b in range(1, 10)
] + [
    {"opt_soa_type": "exp.offerwall.old", "control_test": str(b), "user_type": "old_user",
     "targeting_version": "2.0" if b <= 3 else "1.0", "control_type": "test" if b <= 3 else "control"}
    for b in range(1, 7)
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_device_name_never_joins(spark):
    base = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "device_type": "phone", "device_name": None}
    views = table(spark, "ad_views", [dict(base, app_id="app1")])
    actions = table(spark, "ad_actions", [dict(base, publisher_app_id="app1")])
    ratings = table(spark, "device_ratings", [])
    out = rows(qual.offer_funnel(views, actions, ratings))
    assert out == [("u1", "phone", None, "app1", "o1", 1, None, None, None, None)]


def test_labels_match_whole_string(spark):
    df = spark.createDataFrame([("X_OfferWall_NEW",), ("offerwall.old",), ("offerwall.new.v2",), (None,)], "l string")
    assert [r[0] for r in df.select(user_type("l")).collect()] == ["new", "old", "unknown", "unknown"]


def test_rounding_halves_up_and_null_ids(spark):
    ids = [f"id{i:02d}" for i in range(23)]
    acts = [{"publisher_user_id": ids[i % 23]} for i in range(40)] + [{"publisher_user_id": None}] * 2
    out = rows(cur.id_length_profile(table(spark, "ad_actions", acts), DAY))
    assert out == [(4, 23, 40, 0.58), (None, 0, 2, 0.0)]


def test_arm_rule_sets_disagree(spark):
    df = spark.createDataFrame([("old", "8")], "ut string, b string")
    got = df.select(*[arm("ut", "b", r) for r in ("ratio", "eval_v1", "eval_v2")]).first()
    assert tuple(got) == ("control", "unknown", "unknown")
    lookup = table(spark, "arm_lookup", LOOKUP)
    assert lookup.where((F.col("opt_soa_type") == "exp.offerwall.old") & (F.col("control_test") == "8")).count() == 0


def test_repeated_decision_counts_once_when_deduplicated(spark):
    pd = table(spark, "persona_decisions", [
        {"ad_viewid": "r1", "udid": "u1", "primary_offerid": "o1", "pval_confidence_score": 0.5},
    ] * 2)
    req = table(spark, "ad_requests", [{"tracking_id": "r1", "exp_label": "exp.offerwall.new", "control_test": "7"}])
    assert rows(exp.ab_v1_decisions(pd, req)) == [("o1", "new", "accepted", 1)]
    assert rows(exp.ab_raw_decisions(pd, req)) == [("o1", "new", "accepted", 2)]
    assert rows(exp.ab_v1_decisions_arm_only(pd, req)) == []


def test_repeated_decision_multiplies_attribution(spark):
    key = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1"}
    td = table(spark, "targeting_decisions", [{"avi": "r1", "udid": "u1", "offer_id": "o1", "accepted": "true"}] * 2)
    pd = table(spark, "persona_decisions", [{"ad_viewid": "r1", "udid": "u1", "primary_offerid": "o1"}] * 2)
    offers = table(spark, "offers", [persona_offer("o1")])
    views = table(spark, "ad_views", [key])
    actions = table(spark, "ad_actions", [dict(key, advertiser_amount=-50)])
    assert rows(yld.v1_yield_by_offer(pd, offers, views, actions)) == [("o1", 2, 2, 1.0, 1.0, 500.0)]
    assert rows(yld.v2_yield_by_offer(td, offers, views, actions)) == [("o1", 2, 2, 1.0, 1.0, 500.0)]
    assert rows(yld.v1_yield_by_offer_dedup(pd, offers, views, actions)) == [("o1", 1, 1, 0.5, 1.0, 500.0)]


def test_overall_yield_is_not_a_rollup(spark):
    pd = table(spark, "persona_decisions", [
        {"ad_viewid": "a1", "udid": "u", "primary_offerid": "A"},
        {"ad_viewid": "a2", "udid": "u", "primary_offerid": "A"},
        {"ad_viewid": "b1", "udid": "u", "primary_offerid": "B"},
    ])
    offers = table(spark, "offers", [persona_offer("A"), persona_offer("B")])
    views = table(spark, "ad_views", [
        {"ad_view_id": "a1", "udid": "u", "offer_id": "A"}, {"ad_view_id": "a2", "udid": "u", "offer_id": "A"}])
    actions = table(spark, "ad_actions", [{"ad_view_id": "b1", "udid": "u", "offer_id": "B", "advertiser_amount": -100}])
    assert rows(yld.v1_yield_overall(pd, offers, views, actions)) == [(2, 1, 1.0, 0.5, 500.0)]
    assert rows(yld.v1_yield_by_offer(pd, offers, views, actions)) == [("A", 2, 0, 0.0, 0.0, 0.0)]


def test_lookup_joins_on_the_label_field(spark):
    td = table(spark, "targeting_decisions", [
        {"avi": "r1", "udid": "u1", "offer_id": "o1", "accepted": "true", "publisher_app_id": "app"}])
    req = table(spark, "ad_requests", [
        {"tracking_id": "r1", "udid": "u1", "opt_soa_type": "x", "exp_label": "exp.offerwall.new", "control_test": "7"}])
    lookup = table(spark, "arm_lookup", LOOKUP)
    out = exp.ab_labelled_requests(td, req, lookup).first()
    assert out["opt_soa_type"] == "exp.offerwall.new" and out["control_type"] == "test"


def test_managed_currency_pattern(spark):
    df = spark.createDataFrame([("tap-points-currency",), ("other",), (None,), ("",)], "u string")
    assert [r[0] for r in df.select(currency_type("u")).collect()] == [
        "Managed", "Non-managed", "Non-managed", "Non-managed"]


def test_app_with_two_currency_types_counts_actions_twice(spark):
    views = table(spark, "ad_views", [
        {"udid": "u1", "app_id": "app1", "currency_id": "c1", "library_version": "11.2.0"},
        {"udid": "u2", "app_id": "app1", "currency_id": "c2", "library_version": "11.2.0"},
    ])
    apps = table(spark, "app_partners", [{"app_id": "app1", "app_name": "A", "app_platform": "android"}])
    currencies = table(spark, "currencies", [
        {"currency_id": "c1", "callback_url": "x/TAP_POINTS_CURRENCY"}, {"currency_id": "c2", "callback_url": None}])
    actions = table(spark, "ad_actions", [{"publisher_app_id": "app1", "publisher_user_id": "p1"}])
    out = sorted(rows(cur.id_length_by_currency(actions, views, apps, currencies, DAY)))
    assert out == [("Managed", 2, 1, 1, 1.0), ("Non-managed", 2, 1, 1, 1.0)]


def test_persona_match_shares_an_id(spark):
    df = spark.createDataFrame([("[34,44]", "[44]"), ("[34,44]", "[4]"), ("[34,44]", None)], "o string, d string")
    assert [r[0] for r in df.select(persona_match("o", "d")).collect()] == [True, False, False]


def test_day_filter_is_a_parameter(spark):
    acts = [{"publisher_user_id": "a", "day": dt.date(2026, 3, 11)}]
    assert rows(cur.id_length_profile(table(spark, "ad_actions", acts), DAY)) == []


def test_currency_reports_of_another_sdk_and_platform(spark):
    views = table(spark, "ad_views", [
        {"app_id": a, "currency_id": "c", "udid": u, "library_version": v}
        for a, u, v in (("droid", "u1", "11.2.0"), ("phone", "u2", "12.0.1"), ("phone", "u3", "12.0.1"), ("phone", "u4", "11.2.0"), ("droid", "u5", "12.0.1"))])
    apps = table(spark, "app_partners", [
        {"app_id": "droid", "app_name": "D", "app_platform": "android"}, {"app_id": "phone", "app_name": "P", "app_platform": "iphone"}])
    currencies = table(spark, "currencies", [{"currency_id": "c", "callback_url": "http://example.com"}])
    other = {"sdk_version": "12.0.1", "platform": "iphone"}
    found = cur.currency_views(views, apps, currencies, **other).collect()
    assert [(r["app_name"], r["sdk11_2_0_views"]) for r in found] == [("P", 2)]
    assert [(r["app_name"], r["users"]) for r in cur.affected_app_users(views, apps, currencies, **other).collect()] == [("P", 3)]
    assert [r["app_name"] for r in cur.currency_views(views, apps, currencies).collect()] == ["D"]
