"""Runnable reports: each function takes a SparkSession and the folder holding the
log tables (one Parquet table per name) and returns the report as a DataFrame.

Report parameters (days, SDK version) default to the analysed period and can be
overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import (
    acceptance_reports as acc,
    audience_reports as aud,
    currency_reports as cur,
    experiment_reports as exp,
    monitoring_reports as mon,
    quality_reports as qual,
    yield_reports as yld,
)
from adpulse.sources.tables import Tables


# Yield of targeting 1.0 and 2.0
def v1_yield_overall(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v1_yield_overall(t.persona_decisions, t.offers, t.ad_views, t.ad_actions)


def v1_yield_by_offer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v1_yield_by_offer(t.persona_decisions, t.offers, t.ad_views, t.ad_actions)


def v1_yield_by_offer_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v1_yield_by_offer_dedup(t.persona_decisions, t.offers, t.ad_views, t.ad_actions)


def v2_yield_overall(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v2_yield_overall(t.targeting_decisions, t.offers, t.ad_views, t.ad_actions)


def v2_yield_featured(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v2_yield_overall(t.targeting_decisions, t.offers, t.ad_views, t.ad_actions, featured=True)


def v2_yield_by_offer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v2_yield_by_offer(t.targeting_decisions, t.offers, t.ad_views, t.ad_actions)


def v2_yield_by_offer_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v2_yield_by_offer_day(t.targeting_decisions, t.offers, t.ad_views, t.ad_actions)


def v2_yield_by_app(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.v2_yield_by_app(t.targeting_decisions, t.offers, t.ad_views, t.ad_actions, t.app_partners)


def offer_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return yld.offer_funnel_by_day(t.ad_views, t.ad_actions)


def top_offers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return yld.top_offers_by_spend(Tables(spark, root).ad_actions)


# Acceptance
def v1_control_requests(spark: SparkSession, root: str) -> DataFrame:
    return acc.v1_control_requests(Tables(spark, root).ad_requests)


def v1_accepted_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v1_accepted_requests(t.persona_decisions, t.offers)


def v1_accept_overall(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v1_accept_overall(t.ad_requests, t.persona_decisions, t.offers)


def v1_accept_by_offer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v1_accept_by_offer(t.persona_decisions, t.offers)


def v1_accept_by_offer_exact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v1_accept_by_offer(t.persona_decisions, t.offers, match="exact")


def v2_accept_overall(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v2_accept_overall(t.targeting_decisions, t.offers)


def v2_accept_by_offer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v2_accept_by_offer(t.targeting_decisions, t.offers)


def v2_accept_by_persona(spark: SparkSession, root: str) -> DataFrame:
    return acc.v2_accept_by_persona(Tables(spark, root).targeting_decisions)


def v2_accept_by_app(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return acc.v2_accept_by_app(t.targeting_decisions, t.offers)


# A/B experiment
def ab_v1_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_v1_decisions(t.persona_decisions, t.ad_requests)


def ab_v1_decisions_arm_only(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_v1_decisions_arm_only(t.persona_decisions, t.ad_requests)


def ab_v2_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_v2_decisions(t.targeting_decisions, t.ad_requests)


def ab_raw_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_raw_decisions(t.persona_decisions, t.ad_requests)


def ab_raw_v2_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_raw_v2_decisions(t.targeting_decisions, t.ad_requests)


def ab_labelled_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_labelled_requests(t.targeting_decisions, t.ad_requests, t.arm_lookup)


def ab_arm_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_arm_counts(t.targeting_decisions, t.ad_requests, t.arm_lookup)


def ab_invalid_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.ab_invalid_flags(t.targeting_decisions, t.ad_requests, t.arm_lookup)


def request_arms(spark: SparkSession, root: str) -> DataFrame:
    return exp.request_arms(Tables(spark, root).ad_requests)


def bucket_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return exp.bucket_balance_check(Tables(spark, root).ad_requests)


def arm_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.arm_yield(t.targeting_decisions, t.ad_requests, t.arm_lookup, t.ad_views, t.ad_actions)


def arm_yield_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exp.arm_yield(t.targeting_decisions, t.ad_requests, t.arm_lookup, t.ad_views, t.ad_actions, by_day=True)


def arm_lift_test(spark: SparkSession, root: str) -> DataFrame:
    return exp.arm_lift_test(arm_yield(spark, root))


# SDK and currency investigations; `sdk` names another sdk_version or platform than the default
def currency_views(spark: SparkSession, root: str, first_day: str = "2026-03-10", last_day: str = "2026-03-17", **sdk: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.currency_views(t.ad_views, t.app_partners, t.currencies, first_day, last_day, **sdk)


def non_managed_currency_views(spark: SparkSession, root: str, first_day: str = "2026-03-10", last_day: str = "2026-03-17", **sdk: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.non_managed_currency_views(t.ad_views, t.app_partners, t.currencies, first_day, last_day, **sdk)


def affected_app_users(spark: SparkSession, root: str, day: str = "2026-03-10", **sdk: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.affected_app_users(t.ad_views, t.app_partners, t.currencies, day, **sdk)


def id_length_profile(spark: SparkSession, root: str, day: str = "2026-03-10") -> DataFrame:
    return cur.id_length_profile(Tables(spark, root).ad_actions, day)


def id_length_by_app(spark: SparkSession, root: str, day: str = "2026-03-10", **sdk: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.id_length_by_app(t.ad_actions, t.ad_views, t.app_partners, t.currencies, day, **sdk)


def id_length_by_currency(spark: SparkSession, root: str, day: str = "2026-03-10", **sdk: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.id_length_by_currency(t.ad_actions, t.ad_views, t.app_partners, t.currencies, day, **sdk)


def id_length_by_day(spark: SparkSession, root: str) -> DataFrame:
    return cur.id_length_by_day(Tables(spark, root).ad_actions)


def currency_classes(spark: SparkSession, root: str) -> DataFrame:
    return cur.currency_classes(Tables(spark, root).currencies)


def app_users_by_sdk(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cur.app_users_by_sdk(t.ad_views, t.app_partners)


def approx_users_by_app_day(spark: SparkSession, root: str) -> DataFrame:
    return cur.approx_users_by_app_day(Tables(spark, root).ad_views)


def approx_id_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cur.approx_id_length_quantiles(Tables(spark, root).ad_actions)


# Devices and offers
def last_view_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aud.last_view_attribution(t.ad_actions, t.ad_views)


def offer_affinity(spark: SparkSession, root: str) -> DataFrame:
    return aud.offer_affinity(Tables(spark, root).ad_actions)


def offer_audience_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aud.offer_audience_reach(t.offers, t.targeting_decisions, t.ad_views)


def exposure_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return aud.exposure_response(t.ad_views, t.ad_actions)


# Monitoring
def arm_sequential_test(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mon.arm_sequential_test(t.ad_requests, t.arm_lookup, t.ad_actions)


def id_length_shift(spark: SparkSession, root: str) -> DataFrame:
    return mon.id_length_shift(Tables(spark, root).ad_actions)


# Funnel and data quality
def offer_funnel(spark: SparkSession, root: str, first_day: str = "2026-03-10", last_day: str = "2026-03-16", offer_ids=None) -> DataFrame:
    t = Tables(spark, root)
    return qual.offer_funnel(t.ad_views, t.ad_actions, t.device_ratings, first_day, last_day, offer_ids)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual.late_arrivals(t.ad_views, t.ad_actions)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ("ad_requests", "targeting_decisions", "persona_decisions", "ad_views", "ad_actions")
    return qual.duplicate_lines({n: getattr(t, n) for n in names})


def orphan_conversions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual.orphan_conversions(t.ad_actions, t.ad_views)


def decision_request_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual.decision_request_coverage(t.targeting_decisions, t.ad_requests)


def offer_snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return qual.offer_snapshot_conflicts(Tables(spark, root).offers)


def flag_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return qual.flag_value_profile(Tables(spark, root).targeting_decisions)


def persona_match(spark: SparkSession, root: str) -> DataFrame:
    return qual.persona_match(Tables(spark, root).targeting_decisions)


def logged_vs_matched(spark: SparkSession, root: str) -> DataFrame:
    return qual.logged_vs_matched(Tables(spark, root).targeting_decisions)


def device_rating_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return qual.device_rating_conflicts(Tables(spark, root).device_ratings)


def unknown_experiment_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return qual.unknown_experiment_labels(t.ad_requests, t.arm_lookup)
