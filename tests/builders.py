"""Small hand-made log tables for the unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

S = "string"
SCHEMAS = {
    "ad_requests": [(c, S) for c in (
        "tracking_id", "algoid", "control_test", "udid", "respond_time", "respond_status", "call_time",
        "opt_soa_type", "exp_label", "comment", "soa_server", "etl_day", "etl_hour", "day", "class_lable",
        "class_lable1", "class_lable2", "class_lable3", "source", "ad_view_type")],
    "targeting_decisions": [(c, S) for c in (
        "etl_date", "holder", "optsoa_date", "avi", "udid", "offer_id", "device_age", "device_gender",
        "device_income", "device_persona", "device_hispanic", "device_survey", "offer_age", "offer_gender",
        "offer_income", "offer_persona", "offer_hispanic", "accepted", "pub_targeting", "publisher_app_id",
        "is_survey")],
    "persona_decisions": [
        ("holder", S), ("date", S), ("udid", S), ("ad_viewid", S), ("primary_offerid", S),
        ("initial_index", "double"), ("exact_persona_confidence_score", "double"), ("exact_match_personaid", "int"),
        ("exact_persona_boost_factor", "double"), ("exact_persona_boost_index", "double"),
        ("pval_confidence_score", "double"), ("pval_personaid", "int"), ("pval_persona_boost_factor", "double"),
        ("pval_persona_boost_index", "double"), ("similar_personaid", S), ("final_score", "double"),
        ("is_offer_persona_targeted", "boolean")],
    "offers": [(c, S) for c in ("offer_id", "gender", "age", "income", "personas")],
    "arm_lookup": [(c, S) for c in ("opt_soa_type", "control_test", "user_type", "targeting_version", "control_type")],
    "device_ratings": [(c, S) for c in ("date", "udid", "ratings")],
    "ad_views": [
        ("ad_view_id", S), ("udid", S), ("offer_id", S), ("app_id", S), ("device_type", S), ("device_name", S),
        ("source", S), ("path", S), ("time", "timestamp_ntz"), ("etl_day", S), ("currency_id", S),
        ("library_version", S), ("day", "date")],
    "ad_actions": [
        ("ad_view_id", S), ("udid", S), ("offer_id", S), ("publisher_app_id", S), ("device_type", S),
        ("device_name", S), ("predecessor_offer_id", S), ("source", S), ("advertiser_amount", "bigint"),
        ("etl_day", S), ("publisher_user_id", S), ("time", "timestamp_ntz"), ("day", "date")],
    "app_partners": [(c, S) for c in ("app_id", "app_name", "partner_id", "partner_name", "app_platform")],
    "currencies": [(c, S) for c in ("currency_id", "app_id", "currency_name", "callback_url")],
}

DAY = dt.date(2026, 3, 10)
TIME = dt.datetime(2026, 3, 10, 12, 0, 0)

# Defaults that make a row count under the usual report rules unless a test overrides them.
DEFAULTS = {
    "ad_views": {"source": "offerwall", "day": DAY, "time": TIME},
    "ad_actions": {"source": "offerwall", "day": DAY, "time": TIME},
    "persona_decisions": {"is_offer_persona_targeted": True},
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    fields = SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    data = [tuple({**defaults, **r}.get(c) for c, _ in fields) for r in rows]
    ddl = ", ".join(f"`{c}` {t}" for c, t in fields)
    return spark.createDataFrame(data, ddl)


def persona_offer(offer_id: str, personas: str = '"[""34""]"') -> dict:
    """A snapshot row targeted by persona alone."""
    return {"offer_id": offer_id, "personas": personas}
