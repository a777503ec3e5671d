"""Data-quality and funnel reports over the raw logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import OFFERWALL_SOURCES, ratio, utc_date_of
from adpulse.operators.targeting import with_persona_match


def _day(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


FUNNEL_KEYS = ("udid", "device_type", "device_name", "app_id", "offer_id")


def offer_funnel(
    ad_views: DataFrame,
    ad_actions: DataFrame,
    device_ratings: DataFrame,
    first_day="2026-03-10",
    last_day="2026-03-16",
    offer_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Offerwall impressions and conversions per device, app and offer, with device ratings.

    Each side is aggregated before the joins; null keys group together but never
    join, so unmatched conversions stay null.
    """
    def side(df: DataFrame, app: str) -> DataFrame:
        cond = F.col("day").between(_day(first_day), _day(last_day)) & F.col("source").isin(
            *OFFERWALL_SOURCES
        )
        if offer_ids is not None:
            cond = cond & F.col("offer_id").isin(*offer_ids)
        return df.where(cond).withColumnRenamed(app, "app_id")

    imp = side(ad_views, "app_id").groupBy(*FUNNEL_KEYS).agg(F.count("udid").alias("ow_impressions"))
    conv = (
        side(ad_actions, "publisher_app_id")
        .groupBy(*FUNNEL_KEYS)
        .agg(F.count("udid").alias("ow_conversions"))
        .select(*[F.col(k).alias("c_" + k) for k in FUNNEL_KEYS], "ow_conversions")
    )
    funnel = imp.join(conv, [imp[k] == conv["c_" + k] for k in FUNNEL_KEYS], "left").select(
        *FUNNEL_KEYS, "ow_impressions", "ow_conversions"
    )
    r = device_ratings.select("date", F.col("udid").alias("ratings_udid"), "ratings")
    return funnel.join(r, funnel["udid"] == r["ratings_udid"], "left").select(
        *FUNNEL_KEYS, "ow_impressions", "ow_conversions", "date", "ratings_udid", "ratings"
    )


def late_arrivals(ad_views: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Rows per table and event day (UTC date of time) and how many arrived on a later day."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("source_table"),
            utc_date_of(df, "time").alias("event_day"),
            F.col("day").alias("arrival_day"),
        )

    delay = F.datediff("arrival_day", "event_day")
    return (
        side(ad_views, "ad_views").unionByName(side(ad_actions, "ad_actions"))
        .groupBy("source_table", "event_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > 0).alias("late_rows"),
            F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
        )
    )


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """rows, distinct_rows and repeated_rows of one table (nulls equal to nulls)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("source_table"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("repeated_rows"),
    )


def duplicate_lines(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        d = duplicate_rows(df, name)
        out = d if out is None else out.unionByName(d)
    return out


def orphan_conversions(ad_actions: DataFrame, ad_views: DataFrame) -> DataFrame:
    """Actions with no view on (ad_view_id, udid, offer_id); any null key makes an orphan."""
    keys = ("ad_view_id", "udid", "offer_id")
    v = ad_views.select(*[F.col(k).alias("v_" + k) for k in keys]).distinct()
    cond = [ad_actions[k] == v["v_" + k] for k in keys]
    return ad_actions.join(v, cond, "left_anti").select(
        "ad_view_id", "udid", "offer_id", "publisher_app_id", "advertiser_amount", "day"
    )


def decision_request_coverage(targeting_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """Share of 2.0 decision rows per load day whose request id appears in the request log."""
    d = targeting_decisions.groupBy("etl_date", "avi").agg(F.count(F.lit(1)).alias("n"))
    ids = ad_requests.where(F.col("tracking_id").isNotNull()).select("tracking_id").distinct()
    j = d.join(ids, d["avi"] == ids["tracking_id"], "left")
    matched = F.sum(F.when(F.col("tracking_id").isNotNull(), F.col("n")).otherwise(0))
    return (
        j.groupBy("etl_date")
        .agg(F.sum("n").alias("rows"), matched.alias("matched_rows"))
        .select(
            "etl_date", "rows", "matched_rows",
            (F.col("rows") - F.col("matched_rows")).alias("unmatched_rows"),
            ratio("matched_rows", "rows").alias("coverage"),
        )
    )


def offer_snapshot_conflicts(offers: DataFrame) -> DataFrame:
    """Offers listed more than once, with the number of distinct rule sets."""
    per_rule = offers.groupBy("offer_id", "gender", "age", "income", "personas").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_rule.groupBy("offer_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("rule_sets"))
        .where(F.col("rows") > 1)
        .select("offer_id", "rows", "rule_sets", (F.col("rule_sets") > 1).alias("conflicting"))
    )


def flag_value_profile(targeting_decisions: DataFrame) -> DataFrame:
    """Rows per load day and raw logged decision text."""
    return targeting_decisions.groupBy("etl_date", "accepted").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("valid", F.coalesce(F.col("accepted").isin("true", "false"), F.lit(False)))


def persona_match(targeting_decisions: DataFrame) -> DataFrame:
    """Every 2.0 decision row with the persona-list match and whether the logged flag agrees."""
    return with_persona_match(targeting_decisions).select(
        "avi", "udid", "offer_id", "accepted", "is_match", "agrees"
    )


def logged_vs_matched(targeting_decisions: DataFrame) -> DataFrame:
    """Per offer: how often the logged 'true'/'false' agrees with the persona-list match."""
    m = persona_match(targeting_decisions.where(F.col("accepted").isin("true", "false")))
    return m.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("agrees")).alias("agree"),
        F.count_if(F.col("accepted") == "true").alias("logged_true"),
        F.count_if(F.col("is_match")).alias("matched"),
    ).withColumn("agreement", ratio("agree", "rows"))


def device_rating_conflicts(device_ratings: DataFrame) -> DataFrame:
    """Devices whose non-null ratings take at least two distinct values."""
    return (
        device_ratings.groupBy("udid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ratings").alias("distinct_ratings"))
        .where(F.col("distinct_ratings") >= 2)
    )


def unknown_experiment_labels(ad_requests: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    """Request labels and buckets the arm lookup cannot place, with line and device counts."""
    from adpulse.operators.sizing import bounded_broadcast

    lk = bounded_broadcast(
        arm_lookup.select(F.col("opt_soa_type").alias("lk_label"), F.col("control_test").alias("lk_bucket"))
    )
    cond = (ad_requests["exp_label"] == lk["lk_label"]) & (ad_requests["control_test"] == lk["lk_bucket"])
    return (
        ad_requests.join(lk, cond, "left_anti")
        .groupBy("exp_label", "control_test")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("udid").alias("devices"))
    )
