"""Yield reports: what persona-targeted offers earn.

Impressions are views from the impression placements, conversions are actions;
both are attributed to decisions on persona-only offers by (ad_view_id, udid,
offer_id). Targeting 1.0 attributes every logged decision, targeting 2.0 only
decisions logged as accepted ('true').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.columns import ratio, spend
from adpulse.operators.attribution import (
    attributed_events,
    decision_weights,
    grouped_yield,
    impression_rule,
    overall_yield,
)
from adpulse.operators.sizing import bounded_broadcast
from adpulse.operators.targeting import v1_decisions, v2_decisions


def v1_weights(persona_decisions: DataFrame, offers: DataFrame, dedupe: bool = False) -> DataFrame:
    return decision_weights(v1_decisions(persona_decisions), offers, dedupe=dedupe)


def v2_weights(targeting_decisions: DataFrame, offers: DataFrame) -> DataFrame:
    accepted = v2_decisions(targeting_decisions).where(F.col("accepted") == "true")
    return decision_weights(accepted, offers)


def v1_yield_overall(persona_decisions, offers, ad_views, ad_actions) -> DataFrame:
    ev = attributed_events(ad_views, ad_actions, v1_weights(persona_decisions, offers))
    return overall_yield(ev)


def v1_yield_by_offer(persona_decisions, offers, ad_views, ad_actions) -> DataFrame:
    ev = attributed_events(
        ad_views, ad_actions, v1_weights(persona_decisions, offers),
        {"group_offer": F.col("offer_id")}, {"group_offer": F.col("offer_id")},
    )
    return grouped_yield(ev, ["group_offer"]).withColumnRenamed("group_offer", "offer_id")


def v1_yield_by_offer_dedup(persona_decisions, offers, ad_views, ad_actions) -> DataFrame:
    """Per-offer 1.0 yield where each view and action counts once, however often its decision repeats."""
    ev = attributed_events(
        ad_views, ad_actions, v1_weights(persona_decisions, offers, dedupe=True),
        {"group_offer": F.col("offer_id")}, {"group_offer": F.col("offer_id")},
    )
    return grouped_yield(ev, ["group_offer"]).withColumnRenamed("group_offer", "offer_id")


def v2_yield_overall(targeting_decisions, offers, ad_views, ad_actions, featured: bool = False) -> DataFrame:
    ev = attributed_events(
        ad_views, ad_actions, v2_weights(targeting_decisions, offers),
        impression=impression_rule(featured=featured),
    )
    return overall_yield(ev)


def v2_yield_by_offer(targeting_decisions, offers, ad_views, ad_actions) -> DataFrame:
    ev = attributed_events(
        ad_views, ad_actions, v2_weights(targeting_decisions, offers),
        {"group_offer": F.col("offer_id")}, {"group_offer": F.col("offer_id")},
    )
    return grouped_yield(ev, ["group_offer"]).withColumnRenamed("group_offer", "offer_id")


def v2_yield_by_offer_day(targeting_decisions, offers, ad_views, ad_actions) -> DataFrame:
    """Per (event partition day, offer): views grouped by view day, actions by action day."""
    dims = {"group_day": F.col("day"), "group_offer": F.col("offer_id")}
    ev = attributed_events(ad_views, ad_actions, v2_weights(targeting_decisions, offers), dims, dims)
    return (
        grouped_yield(ev, ["group_day", "group_offer"])
        .withColumnRenamed("group_day", "day")
        .withColumnRenamed("group_offer", "offer_id")
    )


def v2_yield_by_app(targeting_decisions, offers, ad_views, ad_actions, app_partners) -> DataFrame:
    """Per publisher app: views by their app_id, actions by their publisher_app_id."""
    ev = attributed_events(
        ad_views, ad_actions, v2_weights(targeting_decisions, offers),
        {"group_app": F.col("app_id")}, {"group_app": F.col("publisher_app_id")},
    )
    per_app = grouped_yield(ev, ["group_app"])
    apps = bounded_broadcast(app_partners.select("app_id", "app_name", "partner_name"))
    return per_app.join(apps, per_app["group_app"] == apps["app_id"]).select(
        "app_id", "app_name", "partner_name", "impressions", "conversions", "spend", "cvr", "ecpm"
    )


def offer_funnel_by_day(ad_views, ad_actions) -> DataFrame:
    """Offerwall impressions, conversions and spend per (day, offer), either side present.

    Both event kinds are stacked and aggregated once, which gives the rows of a
    full outer join of the two per-side aggregates without a join.
    """
    from adpulse.functions.columns import OFFERWALL_SOURCES

    v = ad_views.where(F.col("source").isin(*OFFERWALL_SOURCES)).select(
        "day", "offer_id", F.lit(True).alias("is_view"), F.lit(None).cast("long").alias("amount")
    )
    a = ad_actions.where(F.col("source").isin(*OFFERWALL_SOURCES)).select(
        "day", "offer_id", F.lit(False).alias("is_view"), F.col("advertiser_amount").alias("amount")
    )
    # A full outer join on (day, offer_id) never matches a null offer, so a null
    # offer's views and actions stay two separate rows: the side joins the key then.
    side = F.when(F.col("offer_id").isNull(), F.col("is_view")).alias("null_offer_side")
    g = v.unionByName(a).groupBy("day", "offer_id", side).agg(
        F.count_if(F.col("is_view")).alias("impressions"),
        F.count_if(~F.col("is_view")).alias("conversions"),
        F.sum("amount").alias("amount"),
    )
    return g.select(
        "day",
        "offer_id",
        "impressions",
        "conversions",
        F.coalesce(spend("amount"), F.lit(0.0)).alias("spend"),
        ratio("conversions", "impressions").alias("cvr"),
    )


def top_offers_by_spend(ad_actions, top: int = 10) -> DataFrame:
    """Per publisher app, the offers ranked within the top `top` by spend (ties kept).

    Spend is summed per (app, offer) first, so the window sees one row per offer
    of an app, and Spark limits each app's rows to the top before the window's
    shuffle.
    """
    g = (
        ad_actions.where(F.col("publisher_app_id").isNotNull())
        .groupBy("publisher_app_id", "offer_id")
        .agg(F.sum("advertiser_amount").alias("amount"), F.count(F.lit(1)).alias("conversions"))
        .where(F.col("amount").isNotNull())
        .withColumn("spend", spend("amount"))
    )
    w = Window.partitionBy("publisher_app_id").orderBy(F.col("spend").desc())
    return (
        g.withColumn("spend_rank", F.rank().over(w))
        .where(F.col("spend_rank") <= top)
        .select("publisher_app_id", "offer_id", "spend", "conversions", "spend_rank")
    )
