"""Attribution of impressions and conversions to targeting decisions, and yield metrics.

An event (a view or an action) is attributed to the decisions that share its
(ad_view_id, udid, offer_id). Repeated decisions and repeated snapshot rows
multiply an event. Instead of materialising those repeats, the decisions are
reduced to one row per key carrying a `weight` (how many joined rows the key
stands for); every event then matches at most one weighted key, so the join
never fans out, whatever the duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import IMPRESSION_SOURCES, ratio, spend
from adpulse.operators.sizing import bounded_broadcast
from adpulse.operators.targeting import offer_multiplicity

EVENT_KEYS = ("ad_view_id", "udid", "offer_id")


def decision_weights(decisions: DataFrame, offers: DataFrame, dedupe: bool = False) -> DataFrame:
    """(ad_view_id, udid, offer_id, weight) for decisions on persona-only offers.

    weight = decision rows x persona-only snapshot rows of the offer, or 1 with
    dedupe=True (an event then counts once however often its decision was logged).
    Keys with a null part are dropped: null never joins.
    """
    keyed = decisions.where(
        F.col("ad_view_id").isNotNull() & F.col("udid").isNotNull() & F.col("offer_id").isNotNull()
    )
    mult = bounded_broadcast(offer_multiplicity(offers))
    if dedupe:
        return (
            keyed.select(*EVENT_KEYS)
            .distinct()
            .join(mult.select("offer_id"), "offer_id", "left_semi")
            .withColumn("weight", F.lit(1).cast("long"))
            .select(*EVENT_KEYS, "weight")
        )
    return (
        keyed.groupBy(*EVENT_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .join(mult, "offer_id")
        .select(*EVENT_KEYS, (F.col("n") * F.col("offer_rows")).alias("weight"))
    )


def impression_rule(sources: Sequence[str] = IMPRESSION_SOURCES, featured: bool = False) -> Column:
    """Which views are impressions: listed sources, optionally rendered featured offers."""
    from adpulse.functions.columns import FEATURED_PATH, FEATURED_SOURCES

    rule = F.col("source").isin(*sources)
    if featured:
        rule = rule | (F.col("source").isin(*FEATURED_SOURCES) & (F.col("path") == FEATURED_PATH))
    return rule


def attributed_events(
    views: DataFrame,
    actions: DataFrame,
    weights: DataFrame,
    view_dims: dict[str, Column] | None = None,
    action_dims: dict[str, Column] | None = None,
    impression: Column | None = None,
) -> DataFrame:
    """Views that are impressions and all actions, each with its decision weight.

    Output: is_view, amount (actions only), weight and the named dimension columns
    (e.g. {'day': F.col('day')}), built separately for views and for actions.
    Both event kinds go through one join with the weights.
    """
    view_dims = view_dims or {}
    action_dims = action_dims or {}
    rule = impression if impression is not None else impression_rule()
    v = views.where(rule).select(
        *EVENT_KEYS,
        F.lit(True).alias("is_view"),
        F.lit(None).cast("long").alias("amount"),
        *[c.alias(n) for n, c in view_dims.items()],
    )
    a = actions.select(
        *EVENT_KEYS,
        F.lit(False).alias("is_view"),
        F.col("advertiser_amount").alias("amount"),
        *[c.alias(n) for n, c in action_dims.items()],
    )
    return v.unionByName(a).join(weights, list(EVENT_KEYS))


def yield_aggregates() -> list[Column]:
    w = F.col("weight")
    return [
        F.sum(F.when(F.col("is_view"), w)).alias("impressions"),
        F.sum(F.when(~F.col("is_view"), w)).alias("conversions"),
        F.sum(F.col("amount") * w).alias("amount"),
    ]


def overall_yield(events: DataFrame) -> DataFrame:
    """One row of impressions, conversions, spend, cvr, ecpm; none unless both sides joined.

    Spend is null when every attributed amount is null.
    """
    return (
        events.agg(*yield_aggregates())
        .where((F.col("impressions") > 0) & (F.col("conversions") > 0))
        .select(
            "impressions",
            "conversions",
            spend("amount").alias("spend"),
            ratio("conversions", "impressions").alias("cvr"),
            (ratio(spend("amount"), "impressions") * 1000).alias("ecpm"),
        )
    )


def grouped_yield(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Yield per group with at least one impression; missing conversions and spend are 0."""
    g = events.groupBy(*by).agg(*yield_aggregates()).where(F.col("impressions") > 0)
    conv = F.coalesce(F.col("conversions"), F.lit(0).cast("long"))
    sp = F.coalesce(spend("amount"), F.lit(0.0))
    return g.select(
        *by,
        "impressions",
        conv.alias("conversions"),
        sp.alias("spend"),
        ratio(conv, "impressions").alias("cvr"),
        (ratio(sp, "impressions") * 1000).alias("ecpm"),
    )
