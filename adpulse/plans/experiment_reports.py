"""A/B experiment reports: decisions by user type, labelled requests and arm metrics."""

from __future__ import annotations

import math

import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.arms import ARM_RULES
from adpulse.functions.columns import ratio, spend
from adpulse.operators.attribution import attributed_events
from adpulse.operators.experiments import (
    arm_flag_counts,
    assign_arms,
    classify_requests,
    decision_counts,
    joined_requests,
    known_requests,
    label_v1_decisions,
    label_v2_decisions,
    label_with_lookup,
    raw_decision_counts,
)
from adpulse.operators.targeting import v1_decisions, v2_decisions, valid_v2_decisions
from adpulse.sinks.workspace import materialized, run_folder

BUCKETS = tuple(str(b) for b in range(10))


def ab_v1_decisions(persona_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """Distinct 1.0 accept / reject decisions per offer and user type (known type and bucket)."""
    d = label_v1_decisions(v1_decisions(persona_decisions))
    return decision_counts(d, known_requests(ad_requests))


def ab_v1_decisions_arm_only(persona_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """As ab_v1_decisions, restricted to requests in the eval_v1 control arm."""
    d = label_v1_decisions(v1_decisions(persona_decisions))
    return decision_counts(d, known_requests(ad_requests, arm_rule="eval_v1", arm_value="control"))


def ab_v2_decisions(targeting_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """Distinct 2.0 decisions per offer and user type, the decision recomputed from persona lists."""
    d = label_v2_decisions(
        v2_decisions(valid_v2_decisions(targeting_decisions, require_offer_persona=True))
    )
    return decision_counts(d, known_requests(ad_requests))


def ab_raw_decisions(persona_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """1.0 decision x request-line rows per offer, user type and decision; no filter, no dedup."""
    d = label_v1_decisions(v1_decisions(persona_decisions))
    return raw_decision_counts(d, ad_requests)


def ab_raw_v2_decisions(targeting_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    """2.0 decision x request-line rows per offer, user type and recomputed decision; no user filter, no dedup."""
    d = label_v2_decisions(v2_decisions(valid_v2_decisions(targeting_decisions, require_offer_persona=True)))
    return raw_decision_counts(d, ad_requests)


def ab_joined_requests(targeting_decisions: DataFrame, ad_requests: DataFrame) -> DataFrame:
    return joined_requests(targeting_decisions, ad_requests)


def ab_labelled_requests(targeting_decisions: DataFrame, ad_requests: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    return label_with_lookup(joined_requests(targeting_decisions, ad_requests), arm_lookup)


def ab_arm_counts(targeting_decisions: DataFrame, ad_requests: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    """Labelled rows per arm and raw flag, counted without materialising the labelled rows."""
    return arm_flag_counts(targeting_decisions, ad_requests, arm_lookup)


def ab_invalid_flags(targeting_decisions: DataFrame, ad_requests: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    """Labelled rows whose flag is present but neither 'true' nor 'false' (exact text)."""
    odd = targeting_decisions.where(
        F.col("accepted").isNotNull() & ~F.col("accepted").isin("true", "false")
    )
    return ab_labelled_requests(odd, ad_requests, arm_lookup)


def request_arms(ad_requests: DataFrame) -> DataFrame:
    """Every request line with its user type and its arm under each named rule set."""
    r = assign_arms(classify_requests(ad_requests), tuple(ARM_RULES))
    return r.select("tracking_id", "udid", "control_test", "user_type", *[f"arm_{n}" for n in ARM_RULES])


def bucket_balance_check(ad_requests: DataFrame) -> DataFrame:
    """Distinct devices per bucket and user type, their shares and a chi-square of evenness."""
    r = classify_requests(ad_requests).where(
        F.col("user_type").isin("new", "old") & F.col("control_test").isin(*BUCKETS)
    )
    devices = r.groupBy("user_type", "control_test").agg(F.count_distinct("udid").alias("devices"))
    # Buckets without lines count 0 devices.
    by_bucket = F.map_from_entries(F.collect_list(F.struct("control_test", "devices"))).alias("by_bucket")
    full = (
        devices.groupBy("user_type").agg(by_bucket)
        .select("user_type", "by_bucket", F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("control_test"))
        .withColumn("devices", F.coalesce(F.try_element_at("by_bucket", "control_test"), F.lit(0).cast("long")))
    )
    per_type = Window.partitionBy("user_type")
    n = F.sum("devices").over(per_type)
    expected = n / F.lit(len(BUCKETS))
    full = full.withColumn("n", n).withColumn("expected", expected)
    chi = F.sum(F.try_divide((F.col("devices") - F.col("expected")) ** 2, F.col("expected"))).over(per_type)
    return full.select(
        "user_type", "control_test", "devices",
        ratio("devices", "n").alias("share"),
        chi.alias("chi_square"),
    )


def arm_yield(targeting_decisions, ad_requests, arm_lookup, ad_views, ad_actions, by_day: bool = False) -> DataFrame:
    """Requests, impressions, conversions and spend per labelled arm and user type.

    R is the distinct labelled (request, device, offer, arm) set; events join it
    on (ad_view_id, udid, offer_id). A key sits in one arm per distinct label, so
    the join emits at most one row per event and arm label. With by_day, events
    are split by their partition day and requests are counted over all days.
    R is stored for the run, so both logs are read and joined once.
    """
    arms = ("user_type", "targeting_version", "control_type")
    r = (
        ab_labelled_requests(targeting_decisions, ad_requests, arm_lookup)
        .select("ad_view_id", "udid", "offer_id", *arms)
        .distinct()
    )
    r = materialized(r, run_folder(r.sparkSession, "labelled-requests"))
    requests = r.groupBy(*arms).agg(F.count_distinct("ad_view_id").alias("requests"))
    weights = r.where(
        F.col("ad_view_id").isNotNull() & F.col("udid").isNotNull() & F.col("offer_id").isNotNull()
    ).withColumn("weight", F.lit(1).cast("long"))
    dims = {"event_day": F.col("day")} if by_day else {}
    by = [*dims, *arms]
    ev = attributed_events(ad_views, ad_actions, weights, dims, dims)
    g = ev.groupBy(*by).agg(
        F.count_if(F.col("is_view")).alias("impressions"),
        F.count_if(~F.col("is_view")).alias("conversions"),
        F.sum("amount").alias("amount"),
    )
    out = g.join(requests, list(arms)) if by_day else requests.join(g, list(arms), "left")
    imp = F.coalesce("impressions", F.lit(0).cast("long"))
    conv = F.coalesce("conversions", F.lit(0).cast("long"))
    sp = F.coalesce(spend("amount"), F.lit(0.0))
    return out.select(
        *by, "requests",
        imp.alias("impressions"), conv.alias("conversions"), sp.alias("spend"),
        ratio(conv, imp).alias("cvr"),
        (ratio(sp, imp) * 1000).alias("ecpm"),
    )


def _normal_tail(z: pd.Series) -> pd.Series:
    # two-sided normal tail 2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2)
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")


def two_sided_p_value(z: F.Column) -> F.Column:
    """Two-sided normal p-value of a z statistic (null stays null); runs on one row per group."""
    return F.pandas_udf(_normal_tail, "double")(z)


def arm_lift_test(arm_yield_df: DataFrame) -> DataFrame:
    """Two-proportion z-test of conversion rate, test against control, per user type.

    z and p_value are null where the pooled rate is 0, 1 or more (a view can convert repeatedly), which leaves no variance.
    """
    is_test = F.col("control_type") == "test"
    is_control = F.col("control_type") == "control"
    j0 = arm_yield_df.groupBy("user_type").agg(
        F.sum(F.when(is_test, F.col("impressions"))).alias("n1"),
        F.sum(F.when(is_test, F.col("conversions"))).alias("x1"),
        F.sum(F.when(is_control, F.col("impressions"))).alias("n0"),
        F.sum(F.when(is_control, F.col("conversions"))).alias("x0"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_control).alias("control_rows"),
    )
    j = j0.where((F.col("test_rows") > 0) & (F.col("control_rows") > 0) & (F.col("n1") > 0) & (F.col("n0") > 0))
    p1 = F.col("x1") / F.col("n1")
    p0 = F.col("x0") / F.col("n0")
    p = (F.col("x0") + F.col("x1")) / (F.col("n0") + F.col("n1"))
    variance = p * (1 - p) * (1 / F.col("n0") + 1 / F.col("n1"))
    z = (p1 - p0) / F.when(variance > 0, F.sqrt(variance))
    p_value = two_sided_p_value(F.col("z"))
    return (
        j.select(
            "user_type",
            p0.alias("control_cvr"),
            p1.alias("test_cvr"),
            F.try_divide(p1, F.when(p0 != 0, p0)).alias("ratio_"),
            z.alias("z"),
        )
        .withColumn("lift", F.col("ratio_") - 1)
        .withColumn("p_value", p_value)
        .select("user_type", "control_cvr", "test_cvr", "lift", "z", "p_value")
    )
