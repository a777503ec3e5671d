"""A/B experiment operators: user types, arms, request joins and decision counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.arms import ARM_RULES, arm
from adpulse.functions.columns import user_type
from adpulse.operators.sizing import bounded_broadcast


def classify_requests(requests: DataFrame, label: str = "exp_label") -> DataFrame:
    """Add user_type ('new', 'old', 'unknown') from the request's experiment label."""
    return requests.withColumn("user_type", user_type(label))


def assign_arms(requests: DataFrame, rules: Sequence[str] = tuple(ARM_RULES)) -> DataFrame:
    """Add arm_<rule> for each named rule set (requests must carry user_type)."""
    return requests.withColumns({f"arm_{r}": arm("user_type", "control_test", r) for r in rules})


def label_v1_decisions(v1: DataFrame) -> DataFrame:
    """Targeted 1.0 decisions labelled 'accepted' (scored) or 'rejected'."""
    return v1.where(F.col("is_offer_persona_targeted")).withColumn(
        "decision",
        F.when(F.col("pval_confidence_score").isNotNull(), F.lit("accepted")).otherwise(
            F.lit("rejected")
        ),
    )


def label_v2_decisions(v2: DataFrame) -> DataFrame:
    """2.0 decisions relabelled from their persona lists, ignoring the logged flag."""
    from adpulse.functions.columns import persona_match

    return v2.withColumn(
        "decision",
        F.when(persona_match("offer_persona", "device_persona"), F.lit("accepted")).otherwise(
            F.lit("rejected")
        ),
    )


def known_requests(requests: DataFrame, arm_rule: str | None = None, arm_value: str | None = None) -> DataFrame:
    """Distinct (tracking_id, user_type) of request lines with a known type and bucket.

    With arm_rule, only lines whose arm under that rule set equals arm_value remain.
    """
    r = classify_requests(requests).where(
        F.col("user_type").isin("new", "old") & F.col("control_test").isNotNull()
    )
    if arm_rule is not None:
        r = r.where(arm("user_type", "control_test", arm_rule) == F.lit(arm_value))
    return r.select("tracking_id", "user_type").distinct()


def decision_counts(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (ad_view_id, udid) per (offer_id, user_type, decision).

    decisions: ad_view_id, udid, offer_id, decision; requests: distinct
    (tracking_id, user_type). Both sides are deduplicated before the join on the
    request id, so every joined row is already a distinct counted pair.
    """
    d = (
        decisions.select("ad_view_id", "udid", "offer_id", "decision")
        .distinct()
    )
    return (
        d.join(requests, d["ad_view_id"] == requests["tracking_id"])
        .groupBy("offer_id", "user_type", F.col("decision").alias("accepted"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def raw_decision_counts(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Joined decision x request-line rows per (offer_id, user_type, decision), no dedup.

    Each side is reduced to counts per join key first, so repeated lines multiply
    arithmetically instead of producing every pair.
    """
    d = (
        decisions.groupBy("ad_view_id", "offer_id", "decision")
        .agg(F.count(F.lit(1)).alias("nd"))
    )
    r = (
        classify_requests(requests)
        .groupBy("tracking_id", "user_type")
        .agg(F.count(F.lit(1)).alias("nr"))
    )
    return (
        d.join(r, d["ad_view_id"] == r["tracking_id"])
        .groupBy("offer_id", "user_type", F.col("decision").alias("accepted"))
        .agg(F.sum(F.col("nd") * F.col("nr")).alias("freq"))
    )


def joined_requests(targeting_decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid 2.0 decisions with their request-log lines, joined on request id and device."""
    from adpulse.operators.targeting import valid_v2_decisions

    d = valid_v2_decisions(targeting_decisions).select("avi", "udid", "offer_id", "accepted")
    r = requests.select(
        F.col("tracking_id"),
        F.col("udid").alias("tracking_udid"),
        F.col("exp_label").alias("opt_soa_type"),
        "control_test",
    )
    j = d.join(r, (d["avi"] == r["tracking_id"]) & (d["udid"] == r["tracking_udid"]))
    return j.select(
        "udid",
        F.col("avi").alias("ad_view_id"),
        "offer_id",
        "accepted",
        "tracking_udid",
        "tracking_id",
        "opt_soa_type",
        "control_test",
    )


LABELLED_COLUMNS = (
    "udid",
    "ad_view_id",
    "tracking_id",
    "opt_soa_type",
    "control_test",
    "offer_id",
    "accepted",
    "user_type",
    "targeting_version",
    "control_type",
)


def label_with_lookup(joined: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    """Label joined requests with user type, targeting version and arm by exact (label, bucket)."""
    lk = bounded_broadcast(
        arm_lookup.select(
            F.col("opt_soa_type").alias("lk_label"),
            F.col("control_test").alias("lk_bucket"),
            "user_type",
            "targeting_version",
            "control_type",
        )
    )
    j = joined.join(
        lk,
        (joined["opt_soa_type"] == lk["lk_label"]) & (joined["control_test"] == lk["lk_bucket"]),
    )
    return j.select(*LABELLED_COLUMNS)


def arm_flag_counts(
    targeting_decisions: DataFrame, requests: DataFrame, arm_lookup: DataFrame
) -> DataFrame:
    """Rows of the labelled join per (control_type, raw accepted), without building the rows.

    Decisions are counted per (avi, udid, accepted) and labelled request lines per
    (tracking_id, udid, control_type); the join of those counts multiplies them.
    """
    from adpulse.operators.targeting import valid_v2_decisions

    d = (
        valid_v2_decisions(targeting_decisions)
        .groupBy("avi", "udid", "accepted")
        .agg(F.count(F.lit(1)).alias("nd"))
    )
    lk = bounded_broadcast(
        arm_lookup.select(
            F.col("opt_soa_type").alias("exp_label"), "control_test", "control_type"
        )
    )
    r = (
        requests.join(lk, ["exp_label", "control_test"])
        .withColumnRenamed("udid", "tracking_udid")
        .groupBy("tracking_id", "tracking_udid", "control_type")
        .agg(F.count(F.lit(1)).alias("nr"))
    )
    return (
        d.join(r, (d["avi"] == r["tracking_id"]) & (d["udid"] == r["tracking_udid"]))
        .groupBy("control_type", "accepted")
        .agg(F.sum(F.col("nd") * F.col("nr")).alias("count_requests"))
    )


def count_by_arm_and_flag(labelled: DataFrame) -> DataFrame:
    """Rows per (control_type, accepted) of labelled requests; null flags form a group."""
    return labelled.groupBy("control_type", "accepted").agg(
        F.count(F.lit(1)).alias("count_requests")
    )
