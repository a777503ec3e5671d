"""Targeting operators: persona-only offers, decision logs and acceptance counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import persona_ids, persona_match, present, ratio
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder


def is_persona_only(prefix: str = "") -> F.Column:
    """Offer rule that targets personas alone: no gender, age or income rule, some personas."""
    g, a, i, p = (F.col(prefix + c) for c in ("gender", "age", "income", "personas"))
    return (
        g.isNull()
        & (a.isNull() | (a == "[]"))
        & (i.isNull() | (i == "[]"))
        & p.isNotNull()
        & ~p.isin("", "[]")
    )


def persona_only_offers(offers: DataFrame) -> DataFrame:
    """Snapshot rows of offers targeted by persona alone; repeated rows stay."""
    return offers.where(is_persona_only())


def offer_multiplicity(offers: DataFrame) -> DataFrame:
    """(offer_id, offer_rows): how many persona-only snapshot rows each offer has.

    Joining decisions to the snapshot multiplies a decision by this count; carrying
    it as a weight avoids materialising the repeated rows.
    """
    return (
        persona_only_offers(offers)
        .groupBy("offer_id")
        .agg(F.count(F.lit(1)).alias("offer_rows"))
    )


def v1_decisions(persona_decisions: DataFrame) -> DataFrame:
    """Targeting 1.0 log under canonical names (ad_view_id, udid, offer_id, ...)."""
    return persona_decisions.select(
        F.col("ad_viewid").alias("ad_view_id"),
        "udid",
        F.col("primary_offerid").alias("offer_id"),
        F.col("exact_match_personaid").alias("persona_id"),
        "pval_confidence_score",
        "is_offer_persona_targeted",
        "date",
    )


def v2_decisions(targeting_decisions: DataFrame) -> DataFrame:
    """Targeting 2.0 log under canonical names; `accepted` is the raw logged text."""
    return targeting_decisions.select(
        "etl_date",
        F.col("avi").alias("ad_view_id"),
        "udid",
        "offer_id",
        "accepted",
        "device_persona",
        "offer_persona",
        "publisher_app_id",
    )


def valid_v2_decisions(targeting_decisions: DataFrame, require_offer_persona: bool = False) -> DataFrame:
    """Drop malformed 2.0 lines: publisher app missing (and, optionally, offer personas)."""
    cond = present("publisher_app_id")
    if require_offer_persona:
        cond = cond & present("offer_persona")
    return targeting_decisions.where(cond)


def with_persona_match(targeting_decisions: DataFrame) -> DataFrame:
    """Add is_match (device and offer persona lists share an id) and agrees (logged flag agrees)."""
    is_match = persona_match("offer_persona", "device_persona")
    return targeting_decisions.withColumn("is_match", is_match).withColumn(
        "agrees", F.col("is_match") == (F.col("accepted") == F.lit("true"))
    )


def acceptance_counts(decisions: DataFrame, offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Logged 'true'/'false' counts of 2.0 decisions on persona-only offers.

    Decisions are first reduced per offer (map-side partial aggregation, so a hot
    offer costs nothing extra), then weighted by the offer's snapshot multiplicity.
    Returns offer_id, *by, accepted, rejected (non-null request ids) and
    any_true / any_false (all rows), all already multiplied.
    """
    is_true = F.col("accepted") == "true"
    is_false = F.col("accepted") == "false"
    has_id = F.col("ad_view_id").isNotNull()
    per_offer = decisions.where(is_true | is_false).groupBy("offer_id", *by).agg(
        F.count_if(is_true & has_id).alias("t"),
        F.count_if(is_false & has_id).alias("f"),
        F.count_if(is_true).alias("any_t"),
        F.count_if(is_false).alias("any_f"),
    )
    m = F.col("offer_rows")
    return per_offer.join(bounded_broadcast(offer_multiplicity(offers)), "offer_id").select(
        "offer_id",
        *by,
        (F.col("t") * m).alias("accepted"),
        (F.col("f") * m).alias("rejected"),
        (F.col("any_t") * m).alias("any_true"),
        (F.col("any_f") * m).alias("any_false"),
    )


def acceptance_shares(counts: DataFrame) -> list[F.Column]:
    """Output columns of an acceptance report from accepted/rejected counts."""
    total = F.col("accepted") + F.col("rejected")
    return [
        F.col("accepted").alias("accepted_requests"),
        ratio("accepted", total).alias("accepted_ratio"),
        F.col("rejected").alias("rejected_requests"),
        ratio("rejected", total).alias("rejected_ratio"),
        total.alias("total_requests"),
    ]


def persona_substrings(text: str, max_len: int = 11) -> F.Column:
    """Every distinct substring of `text` up to max_len characters (11 fits any int as text)."""
    return F.expr(
        f"array_distinct(flatten(transform(sequence(1, greatest(length({text}), 1)), "
        f"i -> transform(sequence(1, least({max_len}, greatest(length({text}) - i + 1, 1))), "
        f"l -> substring({text}, i, l)))))"
    )


def persona_reach(decisions: DataFrame, offers: DataFrame, match: str = "substring") -> DataFrame:
    """Per persona-only offer: distinct decided requests and requests reachable via its personas.

    `decisions` are 1.0 decisions (ad_view_id, udid, offer_id, persona_id). A persona
    p pairs with an offers row when p's decimal text occurs in the row's personas
    text (match='substring') or equals one of its digit runs (match='exact').
    requests sums, over the pairs, the distinct (ad_view_id, udid) requests logged
    under p for any persona-only offer; a repeated snapshot row adds twice.

    The log is read once, for the distinct requests of every offer and every persona; these
    counts are stored. The pairing is an equi-join on the persona text, so no offer x persona
    product is ever built.
    """
    po = persona_only_offers(offers)
    j = decisions.join(bounded_broadcast(po.select("offer_id").distinct()), "offer_id", "left_semi")

    # Each decision counts for its offer and for its persona.
    sides = F.array(
        F.struct(F.lit("offer").alias("side"), F.col("offer_id").alias("name")),
        F.struct(F.lit("persona").alias("side"), F.col("persona_id").cast("string").alias("name")),
    )
    counts = (
        j.select(F.inline(sides), "ad_view_id", "udid")
        .where("name IS NOT NULL")
        .distinct()
        .groupBy("side", "name")
        .agg(F.count("ad_view_id").alias("requests"))
    )
    counts = materialized(counts, run_folder(decisions.sparkSession, "persona-reach"))
    accepted = counts.where("side = 'offer'").select(F.col("name").alias("offer_id"), F.col("requests").alias("accepted"))
    per_persona = counts.where("side = 'persona' AND requests > 0").select(
        F.col("name").alias("persona_text"), F.col("requests").alias("requests_p"))
    if match == "substring":
        candidates = persona_substrings("personas")
    elif match == "exact":
        candidates = F.array_distinct(persona_ids("personas"))
    else:
        raise ValueError(f"unknown persona match {match!r}")
    rows = (
        po.join(accepted.select("offer_id"), "offer_id", "left_semi")
        .groupBy("offer_id", "personas")
        .agg(F.count(F.lit(1)).alias("offer_rows"))
        .select("offer_id", "offer_rows", F.explode(candidates).alias("persona_text"))
    )
    reach = (
        rows.join(per_persona, "persona_text")
        .groupBy("offer_id")
        .agg(F.sum(F.col("offer_rows") * F.col("requests_p")).alias("requests"))
    )
    return reach.join(accepted, "offer_id").select(
        "offer_id",
        F.col("accepted").cast("double").alias("accepted_requests"),
        "requests",
    )
