"""What devices saw, converted on and could be shown: attribution to the last view, offer affinity and audience sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import persona_ids, ratio, utc_instant_of
from adpulse.operators.asof import HOUR, latest_before, nulls_last
from adpulse.operators.ranks import numbered
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder

OFFERS_A_BLOCK = 100


def last_view_attribution(ad_actions: DataFrame, ad_views: DataFrame) -> DataFrame:
    """Every conversion with the device's latest view of the offer that is not after it, whatever their request ids.

    Finds the placement of conversions whose request id was lost or belongs to another request. Of views
    at the same time the first by (ad_view_id, source) is taken, nulls last; without a view the last four columns are null.
    """
    actions = ad_actions.select(
        "ad_view_id", "udid", "offer_id", "advertiser_amount", F.col("time").alias("action_time"), F.unix_micros(utc_instant_of(ad_actions, "time")).alias("at"))
    views = ad_views.select(
        "udid", "offer_id", F.unix_micros(utc_instant_of(ad_views, "time")).alias("at"), F.struct(nulls_last("ad_view_id", "source").alias("view"), "time").alias("state"))
    return latest_before(actions, views, ["udid", "offer_id"]).select(
        "ad_view_id", "udid", "offer_id", "advertiser_amount", "action_time",
        F.col("state.view.v0").alias("view_request_id"), F.col("state.view.v1").alias("view_source"), F.col("state.time").alias("view_time"),
        ((F.col("at") - F.col("state_at")) / 1_000_000).alias("delay_seconds"))


def offer_affinity(ad_actions: DataFrame) -> DataFrame:
    """Pairs of offers that the same devices converted on, with the lift over what chance would give.

    Devices with the same offers become one weighted row. Lists of offers are cut into blocks, and each pair of blocks
    is a row of its own, so a device with very many offers is spread over tasks and no pair is left out.
    """
    spark = ad_actions.sparkSession
    known = ad_actions.where("udid IS NOT NULL AND offer_id IS NOT NULL")
    lists = known.groupBy("udid").agg(F.array_sort(F.collect_set("offer_id")).alias("offers"))
    lists = materialized(lists.groupBy("offers").agg(F.count(F.lit(1)).alias("devices")), run_folder(spark, "offer-affinity"))
    all_devices = lists.agg(F.sum("devices")).first()[0] or 0

    blocks = F.transform(F.sequence(F.lit(1), F.size("offers"), F.lit(OFFERS_A_BLOCK)), lambda at: F.slice("offers", at, OFFERS_A_BLOCK))
    first = lists.where(F.size("offers") > 1).select("devices", blocks.alias("blocks")).select("devices", "blocks", F.posexplode("blocks").alias("at", "firsts"))
    both = first.select("devices", "firsts", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("seconds"))
    # The rows are few and small but expand by up to 10,000 pairs each, so their number of partitions is fixed.
    both = both.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = both.select("devices", F.explode("firsts").alias("offer_a"), "seconds").select("devices", "offer_a", F.explode("seconds").alias("offer_b"))
    together = pairs.where("offer_a < offer_b").groupBy("offer_a", "offer_b").agg(F.sum("devices").alias("devices_both"))

    alone = lists.select(F.explode("offers").alias("offer"), "devices").groupBy("offer").agg(F.sum("devices").alias("n"))
    of = lambda side: bounded_broadcast(alone.select(F.col("offer").alias(f"offer_{side}"), F.col("n").alias(f"devices_{side}")))
    lift = F.col("devices_both") * F.lit(float(all_devices)) / (F.col("devices_a").cast("double") * F.col("devices_b"))
    return together.join(of("a"), "offer_a").join(of("b"), "offer_b").select("offer_a", "offer_b", "devices_a", "devices_b", "devices_both", lift.alias("lift"))


def offer_audience_reach(offers: DataFrame, targeting_decisions: DataFrame, ad_views: DataFrame) -> DataFrame:
    """How many devices share a persona with each offer, and how many of those have already been shown it.

    Devices with the same personas are one weighted row, and so are offers. The two meet by persona id and count at the first
    one they share, so each pair counts once without being stored, sorted or sent. Only views are looked up by device.
    """
    spark = offers.sparkSession
    texts = targeting_decisions.where("udid IS NOT NULL").select("udid", "device_persona").distinct()
    devices = materialized(
        texts.select("udid", F.explode_outer(persona_ids("device_persona")).alias("persona")).groupBy("udid").agg(F.array_sort(F.collect_set("persona")).alias("personas")),
        run_folder(spark, "device-personas"))
    groups = devices.groupBy("personas").agg(F.count(F.lit(1)).alias("devices"))
    all_devices = devices.count()
    wanted = materialized(
        offers.select("offer_id", F.explode(persona_ids("personas")).alias("persona")).groupBy("offer_id").agg(F.array_sort(F.collect_set("persona")).alias("offer_personas")),
        run_folder(spark, "offer-personas"))
    audiences = wanted.select("offer_personas").distinct().select("offer_personas", F.posexplode("offer_personas").alias("before", "persona"))
    reached = (
        groups.select("personas", "devices", F.explode("personas").alias("persona"))
        .join(bounded_broadcast(audiences), "persona")
        .where(~F.arrays_overlap("personas", F.slice("offer_personas", F.lit(1), F.col("before"))))
        .groupBy("offer_personas").agg(F.sum("devices").alias("audience"))
    )
    shown = (
        ad_views.select("udid", "offer_id").where("udid IS NOT NULL AND offer_id IS NOT NULL").distinct()
        .join(devices.where(F.size("personas") > 0), "udid").join(bounded_broadcast(wanted), "offer_id")
        .where(F.arrays_overlap("offer_personas", "personas"))
        .groupBy("offer_id").agg(F.count(F.lit(1)).alias("shown"))
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    counted = wanted.join(reached, "offer_personas", "left").join(shown, "offer_id", "left").select("offer_id", count("audience"), count("shown"))
    return counted.select("offer_id", "audience", ratio("audience", F.lit(all_devices)).alias("audience_share"), "shown", ratio("shown", "audience").alias("shown_share"))


def exposure_response(ad_views: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """The conversion rate of a device's first, second, ... exposure to an offer, to set frequency caps.

    An exposure is a distinct time at which the device was shown the offer. A conversion belongs to the latest exposure
    that is not after it, and an exposure is converted once however many conversions it has.
    """
    pair = ["udid", "offer_id"]
    moments = lambda df: df.where("udid IS NOT NULL AND offer_id IS NOT NULL AND time IS NOT NULL").select(*pair, F.unix_micros(utc_instant_of(df, "time")).alias("at")).distinct()
    shown = materialized(moments(ad_views).withColumn("slice", F.floor(F.col("at") / HOUR)), run_folder(ad_views.sparkSession, "exposures"))
    exposures = numbered(shown, pair, "slice", ["at"], "before").select(*pair, "at", (F.col("before") + 1).alias("state"))
    converted = latest_before(moments(ad_actions), exposures, pair).where("state IS NOT NULL").groupBy(*pair, "state").agg(F.lit(1).alias("converted"))
    counts = exposures.groupBy("state").agg(F.count(F.lit(1)).alias("exposures"))
    hits = converted.groupBy("state").agg(F.count(F.lit(1)).alias("converted"))
    return counts.join(hits, "state", "left").select(
        F.col("state").alias("exposure_no"), "exposures", F.coalesce("converted", F.lit(0)).alias("converted"),
        ratio(F.coalesce("converted", F.lit(0)), "exposures").alias("conversion_rate"))
