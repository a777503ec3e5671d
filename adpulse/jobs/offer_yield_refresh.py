"""The daily offer yield, kept correct as late rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import IMPRESSION_SOURCES, spend, utc_date_of
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder, stored_so_far

STORED = "offer_id string, impressions long, conversions long, spend double, computed_from string, event_day date"


def counted_events(ad_views: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Impressions and conversions with the UTC day on which they happened, which may be before the day they arrived."""
    views = ad_views.where(F.col("source").isin(*IMPRESSION_SOURCES)).select(utc_date_of(ad_views, "time").alias("event_day"), "offer_id", F.lit(True).alias("view"))
    actions = ad_actions.select(utc_date_of(ad_actions, "time").alias("event_day"), "offer_id", F.lit(False).alias("view"), "advertiser_amount")
    return views.unionByName(actions, allowMissingColumns=True)


def refresh_offer_yield(spark: SparkSession, ad_views: DataFrame, ad_actions: DataFrame, out: str) -> DataFrame:
    """Bring the report stored at `out` up to date and return it; `refreshed` marks the days that were computed again.

    Each day is stored with a fingerprint of the rows that it was computed from: their number and the sum of their hashes. Only days
    whose fingerprint differs now are computed and replaced. As it is stored with the day's rows, a run that was stopped leaves
    days either old or new, and the next run completes them. A day that lost all its rows becomes empty.
    """
    events = counted_events(ad_views, ad_actions)
    print_of = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64("offer_id", "view", F.coalesce("advertiser_amount", F.lit(1 << 62))).cast("decimal(20,0)")))
    now = events.groupBy("event_day").agg(print_of.alias("computed_from"))
    before = stored_so_far(spark, out, STORED).select(F.col("event_day").alias("old_day"), F.col("computed_from").alias("old")).distinct()
    days = now.join(before, F.col("event_day").eqNullSafe(F.col("old_day")), "full")
    changed = materialized(
        days.where(~F.col("computed_from").eqNullSafe(F.col("old"))).select(F.coalesce("event_day", "old_day").alias("changed_day"), "computed_from"),
        f"{run_folder(spark, 'offer-yield-refresh')}/changed")
    fresh = events.join(bounded_broadcast(changed), F.col("event_day").eqNullSafe(F.col("changed_day"))).groupBy("event_day", "offer_id").agg(
        F.count_if("view").alias("impressions"), F.count_if(~F.col("view")).alias("conversions"),
        F.coalesce(spend(F.sum("advertiser_amount")), F.lit(0.0)).alias("spend"), F.any_value("computed_from").alias("computed_from"))
    # A day without rows gets one without counts, so that its old rows are replaced too.
    gone = changed.where("computed_from IS NULL").select(F.col("changed_day").alias("event_day"))
    fresh.unionByName(gone, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(out)
    return stored_so_far(spark, out, STORED).where("computed_from IS NOT NULL").join(
        bounded_broadcast(changed.select("changed_day", F.lit(True).alias("refreshed"))), F.col("event_day").eqNullSafe(F.col("changed_day")), "left",
    ).select("event_day", "offer_id", "impressions", "conversions", "spend", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))
