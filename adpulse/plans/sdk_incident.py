"""The reach of one SDK release and whether publisher user ids are less unique on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import rounded_share
from adpulse.operators.sizing import bounded_broadcast


def sdk_incident(ad_views: DataFrame, ad_actions: DataFrame, app_partners: DataFrame, library_version: str, platform: str, first_day: str, last_day: str) -> DataFrame:
    """Per app with a device on the release: devices on and off it, their conversions, and how unique publisher user ids are on each.

    A device is on the release in an app if any of its views there in the period was sent by it. Every conversion meets one row for
    its app and device; user ids are counted per app and id first, so a frequent id or a large app is no single task.
    """
    period = F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    apps = app_partners.where(F.col("app_platform") == platform).select("app_id", "app_name", "partner_id", "partner_name")
    on = F.coalesce(F.col("library_version") == library_version, F.lit(False))
    devices = (
        ad_views.where(period & F.col("udid").isNotNull()).select("app_id", "udid", on.alias("on"))
        .join(bounded_broadcast(apps.select("app_id")), "app_id").groupBy("app_id", "udid").agg(F.max("on").alias("on"))
    )
    users = devices.groupBy("app_id").agg(F.count_if("on").alias("users_on"), F.count_if(~F.col("on")).alias("users_off")).where("users_on > 0")
    conversions = ad_actions.where(period).select(F.col("publisher_app_id").alias("app_id"), "udid", "publisher_user_id").join(devices, ["app_id", "udid"])
    ids = conversions.groupBy("app_id", "on", "publisher_user_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda on, value: F.when(F.col("on") == on, value)
    counted = ids.groupBy("app_id").agg(*(
        f.alias(f"{name}_{side_name}") for side_name, on in (("on", True), ("off", False))
        for name, f in (("conversions", F.sum(side(on, F.col("n")))), ("ids", F.count(side(on, F.col("publisher_user_id")))))))
    return bounded_broadcast(apps).join(users, "app_id").join(counted, "app_id", "left").select(
        "app_id", "app_name", "partner_id", "partner_name", "users_on", "users_off",
        *(F.coalesce(f"conversions_{s}", F.lit(0)).alias(f"conversions_{s}") for s in ("on", "off")),
        *(F.when(F.col(f"conversions_{s}") > 0, rounded_share(f"ids_{s}", f"conversions_{s}")).alias(f"unique_{s}") for s in ("on", "off")))
