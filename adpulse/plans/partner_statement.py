"""The monthly statement of what each publisher app earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.sizing import bounded_broadcast


def month_of_actions(ad_actions: DataFrame, app_partners: DataFrame, month: str) -> DataFrame:
    """The month's different conversions with their app's name and partner; `known` tells whether the app is."""
    first = dt.date.fromisoformat(f"{month}-01")
    following = (first + dt.timedelta(days=31)).replace(day=1)
    rows = ad_actions.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(following))).distinct()
    apps = bounded_broadcast(app_partners.select("app_id", "app_name", "partner_id", F.lit(True).alias("known")))
    return rows.join(apps, rows["publisher_app_id"] == apps["app_id"], "left").withColumn("known", F.coalesce("known", F.lit(False)))


def partner_statement(actions: DataFrame) -> DataFrame:
    """Conversions, charges, reversals and spend per app, per partner and over all, from one aggregation of known conversions."""
    cents = lambda rows: F.coalesce(F.sum(F.when(rows, F.abs("advertiser_amount"))) / 100, F.lit(0.0))
    app = (F.col("partner_id"), F.col("app_id"), F.col("app_name"))
    totals = actions.where("known").groupingSets([app, app[:1], ()], *app).agg(
        F.grouping_id(*app).alias("left_out"), F.count(F.lit(1)).alias("conversions"),
        cents(F.col("advertiser_amount") < 0).alias("charges"), cents(F.col("advertiser_amount") > 0).alias("reversals"))
    level = F.when(F.col("left_out") == 0, "app").when(F.col("left_out") == 3, "partner").otherwise("all")
    return totals.select(level.alias("level"), "partner_id", "app_id", "app_name", "conversions", "charges", "reversals", (F.col("charges") - F.col("reversals")).alias("spend"))
