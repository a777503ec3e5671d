"""SDK and currency investigations: views by currency type and publisher user id profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import currency_type, is_managed, rounded_share
from adpulse.operators.sizing import bounded_broadcast

SDK_VERSION = "11.2.0"
PLATFORM = "android"

APP_COLUMNS = ("app_id", "app_name", "partner_id", "partner_name")


def _day(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def sdk_views(
    ad_views: DataFrame,
    app_partners: DataFrame,
    currencies: DataFrame,
    first_day,
    last_day,
    sdk_version: str = SDK_VERSION,
    platform: str = PLATFORM,
) -> DataFrame:
    """Views of one SDK version on one platform's apps in a day range, with the currency's URL.

    The day predicate is a partition/row-group filter on the scan; both
    dimensions are small and broadcast after a size check.
    """
    v = ad_views.where(
        F.col("day").between(_day(first_day), _day(last_day))
        & (F.col("library_version") == sdk_version)
    ).select("app_id", "currency_id", "udid", "day")
    apps = bounded_broadcast(
        app_partners.where(F.col("app_platform") == platform).select(*APP_COLUMNS)
    )
    cur = bounded_broadcast(currencies.select("currency_id", "callback_url"))
    return v.join(apps, "app_id").join(cur, "currency_id")


def currency_views(ad_views, app_partners, currencies, first_day="2026-03-10", last_day="2026-03-17", **sdk) -> DataFrame:
    """Views with a device per app and currency type, largest first; `sdk` takes the sdk_version and platform of sdk_views."""
    return (
        sdk_views(ad_views, app_partners, currencies, first_day, last_day, **sdk)
        .groupBy(*APP_COLUMNS, currency_type("callback_url").alias("currency_type"))
        .agg(F.count("udid").alias("sdk11_2_0_views"))
        .orderBy(F.col("sdk11_2_0_views").desc())
    )


def non_managed_currency_views(ad_views, app_partners, currencies, first_day="2026-03-10", last_day="2026-03-17", **sdk) -> DataFrame:
    """currency_views over non-managed currencies only; a null callback URL is dropped."""
    return (
        sdk_views(ad_views, app_partners, currencies, first_day, last_day, **sdk)
        .where(~is_managed("callback_url"))
        .groupBy(*APP_COLUMNS)
        .agg(F.count("udid").alias("sdk11_2_0_views"))
        .select(*APP_COLUMNS, F.lit("Non-managed").alias("currency_type"), "sdk11_2_0_views")
        .orderBy(F.col("sdk11_2_0_views").desc())
    )


def affected_apps(ad_views, app_partners, currencies, day, **sdk) -> DataFrame:
    """One day's currency_views rows (app and currency type), unordered."""
    return (
        sdk_views(ad_views, app_partners, currencies, day, day, **sdk)
        .groupBy(*APP_COLUMNS, currency_type("callback_url").alias("currency_type"))
        .agg(F.count("udid").alias("sdk11_2_0_views"))
    )


def affected_app_users(ad_views, app_partners, currencies, day="2026-03-10", **sdk) -> DataFrame:
    """Distinct devices, on any SDK version, of the apps in one day's currency_views."""
    apps = affected_apps(ad_views, app_partners, currencies, day, **sdk).select(*APP_COLUMNS).distinct()
    users = (
        ad_views.where(F.col("day") == _day(day))
        .join(bounded_broadcast(apps.select("app_id"), bound_by=app_partners), "app_id", "left_semi")
        .groupBy("app_id")
        .agg(F.count_distinct("udid").alias("users"))
    )
    return apps.join(users, "app_id", "left").select(
        *APP_COLUMNS, F.coalesce("users", F.lit(0).cast("long")).alias("users")
    )


def id_length() -> F.Column:
    return F.char_length("publisher_user_id").alias("id_length")


def id_profile(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group and id length: distinct non-null ids, rows and their share rounded half up."""
    return (
        df.groupBy(*by, id_length())
        .agg(
            F.count_distinct("publisher_user_id").alias("distinct_userid"),
            F.count(F.lit(1)).alias("count_star"),
        )
        .withColumn("pct_unique", rounded_share("distinct_userid", "count_star"))
    )


def id_length_profile(ad_actions: DataFrame, day="2026-03-10") -> DataFrame:
    return id_profile(ad_actions.where(F.col("day") == _day(day)), []).orderBy(
        F.col("id_length").desc_nulls_last()
    )


def _actions_of_affected_apps(ad_actions, ad_views, app_partners, currencies, day, **sdk) -> DataFrame:
    b = affected_apps(ad_views, app_partners, currencies, day, **sdk).select(
        F.col("app_id").alias("publisher_app_id"), "app_name", "partner_name", "currency_type"
    )
    # at most two rows per app row (one per currency type): a bounded fan-out, and a
    # broadcast whose size follows from the app table
    return ad_actions.where(F.col("day") == _day(day)).join(
        bounded_broadcast(b, bound_by=app_partners, per_row=2), "publisher_app_id"
    )


def id_length_by_app(ad_actions, ad_views, app_partners, currencies, day="2026-03-10", **sdk) -> DataFrame:
    j = _actions_of_affected_apps(ad_actions, ad_views, app_partners, currencies, day, **sdk)
    return id_profile(j, ["app_name", "partner_name", "currency_type"]).orderBy(
        F.col("id_length").desc_nulls_last()
    )


def id_length_by_currency(ad_actions, ad_views, app_partners, currencies, day="2026-03-10", **sdk) -> DataFrame:
    j = _actions_of_affected_apps(ad_actions, ad_views, app_partners, currencies, day, **sdk)
    return id_profile(j, ["currency_type"]).orderBy(F.col("id_length").desc_nulls_last())


def id_length_by_day(ad_actions: DataFrame) -> DataFrame:
    return id_profile(ad_actions, ["day"])


def currency_classes(currencies: DataFrame) -> DataFrame:
    return currencies.select("currency_id", "app_id", currency_type("callback_url").alias("currency_type"))


def app_users_by_sdk(ad_views: DataFrame, app_partners: DataFrame) -> DataFrame:
    """Views with a device and distinct devices per day, app and SDK version."""
    apps = bounded_broadcast(app_partners.select("app_id", "app_name", "app_platform"))
    return (
        ad_views.select("day", "app_id", "library_version", "udid")
        .join(apps, "app_id")
        .groupBy("day", "app_id", "app_name", "app_platform", "library_version")
        .agg(F.count("udid").alias("views"), F.count_distinct("udid").alias("users"))
    )


def approx_users_by_app_day(ad_views: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per (day, app); fixed memory per group."""
    return ad_views.groupBy("day", "app_id").agg(
        F.approx_count_distinct("udid", relative_error).cast("double").alias("users_estimate"),
        F.count("udid").alias("views"),
    )


def approx_id_length_quantiles(ad_actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of publisher user id length per app."""
    q = F.percentile_approx(F.char_length("publisher_user_id"), [0.5, 0.95], accuracy)
    return (
        ad_actions.where(F.col("publisher_user_id").isNotNull())
        .groupBy("publisher_app_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "publisher_app_id", "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
        )
    )
