"""The experiment read out per device, the unit that buckets are assigned to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import spend
from adpulse.operators.sizing import bounded_broadcast

ARMS = ("control", "test")


def device_arms(ad_requests: DataFrame, arm_lookup: DataFrame) -> DataFrame:
    """(udid, arms): every arm (user_type, control_type) that a device's request lines were in, in order."""
    lookup = bounded_broadcast(arm_lookup.select(F.col("opt_soa_type").alias("exp_label"), "control_test", F.struct("user_type", "control_type").alias("arm")))
    lines = ad_requests.where("udid IS NOT NULL").select("udid", "exp_label", "control_test").join(lookup, ["exp_label", "control_test"])
    return lines.groupBy("udid").agg(F.array_sort(F.collect_set("arm")).alias("arms"))


def crossovers(arms: DataFrame) -> DataFrame:
    """Devices that were seen in more than one arm and so belong to none."""
    return arms.where(F.size("arms") > 1)


def device_readout(arms: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Conversions and spend per device, test against control, with 95 % confidence intervals.

    The variance is that between devices, so a device with many conversions counts as one observation. User types with
    fewer than two devices in either arm are left out.
    """
    per_device = ad_actions.where("udid IS NOT NULL").groupBy("udid").agg(F.count(F.lit(1)).alias("conversions"), spend(F.sum("advertiser_amount")).alias("spend"))
    devices = arms.where(F.size("arms") == 1).select("udid", F.inline("arms")).join(per_device, "udid", "left")
    metric = lambda name: F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value"))
    values = devices.select("user_type", "control_type", F.inline(F.array(metric("conversions"), metric("spend"))))
    of = lambda arm: F.when(F.col("control_type") == arm, F.col("value"))
    moments = values.groupBy("user_type", "metric").agg(*(
        f(of(arm)).alias(f"{arm}_{name}") for arm in ARMS for name, f in (("devices", F.count), ("mean", F.avg), ("variance", F.var_samp))))
    difference, error = F.col("test_mean") - F.col("control_mean"), F.sqrt(F.expr("test_variance / test_devices + control_variance / control_devices"))
    return moments.where("control_devices >= 2 AND test_devices >= 2").select(
        "user_type", "metric", "control_devices", "test_devices", "control_mean", "test_mean", difference.alias("difference"), error.alias("std_error"),
        (difference - 1.96 * error).alias("ci_low"), (difference + 1.96 * error).alias("ci_high"))
