"""Reports that are read day after day: a sequential test of the experiment and shifts in the length of publisher user ids."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adpulse.operators.asof import nulls_last
from adpulse.operators.sizing import bounded_broadcast
from adpulse.plans.device_readout import device_arms
from adpulse.sinks.workspace import materialized, run_folder

ALARM_LEVEL = 0.01


@F.pandas_udf(DoubleType())
def log_factorial(n: pd.Series) -> pd.Series:
    return n.map(lambda x: math.lgamma(x + 1))


def sequential_evidence(daily: DataFrame) -> DataFrame:
    """Running evidence from the (user_type, day, test, control, share): the day's converters per arm and the share of buckets in the test arm.

    If both arms convert alike, each converter is in the test arm with probability `share`. The evidence compares that with all other
    probabilities at once, and its largest value so far gives a p-value that may be read every day: it
    falls below a level by chance with at most that probability, however often one looks.
    """
    so_far = Window.partitionBy("user_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    x, y, s = F.col("test_converters"), F.col("control_converters"), F.col("share")
    counted = daily.select("user_type", "day", F.sum("test").over(so_far).alias("test_converters"), F.sum("control").over(so_far).alias("control_converters"), "share")
    evidence = log_factorial(x) + log_factorial(y) - log_factorial(x + y + 1) - x * F.ln(s) - y * F.ln(1 - s)
    return counted.withColumn("log_evidence", evidence).select(
        "user_type", "day", "test_converters", "control_converters", F.try_divide(x * (1 - s), y * s).alias("rate_ratio"), "log_evidence",
        F.least(F.exp(-F.max("log_evidence").over(so_far)), F.lit(1.0)).alias("p_value"))


def arm_sequential_test(ad_requests: DataFrame, arm_lookup: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Per user type and day, whether the test arm has won more converting devices than its share of buckets.

    A device counts if it was seen in one arm only, and converts once, on the first day of its conversions.
    """
    of = lambda arm: F.count_if(F.col("control_type") == arm)
    shares = bounded_broadcast(arm_lookup.distinct().groupBy("user_type").agg((of("test") / (of("test") + of("control"))).alias("share")).where("share > 0 AND share < 1"))
    devices = device_arms(ad_requests, arm_lookup).where(F.size("arms") == 1).select("udid", F.inline("arms"))
    first_days = ad_actions.where("udid IS NOT NULL").groupBy("udid").agg(F.min("day").alias("day"))
    converters = first_days.join(devices.where(F.col("control_type").isin("test", "control")), "udid")
    daily = converters.groupBy("user_type", "day").agg(of("test").alias("test"), of("control").alias("control"))
    return sequential_evidence(daily.join(shares, "user_type"))


def strongest_shift(counts: pd.DataFrame) -> pd.DataFrame:
    """The day that best divides one app's (day, length, devices) into two distributions, and the number of days that could."""
    table = counts.pivot_table(index="day", columns="length", values="devices", aggfunc="sum", fill_value=0).sort_index()
    if len(table) < 2:
        return pd.DataFrame(columns=["app_id", "shift_day", "devices_before", "devices_after", "score", "candidates"], dtype=object)
    up_to = table.to_numpy().cumsum(axis=0).cumsum(axis=1)
    before, after = up_to[:-1], up_to[-1] - up_to[:-1]
    a, b = before[:, -1], after[:, -1]
    score = np.abs(before / a[:, None] - after / b[:, None]).max(axis=1) * np.sqrt(a * b / (a + b))
    best = int(np.flatnonzero(score >= score.max() - 1e-9)[0])
    return pd.DataFrame({
        "app_id": [counts["app_id"].iloc[0]], "shift_day": [table.index[best + 1]], "devices_before": [a[best]], "devices_after": [b[best]],
        "score": [score[best]], "candidates": [len(score)]})


def id_length_shift(ad_actions: DataFrame) -> DataFrame:
    """Per app, the day from which publisher user ids differ most in length, and whether the change is beyond chance.

    Every device counts once per app, by its first conversion. The two sides of a day are compared by the largest
    difference of their distributions (Kolmogorov-Smirnov); the p-value allows for all days of all apps that were tried.
    Only counts per app, day and length are gathered, so a large app costs no more than a small one.
    """
    length = F.coalesce(F.char_length("publisher_user_id"), F.lit(-1))
    first = nulls_last("day", "time", length)
    devices = ad_actions.where("publisher_app_id IS NOT NULL AND udid IS NOT NULL").groupBy(F.col("publisher_app_id").alias("app_id"), "udid").agg(F.min(first).alias("first"))
    counts = devices.groupBy("app_id", F.col("first.v0").alias("day"), F.col("first.v2").alias("length")).agg(F.count(F.lit(1)).alias("devices"))
    shifts = counts.groupBy("app_id").applyInPandas(strongest_shift, "app_id string, shift_day date, devices_before long, devices_after long, score double, candidates long")
    shifts = materialized(shifts, run_folder(ad_actions.sparkSession, "id-length-shift"))
    tried = shifts.agg(F.sum("candidates")).first()[0] or 0
    p_value = F.least(2.0 * tried * F.exp(-2 * F.col("score") ** 2), F.lit(1.0))
    return shifts.drop("candidates").withColumn("p_value", p_value).withColumn("alarm", F.col("p_value") <= ALARM_LEVEL)
