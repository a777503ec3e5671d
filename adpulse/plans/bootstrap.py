"""Bootstrap confidence intervals of the conversion rate per offer, resampling devices.

Devices are the resampling unit (their views and conversions are correlated).
The Poisson bootstrap gives every device an independent Poisson(1) weight in
each replicate, drawn from a hash of (device, replicate, seed), so replicates
need no shuffle to draw and are reproducible on recomputation. Events are first
reduced to one row per (offer, device); each row then fans out to the
replicates, and the weighted sums are aggregated per (offer, replicate) with
map-side partial aggregation, so a hot offer is spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.columns import IMPRESSION_SOURCES, ratio
from adpulse.sources.tables import read_table

REPLICATES = 200
SEED = 20260310
LEVEL = 0.95


def poisson_weight(uniform: F.Column, max_k: int = 12) -> F.Column:
    """Poisson(1) draw by inverting its CDF at a uniform in [0, 1)."""
    cdf, p = 0.0, math.exp(-1.0)
    w = None
    for k in range(max_k):
        cdf += p
        cond = uniform < F.lit(cdf)
        w = F.when(cond, F.lit(k)) if w is None else w.when(cond, F.lit(k))
        p /= k + 1
    return w.otherwise(F.lit(max_k))


def hash_uniform(*cols: F.Column) -> F.Column:
    """A uniform in [0, 1) from a 64-bit hash of the columns (53 bits kept)."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def device_counts(views: DataFrame, actions: DataFrame) -> DataFrame:
    v = views.where(F.col("source").isin(*IMPRESSION_SOURCES) & F.col("udid").isNotNull()).select(
        "offer_id", "udid", F.lit(1).alias("imp"), F.lit(0).alias("conv")
    )
    a = actions.where(F.col("udid").isNotNull()).select("offer_id", "udid", F.lit(0).alias("imp"), F.lit(1).alias("conv"))
    return v.unionByName(a).groupBy("offer_id", "udid").agg(
        F.sum("imp").cast("long").alias("impressions"), F.sum("conv").cast("long").alias("conversions")
    )


def cvr_bootstrap(views: DataFrame, actions: DataFrame, replicates: int = REPLICATES, seed: int = SEED, level: float = LEVEL) -> DataFrame:
    """Conversion rate per offer with its interval. Replicate -1 weighs every device once: it gives the plain totals in the same pass."""
    plain = F.col("b") == -1
    reps = device_counts(views, actions).select("offer_id", "udid", "impressions", "conversions",
                                                F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("b"))
    w = F.when(plain, F.lit(1)).otherwise(poisson_weight(hash_uniform(F.col("udid"), F.col("b"), F.lit(seed))))
    per_rep = (
        reps.withColumn("w", w)
        .groupBy("offer_id", "b")
        .agg(F.sum(F.col("w") * F.col("impressions")).alias("n"), F.sum(F.col("w") * F.col("conversions")).alias("x"), F.count(F.lit(1)).alias("devices"))
        .withColumn("cvr_b", F.when(~plain, ratio("x", "n")))
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return per_rep.groupBy("offer_id").agg(
        *[F.max(F.when(plain, F.col(total))).alias(name) for total, name in (("n", "impressions"), ("x", "conversions"), ("devices", "devices"))],
        F.percentile("cvr_b", F.array(F.lit(lo), F.lit(hi))).alias("q"),
        F.count("cvr_b").alias("replicates"),
    ).select(
        "offer_id", "devices", "impressions", "conversions",
        ratio("conversions", "impressions").alias("cvr"),
        F.col("q")[0].alias("cvr_low"), F.col("q")[1].alias("cvr_high"),
        "replicates",
    )


def offer_cvr_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return cvr_bootstrap(read_table(spark, root, "ad_views"), read_table(spark, root, "ad_actions"))
