"""One row per ad request from the five logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.columns import spend
from adpulse.operators.asof import nulls_last

LINE = ("udid", "exp_label", "control_test", "day")


def request_history(ad_requests: DataFrame, persona_decisions: DataFrame, targeting_decisions: DataFrame, ad_views: DataFrame, ad_actions: DataFrame) -> DataFrame:
    """Each request id of any log with its request line, decisions, views, conversions and spend.

    The logs are stacked as narrow rows and folded by request id, so no log is joined with another. Rows of a log that
    are equal in every column count once: they share two hashes of the whole row. The request line is the
    first by (call_time, udid, exp_label, control_test, day), nulls last.
    """
    def narrow(log: str, df: DataFrame, key: str, **fields: Column) -> DataFrame:
        whole = [F.col(f"`{c}`") for c in df.columns]
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).alias("request_id"), F.lit(log).alias("log"), F.xxhash64(*whole, *(c.isNull() for c in whole)).alias("print"), F.hash(*whole).alias("print2"),
            *(c.alias(name) for name, c in fields.items()))

    stacked = narrow("lines", ad_requests, "tracking_id", line=nulls_last("call_time", *LINE))
    for more in (
        narrow("v1", persona_decisions, "ad_viewid"),
        narrow("v2", targeting_decisions, "avi", accepted=F.coalesce(F.col("accepted") == "true", F.lit(False))),
        narrow("views", ad_views, "ad_view_id"),
        narrow("actions", ad_actions, "ad_view_id", amount=F.col("advertiser_amount")),
    ):
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    rows = stacked.groupBy("request_id", "log", "print", "print2").agg(*(F.max(c).alias(c) for c in ("line", "accepted", "amount")))
    rows_of = lambda log, name: F.count_if(F.col("log") == log).alias(name)
    return rows.groupBy("request_id").agg(
        F.min("line").alias("line"), rows_of("lines", "request_lines"), rows_of("v1", "v1_decisions"), rows_of("v2", "v2_decisions"),
        F.count_if("accepted").alias("v2_accepted"), rows_of("views", "views"), rows_of("actions", "conversions"),
        F.coalesce(spend(F.sum("amount")), F.lit(0.0)).alias("spend"),
    ).select(
        "request_id", *(F.col(f"line.v{i}").alias(c) for i, c in enumerate(LINE, 1)),
        "request_lines", "v1_decisions", "v2_decisions", "v2_accepted", "views", "conversions", "spend")
