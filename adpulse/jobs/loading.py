"""Loading jobs: raw text logs into canonical, columnar tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.logs import (
    read_decision_log,
    read_offer_snapshot,
    read_request_log,
    split_decisions,
)


def load_request_log(
    spark: SparkSession, log_root: str, days: Sequence[str] | None = None, columnar_out: str | None = None
) -> DataFrame:
    """Request lines of the chosen days; optionally also written as Parquet partitioned by day.

    When written, the stored table is returned, so the text is parsed once.
    """
    requests = read_request_log(spark, log_root, days)
    if columnar_out:
        requests.write.mode("overwrite").partitionBy("day").parquet(columnar_out)
        return stored_table(spark, columnar_out, requests)
    return requests


def stored_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The partitioned Parquet table at `path`, with the columns and types of `like`."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def load_targeting_log(
    spark: SparkSession,
    log_roots: dict[str, str],
    quarantine_out: str | None = None,
    canonical_out: str | None = None,
) -> DataFrame:
    """2.0 decision logs of any layouts ({layout: root}) as one canonical table.

    Lines without a publisher app id go to the quarantine output; the valid lines
    are returned (and written as Parquet partitioned by etl_date when asked, in
    which case the stored table is what is returned).
    """
    parts = [read_decision_log(spark, root, layout) for layout, root in log_roots.items()]
    decisions = parts[0]
    for p in parts[1:]:
        decisions = decisions.unionByName(p)
    valid, quarantined = split_decisions(decisions)
    if quarantine_out:
        quarantined.write.mode("overwrite").parquet(quarantine_out)
    if canonical_out:
        valid.write.mode("overwrite").partitionBy("etl_date").parquet(canonical_out)
        return stored_table(spark, canonical_out, valid)
    return valid


def load_offer_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_offer_snapshot(spark, path)
