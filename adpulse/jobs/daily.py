"""Daily runs: compute a family of reports for one day and replace that day's outputs.

Inputs are restricted to the day before anything else, so only that day's
files and row groups are read. Reports that share inputs are written one
after another from persisted inputs. Each report is stored under
out/<report>/day=<d>; rerunning a day replaces exactly those folders.
The returned manifest is read back from the stored outputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans import acceptance_reports as acc
from adpulse.plans import yield_reports as yld
from adpulse.sinks.partitions import partition_path, replace_partition, stored_rows
from adpulse.sinks.workspace import shared_dir
from adpulse.sources.tables import Tables

DEFAULT_DAY = "2026-03-10"
# What the reports of a day use of its logs; only these columns are kept while the reports are written.
REQUEST_COLUMNS = ("tracking_id", "exp_label", "control_test")
V1_COLUMNS = ("ad_viewid", "udid", "primary_offerid", "exact_match_personaid", "pval_confidence_score", "is_offer_persona_targeted", "date")
V2_COLUMNS = ("etl_date", "avi", "udid", "offer_id", "accepted", "device_persona", "offer_persona", "publisher_app_id")


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def daily_folder(spark: SparkSession, job: str) -> str:
    """The job's own folder, the same in every run, so that a rerun finds and replaces its day."""
    return f"{shared_dir(spark)}/adpulse/daily/{job}"


def store_day_outputs(
    spark: SparkSession,
    reports: dict[str, Callable[[], DataFrame]],
    shared_inputs: list[DataFrame],
    out: str,
    day,
) -> DataFrame:
    """Write each report for `day`, replacing its previous output; return the manifest."""
    d = _date(day)
    for df in shared_inputs:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, build in reports.items():
            replace_partition(build(), f"{out}/{name}", "day", d)
    finally:
        for df in shared_inputs:
            df.unpersist()
    manifest = None
    for name in reports:
        part = stored_rows(spark, partition_path(f"{out}/{name}", "day", d)).select(
            F.lit(name).alias("output"), F.lit(d).alias("day"), "rows"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def daily_v1_accept_job(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    d = _date(day)
    req = t.ad_requests.where(F.col("day") == d.isoformat()).select(*REQUEST_COLUMNS)
    dec = t.persona_decisions.where(F.col("date") == d.isoformat()).select(*V1_COLUMNS)
    offers = t.offers
    reports = {
        "v1_accepted_requests": lambda: acc.v1_accepted_requests(dec, offers),
        "v1_control_requests": lambda: acc.v1_control_requests(req),
        "v1_accept_overall": lambda: acc.v1_accept_overall(req, dec, offers),
        "v1_accept_by_offer": lambda: acc.v1_accept_by_offer(dec, offers),
    }
    return store_day_outputs(spark, reports, [req, dec], out or daily_folder(spark, "daily_v1_accept"), d)


def daily_v1_yield_job(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    d = _date(day)
    dec = t.persona_decisions.where(F.col("date") == d.isoformat()).select(*V1_COLUMNS)
    views = t.ad_views.where(F.col("day") == F.lit(d))
    actions = t.ad_actions.where(F.col("day") == F.lit(d))
    offers = t.offers
    reports = {
        "v1_yield_overall": lambda: yld.v1_yield_overall(dec, offers, views, actions),
        "v1_yield_by_offer": lambda: yld.v1_yield_by_offer(dec, offers, views, actions),
    }
    return store_day_outputs(spark, reports, [dec], out or daily_folder(spark, "daily_v1_yield"), d)


def daily_v2_accept_job(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    d = _date(day)
    dec = t.targeting_decisions.where(F.col("etl_date") == d.isoformat()).select(*V2_COLUMNS)
    offers = t.offers
    reports = {
        "v2_accept_overall": lambda: acc.v2_accept_overall(dec, offers),
        "v2_accept_by_offer": lambda: acc.v2_accept_by_offer(dec, offers),
    }
    return store_day_outputs(spark, reports, [dec], out or daily_folder(spark, "daily_v2_accept"), d)


def daily_v2_yield_job(spark: SparkSession, root: str, day=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    d = _date(day)
    dec = t.targeting_decisions.where(F.col("etl_date") == d.isoformat()).select(*V2_COLUMNS)
    views = t.ad_views.where(F.col("day") == F.lit(d))
    actions = t.ad_actions.where(F.col("day") == F.lit(d))
    offers = t.offers
    reports = {
        "v2_yield_overall": lambda: yld.v2_yield_overall(dec, offers, views, actions),
        "v2_yield_by_offer": lambda: yld.v2_yield_by_offer(dec, offers, views, actions),
    }
    return store_day_outputs(spark, reports, [dec], out or daily_folder(spark, "daily_v2_yield"), d)
