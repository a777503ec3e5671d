"""Jobs that store what they compute, so that a rerun replaces it: request history, partner statement, device readout and SDK incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.jobs.daily import daily_folder
from adpulse.plans import device_readout, partner_statement, request_history, sdk_incident
from adpulse.sinks.partitions import replace_partition
from adpulse.sinks.workspace import materialized, run_folder
from adpulse.sources.tables import CatalogTables, Tables


def request_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One stored row per ad request, in folders by day; requests without a day have their own. A rerun replaces all rows."""
    t = Tables(spark, root)
    history = request_history.request_history(t.ad_requests, t.persona_decisions, t.targeting_decisions, t.ad_views, t.ad_actions)
    path = out or f"{daily_folder(spark, 'request_history')}/requests"
    # The day stays a column of text: as a folder's name alone it would come back as a date, and an empty one as null.
    history.withColumn("stored_day", F.col("day")).write.mode("overwrite").partitionBy("stored_day").parquet(path)
    return spark.read.parquet(path).select(*history.columns)


def partner_statement_job(spark: SparkSession, root: str, month: str = "2026-03", out: str | None = None) -> DataFrame:
    """The month's statement, stored under `statement/month=`; conversions of unknown apps go to `quarantine/month=`. Other months stay."""
    t = Tables(spark, root)
    out = out or daily_folder(spark, "partner_statement")
    actions = materialized(partner_statement.month_of_actions(t.ad_actions, t.app_partners, month), f"{run_folder(spark, 'partner_statement')}/actions")
    replace_partition(actions.where("NOT known").select(*t.ad_actions.columns), f"{out}/quarantine", "month", month)
    return spark.read.parquet(replace_partition(partner_statement.partner_statement(actions), f"{out}/statement", "month", month))


def ab_device_readout_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The experiment per device; devices seen in several arms are stored under `crossovers` with those arms."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "device_readout")
    arms = materialized(device_readout.device_arms(t.ad_requests, t.arm_lookup), f"{out}/device_arms")
    device_readout.crossovers(arms).write.mode("overwrite").parquet(f"{out}/crossovers")
    return device_readout.device_readout(arms, t.ad_actions)


def sdk_incident_job(
    spark: SparkSession, schema: str | None = None, library_version: str = "11.2.0", platform: str = "android",
    first_day: str = "2026-03-10", last_day: str = "2026-03-17",
) -> DataFrame:
    """The reach of one SDK release, from the catalog's tables, in `schema` or else the session's current one."""
    t = CatalogTables(spark, schema)
    return sdk_incident.sdk_incident(t.ad_views, t.ad_actions, t.app_partners, library_version, platform, first_day, last_day)
