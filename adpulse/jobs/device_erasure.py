"""Erasing listed devices from the stored logs, as privacy requests demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.partitions import FOLDER_DAY, day_folders, replace_partition
from adpulse.sinks.workspace import materialized, stored_so_far

# The logs that name devices, with the column that holds a row's day.
DEVICE_LOGS = {
    "ad_requests": "day", "targeting_decisions": "etl_date", "persona_decisions": "date",
    "ad_views": "day", "ad_actions": "day", "device_ratings": "date",
}
REPORT = "log string, rows_before long, rows_erased long, devices_found long, days_changed long"


def erase_devices(spark: SparkSession, logs: str, udids: DataFrame, request: str) -> DataFrame:
    """Remove every row of a device in `udids` from the logs stored by day under `logs`; one row per log tells what was removed.

    `request` is a folder of this erasure alone. The rows that stay of each changed day are stored there before any log changes,
    then they replace the day. A run that was stopped is completed by calling it again with the same folder and devices; nobody else
    may write to the logs until then. A finished request only returns its report. Days without such rows are not touched.
    Null devices stay. `udids` needs a column `udid` and must not be read from the logs themselves, which lose these rows.
    """
    finished = stored_so_far(spark, f"{request}/finished", REPORT)
    if not finished.isEmpty():
        return finished
    listed = bounded_broadcast(udids.select("udid").where("udid IS NOT NULL").distinct())
    # The report is stored last, in one file: with it, the plan is complete and the logs may already be changing.
    if stored_so_far(spark, f"{request}/report", REPORT).isEmpty():
        plan_erasure(spark, logs, listed, request)
    replace_changed_days(spark, logs, request)
    left = listed_rows(spark, logs, listed).where("device IS NOT NULL").select("log").distinct().collect()
    if left:
        raise RuntimeError(f"listed devices are left in {sorted(row['log'] for row in left)}")
    return materialized(spark.read.schema(REPORT).parquet(f"{request}/report").coalesce(1), f"{request}/finished")


def listed_rows(spark: SparkSession, logs: str, listed: DataFrame) -> DataFrame:
    """Rows per log, day and listed device; all other devices of a day are one row with a null `device`."""
    found = None
    for log, day in DEVICE_LOGS.items():
        rows = day_folders(spark, f"{logs}/{log}").select("udid", FOLDER_DAY, F.col(day).cast("string").alias("day"))
        counts = rows.join(listed.withColumn("device", F.col("udid")), "udid", "left").groupBy(FOLDER_DAY, "day", "device").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.withColumn("log", F.lit(log))
        found = counts if found is None else found.unionByName(counts)
    return found


def plan_erasure(spark: SparkSession, logs: str, listed: DataFrame, request: str) -> None:
    """Store which days change, the rows of these days that stay, and the report."""
    found = listed_rows(spark, logs, listed).persist()
    try:
        erased = F.when(F.col("device").isNotNull(), F.col("rows"))
        days = materialized(
            found.groupBy("log", FOLDER_DAY).agg(F.sum("rows").alias("rows"), F.sum(erased).alias("erased")).where("erased > 0"), f"{request}/days")
        for log, changed in changed_days(days).items():
            rows = day_folders(spark, f"{logs}/{log}").where(F.col(FOLDER_DAY).isin(changed))
            rows.join(listed, "udid", "left_anti").write.mode("overwrite").parquet(f"{request}/kept/{log}")
        # A null day counts as one day, which a struct around it does.
        report = found.groupBy("log").agg(
            F.sum("rows").alias("rows_before"), F.coalesce(F.sum(erased), F.lit(0)).alias("rows_erased"), F.count_distinct("device").alias("devices_found"),
            F.count_distinct(F.when(F.col("device").isNotNull(), F.struct("day"))).alias("days_changed"))
        empty = spark.createDataFrame([(log, 0, 0, 0, 0) for log in DEVICE_LOGS], REPORT)
        totals = [F.sum(name).alias(name) for name in empty.columns[1:]]
        report.unionByName(empty).groupBy("log").agg(*totals).coalesce(1).write.mode("overwrite").parquet(f"{request}/report")
    finally:
        found.unpersist()


def changed_days(days: DataFrame) -> dict[str, list[str]]:
    """The folders that change, by log: at most one for each day of the calendar that the logs cover."""
    return {row["log"]: row["days"] for row in days.groupBy("log").agg(F.collect_list(FOLDER_DAY).alias("days")).collect()}


def replace_changed_days(spark: SparkSession, logs: str, request: str) -> None:
    """Put the stored rows in place of the changed days. Doing it again gives the same logs."""
    days = spark.read.parquet(f"{request}/days")
    for log in changed_days(days):
        kept = spark.read.parquet(f"{request}/kept/{log}").select(*day_folders(spark, f"{logs}/{log}").columns)
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER_DAY).parquet(f"{logs}/{log}")
    # Days that lose all their rows have none to replace them.
    for log, emptied in changed_days(days.where("erased = rows")).items():
        for day in emptied:
            replace_partition(spark.read.parquet(f"{request}/kept/{log}").limit(0), f"{logs}/{log}", FOLDER_DAY, day)
