"""The two-step A/B experiment run and the joined-request export.

Step one labels valid targeting 2.0 requests with their arms and stores them
as tab-separated text with the schema beside it. Step two, a separate run,
reads that output back by its stored schema and counts rows per arm and flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.experiments import count_by_arm_and_flag
from adpulse.plans import experiment_reports as exp
from adpulse.sinks.text import read_delimited, write_delimited
from adpulse.sinks.workspace import materialized, run_folder
from adpulse.sources.tables import Tables

SAMPLE_ROWS = 10_000
PREVIEW_ROWS = 10


def store_labelled_requests(spark: SparkSession, root: str, out: str) -> str:
    """Step one: labelled requests as tab text with schema under out/labelled_requests."""
    t = Tables(spark, root)
    path = f"{out}/labelled_requests"
    write_delimited(exp.ab_labelled_requests(t.targeting_decisions, t.ad_requests, t.arm_lookup), path)
    return path


def count_stored_requests(spark: SparkSession, labelled_path: str, out: str) -> DataFrame:
    """Step two: arm x flag counts of the stored labelled requests, stored and returned."""
    labelled = read_delimited(spark, labelled_path)
    counts_path = f"{out}/arm_counts"
    write_delimited(count_by_arm_and_flag(labelled), counts_path)
    return read_delimited(spark, counts_path)


def ab_experiment_job(spark: SparkSession, root: str, out: str | None = None, preview: int = PREVIEW_ROWS) -> DataFrame:
    out = out or run_folder(spark, "ab_experiment")
    labelled_path = store_labelled_requests(spark, root, out)
    counts = count_stored_requests(spark, labelled_path, out)
    if preview:
        read_delimited(spark, labelled_path).show(preview, truncate=False)
        counts.show(preview, truncate=False)
    return counts


def ab_labelled_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled 2.0 requests, also written as tab text with their schema for later jobs.

    The join runs once, into a Parquet table of the run; the text and the
    returned rows are read from it.
    """
    t = Tables(spark, root)
    run = run_folder(spark, "ab_labelled_requests")
    labelled = materialized(exp.ab_labelled_requests(t.targeting_decisions, t.ad_requests, t.arm_lookup),
                            f"{run}/table")
    write_delimited(labelled, out or f"{run}/labelled_requests")
    return labelled


def ab_joined_requests(spark: SparkSession, root: str, sample_out: str | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Valid 2.0 decisions joined to request lines; any sample_rows of them are also stored.

    The join runs once, into a Parquet table of the run; the sample is a limit
    over that table's scan, so it does not repeat the join's shuffles.
    """
    t = Tables(spark, root)
    run = run_folder(spark, "ab_joined_requests")
    joined = materialized(exp.ab_joined_requests(t.targeting_decisions, t.ad_requests), f"{run}/table")
    write_delimited(joined.limit(sample_rows), sample_out or f"{run}/sample")
    return joined


def export_tab_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the app table as tab text with its schema and read it back by that schema."""
    path = out or f"{run_folder(spark, 'export_tab_text')}/app_partners"
    write_delimited(Tables(spark, root).app_partners, path)
    return read_delimited(spark, path)
