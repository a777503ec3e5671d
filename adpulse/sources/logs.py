"""Readers for the raw text logs: Ctrl-A request and decision logs, '$' offer snapshots.

The logs carry no quoting, so lines are split by position: quotes and blanks
are kept, an empty field is null, and a short line is padded with nulls.
Fields are read by position under an explicit schema per layout, then renamed
to the canonical names used by the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.functions.columns import persona_ids
from adpulse.operators.targeting import is_persona_only
from adpulse.sources.lines import fields_of, is_missing_path

CTRL_A = "\u0001"

# Request log fields, in file order (the spelling "lable" is the log's own).
REQUEST_FIELDS = (
    "tracking_id", "algoid", "control_test", "udid", "respond_time", "respond_status",
    "call_time", "opt_soa_type", "exp_label", "comment", "soa_server", "etl_day",
    "etl_hour", "day", "class_lable", "class_lable1", "class_lable2", "class_lable3",
    "source", "ad_view_type",
)

# Targeting 2.0 decision log fields of the raw layout, in file order.
DECISION_RAW_FIELDS = (
    "holder", "optsoa_date", "avi", "udid", "offer_id",
    "device_age", "device_gender", "device_income", "device_persona", "device_hispanic", "device_survey",
    "offer_age", "offer_gender", "offer_income", "offer_persona", "offer_hispanic",
    "accepted", "pub_targeting", "publisher_app_id", "is_survey",
)

# The warehouse layout puts the load day first.
DECISION_LAYOUTS = {
    "raw": DECISION_RAW_FIELDS,
    "warehouse": ("etl_date",) + DECISION_RAW_FIELDS,
}
DECISION_COLUMNS = ("etl_date",) + DECISION_RAW_FIELDS

# Offer snapshot fields.
OFFER_FIELDS = ("offer_id", "gender", "age", "income", "personas")


def string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_positional(spark: SparkSession, paths, names: Sequence[str], sep: str) -> DataFrame:
    """Read unquoted delimited text by position; gzip files are decompressed by extension."""
    return fields_of(spark.read.text(paths), names, sep)


def day_glob(root: str, days: Sequence[str] | None, day_key: str = "d") -> str:
    """Glob of the day folders to read; a brace glob skips listed days that are absent."""
    root = root.rstrip("/")
    if days is None:
        return f"{root}/{day_key}=*"
    return f"{root}/{day_key}={{{','.join(days)}}}"


def read_request_log(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> DataFrame:
    """Request lines of the chosen days from root/d=<day>/b=<bucket>/*.gz.

    Only the chosen day folders are listed and read; `day` comes from the folder. Days without a folder have no rows.
    """
    try:
        raw = read_positional(spark, day_glob(root, days) + "/b=*/*", REQUEST_FIELDS, CTRL_A)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], string_schema(REQUEST_FIELDS))
    folder_day = F.regexp_extract(F.col("_metadata.file_path"), r"/d=([^/]+)/", 1)
    day = F.when(folder_day.isin("", "__HIVE_DEFAULT_PARTITION__"), F.lit(None)).otherwise(folder_day)
    return raw.withColumn("day", day).select(*REQUEST_FIELDS)


def read_decision_log(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """2.0 decision lines from root/etl_date=<day>/ in the named layout, as the 21 canonical columns.

    For the raw layout the load day is taken from the folder name.
    """
    names = DECISION_LAYOUTS[layout]
    raw = read_positional(spark, f"{root.rstrip('/')}/etl_date=*/*", names, CTRL_A)
    if layout == "raw":
        folder_day = F.regexp_extract(F.col("_metadata.file_path"), r"/etl_date=([^/]+)/", 1)
        raw = raw.withColumn(
            "etl_date",
            F.when(folder_day.isin("", "__HIVE_DEFAULT_PARTITION__"), F.lit(None)).otherwise(folder_day),
        )
    return raw.select(*DECISION_COLUMNS)


def split_decisions(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): lines without a publisher app id are quarantined."""
    bad = F.col("publisher_app_id").isNull()
    return decisions.where(~bad), decisions.where(bad)


def read_offer_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Offer rules from a '$'-separated snapshot, with parsed persona ids and the persona-only flag."""
    o = read_positional(spark, path, OFFER_FIELDS, "$")
    return o.select(
        *OFFER_FIELDS,
        persona_ids("personas").alias("persona_ids"),
        F.coalesce(is_persona_only(), F.lit(False)).alias("persona_only"),
    )
