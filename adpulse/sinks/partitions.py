"""Day-partitioned outputs that a rerun can replace safely."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partition column of logs that keep their own day column in the rows.
FOLDER_DAY = "folder_day"


def partition_path(root: str, column: str, value) -> str:
    v = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{root.rstrip('/')}/{column}={v}"


def replace_partition(df: DataFrame, root: str, column: str, value, fmt: str = "parquet") -> str:
    """Replace exactly the `column=value` folder of `root` with df's rows (empty allowed).

    The folder itself is overwritten, so other partitions are never touched and
    an empty result still empties the day; running it again gives the same data.
    """
    path = partition_path(root, column, value)
    data = df.drop(column) if column in df.columns else df
    data.write.mode("overwrite").format(fmt).save(path)
    return path


def stored_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row with the number of rows stored under path."""
    return spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows"))


def partition_counts(spark: SparkSession, root: str, column: str, schema=None) -> DataFrame:
    """Rows per partition value of a partitioned table."""
    r = spark.read.option("basePath", root)
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(root).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def store_by_day(df: DataFrame, day: str, root: str) -> None:
    """Store a log under a new `root` in one folder per day; rows whose `day` is no date share the folder `none`.

    The folder `none` always exists, so that a log without rows can be read too.
    """
    replace_partition(df.limit(0), root, FOLDER_DAY, "none")
    folder = F.coalesce(F.col(day).try_cast("date").cast("string"), F.lit("none"))
    df.withColumn(FOLDER_DAY, folder).write.mode("append").partitionBy(FOLDER_DAY).parquet(root)


def day_folders(spark: SparkSession, root: str) -> DataFrame:
    """A log stored by `store_by_day`, with the folder's name as text, as it was written."""
    fields = [f for f in spark.read.parquet(root).schema if f.name != FOLDER_DAY]
    return spark.read.schema(StructType(fields).add(FOLDER_DAY, "string")).parquet(root)
