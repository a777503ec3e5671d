"""Headerless delimited text with its schema stored beside it.

Lines are built with concat_ws over null-filled strings and written with the
plain text writer, so nothing is quoted, trimmed or escaped: a null is an
empty field. A value holding the delimiter or a line break would corrupt its
line, so the write fails on it instead. The schema goes to a `_schema/`
folder inside the output, which data scans skip.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.sources.lines import fields_of, is_missing_path

SCHEMA_DIR = "_schema"


def _checked_field(name: str, sep: str) -> F.Column:
    c = F.col(name).cast("string")
    bad = c.contains(sep) | c.contains("\n") | c.contains("\r")
    msg = f"column {name} holds the field delimiter or a line break"
    return F.coalesce(F.when(bad, F.raise_error(F.lit(msg))).otherwise(c), F.lit(""))


def line(columns, sep: str = "\t") -> F.Column:
    """One delimited text line from the named columns; fails on values that would break it."""
    return F.concat_ws(sep, *[_checked_field(n, sep) for n in columns]).alias("value")


def to_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    return df.select(line(df.columns, sep))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    with_schema: bool = True,
    compression: str | None = None,
) -> None:
    """Write df as delimited lines to `path` (replacing it), plus its schema if asked."""
    w = to_lines(df, sep).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
    if with_schema:
        write_schema(df.sparkSession, df.schema, path)


def write_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/{SCHEMA_DIR}")


def read_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema stored beside the data, or None if none was stored."""
    try:
        row = spark.read.text(f"{path}/{SCHEMA_DIR}").first()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    return StructType.fromJson(json.loads(row[0])) if row else None


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read headerless delimited text by position: no quoting, empty fields are null.

    The schema is, in order of preference, the one given, the one stored beside
    the data, or all strings named _c0, _c1, ...
    """
    lines = spark.read.text(path)
    schema = schema or read_schema(spark, path)
    if schema is None:
        first = lines.first()
        return fields_of(lines, [f"_c{i}" for i in range(first[0].count(sep) + 1 if first else 0)], sep)
    schema = spark.createDataFrame([], schema).schema
    fields = fields_of(lines, schema.fieldNames(), sep)
    return fields.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema))
