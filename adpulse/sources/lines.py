"""Delimited text lines by position: no quoting, empty fields are null, every line is a row."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fields_of(lines: DataFrame, names: Sequence[str], sep: str) -> DataFrame:
    """String columns `names` from the lines in `value`; a short line is padded with nulls, surplus fields are left out."""
    parts = F.split("value", re.escape(sep), -1)
    return lines.select(*(F.nullif(F.get(parts, F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)))


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, not for a storage or permission error."""
    return error.getCondition() == "PATH_NOT_FOUND"
