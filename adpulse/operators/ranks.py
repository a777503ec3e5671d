"""Row numbers within groups of any size.

A window numbers the rows of a group in one task. Here every group is cut into
slices that follow its order; slices are numbered in parallel and start where
the rows before them end, so a group with a third of all rows is no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: Sequence[str], slice_col: str, order: Sequence[str], into: str) -> DataFrame:
    """`rows` with their number `into` (from 0, gapless) in their group by slice_col, then `order`.

    Reads `rows` twice, so store them first. Group and slice columns hold no nulls.
    """
    keys = [*groups, slice_col]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        rows.withColumn("_place", place)
        .join(firsts, keys)
        .withColumn(into, F.col("_first") + F.col("_place"))
        .drop("_first", "_place")
    )
