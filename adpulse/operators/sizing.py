"""Join-side sizing.

A dimension is broadcast only after checking that it is small; beyond the
bound the join falls back to Spark's own choice (sort-merge or, with adaptive
execution, a runtime switch when the shuffled side proves small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      bound_by: DataFrame | None = None, per_row: int = 1) -> DataFrame:
    """Broadcast hint for `df` if it holds at most `max_rows` rows, else `df` unchanged.

    The check reads at most max_rows + 1 rows, so it stays cheap whatever the size.
    When `df` is derived from facts but has at most `per_row` rows for each row
    of a small table `bound_by` (e.g. one day's apps, bounded by the app
    table), that table is counted instead, so the facts are not read for the check.
    """
    limit = max_rows // per_row
    counted = df if bound_by is None else bound_by
    if counted.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def lookup_join(big: DataFrame, small: DataFrame, key: str, hot_keys: DataFrame | None = None,
                max_hot: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of `big` with `small` (one row per key) that keeps hot keys off single tasks.

    Rows of big whose key is in `hot_keys` (a set of very frequent keys, best
    already stored) are joined map-side against the broadcast hot part of
    `small`; the other rows take an ordinary shuffle join. Only the hot key set
    is measured: with one row per key, the hot part of small is no larger, so
    small itself is not computed for the check. With no hot keys (None or an
    empty set), or more than `max_hot` of them, it is a plain join.
    """
    if hot_keys is None:
        return big.join(small, key)
    hot = hot_keys.select(key).distinct()
    if not 0 < hot.limit(max_hot + 1).count() <= max_hot:
        return big.join(small, key)
    hot = F.broadcast(hot)
    small_hot = F.broadcast(small.join(hot, key, "left_semi"))
    hot_part = big.join(small_hot, key)
    cold_part = big.join(hot, key, "left_anti").join(small.join(hot, key, "left_anti"), key)
    return hot_part.unionByName(cold_part)
