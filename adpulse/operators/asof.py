"""As-of joins: the latest earlier row of equal keys, without pairing all rows of a key.

Rows of both sides are put in one order of time and the last state seen is carried
forward. A key's rows are cut into slices of time that are worked on in parallel;
what a slice inherits from the ones before it comes from one summary row per
slice, so a key that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def nulls_last(*columns: str | Column) -> Column:
    """A struct that orders like its columns, nulls after all values; the values are fields v0, v1, ..."""
    fields = []
    for i, c in enumerate(columns):
        c = F.col(c) if isinstance(c, str) else c
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def latest_before(events: DataFrame, states: DataFrame, keys: Sequence[str], slice_micros: int = HOUR) -> DataFrame:
    """`events` with `state_at` and `state` of the latest of `states` with equal keys that is not after the event.

    Both sides have the columns `keys` and `at` (microseconds, long), states also a column `state`. Of several states at the
    latest time the least is taken. Null keys and times never match; every event is returned once, repeats included.
    """
    known = lambda df: df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, "at")))
    event = F.struct(*(events[c] for c in events.columns)).alias("event")
    moments = known(states).groupBy(*keys, "at").agg(F.min("state").alias("state"))
    seen = F.struct(F.col("at").alias("state_at"), "state").alias("seen")
    rows = known(events).select(*keys, "at", event).unionByName(moments.select(*keys, "at", seen), allowMissingColumns=True)
    rows = rows.withColumn("slice", F.floor(F.col("at") / slice_micros))

    # A state comes before the events of its own moment.
    so_far = Window.partitionBy(*keys, "slice").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier_slices = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = rows.groupBy(*keys, "slice").agg(F.max("seen").alias("last_seen")).select(
        *keys, "slice", F.last("last_seen", ignorenulls=True).over(earlier_slices).alias("inherited"))
    matched = rows.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("event IS NOT NULL").join(inherited, [*keys, "slice"])
    found = matched.select("event.*", F.coalesce("seen", "inherited").alias("seen")).select(*events.columns, "seen.state_at", "seen.state")
    unmatched = events.where(" OR ".join(f"`{c}` IS NULL" for c in (*keys, "at")))
    return found.unionByName(unmatched, allowMissingColumns=True)
