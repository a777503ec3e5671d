"""Connected components of graphs that are stored as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.sinks.workspace import materialized, run_folder


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long): the smallest node that it can reach.

    Each round hangs the neighbours of every node, first the larger and then the smaller ones, on the smallest
    of them, until each component is a star. Rounds grow with the logarithm of a component's length; each
    is stored, and no neighbourhood is ever gathered in one place.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first())

    links = materialized(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before, now, rounds = None, state(links), 0
    while now != before:
        rounds += 1
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(links.join(lowest, "a").select("a", F.col("low").alias("b")))
        large = materialized(large.distinct(), f"{folder}/{rounds}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = materialized(small.select("e.a", "e.b").where("a != b").distinct(), f"{folder}/{rounds}")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
