"""Shards of near equal size by longest-processing-time scheduling.

Groups that must stay together are sorted by size and go, largest first, to the
least loaded shard, found through a heap. A corpus has too many groups for one
heap: only those above 1 / (GRAIN * shards) of the total size are scheduled one
by one, and there are at most GRAIN * shards of these. The many small ones
are bundled by hash into as many bundles, each scheduled as one group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.ranks import hash_slice
from adpulse.operators.ranks import numbered
from adpulse.sinks.workspace import materialized, run_folder

GRAIN = 500


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) of (item, size) pairs: largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def shard_groups(rows: DataFrame, shards: int) -> DataFrame:
    """Adds `shard` and `slot` to rows of (group_key long, size long, order_key long, ...).

    Rows with the same group_key share a shard; slots are numbered from 0 in each shard. A group
    larger than a shard's even part fills its shard alone. Reads `rows` several times, so store them first.
    """
    spark = rows.sparkSession
    bundles = GRAIN * shards
    bundle = F.pmod(F.col("group_key"), F.lit(bundles))
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("size"))
    groups = materialized(groups, run_folder(spark, "group-sizes"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles > total
    single = groups.where(large).select("group_key", "size").collect()
    bundled = groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()

    items = [(i, r["size"]) for i, r in enumerate(single)] + [(len(single) + i, r["size"]) for i, r in enumerate(bundled)]
    shard_of = dict(schedule(items, shards))
    large_shards = spark.createDataFrame([(r["group_key"], shard_of[i]) for i, r in enumerate(single)], "group_key long, own_shard int")
    bundle_shards = spark.createDataFrame([(r["bundle"], shard_of[len(single) + i]) for i, r in enumerate(bundled)], "bundle long, bundle_shard int")
    placed = (
        rows.join(F.broadcast(large_shards), "group_key", "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(bundle_shards), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .drop("own_shard", "bundle_shard", "bundle")
        .withColumn("_slice", hash_slice(F.col("order_key")))
    )
    return numbered(placed, ["shard"], "_slice", ["order_key"], "slot").drop("_slice")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of each document of (doc_id, text); equal texts stay together.

    Size is the UTF-8 length of the text plus 8, the space of an id. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group_key"),
    ).withColumn("order_key", F.xxhash64("doc_id", "group_key"))
    rows = materialized(rows, run_folder(docs.sparkSession, "document-bytes"))
    return shard_groups(rows, shards).select("doc_id", "size", "text_crc32", "shard", "slot")
