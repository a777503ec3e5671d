"""Device identity clusters: devices linked through shared publisher user ids.

The graph is bipartite (device - publisher user id). Connected components are
found by min-label propagation: every id takes the smallest device label among
its devices, every device the smallest label among its ids, and each device
then jumps to its label's own label (pointer jumping), which shortens long
chains geometrically. Each round is two grouped minimums and two joins; labels
only decrease, so the loop stops when no label changes. Every round's labels
are written to the shared folder and read back, which cuts the lineage: a lost
executor recomputes at most one round.

A publisher user id shared by a huge number of devices (a placeholder such as
'0'), a device id shared by many rows (a zeroed advertising id) or the label of
a giant component would put all its rows in one task; keys above `hot_degree`
rows are joined map-side against a broadcast of their (bounded) set instead.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.sizing import lookup_join
from adpulse.sinks.workspace import run_folder
from adpulse.sources.tables import read_table

HOT_DEGREE = 100_000


def device_edges(actions: DataFrame) -> DataFrame:
    """Distinct (udid, pid) links; pid is the trimmed, non-empty publisher user id."""
    pid = F.trim(F.col("publisher_user_id"))
    return (
        actions.where(F.col("udid").isNotNull() & F.col("publisher_user_id").isNotNull())
        .select("udid", pid.alias("pid"))
        .where(F.col("pid") != "")
        .distinct()
    )


def connected_devices(
    actions: DataFrame,
    hot_degree: int = HOT_DEGREE,
    work: str | None = None,
) -> DataFrame:
    """(udid, label): label = smallest udid of the device's component.

    Edges and each round's labels are written as Parquet under `work` (a new run
    folder under the shared checkpoint folder by default), which cuts the lineage
    and computes every round exactly once.
    """
    spark = actions.sparkSession
    work = work or run_folder(spark, "identity_clusters")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = f"{work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def hot_keys(df: DataFrame, key: str, name: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        return stored(counts.where(F.col("rows") > hot_degree).select(key), name)

    edges = stored(device_edges(actions), "edges")
    hot_pids = hot_keys(edges, "pid", "hot_ids")
    hot_devices = hot_keys(edges, "udid", "hot_devices")
    labels = stored(
        actions.where(F.col("udid").isNotNull()).select("udid").distinct().withColumn("label", F.col("udid")),
        "labels/round=0",
    )
    for r in itertools.count(1):
        per_pid = lookup_join(edges, labels, "udid", hot_devices).groupBy("pid").agg(F.min("label").alias("plabel"))
        offered = (
            lookup_join(edges, per_pid, "pid", hot_pids)
            .groupBy("udid")
            .agg(F.min("plabel").alias("offer"))
        )
        step = stored(
            labels.join(offered, "udid", "left").select(
                "udid", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
            ),
            f"steps/round={r}",
        )
        # every label is some device's own id, so each row finds its label's label
        parent = step.select(F.col("udid").alias("label"), F.col("label").alias("grand"))
        big_labels = hot_keys(step, "label", f"hot_labels/round={r}")
        jumped = stored(
            lookup_join(step, parent, "label", big_labels).select(
                "udid",
                F.least("label", "grand").alias("label"),
                (F.least("label", "grand") != F.col("before")).alias("changed"),
            ),
            f"labels/round={r}",
        )
        labels = jumped.select("udid", "label")
        if jumped.where(F.col("changed")).isEmpty():
            return labels


def identity_clusters(actions: DataFrame, hot_degree: int = HOT_DEGREE, work: str | None = None) -> DataFrame:
    """(udid, cluster_id, cluster_size) for every device; the rounds are kept under `work`."""
    spark = actions.sparkSession
    work = work or run_folder(spark, "identity_clusters")
    labels = connected_devices(actions, hot_degree, work=work)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    sizes.where(F.col("cluster_size") > hot_degree).select("label").write.mode("overwrite").parquet(
        f"{work}/big_clusters"
    )
    with_size = lookup_join(labels, sizes, "label", spark.read.parquet(f"{work}/big_clusters"))
    return with_size.select("udid", F.col("label").alias("cluster_id"), "cluster_size")


def device_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity_clusters(read_table(spark, root, "ad_actions"))
