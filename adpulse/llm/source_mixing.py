"""Mixing sources to target sizes by systematic sampling.

Every document is expected as many times as its source's target is times the
source's size. The expected copies are summed along each source, one random
offset per source is added, and a document is taken once for each whole number
that its part of the sum crosses. Documents are summed in order of size, so
that documents of like size take turns and the taken size stays near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.ranks import hash_slice
from adpulse.operators.ranks import numbered
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder

TRIALS = 64
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """Target size of each source, from (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn and divide `share` of the
    total size by them. No target exceeds max_repeats times its source; what is cut off is
    divided among the others, again by weight. Adds source_no and target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    rows = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
    )
    # Sources fill up in order of most / weight; one is full if an even division among it and those after it exceeds its most.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("full", F.col("most") * rest <= (F.col("wanted") - before) * F.col("weight"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / sharing)
    return rows.select("source", "source_size", "source_no", F.greatest(target, F.lit(0.0)).alias("target"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, text).

    Returns doc_id, size in words, source_size, target, copies and the columns named in `keep`.
    Null texts have size 0, null sources are one source. Every rerun takes the same copies; rows that
    repeat in all three columns are taken one by one. An empty table gives an empty mix.
    """
    folder = run_folder(docs.sparkSession, "source-mix")
    row_order = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("source", "text"), F.hash("source", "text"))
    rows = materialized(docs.select("doc_id", "source", *keep, row_order.alias("_order"), word_count(F.col("text")).alias("size")), f"{folder}/sizes")
    targets = materialized(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats), f"{folder}/targets")
    known = bounded_broadcast(targets.withColumnRenamed("source", "target_source"))
    size_class = F.floor(F.log2(F.col("size") + 1) * 8)
    sized = rows.join(known, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source", "source")
    sized = sized.withColumn("_slice", size_class * 4096 + hash_slice(F.col("_order")))
    ranked = materialized(numbered(sized, ["source_no"], "_slice", ["_order", "doc_id"], "_rank").drop("_order", "_slice"), f"{folder}/ranked")

    # Few or very unlike documents can miss the target by much, depending on the offset: the nearest of several random ones is taken.
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no", "trial"), F.lit(1 << 20)) / (1 << 20)
    crossed = F.floor(expected * (F.col("_rank") + 1) + offset) - F.floor(expected * F.col("_rank") + offset)
    copies = F.least(crossed, F.lit(max_repeats)).cast("long")
    trials = ranked.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(TRIALS - 1))))
    taken = trials.groupBy("source_no", "trial").agg(F.abs(F.sum(F.col("size") * copies) - F.any_value("target")).alias("missed"))
    nearest = materialized(taken.groupBy("source_no").agg(F.min(F.struct("missed", "trial"))["trial"].alias("trial")), f"{folder}/offsets")
    return ranked.join(bounded_broadcast(nearest), "source_no").select("doc_id", "size", "source_size", "target", copies.alias("copies"), *keep)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it (options as for mix)."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    stored = materialized(docs.select(row, F.monotonically_increasing_id().alias("row_id")), run_folder(docs.sparkSession, "documents-to-mix"))
    taken = mix(stored.select("row.doc_id", "row.source", "row.text", "row_id"), keep=["row_id"], **options).where("copies > 0")
    repeated = stored.join(taken.select("row_id", "copies"), "row_id").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select("row.*")
