"""Exact duplicates by sorting the contents.

Spark samples splitters and deals the rows out by ranges of the normalised
text, an external sort within each range puts equal texts next to each other,
and neighbours are compared in full.

The range key is the first characters of the text and a hash of all of it: equal
texts share it, and the sampled splitters stay small whatever the length of the
texts. A text so frequent that its copies would fill a range alone is dealt to
several ranges by id; its totals are aggregated before they are shuffled and
joined back. There are at most two such texts per range, so they are broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sinks.workspace import materialized, run_folder

PREFIX_CHARS = 32


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Every row of `docs` with the row that stays of its group of equal texts.

    Returns `row` (a struct of all input columns, so no names can clash), `keep_id`,
    `group_size`, `kept` and `text_sha256` of the normalised text. Texts are equal when
    identical after lower-casing A-Z; null counts as empty. The row with the smallest (or
    largest) id stays; null ids lose to any other, and of rows that share the id, one stays.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    largest = {"smallest": False, "largest": True}[keep]
    best = F.max if largest else F.min

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    doc_id, text = F.col("row")[id_col], F.col("row")[text_col]
    # lower() maps equal normalised texts to equal texts, and is faster than translate().
    rows = rows.withColumn("print", F.xxhash64(F.lower(F.coalesce(text, F.lit("")))))

    counts = rows.groupBy("print").agg(F.count(F.lit(1)).alias("copies"))
    most = max(1, rows.count() // (2 * parts))
    hot = materialized(
        counts.where(F.col("copies") > most).select("print", F.ceil(F.col("copies") / most).alias("salts")),
        run_folder(spark, "frequent-texts"),
    )
    hot_totals = materialized(
        rows.join(F.broadcast(hot), "print", "left_semi")
        .groupBy("print", F.sha2(ascii_lower(text), 256).alias("hot_sha"))
        .agg(best(doc_id).alias("hot_keep"), F.count(F.lit(1)).alias("hot_size")),
        run_folder(spark, "frequent-text-totals"),
    )

    salt = F.coalesce(F.pmod(F.xxhash64(doc_id), F.col("salts")), F.lit(0))
    dealt = (
        rows.join(F.broadcast(hot), "print", "left")
        .withColumn("prefix", ascii_lower(F.substring(text, 1, PREFIX_CHARS)))
        .withColumn("salt", salt)
        .repartitionByRange(parts, "prefix", "print", "salt")
        .withColumn("content", ascii_lower(text))
    )
    equal = Window.partitionBy("prefix", "print", "salt", "content")
    ordered = equal.orderBy(doc_id.desc_nulls_last() if largest else doc_id.asc_nulls_last())
    compared = dealt.select(
        "row", "print",
        F.first(doc_id).over(ordered).alias("near_keep"),
        F.count(F.lit(1)).over(equal).alias("near_size"),
        F.row_number().over(ordered).alias("place"),
        F.sha2(F.col("content"), 256).alias("text_sha256"),
    )
    joined = compared.join(
        F.broadcast(hot_totals.withColumnRenamed("print", "hot_print")),
        (F.col("print") == F.col("hot_print")) & (F.col("text_sha256") == F.col("hot_sha")), "left",
    )
    is_hot = F.col("hot_size").isNotNull()
    keep_id = F.when(is_hot, F.col("hot_keep")).otherwise(F.col("near_keep"))
    return joined.select(
        "row",
        keep_id.alias("keep_id"),
        F.when(is_hot, F.col("hot_size")).otherwise(F.col("near_size")).alias("group_size"),
        (doc_id.eqNullSafe(keep_id) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


def distinct_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that stay, with their own columns (options as for mark_duplicates)."""
    return mark_duplicates(docs, **options).where("kept").select("row.*")
