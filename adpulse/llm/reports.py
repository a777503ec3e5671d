"""The corpus operators applied to the whole `documents` table, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import exact_dedup, language_id, language_model, near_dedup, packing, repetition, shared_passages, sharding, source_mixing, token_files, url_filter, vector_codes
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder
from adpulse.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy that stays (largest doc_id), the group's size, and a digest of the lower-cased text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_duplicates(docs, keep="largest")
    return marked.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = source_mixing.mix(docs, weights=(5, 2, 1), share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in one of 24 shards of near equal bytes; equal texts share a shard."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per token piece: the sequence of at most 4096 tokens that holds it, and its place there."""
    return packing.pack_documents(read_table(spark, root, "documents"), capacity=4096, end_id=1)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of all documents to a token file and returns each document's place and checksum as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), path, end_id=2)
    return token_files.read_documents(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language predicted from its text alone; a quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", language_id.held_out("doc_id"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, symbols, repeated lines and repeated passages, and whether it passes the repetition rules."""
    return repetition.judge(read_table(spark, root, "documents").select("doc_id", "text")).select("row.doc_id", "measures.*", "base_failed", "kept")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of documents with at least 85 % of their 3-word shingles in common."""
    return near_dedup.mark_near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)


def shared_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the bytes of passages that documents with a smaller doc_id also have, and a digest of the rest."""
    found = shared_passages.remove_shared_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the log10 probability of its text; a seventh of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = language_id.held_out("doc_id", folds=7)
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)


# Each rule is a host and the start of a path.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its host and path, the rule that decides, and whether the rule, or else the links of its host, allow the page."""
    pages = read_table(spark, root, "pages")
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES))))
    judged = url_filter.judge_pages(pages.select("page_id", "url"), rules, url_filter.host_links(pages))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its four-byte code, the squared distance that the code costs, and that distance summed over its label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.encode(vectors)
    coded = materialized(coded.select("row.*", "code", "error"), run_folder(spark, "vector-codes"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
