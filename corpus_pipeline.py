"""From raw documents to packed training sequences, in five stages.

Each stage works on all rows that the stage before it kept. Its result is stored
as Parquet under the shared folder that `spark.checkpoint.dir` names, and read again
as the next stage's documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import exact_dedup, language_id, near_dedup, packing, source_mixing
from adpulse.sinks.workspace import materialized, run_folder
from adpulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in one of the languages that the labelled documents teach."""
    return language_id.in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the one with the smallest id."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts with 80 % of their 5-word shingles in common, the one with the smallest id."""
    return near_dedup.without_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for, at most twice."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the mix with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the `documents` table in sf_dir."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialized(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
