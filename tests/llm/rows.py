"""Small tables of documents for the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The extra columns have names that operators also use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string, row string, rank int"


def documents(spark: SparkSession, texts, sources=("a",), langs=("en",), ids=None) -> DataFrame:
    """One row per text; ids count from 0 unless given, sources and languages take turns."""
    texts = list(texts)
    ids = list(range(len(texts))) if ids is None else ids
    data = [
        (i, t, langs[k % len(langs)], sources[k % len(sources)], None if t is None else len(t), -1, "no", "x", 0)
        for k, (i, t) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(data, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up words, frequent ones more often, in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for _ in range(words):
        k = int(vocabulary * rng.random() ** 2)
        out.append("".join("bdfglmnprst"[(k // 11**j) % 11] + "aeiou"[(k + j) % 5] for j in range(1 + k % 3)))
        out[-1] += rng.choice(["", "", "", "", ",", ".", ".\n"])
    return " ".join(out)


# Null and empty texts, blanks only, non-ASCII letters, a text of one long word, repeated texts.
ODD_TEXTS = [None, "", "   \n\t ", "É ß 字 \U0001f600", "x" * 50_000, "Same Text", "same text", "same text", "A", None, ""]
