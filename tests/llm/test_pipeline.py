import os

import pytest

import corpus_pipeline
from adpulse.sinks.workspace import run_folder
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture
def chained(spark):
    """Runs each stage on what the one before it kept, as stored tables, and returns all results."""

    def run(docs):
        folder = run_folder(spark, "pipeline-test")
        results = []
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, folder).write.parquet(os.path.join(folder, str(number)))
            docs = spark.read.parquet(os.path.join(folder, str(number)))
            results.append(docs)
        return results

    return run


def test_stages_keep_one_of_each_group(spark, chained):
    long = prose(1, 300)
    texts = ODD_TEXTS + [prose(i, 120) for i in range(20, 60)] + [long, long.upper(), long + " end"] + [prose(2, 60)] * 5
    docs = documents(spark, texts, sources=["a", "b", None], ids=[None, 1, 1, *range(3, len(texts))])
    *filtered, packed = chained(docs)
    assert all(r.columns == docs.columns for r in filtered)
    language, exact, near, mixed = ([r["text"] for r in result.collect()] for result in filtered)
    assert all(any(map(str.isalpha, t or "")) for t in language) and set(texts[11:]) <= set(language)
    assert len(exact) == len({t.lower() for t in exact}) == len({t.lower() for t in language})
    assert sum(t.lower().startswith(long.lower()) for t in near) == 1 and len(near) == len(exact) - 1
    assert set(mixed) <= set(near)
    assert packed.agg({"length": "max"}).first()[0] <= 4096
    assert packed.where("piece = 0").count() == len(mixed)


def test_empty_table_passes_all_stages(spark, chained):
    assert [r.count() for r in chained(documents(spark, ["a"]).limit(0))] == [0] * 5
