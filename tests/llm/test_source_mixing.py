import re
from collections import defaultdict

import pytest

from adpulse.llm.source_mixing import mix, mixed_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def targets(sizes, weights, share, most):
    """Even division by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    wanted, full = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        rest = wanted - sum(full.values())
        part = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if part[s] > most * sizes[s]]
        if not over:
            return full | part
        full |= {s: most * sizes[s] for s in over}


def test_sources_reach_their_targets(spark):
    sources = ["b", "b", "b", "b", "a", None, "Z", "ö"]
    texts = ODD_TEXTS + [prose(i, 5 + i % 40) for i in range(1200)]
    docs = documents(spark, texts, sources=sources)
    size = lambda t: len(re.findall("[^\x20\x09-\x0d]+", t or ""))
    sizes = defaultdict(int)
    for i, t in enumerate(texts):
        sizes[sources[i % len(sources)]] += size(t)
    wanted = targets(sizes, (5, 2, 1), 1.5, 2)
    taken = defaultdict(int)
    rows = mix(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        source = sources[r["doc_id"] % len(sources)]
        assert (r["size"], r["source_size"]) == (size(texts[r["doc_id"]]), sizes[source])
        assert r["target"] == pytest.approx(wanted[source])
        assert 0 <= r["copies"] <= 2
        taken[source] += r["size"] * r["copies"]
    for source in wanted:
        assert taken[source] == pytest.approx(wanted[source], rel=0.02, abs=60)
    assert sorted(map(tuple, mix(docs.repartition(5)).collect())) == sorted(map(tuple, rows))


def test_mixed_rows_keep_their_columns_and_repeats_count(spark):
    docs = documents(spark, [prose(1, 8)] * 300 + ["three"] * 100 + [prose(2, 5)], sources=["a"] * 300 + ["b"] * 101, ids=[1] * 300 + [None] * 101)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = mix(docs).groupBy("target").agg({"copies": "sum"})
    assert mixed.count() == sum(r[1] for r in taken.collect())


def test_few_documents_come_near_their_target(spark):
    texts = [prose(i, 5 + (i * i * 7) % 900) for i in range(150)]
    rows = mix(documents(spark, texts, sources=["a", "b", "c"]), share=0.8).collect()
    for target in {r["target"] for r in rows}:
        assert sum(r["size"] * r["copies"] for r in rows if r["target"] == target) == pytest.approx(target, rel=0.05)


def test_empty_table_and_empty_texts(spark):
    docs = documents(spark, [None, "", " "])
    assert mix(docs.limit(0)).count() == 0
    assert mixed_documents(docs.limit(0)).count() == 0
    assert {r["target"] for r in mix(docs).collect()} == {0.0}
