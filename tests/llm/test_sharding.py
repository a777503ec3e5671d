import zlib
from collections import defaultdict

from adpulse.llm.sharding import schedule, shard_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_largest_first_to_the_least_loaded():
    assert sorted(schedule([(0, 5), (1, 4), (2, 3), (3, 3), (4, 3)], 2)) == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 1)]


def test_shards_are_even_whole_and_numbered_without_gaps(spark):
    texts = ODD_TEXTS[:4] + [prose(i, 10 + i % 90) for i in range(1500)] + ["copy of one text"] * 200
    rows = shard_documents(documents(spark, texts), 6).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 6


def test_one_giant_text_and_rows_without_id(spark):
    rows = shard_documents(documents(spark, ["y" * 100_000, "a", "b", "b", None], ids=[1, None, 2, 2, None]), 3).collect()
    giant = next(r["shard"] for r in rows if r["size"] > 1000)
    assert len(rows) == 5 and all(r["shard"] != giant for r in rows if r["size"] < 1000)


def test_empty_table(spark):
    assert shard_documents(documents(spark, ["a"]).limit(0), 3).count() == 0
