import random

import numpy as np
import pytest

from adpulse.llm.vector_codes import encode, nearest

# The extra columns have names that the operator also uses.
SCHEMA = "vec_id long, embedding array<float>, label int, code string, position int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "c", -1) for i, v in rows], SCHEMA)


def expected(rows, entries, rounds=4, parts=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(i, [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    closest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for c in cut:
                members[closest(c[p], book)[1]].append(c[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else e for e, m in zip(book, members)]
    found = []
    for (i, _), c in zip(kept, cut):
        both = [closest(part, book) for part, book in zip(c, books)]
        found.append((i, "".join(f"{k:02x}" for _, k in both), sum(d for d, _ in both)))
    return sorted(found), books


def test_equals_comparing_all(spark):
    rng = random.Random(5)
    # Few different values, so that parts share prefixes, repeat and tie.
    rows = [(i, [rng.choice([-0.25, 0.0, 0.1, 0.5, rng.uniform(-1, 1)]) for _ in range(12)]) for i in range(150)]
    rows += [(1000 + i, rows[3][1]) for i in range(80)] + [(7, rows[5][1]), (7, rows[5][1])]
    rows += [(-1, None), (-2, [None] + [0.0] * 11), (-3, [float("nan")] * 12), (-4, [float("-inf")] + [0.0] * 11)]
    rng.shuffle(rows)
    coded, codebooks = encode(table(spark, rows), entries=20)
    want, books = expected(rows, 20)
    assert sorted((r["row"]["vec_id"], r["code"], r["error"]) for r in coded.collect()) == want
    assert [[tuple(e) for e in book] for book in codebooks.tolist()] == books


def test_walk_of_the_trie_finds_the_nearest(spark):
    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(-3, 4, (3000, 5)), axis=0)
    entries = rng.integers(-3, 4, (40, 5))
    all_distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = nearest(parts, entries)
    assert (entry == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_odd_tables(spark):
    coded, codebooks = encode(table(spark, [(1, None)]))
    assert coded.count() == 0 and codebooks.size == 0
    coded, _ = encode(table(spark, [(None, [0.5] * 8), (2, [0.25] * 8), (3, [0.25] * 4), (2, [0.25] * 8)]), entries=1, rounds=0)
    assert sorted((r["row"]["vec_id"] or 0, r["code"], r["error"]) for r in coded.collect()) == [(0, "00000000", 8 * 256**2), (2, "00000000", 0), (2, "00000000", 0)]
    with pytest.raises(ValueError):
        encode(table(spark, [(1, [0.5] * 7)]))
