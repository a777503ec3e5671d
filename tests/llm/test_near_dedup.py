import random
import re
from collections import Counter

import numpy as np

from adpulse.llm.components import components
from adpulse.llm.near_dedup import GROUPS, mark_near_duplicates, sketches, without_near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def plainly(texts, width, percent):
    """Smallest reachable id by comparing all pairs."""
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))]


def edited(text, edits, rng):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["two words", "Two  words", "two words more"]
    for i in range(25):
        text = prose(i, rng.randrange(60, 300), 9000)
        texts += [text.upper()] + [edited(text, rng.randrange(0, 5), rng) for _ in range(rng.randrange(5))]
    chain = prose(99, 200, 9000)
    for _ in range(12):
        texts.append(chain := edited(chain, 3, rng))
    rng.shuffle(texts)
    found = sorted(map(tuple, mark_near_duplicates(documents(spark, texts), width=3, percent=85).collect()))
    assert found == plainly(texts, 3, 85)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, text + " end", None, "", text, "other"], ids=[5, 4, 3, None, None, None])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == Counter([(0, ""), (0, text), (0, "other"), (3, ""), (4, text + " end")])


def test_empty_table(spark):
    assert mark_near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    ring = [(i, 900 + (i + 1) % 30) for i in range(900, 930)]
    found = components(spark.createDataFrame(path + star + ring + [(7, 7)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 100) for i in range(100, 161)] + [(i, 500) for i in range(500, 560)] + [(i, 900) for i in range(900, 930)]


def smallest_linked(texts, groups, width, percent):
    """Smallest id reachable by links between texts that share a table key, by comparing all pairs."""
    sets = [shingles(t, width) for t in texts]
    column = {s: i for i, s in enumerate(set().union(*sets))}
    held = np.zeros((len(texts), len(column)), dtype=np.float32)
    for row, found in zip(held, sets):
        row[[column[s] for s in found]] = 1
    common, size = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= percent * (size[:, None] + size - common)
    same = groups[:, None] == groups
    linked &= same[:, :, :GROUPS].any(axis=2) & same[:, :, GROUPS:].any(axis=2)
    root, before = np.arange(len(texts)), None
    while before is None or (root != before).any():
        before, root = root, np.where(linked, root, len(texts)).min(axis=1)
    return root.tolist()


def test_many_variants_near_the_threshold(spark):
    rng = random.Random(5)
    template = prose(7, 150, 9000)
    texts = [edited(template, rng.randrange(2, 5), rng) for _ in range(1500)]
    docs = documents(spark, texts)
    groups = np.array([r["groups"] for r in sketches(docs, 3).orderBy("doc_id").collect()])
    found = mark_near_duplicates(docs, width=3, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == smallest_linked(texts, groups, 3, 85)
