import random

from adpulse.llm.shared_passages import remove_shared_passages
from tests.llm.rows import ODD_TEXTS, documents, prose


def plainly(rows, length=50):
    """Look every string up in a dictionary of all strings and their smallest id."""
    least, texts = {}, [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            least[t[p:p + length]] = min(least.get(t[p:p + length], i), i)
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if least[t[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def test_removes_what_a_dictionary_of_all_strings_removes(spark):
    rng = random.Random(8)
    common = [prose(1000 + i, n, 9000) for i, n in enumerate((8, 12, 30, 60))] + ["é" * 40, "ab" * 60]
    texts = ODD_TEXTS + ["y" * 49, "y" * 50, "y" * 51]
    for i in range(120):
        parts = [prose(i, rng.randrange(1, 50), 9000)] + rng.sample(common, rng.randrange(3)) + [prose(-i, rng.randrange(1, 20), 9000)]
        texts.append(rng.choice(["", " ", "x"]).join(parts))
    texts += texts[20:30]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    found = sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_shared_passages(documents(spark, texts, ids=ids)).collect())
    assert found == plainly(list(zip(ids, texts)))


def test_null_and_shared_ids(spark):
    text = prose(1, 30)
    docs = documents(spark, [text, text, text, text], ids=[4, 4, None, 9])
    found = sorted((r["doc_id"] or 99, r["n_removed"]) for r in remove_shared_passages(docs).collect())
    assert found == [(4, 0), (4, 0), (9, len(text)), (99, len(text))]


def test_empty_table(spark):
    assert remove_shared_passages(documents(spark, ["a"]).limit(0)).count() == 0
