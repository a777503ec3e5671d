import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm.language_model import GATES, PREDICTORS, SLOTS, Decisions, Mixer, huffman, score_texts, slot
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_probabilities_of_all_symbols_add_up_to_one():
    code = huffman([50, 1, 0, 7, 7, 30, 2])
    rng = np.random.default_rng(1)
    mixer = Mixer(rng.integers(0, 50, (PREDICTORS, SLOTS, 2)), rng.normal(0.5, 0.2, (GATES, PREDICTORS)))
    nodes, bits, length = code.paths(np.arange(7))
    starts = np.concatenate(([0], np.cumsum(length)))
    costs, _ = mixer.costs(Decisions(starts, starts[1:], [slot(nodes, np.uint64(k)) for k in range(PREDICTORS)], bits), np.zeros(7, dtype=bool))
    assert (10 ** costs).sum() == pytest.approx(1)
    assert length[0] == min(length) and length[2] == max(length)


def test_counts_and_base_scores_of_whole_texts(spark):
    texts = ODD_TEXTS + [prose(i, 60).title() for i in range(80)]
    learned = {i for i in range(len(texts)) if i % 3}
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(t for i in learned for t in tokens[i])
    n, v = sum(counts.values()), len(counts)
    found = score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert -math.inf < r["score"] < 0 and r["bits_per_byte"] > 0


def sentences(seed, words):
    """Made-up text in which every word allows only a few to follow."""
    rng = random.Random(seed)
    word, out = 0, []
    for _ in range(words):
        word = (word * 7 + rng.choice([1, 2, 5])) % 500
        out.append("bdfglmnprst"[word % 11] + "aeiou"[word % 5] + "bdfglmnprst"[word // 11 % 11] + "aeiou"[word // 121])
    return " ".join(out)


def test_context_matters_and_unknown_words_cost_their_bytes(spark):
    rng = random.Random(0)
    learned = [sentences(i, 150) for i in range(400)]
    new = [sentences(1000 + i, 150) for i in range(20)]
    shuffled = [" ".join(rng.sample(t.split(), 150)) for t in new]
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(20_000))]
    docs = documents(spark, learned + new + shuffled + noise)
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 400).collect()}
    total = lambda first, column: sum(found[first + i][column] for i in range(20))
    assert total(400, "score") > 0.8 * total(400, "base_score")
    assert total(400, "score") > 0.8 * total(420, "score")
    assert total(400, "base_score") == pytest.approx(total(420, "base_score"))
    assert 4 < found[440]["bits_per_byte"] < 12

    # The same rows in other partitions.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["doc_id"]: r["score"] for r in score_texts(docs.repartition(5), F.col("doc_id") < 400).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert again == pytest.approx({i: r["score"] for i, r in found.items()}, rel=1e-6)


def test_no_training_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", None], ids=[None, None])
    found = score_texts(docs, F.lit(False)).collect()
    assert [(r["doc_id"], r["n_known"], r["train_tokens"]) for r in found] == [(None, 0, 0)] * 2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_new_texts_start_with_weights_learned_from_long_texts_too(spark):
    """Every training text has over 4,000 bytes; the new ones are too short to learn good weights themselves."""
    docs = documents(spark, [sentences(i, 700) for i in range(100)] + [sentences(1000 + i, 40) for i in range(50)])
    score, base = score_texts(docs, F.col("doc_id") < 100).where("doc_id >= 100").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.25 * base
