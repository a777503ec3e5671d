import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm.repetition import judge, repeated_words, without_repetition
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def plainly(words, shortest):
    """Covered words and longest repeated passage by comparing all pairs of positions."""
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            if k >= shortest:
                covered |= {*range(i, i + k), *range(j, j + k)}
                longest = max(longest, k)
    return len(covered), longest


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1, max_size=6), st.integers(2, 5))
def test_repeated_passages_equal_a_comparison_of_all_pairs(texts, shortest):
    flat = np.array([w for t in texts for w in t], dtype=np.int64)
    covered, longest = repeated_words(flat, np.array([len(t) for t in texts]), shortest)
    assert list(zip(covered.tolist(), longest.tolist())) == [plainly(t, shortest) for t in texts]


def measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": plainly(words, 8)[0],
        "longest_repeat": plainly(words, 8)[1],
    }


def test_measures_and_verdicts_of_whole_texts(spark):
    rng = random.Random(5)
    line = prose(1, 12)
    texts = ODD_TEXTS + [prose(i, rng.randrange(5, 120)) for i in range(40)]
    texts += ["\n".join([line, prose(2, 90), line, "| # <b>", line, " ", "\t"]), "to " * 300, "a\nb\na\r\na\n\n\nb"]
    for r in judge(documents(spark, texts)).collect():
        expected = measures(texts[r["row"]["doc_id"]])
        assert r["measures"].asDict() == expected
        failed = expected["n_words"] < 20 or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        assert (r["base_failed"], r["kept"]) == (failed, not failed)


def test_one_long_repeat_drops_a_text(spark):
    passage = prose(3, 220, 5000)
    texts = [f"{passage} {prose(4, 1500, 90000)} {passage}", prose(5, 1900, 90000)]
    found = {r["row"]["doc_id"]: (r["base_failed"], r["kept"]) for r in judge(documents(spark, texts)).collect()}
    assert found == {0: (False, False), 1: (False, True)}


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    docs = documents(spark, [prose(1, 100, 90000), None], ids=[None, None])
    assert without_repetition(docs).columns == docs.columns
    assert without_repetition(docs).count() == 1
    assert without_repetition(docs.limit(0)).count() == 0
