import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adpulse.llm.packing import pack_documents, plan_sequences
from adpulse.llm.tokens import WORD_VOCABULARY
from tests.llm.rows import ODD_TEXTS, documents, prose


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 50), max_size=25))
def test_plans_use_every_piece_once_and_fit(counts):
    used = Counter()
    for lengths, times in plan_sequences(counts, 40):
        assert times > 0 and sum(lengths) <= 40
        for k in lengths:
            used[k] += times
    assert used == Counter({k: n for k, n in counts.items() if n})


def test_exact_complements_leave_nothing_empty():
    plan = plan_sequences({30: 5, 10: 5, 25: 3, 9: 3, 6: 3}, 40)
    assert sum(n for _, n in plan) == 8


def test_pieces_hold_the_ids_and_fill_their_sequences(spark):
    texts = ODD_TEXTS + [prose(i, 3 + 5 * i) for i in range(120)]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    rows = pack_documents(documents(spark, texts), capacity=256, end_id=1).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(by_doc[i], key=lambda r: r["piece"])
        cuts = [ids[k:k + 256] for k in range(0, len(ids), 256)]
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found] == [
            (k, 256 * k, len(c), zlib.crc32(np.array(c, "<u4"))) for k, c in enumerate(cuts)]
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= 1.01 * sum(r["length"] for r in rows) / 256 + 2


@pytest.mark.parametrize("texts, ids", [([], []), (["a b", "a b", None], [None, None, None])])
def test_empty_tables_and_rows_without_id(spark, texts, ids):
    assert pack_documents(documents(spark, texts, ids=ids), 16).count() == len(texts)
