import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adpulse.llm.token_files import decode_segment, encode_segment, read_documents, write_tokens
from adpulse.llm.tokens import WORD_VOCABULARY
from tests.llm.rows import ODD_TEXTS, documents, prose


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1200))
def test_segments_return_any_values(values):
    values = np.array(values, dtype=np.uint32)
    assert np.array_equal(decode_segment(encode_segment(values)), values)


def test_segments_are_smaller_than_plain_ids():
    ids = np.random.default_rng(1).zipf(1.3, 100_000).clip(max=49_000).astype(np.uint32)
    assert len(encode_segment(ids)) < 0.6 * ids.nbytes


def test_files_hold_all_documents_in_order(spark, scratch):
    texts = ODD_TEXTS + [prose(i, 50) for i in range(200)]
    ids = [(7 * i) % len(texts) for i in range(len(texts))]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    write_tokens(documents(spark, texts, ids=ids), f"{scratch}/tokens", end_id=2)
    found = sorted(map(tuple, read_documents(spark, f"{scratch}/tokens").collect()))
    start, expected = 0, []
    for doc_id, text in sorted(zip(ids, texts)) if len(set(ids)) == len(ids) else []:
        tokens = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(tokens), zlib.crc32(tokens)))
        start += len(tokens)
    assert found == expected


def test_empty_table_and_repeated_ids(spark, scratch):
    write_tokens(documents(spark, ["a"]).limit(0), f"{scratch}/none", end_id=2)
    assert read_documents(spark, f"{scratch}/none").count() == 0
    write_tokens(documents(spark, ["a", "b", None], ids=[3, 3, None]), f"{scratch}/few", end_id=2)
    assert [r["start"] for r in read_documents(spark, f"{scratch}/few").orderBy("start").collect()] == [0, 1, 3]
