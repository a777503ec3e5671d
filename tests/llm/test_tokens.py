import os

import pyarrow as pa
from tokenizers import Tokenizer

from adpulse.llm.tokens import Vocabulary, encoded_blocks, tokenizer_file
from tests.llm.rows import ODD_TEXTS, prose

# Made-up texts with marks, digits, special tokens, letters that change length in lower case, and rare blanks.
TRICKY = [
    "Don't, stop. It's 12,5 per cent... (really), yes.no a.b. , . x,y,", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "İstanbul İ, ǅ ŉ ß. ﬁne", "a b c\x85d", "é. É, ́x", "don'T 'S 'll. we'll. 'd,", "ÀÉ, é. 北京。 \U0001f600.",
]


def test_ids_equal_those_of_the_tokenizer():
    reference = Tokenizer.from_file(tokenizer_file())
    vocabulary = Vocabulary(tokenizer_file())
    texts = TRICKY + ODD_TEXTS + [prose(i, 300, 5000).title() for i in range(40)]
    for given in ([t] for t in texts), [texts]:
        for some in given:
            batch = pa.RecordBatch.from_pydict({"text": pa.array(some, pa.string())})
            found = [list(ids[a:b]) for _, ids, starts in encoded_blocks([batch], vocabulary, 2) for a, b in zip(starts[:-1], starts[1:])]
            assert found == [[*reference.encode(t or "", add_special_tokens=False).ids, 2] for t in some]


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("/some/folder") == os.path.join("/some/folder", "word_bpe_49k.json")
