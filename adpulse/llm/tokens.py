"""Token ids of whole texts, with each word encoded once per worker.

The tokenizers used here drop blanks and never join characters across them, so
a text's ids are those of its words in order. Most words of a corpus repeat:
blocks of texts are cut into words by array operations, and only the words that
a worker meets for the first time go to the tokenizer.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adpulse.llm.text_blocks import ASCII_LOWER, BLANK, Block, cut, ranges, text_blocks

WORD_VOCABULARY = "word_bpe_49k.json"
# A worker forgets its words beyond this number, so its memory stays bounded.
CACHED_WORDS = 600_000
WORDS_A_CALL = 50


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def cut_words(block: Block) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after another, and the number of words before each text.

    "Word," has the ids of "word" and of ",", so a comma or full stop after an ASCII letter is cut off,
    and A-Z is lower-cased, unless the block may hold special tokens: those are matched as they are written.
    """
    data = block.data if b"<|" in block.data.tobytes() else ASCII_LOWER[block.data]
    mark = np.flatnonzero((data[1:-1] == ord(",")) | (data[1:-1] == ord("."))) + 1
    letter = ASCII_LOWER[data[mark - 1]]
    last = BLANK[data[mark + 1]] & (letter >= ord("a")) & (letter <= ord("z"))
    return cut(data, ~BLANK, block.starts, mark[last])


class WordEncoder:
    """Encodes texts with a blank-dropping tokenizer that marks the ends of words, word by word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.firsts = np.zeros(1 << 16, dtype=np.int64)  # firsts[k + 1] is the end of word k

    def add(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        known = len(self.known)
        used = self.firsts[known]
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while known + len(words) >= len(self.firsts):
            self.firsts = np.concatenate((self.firsts, np.zeros_like(self.firsts)))
        self.ids[used:used + len(ids)] = ids
        self.firsts[known + 1:known + 1 + len(words)] = used + np.cumsum(counts)
        self.known.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words; words of letters only go many at a time and are told apart by their last ids."""
        odd = []
        plain = []
        for word in words:
            (plain if word.decode().isalpha() else odd).append(word)
        groups = [plain[i:i + WORDS_A_CALL] for i in range(0, len(plain), WORDS_A_CALL)]
        whole, found = [], []
        for group, ids in zip(groups, self.encode([b" ".join(g).decode() for g in groups])):
            ids = np.array(ids, dtype=np.uint32)
            if np.count_nonzero(self.ends[ids]) == len(group):
                whole += group
                found.append(ids)
            else:
                odd += group
        if whole:
            ids = np.concatenate(found)
            self.add(whole, ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1))
        if odd:
            encoded = self.encode([w.decode() for w in odd])
            self.add(odd, np.array([i for ids in encoded for i in ids], dtype=np.uint32), np.array([len(ids) for ids in encoded]))

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts in order, and the number of ids of each text."""
        words, before = cut_words(block)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.clear()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        index = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[coded.indices.to_numpy()]
        firsts = self.firsts[index]
        counts = self.firsts[index + 1] - firsts
        return self.ids[ranges(firsts, counts)], np.diff(np.concatenate(([0], np.cumsum(counts)))[before])


@dataclass
class Vocabulary:
    """A tokenizer file. Broadcast, it keeps a worker's encoder and its words from task to task, and only while a job needs them."""

    path: str

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.path)


def encoded_blocks(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with a `text`: the rows, all ids (end_id after each text), and where each text's ids start."""
    encode = vocabulary.encoder
    for block in text_blocks(batches):
        ids, counts = encode(block)
        starts = np.concatenate(([0], np.cumsum(counts + 1)))
        with_ends = np.full(starts[-1], end_id, dtype=np.uint32)
        with_ends[ranges(starts[:-1], counts)] = ids
        yield block.rows, with_ends, starts


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
