"""Texts of Arrow batches as flat numpy arrays, a few megabytes at a time.

Operators that look at every word or character work on whole blocks of texts
with array operations instead of one Python string at a time. A block holds at
most `BLOCK_BYTES` of text unless a single text is longer; memory in a task
therefore follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
# A text's number in its block fits in 16 bits.
BLOCK_TEXTS = 1 << 16

# The blanks that separate words: space and \t \n \v \f \r.
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True

# A-Z to a-z, all other bytes unchanged.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


class Block(NamedTuple):
    """`data` holds the UTF-8 bytes of the texts, each followed by one space; text i is data[starts[i]:starts[i + 1] - 1]."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], *path: str, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of consecutive rows; a null text counts as empty.

    `path` names the column of texts, by default "text", or the column and field where it is part of a struct.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(path[0] if path else "text")
        for field in path[1:]:
            texts = pc.struct_field(texts, field)
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        first, before = 0, 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            last = min(last, first + BLOCK_TEXTS)
            part = pc.fill_null(texts.slice(first, last - first).cast(pa.large_string()), "")
            blank = pa.scalar(" ", pa.large_string())
            part = pc.binary_join_element_wise(part, pa.scalar("", pa.large_string()), blank)
            data = np.frombuffer(part.buffers()[2], dtype=np.uint8)[:ends[last - 1] - before]
            yield Block(batch.slice(first, last - first), data, np.concatenate(([0], ends[first:last] - before)))
            first, before = last, int(ends[last - 1])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True; the last element must be False."""
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.concatenate(([0], change))
    return change[::2], change[1::2]


def cut(data: np.ndarray, in_word: np.ndarray, starts: np.ndarray, breaks: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts of a block, one after another, and the number of words before each text.

    `in_word` tells for each byte value whether it belongs to a word; a word also begins at each position of `breaks`.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if breaks is not None:
        first[breaks] = True
    letters = data[inside]
    begins = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(letters)])
    return words, np.concatenate(([0], np.cumsum(first)))[starts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class SpanHasher:
    """64-bit hashes of any spans of one array of symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(mixed(symbols.astype(np.uint64) + np.uint64(0x51ED27)) * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers starts[i], starts[i] + 1, ... (counts[i] of them) of all i, one after another."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def sums_by_run(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values`; empty runs sum to 0."""
    total = np.zeros((len(values) + 1,) + values.shape[1:], dtype=np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
