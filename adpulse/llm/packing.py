"""Packing documents into sequences of fixed capacity, leaving little empty.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, never on the pieces: the plan's input has at
most `capacity` rows whatever the size of the corpus. Longest first, a gap is filled
exactly by one, two or three available lengths; the lengths' sums are looked up in
sets kept as bits. One combination is used as often as its lengths last. What has no exact
complement is packed best-fit. The pieces then take their places by their number within their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.ranks import hash_slice
from adpulse.llm.tokens import Vocabulary, encoded_blocks, ids_crc32, tokenizer_file
from adpulse.operators.ranks import numbered
from adpulse.sinks.workspace import materialized, run_folder

Pattern = tuple[tuple[int, ...], int]


class Lengths:
    """How many pieces of each length are left, with exact-sum lookups."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter({k: n for k, n in counts.items() if n})
        self.capacity = capacity
        self.bits = sum(1 << k for k in self.left)
        self.mirror = sum(1 << (capacity - k) for k in self.left)

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often these lengths can be taken together."""
        return min(self.left[k] // n for k, n in Counter(lengths).items())

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for k in lengths:
            self.left[k] -= times
            if not self.left[k]:
                self.bits &= ~(1 << k)
                self.mirror &= ~(1 << (self.capacity - k))

    def pair(self, total: int, others: tuple[int, ...]) -> tuple[int, ...] | None:
        """Two available lengths of this sum, beside `others`."""
        found = self.bits & (self.mirror >> (self.capacity - total))
        while found:
            k = found.bit_length() - 1
            if 2 * k < total:
                return None
            if self.times((*others, k, total - k)):
                return k, total - k
            found ^= 1 << k
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """Up to three available lengths that fill the gap beside `length` exactly."""
        gap = self.capacity - length
        if not gap:
            return ()
        if self.left[gap] and self.times((length, gap)):
            return (gap,)
        if two := self.pair(gap, (length,)):
            return two
        longest = self.bits & ((1 << gap) - 1)
        while longest:
            k = longest.bit_length() - 1
            if 3 * k < gap:
                return None
            if self.times((length, k)) and (two := self.pair(gap - k, (length, k))):
                return k, *two
            longest ^= 1 << k
        return None


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each piece into the fullest open sequence that still takes it."""
    open_at: dict[int, list[Pattern]] = {}
    gaps = 0

    def put(lengths: tuple[int, ...], times: int) -> None:
        nonlocal gaps
        gap = capacity - sum(lengths)
        open_at.setdefault(gap, []).append((lengths, times))
        gaps |= 1 << gap

    for length in sorted((k for k, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            fitting = gaps >> length
            if not fitting:
                each = min(n, capacity // length)
                put((length,) * each, n // each)
                n %= each
                continue
            gap = length + (fitting & -fitting).bit_length() - 1
            lengths, times = open_at[gap].pop()
            used = min(n, times)
            if used < times:
                open_at[gap].append((lengths, times - used))
            if not open_at[gap]:
                gaps ^= 1 << gap
            put((*lengths, length), used)
            n -= used
    return [p for patterns in open_at.values() for p in patterns]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences as (lengths, how many such sequences), using each of the counted pieces once."""
    lengths = Lengths(counts, capacity)
    patterns = []
    for length in sorted(lengths.left, reverse=True):
        while lengths.left[length] and (others := lengths.complement(length)) is not None:
            pattern = (length, *others)
            times = lengths.times(pattern)
            lengths.take(pattern, times)
            patterns.append((pattern, times))
    return patterns + best_fit(lengths.left, capacity)


def places(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """The plan by length: from the piece numbered `first` of a length on, sequences from `sequence` on, at `offset`."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in patterns:
        offset = 0
        for k in lengths:
            rows.append((k, used[k], sequence, offset))
            used[k] += times
            offset += k
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces of (length from 1 to capacity, order_key long, ...).

    Reads `pieces` several times, so store them first. Pieces of a length take its places by order_key.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    length, first, sequence, offset = places(plan_sequences(counts, capacity))
    shift = 40  # a length has fewer than 2**40 pieces
    keys = (length << shift) + first
    sliced = pieces.withColumn("_slice", hash_slice(F.col("order_key")))
    ranked = numbered(sliced, ["length"], "_slice", ["order_key"], "_rank").select(*pieces.columns, "_rank")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rank = table["_rank"].to_numpy()
            at = np.searchsorted(keys, (table["length"].to_numpy() << shift) + rank, side="right") - 1
            table = table.drop_columns(["_rank"])
            table = table.append_column("sequence_id", pa.array(sequence[at] + rank - first[at]))
            yield from table.append_column("offset", pa.array(offset[at])).to_batches()

    schema = pieces.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return ranked.mapInArrow(placed, f"{schema},sequence_id:bigint,offset:bigint")


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The token pieces of (doc_id, text): a document's ids and end_id, cut only where longer than `capacity`.

    Returns doc_id, piece (from 0), start, length and ids_crc32. A null text has only the end id.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer or tokenizer_file()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, starts in encoded_blocks(batches, vocabulary.value, end_id):
            sizes = np.diff(starts)
            n = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            length = np.minimum(sizes[doc] - piece * capacity, capacity)
            begin = starts[doc] + piece * capacity
            crc = [ids_crc32(ids[b:b + k]) for b, k in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Every token piece of `docs` with its sequence_id and offset there."""
    pieces = token_pieces(docs, capacity, end_id, tokenizer).withColumn("order_key", F.xxhash64("doc_id", "piece", "ids_crc32"))
    stored = materialized(pieces, run_folder(docs.sparkSession, "token-pieces"))
    return pack(stored, capacity).drop("order_key")
