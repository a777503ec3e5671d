"""Token ids in a compact binary format: patched frame-of-reference blocks.

Ids are stored in blocks of BLOCK values. A block keeps its minimum, and the
differences from it at the width in bits that suffices for WIDTH_SHARE of them.
The high bits of the others go to exception lists. The starts of the blocks
are indexed, so a block can be read without those before it.

A segment holds, little-endian: number of values and of blocks (u32), block starts in
the packed bytes (u32, one more than blocks), block minima (u32), block widths (u8), exception
starts (u32, one more than blocks), exception positions in the block (u8), exception high bits (u32),
packed bytes. Segments are rows of a Parquet table, written and committed by Spark, in order of id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tokens import Vocabulary, encoded_blocks, ids_crc32, tokenizer_file

BLOCK = 256
WIDTH_SHARE = 0.9


def encode_segment(values: np.ndarray) -> bytes:
    """The segment of any number of unsigned 32-bit values."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    padded = np.full(blocks * BLOCK, values[-1] if n else 0, dtype=np.uint32)
    padded[:n] = values
    padded = padded.reshape(blocks, BLOCK)
    minima = padded.min(axis=1) if blocks else np.zeros(0, dtype=np.uint32)
    above = padded - minima[:, None]
    enough = np.partition(above, int(WIDTH_SHARE * BLOCK), axis=1)[:, int(WIDTH_SHARE * BLOCK)] if blocks else minima
    widths = np.ceil(np.log2(enough.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    high = above.astype(np.uint64) >> widths[:, None].astype(np.uint64)
    row, position = np.nonzero(high)
    exceptions = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=blocks))))
    packed = np.zeros(starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        those = np.flatnonzero(widths == width)
        bits = np.empty((len(those), BLOCK, width), dtype=np.uint8)
        for bit in range(width):
            bits[:, :, bit] = (above[those] >> np.uint32(bit)) & np.uint32(1)
        packed[starts[those][:, None] + np.arange(width * (BLOCK // 8))] = np.packbits(bits.reshape(len(those), -1), axis=1, bitorder="little")
    parts = (
        np.array([n, blocks], "<u4"), starts.astype("<u4"), minima.astype("<u4"), widths,
        exceptions.astype("<u4"), position.astype(np.uint8), high[row, position].astype("<u4"), packed,
    )
    return b"".join(p.tobytes() for p in parts)


def decode_segment(segment: bytes) -> np.ndarray:
    """The values of a segment."""
    at = 8
    n, blocks = np.frombuffer(segment, "<u4", 2).tolist()

    def column(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(segment, kind, count, at)
        at += found.nbytes
        return found

    starts = column("<u4", blocks + 1).astype(np.int64)
    minima, widths = column("<u4", blocks), column("u1", blocks)
    exceptions = column("<u4", blocks + 1).astype(np.int64)
    position, high = column("u1", int(exceptions[-1])), column("<u4", int(exceptions[-1]))
    packed = column("u1", int(starts[-1]))
    above = np.zeros((blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        those = np.flatnonzero(widths == width)
        bits = np.unpackbits(packed[starts[those][:, None] + np.arange(width * (BLOCK // 8))], axis=1, bitorder="little").reshape(len(those), BLOCK, width)
        low = np.zeros((len(those), BLOCK), dtype=np.uint32)
        for bit in range(width):
            low |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        above[those] = low
    row = np.repeat(np.arange(blocks), np.diff(exceptions))
    above[row, position] |= (high.astype(np.uint64) << widths[row].astype(np.uint64)).astype(np.uint32)
    return (above + minima[:, None]).reshape(-1)[:n]


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Store the ids of (doc_id, text), each document's followed by end_id, in ascending doc_id order.

    A null text has only the end id; null doc_ids come first. Rows that share a doc_id are ordered by their text's hash.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer or tokenizer_file()))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, (rows, ids, starts) in enumerate(encoded_blocks(batches, vocabulary.value, end_id)):
            doc_ids = pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.column("doc_id").type))
            counts = pa.array([np.diff(starts).astype(np.int64)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([i], pa.int32()), pa.array([len(ids)], pa.int64()), doc_ids, counts, pa.array([encode_segment(ids)], pa.binary())],
                ["part", "segment", "n_tokens", "doc_ids", "doc_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(segments, f"part int, segment int, n_tokens long, doc_ids array<{kind}>, doc_tokens array<long>, ids binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (number of ids before it), n_tokens, and the crc32 of its ids."""
    stored = spark.read.parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    part_starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    segment_starts = stored.select(
        "part", "segment",
        F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("segment")), F.lit(0)).alias("segment_start"),
    ).join(part_starts, "part")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                ids = decode_segment(one.column("ids")[0].as_py())
                doc_ids = one.column("doc_ids").flatten()
                counts = one.column("doc_tokens").flatten().to_numpy()
                starts = np.cumsum(counts) - counts
                crc = [ids_crc32(ids[b:b + n]) for b, n in zip(starts.tolist(), counts.tolist())]
                same = lambda name: pa.array(np.full(len(counts), one.column(name)[0].as_py(), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("segment"), doc_ids, pa.array(starts), pa.array(counts), pa.array(crc, pa.int64())],
                    ["part", "segment", "doc_id", "own_start", "n_tokens", "ids_crc32"],
                )

    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    documents = stored.select("part", "segment", "doc_ids", "doc_tokens", "ids").mapInArrow(
        digests, f"part int, segment int, doc_id {kind}, own_start long, n_tokens long, ids_crc32 long")
    return documents.join(segment_starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")
