"""Short codes for vectors: each part of a vector is replaced by its nearest entry of a learned codebook.

Distances are computed along a trie of the distinct parts in lexicographic order.
Parts that begin alike share the distances summed over their common dimensions; a
depth-first walk carries these sums down, and each leaf takes the nearest entry and
adds its part, as often as it occurs, to that entry's sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_blocks import ranges
from adpulse.sinks.workspace import materialized, run_folder

SCALE = 1024
# Squared distances of parts of up to 4096 dimensions stay exact for scaled components below this size.
LARGEST = 1 << 24
# Leaves whose remaining dimensions are finished together.
LEAVES = 256
# Below a node with this number of leaves or fewer, a walk costs more than shared sums save.
FEW = 24


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of `entries` for each of `parts` (distinct, in lexicographic order) and its squared distance; the lower number wins ties."""
    found, distance = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    width = parts.shape[1]

    def finish(leaves: np.ndarray, depth: int, sums: np.ndarray) -> None:
        for first in range(0, len(leaves), LEAVES):
            some = leaves[first:first + LEAVES]
            total = sums[first:first + LEAVES]
            for d in range(depth, width):
                total = total + (parts[some, d, None] - entries[:, d]) ** 2
            found[some] = total.argmin(axis=1)
            distance[some] = total[np.arange(len(some)), found[some]]

    # Nodes to visit: their rows, depth, and each entry's distance over the dimensions so far.
    path = [(0, len(parts), 0, np.zeros(len(entries), dtype=np.int64))] if len(parts) else []
    while path:
        low, high, depth, sums = path.pop()
        column = parts[low:high, depth]
        starts = np.append(0, np.flatnonzero(column[1:] != column[:-1]) + 1) + low
        ends = np.append(starts[1:], high)
        below = sums + (parts[starts, depth, None] - entries[:, depth]) ** 2
        sizes = ends - starts
        few = sizes <= FEW
        finish(ranges(starts[few], sizes[few]), depth + 1, np.repeat(below[few], sizes[few], axis=0))
        path += [(s, e, depth + 1, b) for s, e, b in zip(starts[~few][::-1], ends[~few][::-1], below[~few][::-1])]
    return found, distance


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def scaled(vectors: DataFrame, vector_col: str) -> DataFrame:
    """`row` with all columns but the vector, and the vector's whole-number components; vectors with null, NaN or infinite ones are left out."""
    value = lambda x: F.floor(x.cast("double") * SCALE)
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    small = F.when(F.forall("components", lambda x: F.abs(x) < LARGEST), F.col("components").cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"vector components must be below {LARGEST // SCALE}")))
    rest = F.struct(*(vectors[c] for c in vectors.columns if c != vector_col))
    return vectors.where(finite & (F.size(vector_col) > 0)).select(rest.alias("row"), F.transform(vector_col, value).alias("components")).select("row", small.alias("components"))


def next_entries(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean, rounded down, of the parts that are nearest to it."""
    positions, entries, width = codebooks.shape
    shared = parts.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, entries, width + 1), dtype=np.int64)
        for batch in batches:
            position, times, values = batch.column("position").to_numpy(), batch.column("times").to_numpy(), matrix(batch.column("part"), width)
            for p in np.unique(position):
                here = position == p
                entry, _ = nearest(values[here], shared.value[p])
                weighted = np.column_stack((values[here] * times[here, None], times[here]))
                np.add.at(total[p], entry, weighted)
        used = np.argwhere(total[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(list(total[used[:, 0], used[:, 1]]), pa.list_(pa.int64()))], ["position", "entry", "sums"])

    found = parts.mapInArrow(sums, "position long, entry long, sums array<long>").groupBy("position", "entry").agg(
        F.array(*(F.sum(F.col("sums")[d]) for d in range(width + 1))).alias("sums"))
    following = codebooks.copy()
    for position, entry, total in found.collect():
        following[position, entry] = np.array(total[:-1]) // total[-1]
    return following


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks (parts x entries x dimensions) that it refers to.

    Components are multiplied by 1024 and rounded down, and vectors cut into `parts` equal consecutive parts. The codebooks start as
    the parts of the vectors with the `entries` (256 at most) smallest ids and are refined `rounds` times: every part goes to its nearest
    entry, the first of equally near ones, and each entry becomes the mean of its parts, rounded down. Entries without parts stay.

    Returns `row` (a struct of all other columns, so no names can clash), `code` (two hex digits per part) and `error`, the
    squared distance between the vector and its entries. Left out are vectors that are null or empty, that have a null, NaN or infinite component, and
    that are not as long as the one with the smallest id. Null ids come last, repeated rows count as often as they occur. An
    empty table gives an empty one and codebooks without entries.
    """
    folder = run_folder(vectors.sparkSession, "vector-codes")
    whole = materialized(scaled(vectors, vector_col), f"{folder}/scaled")
    by_id = [F.col("row")[id_col].asc_nulls_last(), "components"]
    first = whole.orderBy(*by_id).select(F.size("components")).first()
    length = first[0] if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    whole = whole.where(F.size("components") == length)
    seeds = whole.orderBy(*by_id).select("components").limit(entries).collect()
    codebooks = np.array([r[0] for r in seeds], dtype=np.int64).reshape(len(seeds), parts, width).swapaxes(0, 1)

    cut = F.array(*(F.struct(F.lit(p).alias("position"), F.slice("components", p * width + 1, width).alias("part")) for p in range(parts)))
    distinct = whole.select(F.inline(cut)).groupBy("position", "part").agg(F.count(F.lit(1)).alias("times"))
    distinct = materialized(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), f"{folder}/parts")
    for _ in range(rounds):
        codebooks = next_entries(distinct, codebooks)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("components"), length)
            code, error = np.zeros((len(values), parts), dtype=np.uint8), np.zeros(len(values), dtype=np.int64)
            for p in range(parts):
                some, which = np.unique(values[:, p * width:(p + 1) * width], axis=0, return_inverse=True)
                entry, distance = nearest(some, shared.value[p])
                code[:, p], error = entry[which], error + distance[which]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)], ["row", "code", "error"])

    return whole.mapInArrow(codes, f"row {whole.schema['row'].dataType.simpleString()}, code string, error long"), codebooks
