"""Near duplicates by MinHash with tensored banding.

A document is its set of word shingles. Two collections of GROUPS short minhash
groups are computed; every pair of a group from the first and one from the
second is a table key, so 2 * GROUPS groups serve GROUPS ** 2 tables. Documents that
share a key are candidates, and candidates are linked if their full sets are
similar enough.

Equal sets are one node, however many documents have them. First every node is
compared with one leader of each of its buckets, which links most groups. Then all
pairs of a bucket that links do not connect yet are compared, in blocks of bounded
size, so every two candidates are either connected or known to differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.text_blocks import ASCII_LOWER, BLANK, Block, SpanHasher, mixed, ranges, runs, text_blocks
from adpulse.operators.sizing import bounded_broadcast
from adpulse.sinks.workspace import materialized, run_folder

GROUPS = 10
HASHES_A_GROUP = 4
# Shingles in a block of nodes that are compared with each other; a node counts as NODE_WEIGHT more.
BLOCK_SHINGLES = 500_000
NODE_WEIGHT = 250
_SALTS = np.random.default_rng(2718).integers(1, 1 << 62, 2 * GROUPS * HASHES_A_GROUP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (48-bit hashes, ascending) of each text of a block, and their number per text.

    A-Z is lower-cased. A text with fewer than `width` words has one shingle, all of its words; without words it has none.
    """
    data = ASCII_LOWER[block.data]
    starts, ends = runs(~BLANK[data])
    n_texts = len(block.starts) - 1
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(n_texts, dtype=np.int64)
    words = SpanHasher(data)(starts, ends)
    text = np.searchsorted(block.starts, starts, side="right") - 1
    counts = np.bincount(text, minlength=n_texts)
    shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    first = ranges(np.cumsum(counts) - counts, shingles)
    owner = np.repeat(np.arange(n_texts), shingles)
    hashes = SpanHasher(words)(first, first + np.minimum(width, counts)[owner])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return keys & np.uint64((1 << 48) - 1), np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=n_texts)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (doc_id, text): a hash of the text, n_shingles, `node` (a hash of the set; null if it is empty) and the minhash groups."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, counts = shingle_sets(block, width)
            some = counts > 0
            begins = (np.cumsum(counts) - counts)[some]
            groups = np.zeros((2 * GROUPS, int(some.sum())), dtype=np.uint64)
            node = np.zeros(len(counts), dtype=np.uint64)
            if len(begins):
                spread = mixed(shingles + np.uint64(1))
                node[some] = mixed(np.add.reduceat(spread, begins))
                for i, salt in enumerate(_SALTS):
                    least = np.minimum.reduceat(mixed(spread * salt), begins)
                    groups[i // HASHES_A_GROUP] = mixed(groups[i // HASHES_A_GROUP] * salt + least)
            ends = np.concatenate(([0], np.cumsum(np.where(some, 2 * GROUPS, 0))))
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"), block.rows.column("print"), pa.array(counts.astype(np.int64)), pa.array(node.view(np.int64), mask=~some),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(groups.T.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "print", "n_shingles", "node", "groups"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("print")).mapInArrow(sketched, f"doc_id {kind}, print long, n_shingles long, node long, groups array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets, looked up in (node, shingles), have at least `percent` % of their union in common."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                same.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "a_set", "b_set").mapInArrow(compared, "a long, b long")


def node_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of `nodes`, from one document of each: `sample` holds its text's hash and its id."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, counts = shingle_sets(block, width)
            ends = np.concatenate(([0], np.cumsum(counts))) * 8
            sets = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(shingles)])
            yield pa.RecordBatch.from_arrays([block.rows.column("node"), sets.cast(pa.binary())], ["node", "shingles"])

    wanted = bounded_broadcast(nodes.select("node", F.col("sample.print").alias("print"), F.col("sample.doc_id").alias("sample_id")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("print")).join(wanted, "print").where(F.col("doc_id").eqNullSafe(F.col("sample_id")))
    return texts.select("node", "text").mapInArrow(whole, "node long, shingles binary").dropDuplicates(["node"])


def links_in_block(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between the components of a block's nodes, after comparing all pairs that could add one.

    Pairs within one salt are left to the block that holds only this salt. A pair that shares several
    groups of the first collection is compared where it shares the first of them.
    """
    column = lambda name: table[name].to_numpy()
    node, size, salt, home = column("node"), column("n_shingles"), column("salt"), int(table["number"][0].as_py())
    part = np.unique(column("part"), return_inverse=True)[1]
    groups = np.array(table["groups"].to_pylist(), dtype=np.int64).reshape(len(node), -1)
    several_salts = salt.min() != salt.max()
    shingle, times = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64), return_inverse=True, return_counts=True)[1:]
    starts = np.cumsum(size) - size
    # Only shingles that another node of the block has too can be common.
    shareable = np.add.reduceat((times[shingle] > 1).astype(np.int64), starts)
    member = np.zeros(len(times), dtype=bool)
    largest = np.bincount(part).argmax()
    waiting = np.ones(len(node), dtype=bool)
    found = []
    for x in np.flatnonzero(part != largest):
        if part[x] == largest:
            continue
        waiting[x] = False
        other = waiting & (part != part[x])
        if several_salts:
            other &= salt != salt[x]
        # At least percent % of the union in common, as a bound on the common shingles.
        other &= (100 + percent) * np.minimum(shareable, shareable[x]) >= percent * (size + size[x])
        other = np.flatnonzero(other)
        same = groups[other] == groups[x]
        other = other[(same[:, :GROUPS].argmax(axis=1) == home) & same[:, GROUPS:].any(axis=1)]
        if not len(other):
            continue
        own = shingle[starts[x]:starts[x] + size[x]]
        member[own] = True
        counts = size[other]
        common = np.add.reduceat(member[shingle[ranges(starts[other], counts)]].astype(np.int64), np.cumsum(counts) - counts)
        member[own] = False
        similar_ones = other[(100 + percent) * common >= percent * (counts + size[x])]
        joined, one_each = np.unique(part[similar_ones], return_index=True)
        if len(joined):
            found += [(node[x], node[y]) for y in similar_ones[one_each]]
            joined = np.append(joined, part[x])
            part[np.isin(part, joined)] = largest if largest in joined else part[x]
    links = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def remaining_links(shared: DataFrame, nodes: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes that share a bucket of `shared` but no component of `parts`."""
    labelled = shared.join(parts, "node", "left").select("key", "number", "node", F.coalesce("component", "node").alias("part"))
    # The two nodes of a bucket of two have been compared: one of them was its leader.
    mixed_keys = labelled.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("low"), F.max("part").alias("high")).where("n > 2 and low != high").select("key")
    # Buckets with the same group of the first collection are taken together, so a node's set is sent GROUPS times at most.
    met = labelled.join(mixed_keys, "key").select("node", "part", F.floor(F.col("number") / GROUPS).cast("int").alias("number")).distinct()
    met = met.join(nodes.select("node", "n_shingles", "groups"), "node").withColumn("home", F.xxhash64(F.expr("groups[number]"), "number"))
    weights = met.groupBy("home").agg(F.ceil(F.sum(F.col("n_shingles") + NODE_WEIGHT) / BLOCK_SHINGLES).cast("int").alias("salts"))
    salted = met.join(weights, "home").withColumn("salt", F.pmod(F.xxhash64("node", F.lit("salt")), F.col("salts")).cast("int"))
    salted = salted.join(sets, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    blocks = salted.groupBy("home", F.least("salt", "other").alias("first"), F.greatest("salt", "other").alias("second"))
    return blocks.applyInArrow(lambda table: links_in_block(table, percent), "a long, b long")


def linked_nodes(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all nodes that are linked with another one."""
    folder = run_folder(docs.sparkSession, "near-duplicates")
    keys = F.array(*(F.xxhash64(F.col("groups")[i], F.col("groups")[GROUPS + j], F.lit(i * GROUPS + j)) for i in range(GROUPS) for j in range(GROUPS)))
    keyed = nodes.select("node", "n_shingles", F.posexplode(keys).alias("number", "key"))
    several = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = materialized(keyed.join(several, "key"), f"{folder}/buckets")
    sets = materialized(node_sets(docs, nodes.join(shared.select("node").distinct(), "node"), width), f"{folder}/sets")

    # The order of leaders holds for all buckets, so a node meets the same few leaders in all of its buckets.
    leaders = shared.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", F.lit(0)), F.col("node").alias("b"), F.col("n_shingles").alias("b_size"))).alias("leader"))
    # Sets whose sizes differ too much cannot be similar.
    alike = 100 * F.least("n_shingles", "leader.b_size") >= percent * F.greatest("n_shingles", "leader.b_size")
    pairs = shared.join(leaders, "key").where((F.col("node") != F.col("leader.b")) & alike).select(F.col("node").alias("a"), "leader.b").distinct()
    parts = components(materialized(similar(pairs, sets, percent), f"{folder}/leader-links"))
    rest = materialized(remaining_links(shared, nodes, sets, parts, percent), f"{folder}/remaining-links")
    return parts if rest.isEmpty() else components(rest.union(parts.select("node", "component")))


def mark_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every row of (doc_id, text) with the group of near duplicates it belongs to.

    Documents whose sets of `width`-word shingles have at least `percent` % of their union in common are linked;
    component_id is the smallest doc_id that links lead to. Returns doc_id, n_shingles, component_id and `kept`
    (doc_id is component_id). Texts without words are linked with nothing. Ids decide: rows that share an id
    stay or go together, and rows without an id stay if no linked row has one.
    """
    spark = docs.sparkSession
    rows = materialized(sketches(docs, width), run_folder(spark, "sketches"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("print", "doc_id")).alias("sample"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("groups").alias("groups"))
    nodes = materialized(nodes, run_folder(spark, "shingle-sets"))
    linked = linked_nodes(docs, nodes, width, percent)
    members = nodes.select("node", "first_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    owners = members.join(firsts, "component").select("node", "component_id")
    marked = rows.join(owners, "node", "left").withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return marked.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that stay, one document of each group (options as for mark_near_duplicates)."""
    dropped = mark_near_duplicates(docs, **options).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    dropped = materialized(dropped, run_folder(docs.sparkSession, "near-duplicate-ids"))
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(*docs.columns)
