"""Passages that repeat across documents, found by sorting sampled suffixes.

A byte goes if a string of LENGTH bytes that covers it also starts in a document with
a smaller id. Sorting every suffix of a corpus costs many times its size, so
positions are sampled first: of any LENGTH bytes, the GRAM-byte string with the smallest hash is
their anchor, and equal strings have equal anchors. Three steps follow.

1. The names (hashes) of all anchors are dealt out and sorted. Only names that
   several documents share can belong to a shared passage.
2. The surroundings of these anchors are dealt out by name, equal ones of a block only once. There the
   LENGTH-byte prefixes of all suffixes are sorted, and neighbours that are equal are compared by id.
3. The spans to remove return to their documents.

Texts are kept in homes by a hash of their row. What travels between blocks, buckets and homes are arrays, one
row for each two of them that have something in common, so the rows do not grow with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_blocks import Block, SpanHasher, ranges, runs, text_blocks
from adpulse.sinks.workspace import materialized, run_folder

LENGTH = 50
GRAM = 20
REACH = LENGTH - GRAM + 1
BLOCK_BYTES = 1 << 20
# Bytes of the corpus for each home, bucket of names and bucket of surroundings, which bounds the memory of a task.
HOME_BYTES = 16 << 20
NAME_BUCKET_BYTES = 24 << 20
PASSAGE_BUCKET_BYTES = 6 << 20
_PLACE = np.uint64((1 << 30) - 1)
_TOP = np.uint64(2**64 - 1)


def anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Anchors of a block: their name, and the first and last start of the LENGTH-byte strings that they stand for."""
    n = len(block.data)
    none = np.zeros(0, dtype=np.int64)
    if n < LENGTH:
        return none.view(np.uint64), none, none
    end = np.repeat(block.starts[1:] - 1, np.diff(block.starts))
    at = np.arange(n - GRAM + 1)
    names = SpanHasher(block.data)(at, at + GRAM)
    least = (names & ~_PLACE) | at.astype(np.uint64)
    least[at + GRAM > end[at]] = _TOP
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (REACH - width)], least[REACH - width:])
    whole = np.arange(len(least)) + LENGTH <= end[:len(least)]
    anchor = np.where(whole, (least & _PLACE).astype(np.int64), -1)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.append(first[1:], len(anchor)) - 1
    some = anchor[first] >= 0
    return names[anchor[first[some]]], first[some], last[some]


def dealt(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts items of a bucket together, and (bucket, begin, end) of those that have any."""
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    return order, [(b, int(s), int(e)) for b, (s, e) in enumerate(zip(np.append(0, ends[:-1]), ends)) if e > s]


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All binary values of a column as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def packed(label: str, parts: list[tuple[int, int, int]], columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row per part: its number, and its share of each column as bytes."""
    return {label: pa.array([p[0] for p in parts], pa.int32())} | {
        name: pa.array([values[s:e].tobytes() for _, s, e in parts], pa.binary()) for name, values in columns.items()}


def per_row(block: Block, at: np.ndarray) -> np.ndarray:
    """The number of the text that holds each position."""
    return np.searchsorted(block.starts, at, side="right") - 1


def name_codes(names: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and upper half of each name: what the buckets of names tell them apart by."""
    return (names % np.uint64(buckets)) << np.uint64(32) | names >> np.uint64(32)


def shared_names(rows: DataFrame, buckets: int, homes: int) -> DataFrame:
    """(home, codes): the codes of names in a home's texts that also occur in another text."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            names, first, _ = anchors(block)
            order, parts = dealt((names % np.uint64(buckets)).astype(np.int64), buckets)
            keys = block.rows.column("row_key").to_numpy()[per_row(block, first)]
            yield pa.RecordBatch.from_pydict(packed("bucket", parts, {"names": (names >> np.uint64(32)).astype("u4")[order], "keys": keys[order]}))

    def meet(table: pa.Table) -> pa.Table:
        names, keys = joined(table["names"], "u4"), joined(table["keys"], "i8")
        order = np.argsort(names)
        names, keys = names[order], keys[order]
        first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        several = np.minimum.reduceat(keys, first) != np.maximum.reduceat(keys, first)
        some = np.repeat(several, np.diff(np.append(first, len(names))))
        home_names = np.unique((keys[some] % homes).astype("u8") << np.uint64(32) | names[some])
        _, parts = dealt((home_names >> np.uint64(32)).astype(np.int64), homes)
        codes = np.uint64(table["bucket"][0].as_py()) << np.uint64(32) | home_names & np.uint64((1 << 32) - 1)
        return pa.table(packed("home", parts, {"codes": codes}))

    spread = rows.select("row_key", "text").mapInArrow(deal, "bucket int, names binary, keys binary")
    return spread.groupBy("bucket").applyInArrow(meet, "home int, codes binary")


def earlier_runs(prefixes: np.ndarray, owner: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that an earlier text has too: their owner, first string and end, counted from the owner's first string.

    `prefixes` are the strings of all owners, one after another, and `least` is the smallest id of each owner.
    """
    order = np.argsort(prefixes)
    first = np.flatnonzero(np.concatenate(([True], np.diff(prefixes[order]) != 0)))
    ranks = least[owner]
    lowest = np.minimum.reduceat(ranks[order], first)
    earlier = np.zeros(len(order) + len(least), dtype=bool)  # a False after each owner ends its runs
    earlier[order + owner[order]] = np.repeat(lowest, np.diff(np.append(first, len(order)))) < ranks[order]
    begins, ends = runs(earlier)
    strings = np.bincount(owner, minlength=len(least)) + 1
    starts = np.cumsum(strings) - strings
    of = np.searchsorted(starts, begins, side="right") - 1
    return of, begins - starts[of], ends - starts[of]


def repeated_spans(rows: DataFrame, names: DataFrame, name_buckets: int, buckets: int, homes: int) -> DataFrame:
    """(home, keys, begins, ends): runs of LENGTH-byte strings, by where they start, that also start in a text with a smaller id.

    `rows` has home, row_key, id_rank and text; `names` are the shared names of each home.
    """
    schema = "bucket int, sizes binary, data binary, surroundings binary, starts binary, keys binary, ranks binary"

    def deal(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = joined(shared["codes"], "u8")
        found = [pa.table(packed("bucket", [], dict.fromkeys(["sizes", "data", "surroundings", "starts", "keys", "ranks"], known)))]
        for block in text_blocks(texts.to_batches(), block_bytes=BLOCK_BYTES):
            names, first, last = anchors(block)
            some = np.isin(name_codes(names, name_buckets), known)
            names, first, last = names[some], first[some], last[some]
            bucket = (names % np.uint64(buckets)).astype(np.int64)
            _, one, same = np.unique(SpanHasher(block.data)(first, last + LENGTH), return_index=True, return_inverse=True)
            distinct, kinds = dealt(bucket[one], buckets)
            place = np.empty(len(one), dtype=np.int64)
            place[distinct] = np.arange(len(one)) - np.repeat([s for _, s, _ in kinds], [e - s for _, s, e in kinds])
            one = one[distinct]
            sizes = last[one] - first[one] + LENGTH
            data = block.data[ranges(first[one], sizes)]
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            order, parts = dealt(bucket, buckets)
            owner = per_row(block, first[order])
            found.append(pa.table(
                packed("bucket", kinds, {"sizes": sizes.astype("u1")})
                | {"data": packed("bucket", [(b, cuts[s], cuts[e]) for b, s, e in kinds], {"data": data})["data"]}
                | packed("bucket", parts, {
                    "surroundings": place[same[order]].astype("u4"), "starts": (first[order] - block.starts[owner]).astype("i4"),
                    "keys": block.rows.column("row_key").to_numpy()[owner], "ranks": block.rows.column("id_rank").to_numpy()[owner]})))
        return pa.concat_tables(t.select([c.split()[0] for c in schema.split(", ")]) for t in found)

    def meet(table: pa.Table) -> pa.Table:
        sizes = joined(table["sizes"], "u1").astype(np.int64)
        at = np.cumsum(sizes) - sizes
        hashed = SpanHasher(joined(table["data"], "u1"))
        _, one, same = np.unique(hashed(at, at + sizes), return_index=True, return_inverse=True)
        kinds = np.array([len(x) for x in table["sizes"].to_pylist()])
        places = np.array([len(x) // 4 for x in table["surroundings"].to_pylist()])
        item = same[joined(table["surroundings"], "u4") + np.repeat(np.cumsum(kinds) - kinds, places)]
        starts, keys, ranks = joined(table["starts"], "i4"), joined(table["keys"], "i8"), joined(table["ranks"], "i8")
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, item, ranks)
        strings = sizes[one] - LENGTH + 1
        prefix = ranges(at[one], strings)
        of, begins, ends = earlier_runs(hashed(prefix, prefix + LENGTH), np.repeat(np.arange(len(one)), strings), least)
        # All of a surrounding goes where an earlier text has it whole; its first text loses the runs found above.
        copy = ranks > least[item]
        n_runs = np.bincount(of, minlength=len(one))
        first = np.flatnonzero(~copy)
        run = ranges((np.cumsum(n_runs) - n_runs)[item[first]], n_runs[item[first]])
        first = np.repeat(first, n_runs[item[first]])
        keys = np.concatenate((keys[copy], keys[first]))
        begins = np.concatenate((starts[copy], starts[first] + begins[run]))
        ends = np.concatenate((starts[copy] + strings[item[copy]], starts[first] + ends[run]))
        order, parts = dealt(keys % homes, homes)
        return pa.table(packed("home", parts, {"keys": keys[order], "begins": begins[order].astype("i4"), "ends": ends[order].astype("i4")}))

    spread = rows.groupBy("home").cogroup(names.groupBy("home")).applyInArrow(deal, schema)
    return spread.groupBy("bucket").applyInArrow(meet, "home int, keys binary, begins binary, ends binary")


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """Every row of (doc_id, text) without the passages that start in a text with a smaller integer doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and `kept_bytes`, the rest of the UTF-8
    text, which a cut may leave inside a character. A null text counts as empty and a null id as larger than any
    other; rows that share an id take nothing from each other. Strings are judged on the texts as given.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shared-passages")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    homes, name_buckets, buckets = (max(parts, total // size) for size in (HOME_BYTES, NAME_BUCKET_BYTES, PASSAGE_BUCKET_BYTES))
    row_key = F.xxhash64("doc_id", "text")
    rows = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), row_key.alias("row_key"), F.pmod(row_key, F.lit(homes)).cast("int").alias("home"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id_rank"))

    names = materialized(shared_names(rows, name_buckets, homes), f"{folder}/names")
    long_enough = rows.select("home", "row_key", "id_rank", "text").where(F.octet_length("text") >= LENGTH)
    spans = materialized(repeated_spans(long_enough, names, name_buckets, buckets, homes), f"{folder}/spans")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        keys, begins, ends = joined(spans["keys"], "i8"), joined(spans["begins"], "i4"), joined(spans["ends"], "i4")
        order = np.argsort(keys)
        keys, begins, ends = keys[order], begins[order], ends[order]
        own = texts["row_key"].to_numpy()
        found = []
        for text, low, high in zip(texts["text"], np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.bincount(begins[low:high], minlength=len(data) + 1) - np.bincount(ends[low:high] + LENGTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(change) > 0
            found.append((len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone[:-1]].tobytes()))
        columns = list(zip(*found)) or [[]] * 4
        return pa.table(
            [texts["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return rows.select("home", "row_key", "doc_id", "text").groupBy("home").cogroup(spans.groupBy("home")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
