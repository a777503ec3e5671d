"""Quality rules on repeated passages, found with suffix arrays.

The words of a text are sorted as suffixes. Neighbours in that order share the
longest prefixes, so the runs of common prefixes between neighbours (the
intervals of a longest-common-prefix array) are the maximal repeated passages.
Their spans are united; a text is dropped if they cover too much of it or if one
of them is too long.

All texts of a block are sorted together by prefix doubling on whole arrays:
suffixes of different texts never compare as equal, and only suffixes that still
share a prefix take part in the next round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_blocks import BLANK, SpanHasher, cut, sums_by_run, text_blocks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def suffix_order(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share at least a word with another of their text, in sorted order, and their group by first word.

    `words` are word numbers, `text` the (ascending) number of each word's text. Suffixes end with their text.
    """
    n = len(words)
    ends = np.searchsorted(text, text, side="right")

    def grouped(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        keys = keys[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        return at[order], new

    order, new = grouped(np.arange(n), text * (int(words.max(initial=0)) + 1) + words)
    first = np.flatnonzero(new)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    sizes = np.diff(np.append(first, n))
    # `place` is where each unsettled suffix may stand in the whole order.
    place = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    shared = place
    whole = order.copy()
    group = rank[order[shared]]
    reach = 1
    while len(place):
        at = whole[place]
        after = at + reach
        follower = np.where(after < ends[at], rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[at] * (n + 1) + follower
        at, new = grouped(at, keys)
        whole[place] = at
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(at)))
        rank[at] = np.repeat(place[first], sizes)
        place = place[np.repeat(sizes, sizes) > 1]
        reach *= 2
    return whole[shared], group


def common_prefixes(suffixes: np.ndarray, group: np.ndarray, words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Length of the longest prefix that each suffix shares with the one before it in sorted order."""
    common = np.zeros(len(suffixes), dtype=np.int64)
    pairs = np.flatnonzero(group[1:] == group[:-1]) + 1
    if not len(pairs):
        return common
    a, b = suffixes[pairs - 1], suffixes[pairs]
    most = np.searchsorted(text, text[a], side="right") - np.maximum(a, b)
    hashed = SpanHasher(words)
    low, high = np.ones(len(pairs), dtype=np.int64), most
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        same = hashed(a[open_], a[open_] + middle) == hashed(b[open_], b[open_] + middle)
        low[open_[same]] = middle[same]
        high[open_[~same]] = middle[~same] - 1
    common[pairs] = low
    return common


def repeated_words(words: np.ndarray, counts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words covered by passages of at least `shortest` words that occur twice or more in it, and the longest such passage.

    `words` are the word numbers of all texts, one after another, `counts` the number of words of each text.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    suffixes, group = suffix_order(words, text)
    common = common_prefixes(suffixes, group, words, text)
    longest = np.maximum(common, np.append(common[1:], 0))
    enough = longest >= shortest
    starts, longest = suffixes[enough], longest[enough]
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + longest, minlength=len(words) + 1)
    covered = np.cumsum(change[:-1]) > 0
    most = np.zeros(len(counts), dtype=np.int64)
    np.maximum.at(most, text[starts], longest)
    return sums_by_run(covered, counts), most


def repeated_lines(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    line_end = data == ord("\n")
    line_end[starts[1:] - 1] = True  # the blank that follows each text
    ends = np.flatnonzero(line_end)
    begins = np.concatenate(([0], ends[:-1] + 1))
    filled = np.concatenate(([0], np.cumsum(~BLANK[data])))
    some = filled[ends] > filled[begins]
    begins, ends = begins[some], ends[some]
    text = np.searchsorted(starts, begins, side="right") - 1
    keys = SpanHasher(data)(begins, ends)
    order = np.lexsort((keys, text))
    again = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(starts) - 1)


def judge(
    docs: DataFrame, shortest: int = 8, max_covered: float = 0.3, max_longest: int = 100, min_words: int = 20,
) -> DataFrame:
    """Every row of `docs` with measures of its whole `text` and a verdict.

    Returns `row` (a struct of all input columns, so no names can clash), `measures`, `base_failed` (fewer than
    `min_words` words, or repeated passages of at least `shortest` words cover more than `max_covered` of them) and `kept`:
    not base_failed, and no repeated passage is longer than `max_longest` words. A null text counts as empty.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "row", "text"):
            words, before = cut(block.data, ~BLANK, block.starts)
            counts = np.diff(before)
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            covered, longest = repeated_words(numbers, counts, shortest) if len(words) else (counts * 0, counts * 0)
            sizes = np.diff(block.starts)
            letters = ~BLANK[block.data] & ((block.data & 0xC0) != 0x80)
            found = (
                counts, sums_by_run(letters, sizes), sums_by_run(SYMBOLS[block.data], sizes),
                repeated_lines(block.data, block.starts), covered, longest,
            )
            measures = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], MEASURES)
            yield pa.RecordBatch.from_arrays([block.rows.column("row"), measures], ["row", "measures"])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    fields = ", ".join(f"{m}: bigint" for m in MEASURES)
    found = rows.mapInArrow(measured, f"row {rows.schema['row'].dataType.simpleString()}, measures struct<{fields}>")
    m = F.col("measures")
    failed = (m.n_words < min_words) | (m.n_repeat_words > m.n_words * F.lit(max_covered))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (m.longest_repeat <= max_longest))


def without_repetition(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that pass the rules (options as for judge)."""
    return judge(docs, **options).where("kept").select("row.*")
