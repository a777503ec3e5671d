"""Log probability of texts by online logistic mixing of bit predictors.

A text is a row of binary decisions. Frequent words have Huffman codes by how often
they occur. A rarer word is an escape code and then its bytes, each with a code of
its own, so every text has a probability, known or not.

Several predictors judge each decision from hashed contexts. For words these are the
code so far alone, with the word before, with the two words before, and with the latest very
frequent words; for bytes they are the last two, three and four bytes. Their log odds are
added with weights. A gate, how much the longer contexts have been seen, picks the set of
weights, which are refined along each text by what it turned out to be. Training texts start
with equal weights, so that none is scored by weights that it helped to learn. All other
texts start with the mean of the weights that all training texts end with.

How often each decision went which way is counted by Spark over all training texts, in
tables of fixed size. Words are counted exactly, however many there are, and a rare word
that is known is also predicted by its count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_blocks import ASCII_LOWER, BLANK, Block, SpanHasher, cut, mixed, ranges, text_blocks
from adpulse.sinks.workspace import materialized, run_folder

VOCABULARY = 1 << 18
# Only the most frequent words tell contexts apart; all others are one. This bounds the number of contexts.
BEFORE, BEFORE_THAT = 4096, 256
# The two latest of the most frequent words tell in which kind of text a decision is made.
COMMON = 12
PREDICTORS = 4
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
# Slots of a table that are added up together.
CHUNK = 1 << 14
PRIOR = 0.4
GATES = 16
RATE = 0.01
# Weights are refined after so many decisions.
STEP = 1024
EQUAL_WEIGHTS = np.full((GATES, PREDICTORS), 0.4)
# A text has many decisions, so blocks are smaller here than elsewhere.
BLOCK_BYTES = 1 << 19
END_OF_TEXT = 0x5AFE5AFE5AFE5AF
BLANK_BYTE = 32
# The last two, three and four bytes.
BYTE_MASKS = (0xFFFF, 0xFFFFFF, 0xFFFFFFFF)


@dataclass
class Code:
    """Prefix codes: symbol s has the nodes and bits from starts[s] to starts[s + 1]."""

    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes and bits of all symbols, one after another, and each symbol's number of them."""
        first = self.starts[symbols]
        length = self.starts[symbols + 1] - first
        at = ranges(first, length)
        return self.nodes[at], self.bits[at], length


def huffman(counts: list[int]) -> Code:
    """The code that is shortest for symbols that occur as often as `counts` (two symbols at least)."""
    n = len(counts)
    parent, side = np.zeros(2 * n - 1, dtype=np.int64), np.zeros(2 * n - 1, dtype=bool)
    waiting = [(count, symbol) for symbol, count in enumerate(counts)]
    heapq.heapify(waiting)
    for node in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(waiting), heapq.heappop(waiting)
        parent[[left, right]], side[right] = node, True
        heapq.heappush(waiting, (a + b, node))
    # All symbols climb to the root together, one node a round.
    symbol = at = np.arange(n)
    climbed = []
    while len(at):
        climbed.append((symbol, parent[at] - n, side[at]))
        at = parent[at]
        below = at < 2 * n - 2
        symbol, at = symbol[below], at[below]
    symbol, nodes, bits = map(np.concatenate, zip(*climbed))
    order = np.argsort(symbol, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(symbol, minlength=n))))
    return Code(starts, nodes[order].astype(np.uint32), bits[order])


@dataclass
class Lexicon:
    """Frequent words by hash (ascending) with their rank and count, and the codes of words and bytes."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    words: Code
    bytes: Code

    @property
    def escape(self) -> int:
        return len(self.hashes)


@dataclass
class Decisions:
    """The decisions of a block's tokens, one text after another: text i has those from starts[i] to starts[i + 1], token j ends at ends[j]."""

    starts: np.ndarray
    ends: np.ndarray
    slots: list[np.ndarray]
    bits: np.ndarray


SPREAD = np.uint64(0x9E3779B97F4A7C15)


def contexts(*parts: np.ndarray) -> np.ndarray:
    """One hash for each context that the parts make up."""
    h = np.uint64(0)
    for part in parts:
        h = (h + part.astype(np.uint64) + np.uint64(1)) * SPREAD
    return (mixed(h) >> np.uint64(32)).astype(np.uint32)


def slot(node: np.ndarray, context: np.ndarray | np.integer) -> np.ndarray:
    """The slots of nodes in contexts. Nodes keep their distance, so the frequent ones of a context, which are neighbours, share cache lines."""
    h = node + context.astype(np.uint32, copy=False)
    h &= np.uint32(SLOTS - 1)
    return h.view(np.int32)


@dataclass
class Words:
    """The words of a block: distinct ones, which of them each token is, and the number of words before each text."""

    distinct: pa.Array
    hashes: np.ndarray
    tokens: np.ndarray
    before: np.ndarray


def words_of(block: Block) -> Words:
    words, before = cut(ASCII_LOWER[block.data], ~BLANK, block.starts)
    coded = words.dictionary_encode()
    bounds = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[:len(coded.dictionary) + 1]
    letters = np.frombuffer(coded.dictionary.buffers()[2] or b"", np.uint8)
    return Words(coded.dictionary, SpanHasher(letters)(bounds[:-1], bounds[1:]).view(np.int64), coded.indices.to_numpy(), before)


def symbols_of(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each distinct word, and those of all tokens with one end per text."""
    at = np.minimum(np.searchsorted(lexicon.hashes, words.hashes), max(0, len(lexicon.hashes) - 1))
    known = lexicon.hashes[at] == words.hashes if len(lexicon.hashes) else np.zeros(len(words.hashes), dtype=bool)
    symbol = np.where(known, lexicon.ranks[at] if len(lexicon.hashes) else 0, lexicon.escape)
    texts = len(words.before) - 1
    tokens = np.full(len(words.tokens) + texts, lexicon.escape + 1)
    tokens[np.arange(len(words.tokens)) + np.repeat(np.arange(texts), np.diff(words.before))] = symbol[words.tokens]
    return symbol, tokens


def surroundings(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each token, the two latest tokens before it in its text that are among the most frequent words, as one number."""
    start = np.repeat(firsts[:-1], np.diff(firsts))
    common = np.flatnonzero(tokens < COMMON)
    seen = np.searchsorted(common, np.arange(len(tokens)))
    found = np.zeros(len(tokens), dtype=np.int64)
    for back in (1, 2):
        at = common[np.maximum(seen - back, 0)] if len(common) else start
        found = found * (COMMON + 1) + np.where((seen >= back) & (at >= start), tokens[at] + 1, 0)
    return found


def word_decisions(words: Words, tokens: np.ndarray, lexicon: Lexicon) -> Decisions:
    firsts = words.before + np.arange(len(words.before))
    # Rank + 1 of the words before; 0 at the start of a text.
    past = np.zeros((2, len(tokens)), dtype=np.int64)
    past[0, 1:], past[1, 2:] = tokens[:-1] + 1, tokens[:-2] + 1
    past[0, firsts[:-1]] = 0
    past[1, firsts[:-1]] = 0
    past[1, np.minimum(firsts[:-1] + 1, len(tokens) - 1)] = 0
    node, bit, length = lexicon.words.paths(tokens)
    one = contexts(np.minimum(past[0], BEFORE))
    two = contexts(*np.minimum(past, BEFORE_THAT))
    ends = np.concatenate(([0], np.cumsum(length)))
    around = contexts(surroundings(tokens, firsts))
    return Decisions(ends[firsts], ends[1:], [slot(node, np.uint32(0)), *(slot(node, np.repeat(c, length)) for c in (one, two, around))], bit)


def byte_decisions(words: Words, symbol: np.ndarray, tokens: np.ndarray, lexicon: Lexicon) -> Decisions:
    """The spelling of all words that have no code of their own."""
    rare = np.flatnonzero(symbol == lexicon.escape)
    spelled = words.distinct.take(pa.array(rare))
    bounds = np.frombuffer(spelled.buffers()[1], np.int64)[:len(rare) + 1] + np.arange(len(rare) + 1)
    letters = np.full(bounds[-1], BLANK_BYTE, dtype=np.int64)
    inside = np.ones(len(letters), dtype=bool)
    inside[bounds[1:] - 1] = False
    letters[inside] = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)
    place = np.arange(len(letters)) - np.repeat(bounds[:-1], np.diff(bounds))
    past = np.zeros(len(letters), dtype=np.int64)
    for back in range(1, 5):
        past[back:] += np.where(place[back:] >= back, letters[:-back], 0) << (8 * (back - 1))
    node, bit, length = lexicon.bytes.paths(letters)
    two, three, four = (np.repeat(contexts(past & mask, np.array(len(BYTE_MASKS))), length) for mask in BYTE_MASKS)
    slots = [slot(node, c) for c in (two, three, four)]

    ends = np.concatenate(([0], np.cumsum(length)))[bounds]
    number = np.zeros(len(symbol), dtype=np.int64)
    number[rare] = np.arange(len(rare))
    found = symbol[words.tokens] == lexicon.escape
    which = number[words.tokens[found]]
    counts = ends[which + 1] - ends[which]
    at = ranges(ends[which], counts)
    before = np.concatenate(([0], np.cumsum(found)))[words.before]
    around = np.repeat(contexts(surroundings(tokens, words.before + np.arange(len(words.before)))[tokens == lexicon.escape]), counts)
    ends = np.concatenate(([0], np.cumsum(counts)))
    return Decisions(ends[before], ends[1:], [*(s[at] for s in slots), slot(node[at], two[at] + around)], bit[at])


@dataclass
class Mixer:
    """Predictors from the counts (predictors x slots x bit) of training decisions, and the weights that texts start with."""

    counts: np.ndarray
    weights: np.ndarray

    @cached_property
    def odds(self) -> list[np.ndarray]:
        """Log odds of each slot: as counted, and without one decision for 0 or for 1, as a training text would see it without itself."""
        logs = lambda n: np.log(np.maximum(n, 0) + PRIOR).astype(np.float32)
        return [np.concatenate((logs(n[:, 1]) - logs(n[:, 0]), logs(n[:, 1]) - logs(n[:, 0] - 1), logs(n[:, 1] - 1) - logs(n[:, 0]))) for n in self.counts]

    @cached_property
    def confidence(self) -> list[np.ndarray]:
        """0 to 3 by how often a slot was seen."""
        return [np.searchsorted([2, 12, 100], n.sum(axis=1), side="right").astype(np.int8) for n in self.counts]

    def costs(self, decisions: Decisions, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each token's decisions, and each text's weights (texts x gates x predictors) at its end."""
        texts = len(training)
        # One row per predictor, text and gate, so that each predictor's numbers lie together.
        weights = np.repeat(self.weights.T[:, None].astype(np.float32), texts, axis=1)
        bits, slots, sizes = decisions.bits, decisions.slots, np.diff(decisions.starts)
        gates = self.confidence[1].take(slots[1], mode="clip") * np.int8(4) + self.confidence[2].take(slots[2], mode="clip")
        # Where a training text's own decision is left out.
        apart = np.repeat(training * np.int32(SLOTS), sizes)
        apart *= bits + np.int8(1)
        inputs = [odds.take(apart + s, mode="clip") for odds, s in zip(self.odds, slots)]
        # An input times its sign is positive if it speaks for what came.
        signs = bits * np.float32(2) - np.float32(1)
        for x in inputs:
            x *= signs
        # One over the probability of each decision.
        inverse = np.ones(len(bits) + 1, dtype=np.float32)
        for first in range(0, int(sizes.max(initial=0)), STEP):
            active = np.flatnonzero(sizes > first)
            counts = np.minimum(sizes[active] - first, STEP)
            here = ranges(decisions.starts[active] + first, counts)
            gate = np.repeat(np.arange(0, len(active) * GATES, GATES), counts)
            gate += gates.take(here)
            xs = [x.take(here) for x in inputs]
            current = weights[:, active].reshape(PREDICTORS, -1)
            found = 1 + np.exp(np.minimum(-sum(x * w.take(gate) for x, w in zip(xs, current)), 60))
            inverse[here + 1] = found
            error = 1 - 1 / found
            for x, w in zip(xs, current):
                w += np.clip(RATE * np.bincount(gate, error * x, len(w)), -0.2, 0.2)
            weights[:, active] = current.reshape(PREDICTORS, -1, GATES)
        cost = -np.log(inverse).astype(np.float64)
        return np.diff(np.cumsum(cost)[decisions.ends], prepend=0.0) / np.log(10), weights.transpose(1, 2, 0)


def count_words(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word's hash occurs in the texts, END_OF_TEXT for the texts, and 0 to 255 for their bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            words = words_of(block)
            keys = np.concatenate((words.hashes, [END_OF_TEXT], np.arange(256)))
            n = np.concatenate((np.bincount(words.tokens, minlength=len(words.hashes)), [len(words.before) - 1], np.bincount(ASCII_LOWER[block.data], minlength=256)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def lexicon_of(counts: DataFrame, total: int) -> Lexicon:
    """The most frequent words of the counts that occur more than once; ties go by hash."""
    word = ~F.col("key").between(0, 255) & (F.col("key") != END_OF_TEXT)
    top = counts.where(word & (F.col("n") > 1)).orderBy(F.col("n").desc(), "key").limit(VOCABULARY).toArrow()
    others = {r["key"]: r["n"] for r in counts.where(~word).collect()}
    hashes, n = (top.column(c).to_numpy() for c in ("key", "n"))
    ends = others.get(END_OF_TEXT, 0)
    order = np.argsort(hashes)
    return Lexicon(
        hashes[order], order, n[order], huffman([*n.tolist(), max(1, total - ends - int(n.sum())), max(1, ends)]), huffman([1 + others.get(b, 0) for b in range(256)]))


def count_decisions(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each slot's decisions went to 0 and to 1 in the texts, as predictors x slots x 2."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PREDICTORS, SLOTS * 2), dtype=np.int64)
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            words = words_of(block)
            symbol, tokens = symbols_of(words, shared.value)
            both = word_decisions(words, tokens, shared.value), byte_decisions(words, symbol, tokens, shared.value)
            for k in range(PREDICTORS):
                for d in both:
                    np.add.at(total[k], d.slots[k] * 2 + d.bits, 1)
        for number, chunk in enumerate(total.reshape(-1, CHUNK)):
            if chunk.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([chunk.astype(np.int32).tobytes()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the equal chunks that follow each other, one in memory at a time."""
        current, total = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([current]), pa.array([total.tobytes()], pa.binary())], ["chunk", "counts"])
        for batch in batches:
            for number, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
                if number == current:
                    total = total + counts
                    continue
                if current is not None:
                    yield result()
                current, total = number, counts
        if current is not None:
            yield result()

    schema = "chunk long, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("chunk").sortWithinPartitions("chunk").mapInArrow(add, schema)
    table = np.zeros((PREDICTORS * SLOTS * 2 // CHUNK, CHUNK), dtype=np.int64)
    for r in materialized(parts, f"{run_folder(spark, 'decision-counts')}/counts").toLocalIterator():
        table[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    # The counts are stored, so no task needs the lexicon again.
    shared.destroy()
    return table.reshape(PREDICTORS, SLOTS, 2).astype(np.float32)


@dataclass
class Costs:
    """Log10 probabilities of a block's tokens and of the spelling of its rare words, and the weights that its texts ended with."""

    words: Words
    symbol: np.ndarray
    tokens: np.ndarray
    spelled: np.ndarray
    weights: np.ndarray


def costs_of(block: Block, training: np.ndarray, lexicon: Lexicon, mixer: Mixer) -> Costs:
    words = words_of(block)
    symbol, tokens = symbols_of(words, lexicon)
    of_words, w = mixer.costs(word_decisions(words, tokens, lexicon), training)
    of_bytes, b = mixer.costs(byte_decisions(words, symbol, tokens, lexicon), training)
    return Costs(words, symbol, of_words, of_bytes, np.concatenate((w, b)))


def mean_weights(scored: DataFrame) -> np.ndarray:
    """The mean of the weights that the scored texts end with; equal weights if there are none."""
    sums = scored.select(F.posexplode("weights").alias("at", "sum")).groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").toArrow().column("sum").to_numpy()
    return sums[1:].reshape(GATES, PREDICTORS) / sums[0] if len(sums) else EQUAL_WEIGHTS


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every whole text of (doc_id, text); the model learns from rows where `training` holds.

    Tokens are the words between blanks, A-Z in lower case, and one end per text. Returns doc_id, n_tokens, n_known (tokens that
    occur in training texts), n_bytes, train_tokens, base_score (log10 probability by the tokens' counts plus one), score (by the mixed
    predictors) and bits_per_byte. Training texts are scored as if each of their decisions had not been counted, and first; what they
    teach about the predictors' weights is for the other texts. The score depends on the texts alone, not on how they are partitioned. A null text counts as empty and has only its end; repeated rows and
    null ids are scored each; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    learned = docs.where(training).select("text")
    counts = materialized(count_words(learned), f"{folder}/words")
    words_only = counts.where("key NOT BETWEEN 0 AND 255")
    train_tokens, vocabulary = (int(x or 0) for x in words_only.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    ends = int(words_only.where(F.col("key") == END_OF_TEXT).agg(F.sum("n")).first()[0] or 0)
    lexicon = lexicon_of(counts, train_tokens)
    shared = spark.sparkContext.broadcast((lexicon, Mixer(count_decisions(learned, lexicon), EQUAL_WEIGHTS)))
    # Of the words outside the lexicon: how many tokens they are, and the share of new ones among them, estimated by those that occur once.
    rare_tokens = train_tokens - ends - int(lexicon.counts.sum())
    new = (words_only.where(F.col("n") == 1).count() + 1) / (rare_tokens + 1)

    def score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        lexicon, mixer = shared.value
        mixer.weights = weights
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            found = costs_of(block, block.rows.column("training").to_numpy(zero_copy_only=False), lexicon, mixer)
            words, symbol = found.words, found.symbol
            by_rank = np.zeros(len(lexicon.hashes) + 1, dtype=np.int64)
            by_rank[lexicon.ranks] = lexicon.counts
            count = by_rank[np.minimum(symbol, lexicon.escape)]
            texts, n_words = len(words.before) - 1, np.diff(words.before)
            owner = np.repeat(np.arange(texts), n_words)
            sum_of = lambda values: np.bincount(owner, values[words.tokens], texts)
            rare = symbol[words.tokens] == lexicon.escape
            rare_ends = np.concatenate(([0], np.cumsum(rare)))[words.before]
            rare_words = pa.StructArray.from_arrays([pa.array(words.hashes[words.tokens[rare]]), pa.array(found.spelled.astype(np.float32))], ["key", "spelled"])
            total = np.diff(np.concatenate(([0], np.cumsum(found.tokens)))[words.before + np.arange(texts + 1)])
            # How many weights end here and their sums, once per block.
            ends_with = [[len(found.weights), *found.weights.sum(axis=0, dtype=np.float64).ravel()]] + [None] * (texts - 1)
            yield pa.RecordBatch.from_arrays([
                block.rows.column("doc_id"), pa.array(n_words + 1), pa.array(sum_of(count > 0).astype(np.int64) + (ends > 0)), pa.array(np.diff(block.starts) - 1),
                pa.array(sum_of(np.log10(count + 1)) + np.log10(ends + 1)), pa.array(total),
                pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rare_words), block.rows.column("training"), pa.array(ends_with, pa.list_(pa.float64())),
            ], ["doc_id", "n_tokens", "n_known", "n_bytes", "logs", "score", "rare", "training", "weights"])

    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, n_bytes long, logs double, score double, rare array<struct<key: long, spelled: float>>, training boolean, weights array<double>"

    def scored_from(weights: np.ndarray, texts: DataFrame, name: str) -> DataFrame:
        found = texts.mapInArrow(lambda batches: score(batches, weights), schema)
        return materialized(found.withColumn("row_id", F.monotonically_increasing_id()), f"{folder}/{name}")

    known_texts = scored_from(EQUAL_WEIGHTS, rows.where("training"), "training")
    new_texts = scored_from(mean_weights(known_texts), rows.where("NOT training"), "others")
    scored = known_texts.union(new_texts)

    # A rare word is either known and drawn by its count, or new and drawn by its spelling.
    others = F.coalesce("n", F.lit(0)) - F.when(F.col("training"), 1).otherwise(0)
    drawn = F.log10(others * ((1 - new) / max(1, rare_tokens)) + new * F.pow(F.lit(10.0), F.greatest("spelled", F.lit(-300.0))))
    probability = F.when((others > 0) | (F.col("spelled") > -300), drawn).otherwise(F.col("spelled") + float(np.log10(new)))
    rare = scored.select("row_id", "training", F.inline("rare")).join(words_only, "key", "left").groupBy("row_id", "training").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"), F.sum(probability).alias("rare_score"))
    known, logs, total = (F.col(a) + F.coalesce(b, F.lit(0)) for a, b in (("n_known", "rare_known"), ("logs", "rare_logs"), ("score", "rare_score")))
    return scored.join(rare, ["row_id", "training"], "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), "n_bytes", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"), total.alias("score"),
        (-total * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
