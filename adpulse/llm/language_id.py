"""Language identification by known words first, then by shorter and shorter character n-grams.

Each known word scores its log frequency in every language. A word that was not
learned is scored by its longest n-grams that were: first those of 4 characters,
and if none of them is known those of 3, of 2 and of 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.text_blocks import ASCII_LOWER, Block, cut, sums_by_run, text_blocks
from adpulse.operators.sizing import bounded_broadcast

UNDETERMINED = "und"
LONGEST_GRAM = 4
PRIOR = 0.5
CACHED_WORDS = 300_000
# Words are runs of ASCII letters and of any characters beyond ASCII.
IN_WORD = np.arange(256) >= 128
IN_WORD[ord("a"):ord("z") + 1] = True
NO_WORD = "[\\x00-\\x60\\x7B-\\x7F]+"


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word, its start and end marked by a blank."""
    marked = f" {word} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams (rows of `scores`) in each language (columns)."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    @cached_property
    def scorer(self) -> WordScorer:
        """Kept with the broadcast model, so a worker's words last from task to task."""
        return WordScorer(self)


class WordScorer:
    """Scores of all words that a worker has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        width = len(self.model.languages)
        self.scores = np.zeros((1024, width))
        self.shares = np.zeros((1024, width))
        self.letters = np.zeros(1024, dtype=np.int64)
        self.familiar = np.zeros(1024, dtype=np.int64)

    def score(self, word: str) -> tuple[np.ndarray, bool]:
        """A word's score in each language, and whether more than single characters of it were learned."""
        model = self.model
        if (known := model.words.get(word)) is not None:
            return model.scores[known], True
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [k for g in grams(word, n) if (k := model.grams.get(g)) is not None]:
                return model.scores[found].mean(axis=0), n > 1
        return np.zeros(len(model.languages)), False

    def learn(self, new: list[bytes]) -> None:
        first = len(self.known)
        self.known.update(zip(new, range(first, first + len(new))))
        while first + len(new) > len(self.letters):
            grown = (np.concatenate((a, np.zeros_like(a))) for a in (self.scores, self.shares, self.letters, self.familiar))
            self.scores, self.shares, self.letters, self.familiar = grown
        words = [w.decode().lower() for w in new]
        here = slice(first, first + len(new))
        letters = np.array([any(map(str.isalpha, w)) for w in words])
        scores, familiar = zip(*map(self.score, words))
        scores = np.array(scores) * letters[:, None]
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        self.letters[here] = letters
        self.familiar[here] = letters & np.array(familiar)
        self.scores[here] = scores
        self.shares[here] = shares / shares.sum(axis=1, keepdims=True) * letters[:, None]

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Row numbers of the words in `scores`, `shares` (of each language, adding up to 1) and `letters`."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.clear()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[coded.indices.to_numpy()]


def most_frequent(counts: DataFrame, item: str, most: int) -> DataFrame:
    """The items in `most` at most per language, by count; adds the language's total."""
    by_count = Window.partitionBy("lang").orderBy(F.col("n").desc(), item)
    total = F.sum("n").over(Window.partitionBy("lang"))
    return counts.select("lang", F.col(item).alias("item"), "n", total.alias("total"), F.row_number().over(by_count).alias("place")).where(F.col("place") <= most)


def log_frequencies(counts: list[list[int]], totals: np.ndarray | None = None) -> np.ndarray:
    """Smoothed log frequencies of items (rows) in languages (columns), whose totals are the sums of the columns unless given.

    All languages share one vocabulary, so in each of them the items that it lacks take their part of its total.
    A language with few words is then near an even spread over all items, which suits no text.
    """
    n = np.array(counts, dtype=np.float64)
    return np.log((n + PRIOR) / ((n.sum(axis=0) if totals is None else totals) + PRIOR * len(n)))


def fit(docs: DataFrame, texts: int = 5000, vocabulary: int = 50_000, max_languages: int = 1000) -> LanguageModel:
    """Learn from (text, lang); rows without either are left out.

    The model is fitted on a sample: about `texts` different texts of each language, chosen by hash, with all
    their copies. It keeps the `vocabulary` most frequent words of each language and their n-grams. A value of lang
    whose texts have no words is not learned. More than `max_languages` different values of lang are refused,
    as that is no column of languages.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    if sizes.select("lang").limit(max_languages + 1).count() > max_languages:
        raise ValueError(f"lang holds more than {max_languages} values")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("texts") < texts * (1 << 20)
    sample = labelled.join(bounded_broadcast(sizes), "lang").where(chosen)
    word = F.explode(F.split(F.lower("text"), NO_WORD)).alias("word")
    words = sample.select("lang", word).where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    top_words = most_frequent(words, "word", vocabulary).toPandas()

    languages = sorted(set(top_words["lang"]))
    column = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * len(languages))
    gram_counts: list[dict[str, list[int]]] = [defaultdict(lambda: [0] * len(languages)) for _ in range(LONGEST_GRAM)]
    totals = np.zeros(len(languages))
    for lang, item, n, total in zip(top_words["lang"], top_words["item"], top_words["n"], top_words["total"]):
        at = column[lang]
        totals[at] = total
        counts[item][at] = n
        for k, of_length in enumerate(gram_counts, 1):
            for g in grams(item, k):
                of_length[g][at] += n
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    return LanguageModel(
        languages,
        {w: i for i, w in enumerate(counts)},
        {g: i for i, g in enumerate((g for of_length in gram_counts for g in of_length), len(counts))},
        np.concatenate([log_frequencies([*counts.values()], totals), *(log_frequencies([*of_length.values()]) for of_length in gram_counts)]),
    )


def languages_of(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each text's language in the model, or the number of languages if it has none, the score, and the share of familiar words."""
    none = len(model.languages)
    pred, score, familiar = np.full(len(block.starts) - 1, none), np.zeros(len(block.starts) - 1), np.zeros(len(block.starts) - 1)
    words, before = cut(ASCII_LOWER[block.data], IN_WORD, block.starts)
    if len(words) and none:
        scorer = model.scorer
        found = scorer(words)
        counts = np.diff(before)
        with_letters = sums_by_run(scorer.letters[found], counts)
        some = with_letters > 0
        best = sums_by_run(scorer.scores[found], counts).argmax(axis=1)
        share = sums_by_run(scorer.shares[found], counts)[np.arange(len(best)), best]
        pred[some] = best[some]
        score[some] = np.clip(share[some] / with_letters[some], 0, 1)
        familiar[some] = sums_by_run(scorer.familiar[found], counts)[some] / with_letters[some]
    return pred, score, familiar


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of `docs` by its whole `text`.

    Returns `row` (a struct of all input columns, so no names can clash), `lang_pred`, `score`: the mean
    share of the predicted language in the text's words, 0 to 1, and `familiar`: the share of words that were learned or have
    n-grams of two or more characters that were. A text that is null or has no letter, or a
    model that has learned no language, gives `und` and zeros. Of languages that score the same the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for block in text_blocks(batches, "row", "text"):
            pred, *shares = languages_of(block, shared.value)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row"), pa.array(names[pred], pa.string()), *map(pa.array, shares)], ["row", "lang_pred", "score", "familiar"])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, familiar double")


def in_known_language(docs: DataFrame, min_familiar: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text is in one of the languages that its own labelled rows teach.

    Texts without letters go, and texts with a smaller share of familiar words than min_familiar: those of a script or language
    that no label teaches. How many languages are learned, and how alike they are, does not matter.
    """
    found = identify(docs, fit(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= min_familiar)).select("row.*")


def held_out(doc_id: str | Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from learning: crc32 of its id's decimal text, modulo folds. A null id is not."""
    ids = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(ids.cast("string").cast("binary")) % folds == fold, F.lit(False))
