"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (VarDial 2016). Words are lowercased sequences of Unicode letters and marks. Words
and n-grams are stored as 64-bit hashes.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import decode_utf8, code_points, join_strings
from tillwise.llm.tasks import (
    map_batches,
    cache_on_workers,
    to_utf8,
    with_batch_results,
)
from tillwise.llm.words import mix64, hash_ngrams
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4

_WHOLE_WORD = 0
_BACKOFF_ORDER = (_WHOLE_WORD, *range(MAX_NGRAM_SIZE, 0, -1))
_COUNTS_SCHEMA = "lang string, size long, feature long, n long"


class LanguageModel(NamedTuple):
    """Languages in descending order of training text size, with their word and n-gram weights.

    ``gains`` has the columns size (0 for a word), feature, lang and gain: the feature's log
    frequency in the language, minus the log frequency assigned to an unseen feature.
    """

    languages: list[str]
    gains: pa.Table


@cache
def _encode_code_point(point: int) -> int:
    """Return twice the lowercase code point for a mark, that plus 1 for a letter, otherwise 0."""
    category = unicodedata.category(chr(point))[0]
    return 2 * ord(chr(point).lower()[0]) + (category == "L") if category in "LM" else 0


class _TokenizedBatch:
    """The words in the distinct whitespace-separated chunks of a batch of texts."""

    def __init__(self, texts: pa.Array):
        chunks_by_text = pc.ascii_split_whitespace(decode_utf8(texts))
        chunks = chunks_by_text.values.dictionary_encode()
        self._texts = len(texts)
        self._chunks = len(chunks.dictionary)
        self._text_at = chunks_by_text.value_parent_indices().to_numpy()
        self._chunk_at = chunks.indices.to_numpy()

        points = code_points(f" {join_strings(chunks.dictionary, ' ')} ")
        lookup = np.zeros(sys.maxunicode + 1, np.uint32)
        distinct_points = np.flatnonzero(np.bincount(points))
        lookup[distinct_points] = [
            _encode_code_point(point) for point in distinct_points.tolist()
        ]
        self._letters = lookup[points]
        boundaries = np.flatnonzero(np.diff(self._letters != 0)) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._chunk_of = (
            np.flatnonzero(points == ord(" ")).searchsorted(self._starts) - 1
        )
        self.count = len(self._starts)

    def occurrences(self) -> np.ndarray:
        """Return how many times each word occurs in the batch."""
        return np.bincount(self._chunk_at, minlength=self._chunks)[self._chunk_of]

    def has_letter(self) -> np.ndarray:
        """Return whether each word contains a letter rather than only marks."""
        return np.bitwise_or.reduceat(self._letters, self._starts) & 1

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` over each text."""
        chunk_sums = np.bincount(self._chunk_of, values, self._chunks)
        return np.bincount(self._text_at, chunk_sums[self._chunk_at], self._texts)

    def features(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the given words or their n-grams, and the word index of each hash.

        For n-grams longer than one character, each word is padded by one position on both sides.
        """
        padding = int(size > 1)
        lengths = self._lengths[words] + 2 * padding
        offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum()) - offsets.repeat(lengths)
        word_ids = words.repeat(lengths)
        chars = self._letters[self._starts[word_ids] - padding + positions].astype(
            np.uint64
        )
        if size == _WHOLE_WORD:
            char_hashes = mix64(
                mix64(chars | positions.astype(np.uint64) << np.uint64(32))
            )
            return np.add.reduceat(char_hashes, offsets).view(np.int64), words
        is_ngram_end = positions[size - 1 :] >= size - 1
        return (
            hash_ngrams(chars, size).view(np.int64)[is_ngram_end],
            word_ids[size - 1 :][is_ngram_end],
        )


def _count_features(languages: pa.Array, texts: pa.Array) -> Iterator[list]:
    for language in languages.unique():
        words = _TokenizedBatch(texts.filter(pc.equal(languages, language)))
        occurrences = words.occurrences()
        for size in _BACKOFF_ORDER:
            hashes, word_ids = words.features(np.arange(words.count), size)
            feature_ids, features = pd.factorize(hashes)
            counts = np.bincount(feature_ids, occurrences[word_ids]).astype(np.int64)
            yield [
                pa.repeat(language, len(counts)),
                np.full(len(counts), size),
                features,
                counts,
            ]


def learn_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_frequency: float = 5e-6,
    max_cells: int = 50_000_000,
) -> LanguageModel:
    """Train a model from word and n-gram counts over all labelled rows, including duplicates.

    Only features that reach ``min_frequency`` in a language are kept, so each language has at most
    1 / ``min_frequency`` words, and as many n-grams of each size, regardless of corpus size. Raises
    ``ValueError`` if the number of entries times the number of languages exceeds ``max_cells``. The
    model is empty if there are no labelled words.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(
        F.col(lang).cast("string"), to_utf8(text)
    )
    batch_counts = map_batches(
        labelled.toDF("lang", "text"), _count_features, _COUNTS_SCHEMA
    )
    counts = materialize(
        batch_counts.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n"))
    )
    totals = materialize(counts.groupBy("lang", "size").agg(F.sum("n").alias("total")))
    frequency = F.col("n") / F.col("total")
    frequent = materialize(
        splittable_join(counts, totals, ["lang", "size"])
        .where(frequency >= min_frequency)
        .withColumn("gain", F.log(2 * frequency / min_frequency).cast("float"))
    )
    if (
        cells := frequent.agg(F.count("*") * F.count_distinct("lang")).first()[0]
    ) > max_cells:
        raise ValueError(f"the model would have {cells} cells; raise min_frequency")
    table = frequent.drop("n").toArrow()
    sizes = table.group_by("lang").aggregate([("total", "max")])
    ranked = sizes.sort_by([("total_max", "descending"), ("lang", "ascending")])
    return LanguageModel(ranked["lang"].to_pylist(), table.drop_columns("total"))


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._answers = pa.array([*model.languages, UNDETERMINED])
        self._known, self._gains = {}, {}
        for size in _BACKOFF_ORDER:
            entries = model.gains.filter(pc.equal(model.gains["size"], size))
            feature_ids, features = pd.factorize(entries["feature"].to_numpy())
            gains = np.zeros((len(model.languages), len(features)), np.float32)
            language_ids = pc.index_in(entries["lang"], self._answers).to_numpy()
            gains[language_ids, feature_ids] = entries["gain"].to_numpy()
            self._known[size], self._gains[size] = pd.Index(features), gains

    def _evidence(self, words: _TokenizedBatch) -> tuple[list[tuple], np.ndarray]:
        """Look up each word in the model, backing off to its longest known n-grams.

        Return (size, feature indices, word indices) for each size, and the match count per word.
        """
        matches = []
        match_counts = np.zeros(words.count, np.int64)
        for size in _BACKOFF_ORDER:
            hashes, word_ids = words.features(np.flatnonzero(match_counts == 0), size)
            feature_ids = self._known[size].get_indexer(hashes)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            matches.append((size, feature_ids, word_ids))
            match_counts += np.bincount(word_ids, minlength=words.count)
        return matches, match_counts

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        words = _TokenizedBatch(texts)
        matches, match_counts = self._evidence(words)
        totals = np.zeros((max(len(self._answers) - 1, 1), len(texts)))
        for language_id in range(len(self._answers) - 1):
            gains = sum(
                np.bincount(
                    word_ids, self._gains[size][language_id, feature_ids], words.count
                )
                for size, feature_ids, word_ids in matches
            )
            totals[language_id] = words.sum_by_text(gains / np.maximum(match_counts, 1))
        is_word = words.has_letter()
        num_words = words.sum_by_text(is_word)
        num_matched = words.sum_by_text(is_word * (match_counts > 0))
        # Words in a text are highly correlated, so divide log odds by the square root of their count.
        odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(np.maximum(num_words, 1)))
        predicted_ids = np.where(
            num_words > 0, totals.argmax(axis=0), len(self._answers) - 1
        )
        score = num_matched / np.maximum(num_words, 1) / odds.sum(axis=0)
        return [self._answers.take(predicted_ids), pa.array(score)]


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its confidence ``score``, scoring each full text separately.

    The score, from 0 to 1, is the predicted language's normalized odds times the fraction of words
    that match a model feature; text in an unknown script scores 0. Ties go to the language with more
    training text. Null text, text without letters, and any text under an empty model get ``und``
    with score 0. All rows are preserved, including duplicates.
    """
    scorer = cache_on_workers(docs.sparkSession, _Scorer, model)
    return with_batch_results(
        docs,
        lambda texts: scorer().identify(texts),
        [to_utf8(text)],
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose text contains letters and scores at least ``min_score``.

    An empty model cannot score text, so it filters out only texts without letters.
    """
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    scored = identify_language(
        docs.select(F.struct("*"), text).toDF("row", "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.where(is_confident).select("row.*")
