"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. The out-of-place
distance sums the difference between each n-gram's rank in the document profile and its rank in the
language profile; n-grams missing from the language profile get the maximum penalty. The language
with the smallest distance is predicted.

N-grams are one to three characters long and are extracted from the full text after lowercasing it
and collapsing word separators to a single space. Each is encoded losslessly at 21 bits per
character.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr

from shelfcast.llm.batches import (
    Batches,
    flatten_binary_column,
    limit_arrow_batch_size,
    find_run_starts,
    rebatch_by_size,
)
from shelfcast.llm.rows import spread, unique_column_name
from shelfcast.llm.words import text_or_empty
from shelfcast.operators.ranking import get_top_n_rows

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1000
MIN_SCORE = 0.1

_SPACE = ord(" ")
_CHARACTER_BITS = 21
_WINDOW_CHARACTERS = 1 << 18
_UNSEEN, _OTHER, _MARK, _LETTER = range(4)
_PREDICTION_SCHEMA = "lang_pred string, score double, has_letter boolean"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language profiles of up to ``size`` n-grams, in descending order of frequency."""

    ranked: dict[str, np.ndarray]
    size: int

    def identify(self, text_column: str) -> Column:
        """Predict each text's language as a struct of ``lang_pred``, ``score`` and ``has_letter``.

        The score is 1 minus the ratio of the distance to the maximum possible distance. Ties are
        broken by language name. Returns ``und`` with a score of 0 if the text is null or has no
        letters, or if there are no profiles.
        """

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _LanguageMatcher(self.ranked, self.size)
            fields = {
                "lang_pred": pa.string(),
                "score": pa.float64(),
                "has_letter": pa.bool_(),
            }
            for texts in batches:
                yield pa.array(
                    [matcher.verdict(text.as_py()) for text in texts], pa.struct(fields)
                )

        # Mark the UDF nondeterministic so the optimizer doesn't repeat it for each use of its result.
        return arrow_udf(predict_batches, _PREDICTION_SCHEMA).asNondeterministic()(
            text_or_empty(text_column)
        )


def fit_language_profiles(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    size: int = PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams per language from all labelled documents.

    Counts are pre-aggregated before the shuffle, so a dominant language causes no skew. Ties are
    broken by n-gram length (shortest first), then by code point. Rows with no label or no letters
    are ignored, and duplicate rows are counted each time. To bound the total size of the profiles,
    more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    labelled = docs.filter(col(lang_column).isNotNull()).select(
        col(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    labelled = limit_arrow_batch_size(spread(labelled))
    partial_counts = labelled.mapInArrow(
        _count_batches, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = get_top_n_rows(
        totals, [desc("count"), "gram"], size, "place", within=["lang"]
    )
    ranked_ngrams = expr("sort_array(collect_list(struct(place, gram))).gram")
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{lang_column} has more than {max_languages} values")
    return LanguageProfiles({lang: np.array(ngrams) for lang, ngrams in profiles}, size)


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose best language score is at least ``min_score``, preserving all columns.

    Rows whose text is null or has no letters are dropped. If there are no profiles to score
    against, all other rows are kept. Each row is evaluated independently, including duplicates.
    """
    temp_column = unique_column_name(docs, "verdict")
    prediction = col(temp_column)
    meets_threshold = prediction.has_letter & (
        prediction.score >= (min_score if profiles.ranked else 0)
    )
    return (
        spread(docs)
        .withColumn(temp_column, profiles.identify(text_column))
        .filter(meets_threshold)
        .drop(temp_column)
    )


class _NgramCounter:
    """Counts n-grams, caching each code point's Unicode category on first use."""

    def __init__(self):
        self.kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-grams in ascending order, and their counts."""
        letters = self._letters(text)
        ngram_counts = _count_window_ngrams(letters, 0)
        for start in range(_WINDOW_CHARACTERS, len(letters), _WINDOW_CHARACTERS):
            ngram_counts = _merge_counts(
                ngram_counts, _count_window_ngrams(letters, start)
            )
        return ngram_counts

    def _letters(self, text: str) -> np.ndarray:
        """Return the code points of the lowercased words, separated and padded by single spaces.

        The result is empty if the text has no letters.
        """
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        categories = self.kinds.take(code_points)
        if categories.min() == _UNSEEN:
            for code_point in np.unique(code_points[categories == _UNSEEN]):
                category = unicodedata.category(chr(code_point))[0]
                self.kinds[code_point] = {"L": _LETTER, "M": _MARK}.get(
                    category, _OTHER
                )
            categories = self.kinds.take(code_points)
        if categories.max() < _LETTER:
            return code_points[:0]
        in_word = categories > _OTHER
        keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
        return np.where(in_word, code_points, _SPACE)[keep_mask]


class _LanguageMatcher:
    """Finds the nearest language using a lookup table of n-gram ranks per profile."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.counter = _NgramCounter()
        self.languages = sorted(profiles)
        self.size = size
        self.grams = np.unique(np.concatenate([[0], *profiles.values()]))
        # Give missing n-grams a sentinel rank large enough to always incur the maximum penalty.
        missing_rank = 2 * size
        self.places = np.full(
            (len(self.grams), len(profiles)),
            missing_rank,
            np.min_scalar_type(missing_rank),
        )
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, profiles[language])
            self.places[rows, column] = np.arange(len(rows))

    def verdict(self, text: str) -> tuple[str, float, bool]:
        ngrams, counts = self.counter.count(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, len(ngrams) > 0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.grams, profile, "right") - 1
        rows[self.grams[rows] != profile] = 0
        rank_diffs = np.abs(self.places[rows].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self.size).sum(axis=1)
        nearest = distances.argmin()
        return (
            self.languages[nearest],
            1 - distances[nearest] / (self.size * len(profile)),
            True,
        )


def _count_window_ngrams(
    letters: np.ndarray, start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in the given window and do not span multiple words."""
    unigrams = letters[start : start + _WINDOW_CHARACTERS + 2].astype(np.int64)
    bigrams = unigrams[:-1] << _CHARACTER_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CHARACTER_BITS | unigrams[2:]
    in_word = unigrams != _SPACE
    window = slice(_WINDOW_CHARACTERS)
    ngrams = np.concatenate(
        [unigrams[window][in_word[window]], bigrams[window], trigrams[in_word[1:-1]]]
    )
    ngrams.sort()
    run_starts = find_run_starts(ngrams)
    return (
        ngrams[run_starts],
        np.concatenate([run_starts[1:], [len(ngrams)]]) - run_starts,
    )


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts, len(unique_ngrams)).astype(
        np.int64
    )


def _count_batches(batches: Batches) -> Batches:
    counter = _NgramCounter()
    for batch in rebatch_by_size(batches, "text"):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            text_bytes, _ = flatten_binary_column(
                pc.binary_join_element_wise(texts, "", " "), np.uint8
            )
            ngrams, counts = counter.count(str(text_bytes, "utf-8"))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )
