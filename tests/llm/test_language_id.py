"""Tests for rank-order n-gram language identification: reference parity and held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest

from shelfcast.llm import queries
from shelfcast.llm.language_id import filter_by_language_score, fit_language_profiles
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows

# Synthetic test sentences.
ENGLISH = (
    "The crates were counted on the third shelf, and then they went with the others."
)
GERMAN = (
    "Die Kisten wurden im dritten Regal gezählt, und dann gingen sie mit den übrigen."
)
GREEK = "Τα κιβώτια μετρήθηκαν στο τρίτο ράφι."


def make_labelled_df(spark, *records):
    return with_conflicting_columns(make_df(spark, "text string, lang string", records))


def build_ngram_profile(text, size):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def verdict(text, profiles, size):
    if not (doc_profile := build_ngram_profile(text, size)):
        return "und", 0
    distance, language = min(
        (
            sum(
                abs(n - profile.index(g)) if g in profile else size
                for n, g in enumerate(doc_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (size * len(doc_profile))


def test_predictions_match_reference_out_of_place_distance(spark):
    training = {"en": ENGLISH * 4000, "de": GERMAN, "el": GREEK, "twin of de": GERMAN}
    invalid_records = [(None, "en"), ("42", "digits"), ("zzz zzz", None)]
    model = fit_language_profiles(
        make_labelled_df(spark, *zip(training.values(), training), *invalid_records),
        size=60,
    )
    texts = [
        None,
        "",
        "12 ?!",
        "I",
        "THE SHELF!!",
        "übrigen",
        GREEK,
        ENGLISH * 9 + GERMAN * 4000,
    ]
    predictions_df = make_labelled_df(spark, *zip(texts)).select(
        "text", model.identify("text").alias("v")
    )
    profiles = {
        language: build_ngram_profile(text, 60) for language, text in training.items()
    }
    expected = [(text, *verdict(text, profiles, 60)) for text in texts]
    assert_same_rows(rows(predictions_df, "text", "v.lang_pred", "v.score"), expected)
    assert [language for _, language, _ in expected[-4:]] == ["en", "de", "el", "de"]


def test_filter_drops_documents_matching_no_language(spark):
    valid_records = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        ("the shelf", None),
    ]
    docs_df = make_labelled_df(
        spark, *valid_records, (GREEK, None), (None, "en"), ("$$$ 1", "en")
    )
    filtered_df = filter_by_language_score(docs_df, fit_language_profiles(docs_df))
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(rows(filtered_df, "text", "lang"), valid_records)

    empty_model = fit_language_profiles(make_labelled_df(spark))
    assert_same_rows(
        rows(filter_by_language_score(docs_df, empty_model), "text", "lang"),
        [*valid_records, (GREEK, None)],
    )
    assert filter_by_language_score(make_labelled_df(spark), empty_model).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_profiles(
            make_labelled_df(spark, (ENGLISH, "en"), (GERMAN, "de")), max_languages=1
        )


def test_sample_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = rows(queries.document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in actual], expected_split)
    assert all(0 <= score <= 1 for *_, score in actual)
    correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, _ in actual
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
