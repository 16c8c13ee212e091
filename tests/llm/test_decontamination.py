"""Tests for phrase and proximity search (against brute force) and benchmark decontamination."""

import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.decontamination import measure_contamination, drop_contaminated
from shelfcast.llm.inverted_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

PASSAGE = " ".join(f"p{n}" for n in range(25))


def items(spark, records):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", list(records))
    )


def find_minimal_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_search_matches_brute_force_across_segments_and_query_blocks(
    spark, folder, slop
):
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n % 30, vocabulary=5) for n in range(80)),
            ]
        )
    )
    phrases = [generate_text(-n, n, vocabulary=5) for n in range(1, 7)] + [
        "ECHO, echo",
        "été",
        "w1 absent",
    ]
    index = PositionalIndex.build(documents(spark, docs), folder, segment_bytes=300)
    matches_df = index.search(
        items(spark, enumerate(phrases)), "item_id", "text", None, slop, 60
    )
    expected = [
        (doc_id, str(query_id), *span)
        for doc_id, text in docs
        for query_id, phrase in enumerate(phrases)
        for span in find_minimal_spans(plain_words(text), plain_words(phrase), slop)
    ]
    assert_same_rows(rows(matches_df, "doc_id", "query_id", "start", "end"), expected)


def test_matches_merge_overlapping_windows_and_respect_document_boundaries(
    spark, folder
):
    words = PASSAGE.split()
    records = [
        (1, f"before {PASSAGE.upper()} after"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:18])),
        (4, "-".join(words[:10]) + " gap " + "\n".join(words[14:])),
        (5, "filler " * 400_000 + "short item"),
        (None, "short, item"),
        (6, None),
        (6, None),
    ]
    benchmark = [
        (9, PASSAGE),
        (10, " ".join(words[:12])),
        (10, PASSAGE),
        (None, "Short item"),
    ]
    benchmark += [(11, None), (12, "?!")]
    docs_df = documents(spark, records).coalesce(1).sortWithinPartitions("doc_id")
    contamination_df = measure_contamination(
        PositionalIndex.build(docs_df, folder), items(spark, benchmark)
    )
    assert_same_rows(
        rows(contamination_df.drop("row_key")),
        [
            (1, 27, 25, ["10", "9"]),
            (2, 9, 0, []),
            (3, 9, 0, []),
            (4, 22, 21, ["10", "9"]),
            (5, 400_002, 2, [""]),
            (None, 2, 2, [""]),
            (6, 0, 0, []),
            (6, 0, 0, []),
        ],
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark, [(1, PASSAGE), (1, "clean"), (None, PASSAGE), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(1, PASSAGE)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(rows(clean_df, "doc_id", "text"), [(1, "clean"), (None, None)])
    assert drop_contaminated(docs_df, items(spark, [])).count() == 4
    assert drop_contaminated(docs_df, items(spark, [(1, None)])).count() == 4
    assert drop_contaminated(
        documents(spark, []), items(spark, [(1, PASSAGE)])
    ).isEmpty()


def test_sample_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(
        sample_dir, queries_sql.BENCHMARK_OVERLAP, "documents", "benchmark"
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(queries.benchmark_overlap(spark, sample_dir)), expected)
