"""Tests for multiway largest differencing and the sequence packing round trip."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    pack_into_windows,
    largest_differencing,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    token_ids,
)
from tests.support import assert_same_rows, get_physical_plan, rows


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its chunks are contiguous and non-empty."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize(
    "count, sums", [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_largest_differencing_matches_hand_computed_sums(count, sums):
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(largest_differencing(sizes, count), sizes)) == sums


def test_adds_window_when_capacity_is_exceeded():
    assert len(set(pack_into_windows(np.array([8, 7, 6, 5, 4]), 16)[1])) == 2
    assert len(set(pack_into_windows(np.array([8, 7, 6, 5, 4]), 15)[1])) == 3


@given(st.lists(st.integers(1, 64), min_size=1), st.sampled_from([0, 0.01, 1]))
@settings(deadline=None)
def test_windows_are_non_empty_and_within_capacity(sizes, max_padding):
    chunk_sizes, window_ids = pack_into_windows(np.array(sizes), 64, max_padding)
    window_sizes = np.bincount(window_ids, chunk_sizes)
    assert 0 < window_sizes.min() <= window_sizes.max() <= 64
    assert set(np.cumsum(sizes)) <= set(
        chunk_sizes.cumsum()
    ) and chunk_sizes.sum() == sum(sizes)
    assert max_padding < 1 or list(chunk_sizes) == sizes


def test_chunks_reassemble_into_document_tokens(spark):
    exact_fit_text = " the" * 63
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        generate_text(0, 50_000),
        *(generate_text(n, n % 40) for n in range(150)),
    ]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), capacity=64, pool_bytes=2000
    )
    reassembled = defaultdict(list)
    for doc_id, start, ids in sorted(rows(packed_df, "doc_id", "start", "token_ids")):
        assert start == len(reassembled[doc_id])
        reassembled[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert reassembled == {
        doc_id: [*token_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    assert max(sequence_lengths(packed_df)) == 64


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    packed_df = pack_documents(documents(spark, [(None, "a"), (1, None), (1, None)]))
    assert_same_rows(rows(packed_df, "doc_id", "length"), [(None, 2), (1, 1), (1, 1)])
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_is_packed_with_low_padding_and_no_shuffle(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*token_ids(text), 1], "<u4") for doc_id, text in docs
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(rows(packed_df)):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.97 * 2048
    assert "Exchange" not in get_physical_plan(packed_df)
