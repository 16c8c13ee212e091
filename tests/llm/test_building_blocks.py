"""Tests for batching, word splitting, tokenization, tiling and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.batches import (
    BATCH_ROWS,
    limit_arrow_batch_size,
    rebatch_by_size,
    rebatch_by_key,
)
from shelfcast.llm.buckets import (
    partition_into_tiles,
    get_matching_pairs,
    iter_tile_slices,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from shelfcast.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    split_into_words,
    text_or_empty,
)
from tests.llm import corpus
from tests.support import make_df, rows

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000\u1680\x1c\x00",
    *"aZé'sÀ9.,!€\U0001f4e6",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)


@given(TEXTS)
def test_split_into_words_matches_regex_reference(texts):
    column = pa.array(["left out", *texts])[1:]
    reference_splitters = {
        WHITE_SPACE: corpus.spaced_words,
        NOT_ALPHANUMERIC: corpus.plain_words,
    }
    for separators, splitter in reference_splitters.items():
        words, offsets = split_into_words(column, separators)
        assert [words[a:b].to_pylist() for a, b in pairwise(offsets)] == list(
            map(splitter, texts)
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = Encoder(corpus.tokenizer_file(name).read_text(encoding="utf-8"))

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def check_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[a:b].tolist() for a, b in pairwise(offsets)]
        assert actual == [corpus.token_ids(text, name) for text in texts]

    check_token_ids()


@pytest.mark.parametrize("rows_at_once", [10_000, 200_000])
def test_rebatch_by_size_caps_row_count_for_empty_and_short_texts(rows_at_once):
    table = pa.table({"n": range(200_000), "text": ["", "a"] * 100_000})
    batches = list(rebatch_by_size(table.to_batches(rows_at_once), "text"))
    assert BATCH_ROWS // 2 < max(map(len, batches)) <= BATCH_ROWS
    assert pa.Table.from_batches(batches) == table


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert rows(invalid_df.select(text_or_empty("text"))) == [("a\ufffdb",)]


def test_rebatches_by_size_and_by_key():
    texts = ["a" * size for size in (3, 3, 50, 0, 2, 2, 2, 2, 9)]
    full_batch = pa.record_batch({"text": texts, "key": [1, 1, 1, 2, 2, 2, 2, 3, 4]})
    input_batches = [full_batch[:1], full_batch[1:5], full_batch[5:6], full_batch[6:]]
    by_size = [
        batch["text"].to_pylist() for batch in rebatch_by_size(input_batches, "text", 8)
    ]
    assert sum(by_size, []) == texts
    assert all(len(batch) == 1 or len("".join(batch)) <= 8 for batch in by_size)
    by_key = [
        batch["key"].to_pylist() for batch in rebatch_by_key(input_batches, "key")
    ]
    assert by_key == [[1, 1, 1], [2, 2, 2, 2, 3], [4]]


def test_limits_arrow_batch_size_unless_session_overrides_it(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    def get_max_batch_size(session):
        texts_df = session.range(0, 20, 1, 1).selectExpr(
            "repeat('x', 1000000 + int(id)) AS text"
        )
        return max(
            rows(
                limit_arrow_batch_size(texts_df).mapInArrow(
                    get_batch_sizes, "size long"
                )
            )
        )[0]

    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert (
        get_max_batch_size(default_session) <= 3
        and get_max_batch_size(tuned_session) == 20
    )


def test_tiles_are_bounded_and_cover_each_pair_in_a_bucket_once(spark):
    records = [(node, node % 20 if node % 3 else -1) for node in range(300)]
    tiles_df = partition_into_tiles(
        make_df(spark, "node long, bucket long", records), slice_rows=10, tasks=3
    )
    (batch,) = tiles_df.toArrow().combine_chunks().to_batches()
    nodes, pairs = batch["node"].to_numpy(), []
    for left, right in iter_tile_slices(batch):
        left_idx, right_idx = get_matching_pairs(
            np.outer(nodes[left], nodes[right]) >= 0, left, right
        )
        pairs += map(sorted, zip(nodes[left_idx], nodes[right_idx]))
    assert sorted(pairs) == [
        [a, b] for (a, x), (b, y) in combinations(records, 2) if x == y
    ]
    assert max(Counter(batch["tile"].to_pylist()).values()) < 40


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(1)
    chain = list(pairwise(range(-100, 100)))
    joined_chains = [(n, n + 2) for n in range(200, 400)] + [(400, 401)]
    star = [(n, 999) for n in range(600, 900)]
    random_edges = [sorted(rng.sample(range(1000, 1400), 2)) for _ in range(220)]
    edges = chain + joined_chains + star + random_edges
    components_df = connected_components(
        make_df(spark, "parent long, node long", edges)
    )
    expected = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(rows(components_df)) == sorted(expected.items())
