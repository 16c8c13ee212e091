"""Tests for near-duplicate clustering of texts and embeddings, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfcast.llm import queries, simhash
from shelfcast.llm.embedding_dedup import HashTables, find_near_duplicate_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    spaced_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows


def fingerprint(text, width=4):
    words = spaced_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        2**bit for bit, ones in enumerate(bits.sum(axis=0)) if 2 * ones > len(hashes)
    )


def expected_text_clusters(records):
    hashes = {doc_id: fingerprint(text) for doc_id, text in records}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    return [
        (n, hashes[n], cluster_id)
        for n, cluster_id in find_connected_components(hashes, edges).items()
    ]


def test_text_clusters_match_brute_force_when_skewed_buckets_are_split(
    spark, as_if_large
):
    variants = [
        generate_text(0, 400) + " " + generate_text(1, extra_words)
        for extra_words in range(0, 180, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *[generate_text(2, 30)] * 40,
        generate_text(3, 300_000),
    ]
    records = list(enumerate(texts, start=-5))
    clusters_df = simhash.find_near_duplicates(documents(spark, records), slice_rows=4)
    signed = rows(clusters_df, "doc_id", "fingerprint", "component_id")
    unsigned = [
        (doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in signed
    ]
    assert sorted(unsigned) == expected_text_clusters(records)
    assert (
        len({bits for _, bits, _ in unsigned})
        > len({cluster_id for *_, cluster_id in unsigned}) + 10
    )


def test_sample_text_clusters_match_brute_force(spark, sample_dir):
    expected = expected_text_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected
    ]
    assert_same_rows(rows(queries.simhash_groups(spark, sample_dir)), expected_hex)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**9, 10**12])
@pytest.mark.parametrize("distance", [0, 3, 4])
def test_similar_fingerprints_collide_in_some_table_at_every_corpus_size(
    fingerprints, distance
):
    masks = simhash.build_table_masks(fingerprints, distance)
    rng = random.Random(5)
    for _ in range(3000):
        flipped_bits = sum(2**bit for bit in rng.sample(range(64), distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    records = [(1, a), (1, a), (2, a), (None, a), (2, b), (None, c), (None, c), (3, d)]
    docs_df = documents(spark, records)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, a), (2, b), (None, c), (3, d)]
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text", "row_key"),
        [(*row, "mine") for row in expected],
    )


def vectors(spark, records):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", list(records))
    )


def expected_vector_clusters(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    cluster_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (n, int(is_similar[n].sum()) - 1, cluster_id, n == cluster_id)
        for n, cluster_id in cluster_ids.items()
    ]


def test_vector_clusters_match_brute_force_when_skewed_buckets_are_split(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(300, 32))
    dense_cluster = random_vectors[0] + rng.normal(0, 0.08, (150, 32))
    angles = np.radians(np.arange(0, 100, 12))
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    matrix = rng.permutation(
        np.vstack(
            [
                random_vectors,
                dense_cluster,
                dense_cluster[:9],
                3 * random_vectors[:5],
                arc,
            ]
        )
    )
    clusters_df = find_near_duplicate_vectors(
        vectors(spark, enumerate(matrix.tolist())), slice_rows=32
    )
    assert sorted(rows(clusters_df)) == expected_vector_clusters(matrix)


def test_matches_pairs_just_above_cosine_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.repeat([0.95 + 1e-9, 0.95 - 1e-9], 1000)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    actual = sorted(
        rows(find_near_duplicate_vectors(vectors(spark, enumerate(matrix.tolist()))))
    )
    match_counts = np.array([row[1] for row in actual[:2000]])
    assert match_counts[:1000].max() == 1 and match_counts[:1000].mean() >= 0.99
    assert not match_counts[1000:].any()


def test_lsh_projections_and_tables_scale_with_vector_count():
    small, large = (
        HashTables.sized_for(count, 0.95, 0.99, 0) for count in (10**3, 10**9)
    )
    assert small.projections < large.projections and small.tables < large.tables


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    records = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (None, [2, 2]),
    ]
    records += [(3, [1, 1, 0]), (None, [-1, 1]), *enumerate(invalid_vectors, start=10)]
    expected = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected += [(n, 0, n, True) for n in (3, None, *range(10, 22))]
    assert_same_rows(
        rows(find_near_duplicate_vectors(vectors(spark, records))), expected
    )


def test_sample_vector_clusters_match_brute_force(spark, sample_dir):
    records = sorted(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = expected_vector_clusters(np.array([vector for _, vector in records]))
    assert sorted(rows(queries.embedding_groups(spark, sample_dir))) == expected


def test_empty_input_produces_no_clusters(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    assert find_near_duplicate_vectors(vectors(spark, [])).isEmpty()
