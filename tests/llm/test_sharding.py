"""Tests for exact shard sizes and shuffle uniformity."""

import zlib
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries, sharding
from shelfcast.llm.sharding import sample_allocation_matrix, shuffle_into_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import assert_same_rows, get_physical_plan, rows


def expected_shard_positions(num_rows, num_shards):
    return sorted((n % num_shards, n // num_shards) for n in range(num_rows))


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_each_row_a_unique_position_and_preserves_columns(spark, shards):
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (1, "long " * 500_000), *[(None, "same")] * 20],
    )
    sharded_df = shuffle_into_shards(docs_df.selectExpr("*", "'old' AS slot"), shards)
    assert_same_rows(rows(sharded_df.drop("shard", "slot")), rows(docs_df))
    assert sorted(rows(sharded_df, "shard", "slot")) == expected_shard_positions(
        31, shards
    )


@pytest.mark.parametrize("most_cells", [sharding._MOST_CELLS, 8])
def test_shuffle_of_sorted_input_is_uniform_and_deterministic(
    spark, as_if_large, monkeypatch, most_cells
):
    monkeypatch.setattr(sharding, "_MOST_CELLS", most_cells)
    sorted_df = spark.range(0, 24_001, 1, 7)
    first_run, rerun, reseeded_run = (
        sorted(rows(shuffle_into_shards(sorted_df, 4, seed))) for seed in (0, 0, 1)
    )
    assert first_run == rerun != reseeded_run
    assert sorted(row[1:] for row in first_run) == expected_shard_positions(24_001, 4)

    ids, shards, slots = np.array(first_run[:-1]).T
    bin_counts, _ = np.histogramdd([ids, shards, slots], bins=(10, 4, 5))
    assert 110 < ((bin_counts - 120) ** 2 / 120).sum() < 240
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 4, abs=0.015)
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.03


@pytest.mark.parametrize("sources", [[3, 0, 9], [200, 900, 400]])
def test_allocation_matrix_entries_have_hypergeometric_mean_and_variance(sources):
    rng = np.random.default_rng(2)
    total = sum(sources)
    matrices = np.array(
        [list(sample_allocation_matrix(sources, 3, rng)) for _ in range(4000)]
    )
    assert (matrices.sum(axis=2) == sources).all() and (
        matrices.sum(axis=1) == total // 3
    ).all()
    for size, counts in zip(sources, matrices[:, :, 1].T):
        assert counts.mean() == pytest.approx(size / 3, rel=0.04)
        assert counts.var() == pytest.approx(
            size * 2 / 9 * (total - size) / (total - 1), rel=0.08
        )


def test_allocation_matrix_is_exact_for_tens_of_billions_of_rows():
    matrix = np.array(
        list(
            sample_allocation_matrix([48 * 10**6] * 1000, 24, np.random.default_rng(3))
        )
    )
    assert Counter(matrix.sum(axis=0).tolist()) == {2 * 10**9: 24}


def test_sample_is_sharded_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "RDD")
    )
    docs = [
        (n, text.encode())
        for n, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(n, len(text) + 8, zlib.crc32(text), "rows", None) for n, text in docs]
    assert_same_rows(rows(sharded_df.drop("shard", "slot")), expected)
    assert sorted(rows(sharded_df, "shard", "slot")) == expected_shard_positions(
        len(docs), 24
    )


def test_empty_input_produces_empty_shards(spark):
    assert shuffle_into_shards(documents(spark, [])).isEmpty()
