"""Tests for operators that distribute large and skewed data, and for physical query plans."""

import random
import re
from collections import Counter
from itertools import pairwise
from statistics import median

import pytest

from shelfcast.models import allocation
from shelfcast.operators.joins import (
    BROADCAST_LIMIT_CONF,
    join_lookup,
    split_by_bloom_filter,
)
from shelfcast.operators.ranking import exact_medians, descending_order, with_row_number
from shelfcast.queries import forecasts, kpis, policy, saved_policies, stock
from shelfcast.sources.datasets import read_order_lines
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 9000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS key"
    )


def test_row_numbers_are_global_across_partitions(spark, as_if_large):
    rng = random.Random(4)
    records = [
        (name, rng.choice([None, 0.0, 0.0, rng.random()])) for name in range(500)
    ]
    scores = make_df(spark, "name int, score double", records)
    numbered = with_row_number(scores, descending_order("score", "name"), "place")
    expected = sorted(records, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert numbered.rdd.getNumPartitions() > 1
    assert sorted(rows(numbered, "place", "name")) == [
        (row_number, name) for row_number, (name, _) in enumerate(expected, start=1)
    ]


def test_row_numbers_match_window_function_on_skewed_data(skewed, as_if_large):
    expected = rows(skewed, "id", "row_number() OVER (PARTITION BY key ORDER BY id)")
    numbered = with_row_number(skewed, ["id"], "place", within=["key"])
    assert sorted(rows(numbered, "id", "place")) == sorted(expected)


@pytest.mark.parametrize("single_task_rows", [0, 1000])
def test_distributed_and_single_task_medians_are_exact(
    spark, as_if_large, single_task_rows
):
    values = [float(n * n % 37) for n in range(101)]
    records = [
        (value, n + value if n else None, None) for n, value in enumerate(values)
    ]
    df = make_df(spark, "odd double, even double, nothing double", records)
    assert exact_medians(df, df.columns, single_task_rows) == {
        "odd": median(values),
        "even": median(even for _, even, _ in records[1:]),
        "nothing": None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = spark.range(50).selectExpr("nullif(id, 7) AS key", "-id AS value")
    joined = join_lookup(skewed, lookup, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined)
    assert_same_rows(rows(joined), rows(skewed.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    joined = join_lookup(skewed, spark.range(1).toDF("key"), ["key"])
    rows_per_partition = Counter(rows(joined, "spark_partition_id()"))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_lookup_is_not_replicated_without_hot_key(spark, skewed, as_if_large):
    plan = get_physical_plan(join_lookup(skewed, spark.range(500), ["id"], "left_semi"))
    assert "explode" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "count, width, fits", [(100_000, 1, True), (40, 1_000_000, False)]
)
def test_broadcast_threshold_uses_bytes_not_row_count(
    spark, skewed, count, width, fits
):
    lookup = spark.range(count).selectExpr(
        "id AS key", f"repeat(string(id), {width}) AS text"
    )
    assert (
        "Broadcast" in get_physical_plan(join_lookup(skewed, lookup, ["key"]))
    ) == fits


@pytest.mark.parametrize(
    "limit, key_type, most_passed",
    [
        (5000, "bigint", 600),
        (200, "bigint", 8000),
        (5000, "int", 10_000),
        (-1, "bigint", 10_000),
    ],
)
def test_bloom_filter_preserves_rows_without_false_negatives(
    spark, limit, key_type, most_passed
):
    df = spark.range(10_000).selectExpr("nullif(id, 7) AS key", "id")
    keys = spark.range(0, 10_000, 20).selectExpr(f"{key_type}(id) AS key")
    with session_settings(spark, {BROADCAST_LIMIT_CONF: str(limit)}):
        candidates, unmatched = map(rows, split_by_bloom_filter(df, keys))
    assert_same_rows(candidates + unmatched, rows(df))
    assert len(candidates) <= most_passed and all(
        row_id % 20 for _, row_id in unmatched
    )


def test_lookup_key_range_is_pushed_down_to_scan(spark, sample_dir):
    ids = spark.range(70, 90).toDF("order_id")
    joined = join_lookup(
        read_order_lines(spark, sample_dir), ids, ["order_id"], "left_semi"
    )
    assert (
        "GreaterThanOrEqual(order_id,70), LessThanOrEqual(order_id,89)"
        in get_physical_plan(joined)
    )


def test_policy_plan_has_one_pruned_scan_and_one_parse(spark, sample_dir):
    plan = get_physical_plan(policy.inventory_policy(spark, sample_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) == 5
    assert re.search(r"PushedFilters: \[[^\]]*Not\(In\(order_status", plan)
    assert plan.count("RLIKE") == 1
    assert "Join" not in plan and "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(kpis.top_categories(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_forecast_shuffles_once_by_day_and_once_by_series(spark, sample_dir):
    assert (
        get_physical_plan(forecasts.demand_forecast(spark, sample_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_scenario_grid_plan_has_no_join_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(saved_policies.scenario_grid(spark, sample_dir))
    assert "Join" not in plan and "Exchange" not in plan


def test_stockout_exposure_plan_has_no_join(spark, sample_dir):
    assert "Join" not in get_physical_plan(stock.stockout_exposure(spark, sample_dir))


def test_rollup_shuffles_lines_once_and_expands_only_product_totals(spark, sample_dir):
    plan = get_physical_plan(kpis.demand_rollup(spark, sample_dir))
    nodes = re.findall(r"Expand|partial_count|Exchange", plan)
    assert nodes[-1] == "Exchange" and nodes[-2] == "partial_count"
    assert plan.count("hashpartitioning(order_id") == 1 and "distinct" not in plan


@pytest.mark.parametrize(
    "query", [forecasts.forecast_view_job, forecasts.site_forecast_allocation]
)
def test_order_lines_are_aggregated_before_join(spark, awkward_dir, monkeypatch, query):
    def capture_plan(func):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return func(df, *args)

        return wrapper

    plans = []
    monkeypatch.setattr(allocation, "materialize", capture_plan(allocation.materialize))
    monkeypatch.setattr(
        forecasts.jobs, "write_dataset", capture_plan(forecasts.jobs.write_dataset)
    )
    query(spark, awkward_dir)
    nodes = re.findall(
        r"Join|Exchange|partial_sum|FileScan.*order_item_quantity", "".join(plans)
    )
    scan_parents = [
        parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
    ]
    assert scan_parents and set(scan_parents) == {"partial_sum"}


def test_budget_allocation_plan_has_no_python_udfs(spark, sample_dir):
    assert "Python" not in get_physical_plan(
        policy.safety_stock_budget_allocation(spark, sample_dir)
    )
