"""Tests for inventory policies, scenarios and KPIs, using cases that can be verified by hand."""

import math
import random
from statistics import NormalDist, mean, stdev

import pytest

from shelfcast.functions.stock import to_tenths
from shelfcast.operators import budget, demand, filters, kpis, scenarios
from shelfcast.operators.policy import (
    inventory_policy,
    compute_policy_from_observations,
    policy_statistics,
)
from shelfcast.operators.scenarios import Scenario
from shelfcast.queries import policy as policy_queries
from shelfcast.queries import saved_policies
from shelfcast.queries.common_sql import POLICY_LINES
from shelfcast.queries.policy_sql import SAFETY_STOCK_UPLIFT
from shelfcast.schema import POLICY_METRICS, POLICY_STATISTICS, STOCK_LEVELS
from shelfcast.settings import SERVICE_LEVEL_Z
from shelfcast.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    day,
    run_duckdb,
    make_df,
    line,
    order_lines,
    rows,
)


def make_order_history(spark, observations):
    """Build one order line per day from (quantity, lead time) pairs."""
    lines = (
        line(day=offset, order_item_quantity=quantity, days_for_shipping_real=lead_time)
        for offset, (quantity, lead_time) in enumerate(observations)
    )
    return order_lines(spark, *lines)


@pytest.fixture
def varied_policy(spark):
    return inventory_policy(make_order_history(spark, [(10, 2), (20, 4), (30, 6)]))


def test_safety_stock_includes_demand_and_lead_time_variance(varied_policy):
    assert_same_rows(
        rows(varied_policy, *POLICY_METRICS), [(20, 10, 4, 2, 73.6, 80, 153.6)]
    )


@pytest.mark.parametrize("observations, rop", [([(10, 4)] * 60, 40), ([(5, 3)], 15)])
def test_safety_stock_is_zero_without_variance(spark, observations, rop):
    assert rows(
        inventory_policy(make_order_history(spark, observations)), *STOCK_LEVELS
    ) == [(0, rop, rop)]


def test_lead_time_variance_raises_safety_stock_above_demand_only_formula(spark):
    rng = random.Random(42)
    quantities = [rng.randint(5, 19) for _ in range(120)]
    observations = make_df(
        spark,
        "site_id int, order_date date, order_item_quantity int, days_for_shipping_real double",
        [
            (1, day(offset), qty, rng.uniform(3, 7))
            for offset, qty in enumerate(quantities)
        ],
    )
    policy = compute_policy_from_observations(observations, ["site_id"]).first()
    assert policy.std_daily_demand == pytest.approx(stdev(quantities))
    assert policy.safety_stock > 1.645 * stdev(quantities) * math.sqrt(
        policy.avg_lead_time
    )
    assert policy.rop == pytest.approx(policy.cycle_stock + policy.safety_stock)


def test_unparseable_date_contributes_to_lead_time_only(spark):
    lines = order_lines(
        spark,
        line(days_for_shipping_real=2),
        line(
            order_date_dateorders="soon",
            order_item_quantity=99,
            days_for_shipping_real=6,
        ),
        line(order_date_dateorders=None, days_for_shipping_real=50),
        line(order_date_dateorders="soon", category_name="Never dated"),
    )
    expected = [(10, 0, 4, math.sqrt(8), 46.5, 40, 86.5)]
    assert_same_rows(rows(inventory_policy(lines), *POLICY_METRICS), expected)


def test_merged_stddev_is_numerically_stable_for_large_values(spark):
    rng = random.Random(1)
    lead_times = [1e7 + rng.random() for _ in range(300)]
    lines = [
        line(day=rng.randrange(40), days_for_shipping_real=days) for days in lead_times
    ]
    (statistics,) = rows(
        policy_statistics(order_lines(spark, *lines)), *POLICY_STATISTICS[2:]
    )
    assert statistics == pytest.approx((mean(lead_times), stdev(lead_times)), rel=1e-6)


def test_stddev_of_inexact_float_constant_is_exactly_zero(spark):
    lines = [line(day=n * n % 7, days_for_shipping_real=0.1) for n in range(50)]
    assert rows(policy_statistics(order_lines(spark, *lines)), "std_lead_time") == [
        (0,)
    ]


def test_stock_levels_round_half_to_even_after_scaling(spark):
    values = ("0.25D", "0.35D", "1.6500000000000001D")
    assert rows(spark.range(1), *map(to_tenths, values)) == [(0.2, 0.4, 1.6)]


def test_policy_is_sorted_by_reorder_point_descending(spark, awkward_dir):
    actual = rows(
        policy_queries.inventory_policy(spark, awkward_dir), "-rop", "category_name"
    )
    assert actual == sorted(actual)


def test_order_status_filters_differ_by_analysis(spark):
    statuses = ["COMPLETE", "PENDING", "CANCELED", "SUSPECTED_FRAUD", None]
    lines = order_lines(
        spark, *(line(order_status=s, order_item_quantity=1) for s in statuses)
    )
    assert filters.filter_valid_demand(lines).count() == 2
    assert filters.compute_delivery_lateness(lines).count() == 1
    assert rows(demand.get_top_categories(lines), "total_qty") == [(5,)]


def test_volatility_uses_population_stddev_for_units_and_sample_stddev_for_sales(spark):
    lines = order_lines(
        spark,
        line(order_item_quantity=10, sales=10),
        line(day=40, order_item_quantity=30, sales=30),
        line(category_name="One month"),
    )
    scores = rows(kpis.unit_volatility(lines), "category_name", "cv_score")
    assert sorted(scores) == [("Crates", 0.5), ("One month", 0)]
    assert rows(kpis.sales_volatility(lines)) == [("Crates", 0.7071)]


def test_zero_demand_day_is_included_in_policy_but_excluded_from_forecasts(spark):
    lines = make_order_history(spark, [(10, 1), (0, 1)])
    assert rows(inventory_policy(lines), "avg_daily_demand") == [(5,)]
    assert rows(demand.daily_demand(lines)) == [("Crates", day(0), 10)]


def test_null_delay_counts_as_on_time_delivery(spark):
    lines = (
        line(days_for_shipping_real=d, days_for_shipment_scheduled=3)
        for d in (5, 2, None)
    )
    assert rows(kpis.supply_reliability(order_lines(spark, *lines))) == [
        ("Road", 3, 0.5, 33.33)
    ]


def test_spike_trimming_iterates_until_convergence(spark):
    quantities = [1.0] * 40 + [8.0**power for power in range(1, 61)]
    series = make_df(
        spark, "category_name string, y double", [("Crates", y) for y in quantities]
    )
    assert rows(demand.trim_spikes(series)) == [("Crates", 100, 40, 60, 1, 0)]


@pytest.mark.parametrize(
    "scenario, expected",
    [
        (Scenario("99%", 2.0), (197.4, 160, 357.4, 203.8)),
        (Scenario("90%", 0.5), (31.4, 40, 71.4, -82.2)),
        (Scenario(), (73.6, 80, 153.6, 0)),
    ],
)
def test_scenario_scales_lead_time_mean_and_stddev(varied_policy, scenario, expected):
    columns = ("safety_stock_new", "cycle_stock_new", "rop_new", "rop_delta")
    assert_same_rows(
        rows(scenarios.apply_scenario(varied_policy, scenario), *columns), [expected]
    )


@pytest.mark.parametrize(
    "level, multiplier", [("97%", 1), ("95%", 0.45), ("95%", 2.05)]
)
def test_scenario_rejects_unsupported_parameters(level, multiplier):
    with pytest.raises(ValueError):
        Scenario(level, multiplier)


def test_empty_selection_has_null_percentage(varied_policy):
    empty_report = scenarios.scenario_report(varied_policy, Scenario(), categories=[])
    assert rows(scenarios.scenario_totals(empty_report)) == [(0, 0, 0, None)]


def test_reorder_point_is_nondecreasing_in_service_level_and_lead_time(
    spark, sample_dir
):
    settings = read_table(spark, sample_dir, "scenario_settings")
    grid = scenarios.scenario_grid(
        read_table(spark, sample_dir, "saved_policies"), settings
    )
    window = "(PARTITION BY site_id, category_name, {} ORDER BY {})"
    decrease_expr = f"rop_new < lag(rop_new) OVER {window}".format
    violations = grid.selectExpr(
        f"{decrease_expr('z', 'lt_multiplier')} OR {decrease_expr('lt_multiplier', 'z')}"
        " OR (z = 1.645 AND lt_multiplier = 1 AND rop_delta != 0) AS fault"
    )
    assert violations.filter("fault").isEmpty()


def test_blockwise_scenario_grid_matches_default(spark, awkward_dir, as_if_large):
    policies = read_table(spark, awkward_dir, "saved_policies")
    settings = scenarios.build_scenario_settings(spark)
    assert settings.count() == 93
    blockwise_grid = scenarios.scenario_grid(policies, settings, block_size=10)
    assert_same_rows(
        rows(blockwise_grid), rows(scenarios.scenario_grid(policies, settings))
    )


def assert_breaks_even(policies, result):
    policy_rows = rows(policies.fillna(0), "site_id", "rop", *POLICY_STATISTICS)
    actual = rows(result)
    assert len(actual) == 3 * len({site for site, *_ in policy_rows})
    for site, level, total_rop, multiplier in actual:
        site_policies, m = [
            row[1:] for row in policy_rows if row[0] == site
        ], multiplier
        assert total_rop == pytest.approx(sum(rop for rop, *_ in site_policies))
        if multiplier is None:
            m, total_rop = 1, 0
        required_stock = sum(
            d * days * m
            + SERVICE_LEVEL_Z[level] * math.sqrt(sd**2 * days * m + (d * sl * m) ** 2)
            for _, d, sd, days, sl in site_policies
        )
        assert required_stock == pytest.approx(total_rop, rel=1e-9)


def test_tolerable_delay_breaks_even_with_saved_reorder_points(spark, data_dir):
    result = saved_policies.tolerable_delay_multiplier(spark, data_dir)
    assert_breaks_even(read_table(spark, data_dir, "saved_policies"), result)


def test_tolerable_delay_handles_extreme_values_and_large_sites(spark):
    rng = random.Random(2)
    records = [
        (1, 5, 0, 0, 3, 1),
        (2, 0, 1, 1, 1, 1),
        (3, 1e9, 0, 1e-3, 1, None),
        (4, 1e-6, 1e4, 50, 9, 3),
        (5, 7, 2, 5, 0, 1),
        (5, 7, 0, 5, 2, 1),
        *((6, 30, 2, 1 + rng.random() / 100, 4, 1) for _ in range(5000)),
    ]
    columns = ", ".join(f"{name} double" for name in ("rop", *POLICY_STATISTICS))
    policies = make_df(spark, f"site_id bigint, {columns}", records)
    assert_breaks_even(policies, scenarios.tolerable_delay(policies))


def assert_optimal(allocation):
    actual = rows(
        allocation, "sigma", "unit_price", "z", "safety_stock", "service_level"
    )
    spent = sum(z * sigma * price for sigma, price, z, *_ in actual)
    assert spent == pytest.approx(
        sum(1.645 * s * price for s, price, *_ in actual), rel=1e-9
    )
    ratios = [math.erfc(z / math.sqrt(2)) / 2 / price for _, price, z, *_ in actual]
    for (sigma, _, z, stock, service_level), ratio in zip(actual, ratios):
        assert z == 0 or (z > 0 and math.isclose(ratio, max(ratios), rel_tol=1e-9))
        assert (stock, service_level) == pytest.approx((z * sigma, NormalDist().cdf(z)))


def test_budget_allocation_minimizes_expected_shortage(spark, data_dir):
    allocation = policy_queries.safety_stock_budget_allocation(spark, data_dir)
    inputs_sql = f"""
        SELECT category_name, combined_safety_stock / 1.645 AS sigma,
               avg(order_item_product_price) AS price
        FROM ({SAFETY_STOCK_UPLIFT}) JOIN {POLICY_LINES} USING (category_name)
        GROUP BY ALL HAVING sigma > 0 AND price > 0"""
    actual = rows(allocation, "category_name", "sigma", "unit_price")
    assert_same_rows(actual, run_duckdb(data_dir, inputs_sql).fetchall())
    assert_optimal(allocation)


@pytest.mark.parametrize(
    "risks", [[(3, 7)], [(1e9, 0.01), (1, 1e4), (5, 2)], [(1, 1e-9), (1, 1e6)]]
)
def test_budget_allocation_handles_single_price_and_extreme_price_ranges(spark, risks):
    assert_optimal(
        budget.allocate_budget(make_df(spark, "sigma double, unit_price double", risks))
    )
