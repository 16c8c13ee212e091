"""Test query boundary conditions against hand-calculated expected results."""

from datetime import datetime, time

import pytest

from shelfcast.queries.catalog import QUERIES
from tests.awkward_data import write_tables
from tests.support import assert_same_rows, day, line, rows


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            rows(QUERIES[query](spark, write_tables(tmp_path, tables))), expected
        )

    return assert_query_result


def order_timestamp(day_offset, second=0):
    """Return the order timestamp that ``line`` uses for the given day, plus ``second`` seconds."""
    return datetime.combine(day(day_offset), time(9, 30, second))


def count(count_id, counted_at, on_hand, category="Crates"):
    return count_id, 1, category, counted_at, counted_at, on_hand


def policy(category="Crates", **metrics):
    return {"site_id": 1, "category_name": category, **metrics}


def forecast(day_offset, yhat, yhat_upper):
    prediction = {"yhat": yhat, "yhat_lower": 0, "yhat_upper": yhat_upper}
    return {"site_id": 1, "category": "Crates", "ds": day(day_offset), **prediction}


def make_sale_line(day_offset, quantity=10, lead_time=3, **overrides):
    return line(
        day_offset,
        order_item_quantity=quantity,
        days_for_shipping_real=lead_time,
        **overrides
    )


def test_stockout_exposure_uses_latest_count_at_or_before_order_time(expect):
    counts = [
        count(1, order_timestamp(0), 0),
        count(2, order_timestamp(1, second=1), 5),
    ]
    counts += [count(4, order_timestamp(3), -1), count(3, order_timestamp(3), 7)]
    lines = [line(day=day_offset) for day_offset in range(-1, 4)]
    expected = [(1, "Crates", 4, 3, 30, 150)]
    expect("stockout_exposure", expected, stock_counts=counts, order_lines=lines)


def test_projected_stockout_occurs_when_cumulative_demand_reaches_on_hand(expect):
    forecasts = [
        forecast(0, 99, 99),
        forecast(1, 4, 10),
        forecast(2, -3, 1),
        forecast(3, 6, 8),
    ]
    expect(
        "projected_stockout",
        [(1, "Crates", order_timestamp(0), 10, 3, day(3), day(1))],
        stock_counts=[count(1, order_timestamp(0), 10)],
        saved_forecasts=forecasts,
    )


def test_reorder_point_threshold_is_inclusive_and_safety_stock_is_exclusive(expect):
    on_hand = {"on": 10, "over": 10.5, "on safety": 4, "short": -1}
    expect(
        "reorder_triggers",
        [
            (1, "on", order_timestamp(0), 10, 10, 0, False),
            (1, "on safety", order_timestamp(0), 4, 10, 6, False),
            (1, "short", order_timestamp(0), -1, 10, 11, True),
        ],
        stock_counts=[
            count(n, order_timestamp(0), on_hand[name], name)
            for n, name in enumerate(on_hand)
        ],
        saved_policies=[policy(name, rop=10, safety_stock=4) for name in on_hand],
    )


def test_turnover_window_includes_first_count_and_excludes_last(expect):
    counts = [
        count(1, order_timestamp(0), 7),
        count(2, order_timestamp(0), 20),
        count(3, order_timestamp(1), -5),
        count(4, order_timestamp(4), 99),
    ]
    counts += [
        count(5, order_timestamp(0), 0, "Idle"),
        count(6, order_timestamp(2), 8, "Idle"),
        count(7, order_timestamp(0), 1, "Once"),
    ]
    expect(
        "inventory_turnover",
        [(1, "Crates", 4, 5, 20, 365, 1, 10), (1, "Idle", 2, 0, 0, None, None, None)],
        stock_counts=counts,
        order_lines=[
            line(day_offset, order_item_product_price=2) for day_offset in (-1, 0, 3, 4)
        ],
    )


def test_backtest_includes_only_trials_ending_on_or_before_last_order_date(expect):
    training_lines = [make_sale_line(0, lead_time=2), make_sale_line(1, lead_time=2)]
    trial_lines = [
        make_sale_line(366, 10, 1.5),
        make_sale_line(367, 10, 2),
        make_sale_line(368, 10, 2),
        make_sale_line(369, 11, 0),
    ]
    expected = [("Crates", 20, 3, 2, 200 / 3, 21)]
    expect("service_level_backtest", expected, order_lines=training_lines + trial_lines)


def test_rolling_policy_history_uses_twelve_month_window(expect):
    expect(
        "rolling_policy_history",
        [
            ("Crates", "2024-01", 10, 4, 0, 40, None),
            ("Crates", "2024-12", 15, 4, 23.3, 83.3, 43.3),
            ("Crates", "2025-01", 20, 4, 0, 80, -3.3),
        ],
        order_lines=[
            make_sale_line(0, 10, 4),
            make_sale_line(340, 20, 4),
            make_sale_line(366, 20, 4),
        ],
    )


def test_zero_fill_extends_to_last_order_date_across_all_products(expect):
    expect(
        "zero_filled_policy",
        [("Early", 4, 1, 2, 4, 13.2, 8, 21.2), ("Late", 1, 1, 5, 0, 0, 20, 20)],
        order_lines=[
            make_sale_line(0, 8, 4, product_name="Early"),
            make_sale_line(3, 5, 4, product_name="Late"),
        ],
    )


def test_candidate_shipping_mode_requires_at_least_thirty_order_lines(expect):
    lines = [make_sale_line(0, 1, 2), make_sale_line(0, 1, 4)] * 15 + [
        make_sale_line(0, 1, 3, shipping_mode="Air")
    ] * 29
    expect(
        "modal_shift_savings",
        [("Crates", 69.8, 1, "Road", 98.7, -28.9)],
        order_lines=lines,
    )


def test_scheduled_lead_time_underestimates_reorder_point(expect):
    lines = [
        make_sale_line(n, 10, actual_days, days_for_shipment_scheduled=2)
        for n, actual_days in enumerate((3, 5))
    ]
    lines.append(make_sale_line(2, 99, days_for_shipment_scheduled=None))
    expect(
        "scheduled_lead_time_gap",
        [("Crates", "Road", 4, 2, 63.3, 20, 43.3)],
        order_lines=lines,
    )


def test_policy_drift_classifies_each_change_type(expect):
    saved_reorder_points = {"same": 30, "raised": 29.5, "lowered": 31, "dropped": 5}
    expect(
        "policy_drift",
        [
            (1, "same", 30, 30, 0, "same"),
            (1, "raised", 29.5, 30, 0.5, "raised"),
            (1, "lowered", 31, 30, -1, "lowered"),
            (1, "dropped", 5, None, None, "dropped"),
            (1, "new", None, 30, None, "new"),
        ],
        saved_policies=[
            policy(name, rop=rop) for name, rop in saved_reorder_points.items()
        ],
        order_lines=[
            line(category_name=name) for name in ("same", "raised", "lowered", "new")
        ],
    )


def test_health_quadrants_and_scorecard_classify_median_as_low(expect):
    category_metrics = [
        ("Core", 5, 5),
        ("Trap", 40, -1),
        ("Median", 30, 3),
        ("Niche", 20, 4),
        ("Low", 10, 2),
    ]
    lines = [
        line(category_name=name, sales=sales, order_profit_per_order=profit)
        for name, sales, profit in category_metrics
    ]
    lines.append(make_sale_line(40, lead_time=5, category_name="Core", sales=45))
    quadrants = [
        ("Core", 50, 5, "core"),
        ("Trap", 40, -1, "volume_trap"),
        ("Median", 30, 3, "rationalize"),
        ("Niche", 20, 4, "niche"),
        ("Low", 10, 2, "rationalize"),
    ]
    expect("health_quadrants", quadrants, order_lines=lines)

    single_line_metrics = (None, None, 0, 30, False, 0)
    scorecard = [
        (
            *quadrants[0],
            1.1314,
            "buffer_stock",
            23.3,
            63.3,
            False,
            50,
            "add_safety_stock",
        ),
        (*quadrants[1], *single_line_metrics, "free_capital"),
        *((*row, *single_line_metrics, "keep") for row in quadrants[2:]),
    ]
    expect("category_scorecard", scorecard, order_lines=lines)


def test_demand_rollup_counts_distinct_orders_per_group(expect):
    order_items = [
        (1, "A", "a1"),
        (1, "A", "a1"),
        (1, "A", "a2"),
        (1, None, None),
        (2, "A", "a2"),
    ]
    order_items += [(None, "A", "a1")]
    expect(
        "demand_rollup",
        [
            ("product", "D", "A", "a1", 3, 1, 30, 150),
            ("product", "D", "A", "a2", 2, 2, 20, 100),
            ("product", "D", None, None, 1, 1, 10, 50),
            ("category", "D", "A", None, 5, 2, 50, 250),
            ("category", "D", None, None, 1, 1, 10, 50),
            ("department", "D", None, None, 6, 2, 60, 300),
            ("total", None, None, None, 6, 2, 60, 300),
        ],
        order_lines=[
            line(
                order_id=order_id,
                department_name="D",
                category_name=category,
                product_name=product,
            )
            for order_id, category, product in order_items
        ],
    )


def test_short_series_forecast_smooths_demand_sizes_and_intervals(expect):
    expect(
        "short_series_forecast",
        [
            ("Small crate", 3, day(6), 10.9, 2.2, 109 / 22, 90 * 109 / 22),
            ("Once", 1, day(1), 4, None, None, None),
        ],
        order_lines=[
            make_sale_line(0),
            make_sale_line(2, 20),
            make_sale_line(4, 0),
            make_sale_line(6),
            make_sale_line(1, 4, product_name="Once"),
        ],
    )


@pytest.mark.parametrize(
    "query, figures",
    [
        ("forecast_summary", (day(0), 31, 1, 3, 2, 122 / 31)),
        ("peak_risk_date", (day(10), 32)),
        ("saved_forecast_accuracy", (2, 2.5, -2.5, 50, 1)),
        ("forecast_reorder_points", (1, 9.9, 4, 13.9, 50)),
    ],
)
def test_forecast_queries_handle_date_gaps_and_tied_peaks(expect, query, figures):
    future_forecasts = [forecast(2 * n, 1, 32 if n == 5 else 2) for n in range(1, 31)]
    expect(
        query,
        [(1, "Crates", *figures)],
        saved_forecasts=[
            forecast(0, 999, 999),
            *future_forecasts,
            forecast(62, 32, 32),
        ],
        saved_actuals=[(1, day(0), 5, "Crates")],
        saved_policies=[policy(std_daily_demand=3, avg_lead_time=4, rop=50)],
        order_lines=[
            make_sale_line(0, 7),
            make_sale_line(2, 2),
            make_sale_line(4, 5),
            make_sale_line(6, 0),
        ],
    )
