"""Inventory policy analysis: sensitivity, drift over time and backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.columns import all_not_null, expr_map, aliased_exprs, over
from shelfcast.functions.dates import date_literal, format_month
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.filters import filter_policy_input
from shelfcast.operators.policy import (
    DAILY_DEMAND,
    LEAD_TIME,
    inventory_policy,
    lead_time_statistics,
    policy_statistics,
    merge_daily_statistics,
    aggregate_by_day,
    with_stock_levels,
)
from shelfcast.schema import CATEGORY, PRODUCT, SITE_CATEGORY
from shelfcast.sources.scratch import materialize

_CATEGORY_MODE = ("category_name", "shipping_mode")
_MOMENTS_STOCK_FORMULA = StockFormula(
    DAILY_DEMAND.mean, DAILY_DEMAND.deviation, LEAD_TIME.mean, LEAD_TIME.deviation
)


def safety_stock_uplift(
    statistics: DataFrame, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Compute the additional safety stock due to lead-time variability, without rounding."""
    combined = StockFormula()
    simple = StockFormula(lead_time_deviation="0D")
    return (
        statistics.selectExpr(
            *keys,
            f"{simple.z} * {simple.sigma} AS simple_safety_stock",
            f"{combined.z} * {combined.sigma} AS combined_safety_stock",
        )
        .withColumns(
            expr_map(uplift_units="combined_safety_stock - simple_safety_stock")
        )
        .withColumns(
            expr_map(uplift_pct="try_divide(100 * uplift_units, simple_safety_stock)")
        )
    )


def scheduled_lead_time_gap(
    lines: DataFrame, keys: Sequence[str] = _CATEGORY_MODE
) -> DataFrame:
    """Compare reorder points for actual and scheduled lead times; a positive gap is a shortfall."""
    statistics = policy_statistics(
        lines.filter(all_not_null("days_for_shipment_scheduled")),
        keys,
        extra_measures={"scheduled_days": "days_for_shipment_scheduled"},
    )
    scheduled = StockFormula(
        lead_time="avg_scheduled_days", lead_time_deviation="std_scheduled_days"
    )
    return statistics.selectExpr(
        *keys,
        "avg_lead_time AS avg_real_days",
        "avg_scheduled_days",
        f"{StockFormula().reorder_point} AS rop_real",
        f"{scheduled.reorder_point} AS rop_scheduled",
    ).withColumns(expr_map(rop_gap="round(rop_real - rop_scheduled, 1)"))


def modal_shift_savings(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Compute the safety stock saved by moving all demand in a category to its best shipping mode.

    Only modes with at least ``min_lines`` observed lead times in that category are considered.
    """
    current_policy = inventory_policy(lines).selectExpr(
        "category_name",
        "avg_daily_demand",
        "std_daily_demand",
        "safety_stock AS current_safety_stock",
    )
    candidates = lead_time_statistics(lines, _CATEGORY_MODE).filter(
        f"line_count >= {min_lines:d}"
    )
    candidate_struct = (
        f"struct({StockFormula().safety_stock} AS safety_stock, shipping_mode)"
    )
    return (
        current_policy.join(candidates, "category_name")
        .groupBy("category_name", "current_safety_stock")
        .agg(
            *aliased_exprs(candidate_modes="count(*)", best=f"min({candidate_struct})")
        )
        .selectExpr(
            "category_name",
            "current_safety_stock",
            "candidate_modes",
            "best.shipping_mode AS best_mode",
            "best.safety_stock AS best_safety_stock",
            "round(current_safety_stock - best.safety_stock, 1) AS saving_units",
        )
    )


def zero_filled_policy(lines: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """Compute the policy treating days without orders as zero demand, which suits slow movers.

    Each key's date range runs from its first order to the latest order across all keys. The
    statistics are adjusted arithmetically, without generating rows for zero-demand days.
    """
    totals = materialize(
        aggregate_by_day(_dated_policy_input(lines, keys), keys)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                first_day="min(order_date)",
                last_day="max(order_date)",
                order_days="count(*)",
                **DAILY_DEMAND.of("units"),
                **LEAD_TIME.merged(),
            )
        )
    )
    return (
        totals.withColumn("calendar_end", totals.selectExpr("max(last_day)").scalar())
        .withColumns(expr_map(calendar_days="datediff(calendar_end, first_day) + 1L"))
        .withColumns(expr_map(**DAILY_DEMAND.padded_with_zeros("calendar_days")))
        .select(
            *keys,
            "calendar_days",
            "order_days",
            *aliased_exprs(
                avg_daily_demand=DAILY_DEMAND.mean,
                std_daily_demand=DAILY_DEMAND.deviation,
                **_MOMENTS_STOCK_FORMULA.levels(),
            ),
        )
    )


def rolling_policy_history(
    lines: DataFrame, keys: Sequence[str] = CATEGORY, months: int = 12
) -> DataFrame:
    """Compute the policy for each month with orders over a trailing window of ``months`` months."""
    monthly_stats = (
        aggregate_by_day(_dated_policy_input(lines, keys), keys)
        .groupBy(*keys, *aliased_exprs(month="trunc(order_date, 'month')"))
        .agg(*aliased_exprs(**DAILY_DEMAND.of("units"), **LEAD_TIME.merged()))
    )
    window = over(
        keys, "12 * year(month) + month(month)", f"RANGE {months - 1:d} PRECEDING"
    )
    return (
        monthly_stats.withColumns(
            expr_map(**DAILY_DEMAND.merged(window), **LEAD_TIME.merged(window))
        )
        .select(
            *keys,
            *aliased_exprs(
                order_month=format_month("month"),
                avg_daily_demand=DAILY_DEMAND.mean,
                avg_lead_time=LEAD_TIME.mean,
                safety_stock=_MOMENTS_STOCK_FORMULA.safety_stock,
                rop=_MOMENTS_STOCK_FORMULA.reorder_point,
            ),
        )
        .withColumns(
            expr_map(rop_change=f"round(rop - lag(rop) {over(keys, 'order_month')}, 1)")
        )
    )


def policy_drift(
    saved_policy: DataFrame, new_policy: DataFrame, keys: Sequence[str] = SITE_CATEGORY
) -> DataFrame:
    """Compare reorder points between a saved policy and a newly computed one."""
    drift_expr = """CASE
        WHEN saved_rop IS NULL THEN 'new'
        WHEN fresh_rop IS NULL THEN 'dropped'
        WHEN rop_change > 0 THEN 'raised'
        WHEN rop_change < 0 THEN 'lowered'
        ELSE 'same'
    END"""
    return (
        saved_policy.selectExpr(*keys, "rop AS saved_rop")
        .join(new_policy.selectExpr(*keys, "rop AS fresh_rop"), list(keys), "full")
        .withColumns(expr_map(rop_change="round(fresh_rop - saved_rop, 2)"))
        .withColumns(expr_map(drift=drift_expr))
    )


def service_level_backtest(
    lines: DataFrame, split_date: date, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Measure how often reorder points fitted before ``split_date`` cover later lead-time demand.

    Each order line in the test period is one trial spanning its actual lead time. Trials that
    extend past the table's last order date are excluded because their demand is incomplete.
    """
    in_test_period = f"order_date >= {date_literal(split_date)}"
    windowed_lines = _dated_policy_input(lines, keys).withColumns(
        expr_map(
            window_days=f"if({in_test_period}, ceil(days_for_shipping_real), NULL)"
        )
    )
    daily_stats = materialize(aggregate_by_day(windowed_lines, [*keys, "window_days"]))
    policy = with_stock_levels(
        merge_daily_statistics(daily_stats.filter(f"NOT {in_test_period}"), keys)
    )
    holdout_stats = daily_stats.filter(in_test_period).withColumn(
        "last_day", daily_stats.selectExpr("max(order_date)").scalar()
    )
    return (
        _lead_time_demand(holdout_stats, keys)
        .join(policy.select(*keys, "rop"), list(keys))
        .groupBy(*keys, "rop")
        .agg(
            *aliased_exprs(
                trials="sum(trials)",
                covered="sum(if(demand <= rop, trials, 0))",
                achieved_pct="100 * sum(if(demand <= rop, trials, 0)) / sum(trials)",
                worst_demand="max(demand)",
            )
        )
    )


def _lead_time_demand(daily_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute demand per complete window by differencing the running total at its endpoints."""
    endpoints = daily_stats.selectExpr(
        *keys,
        "order_date",
        "window_days",
        f"{LEAD_TIME.count} AS trials",
        "window_days <= datediff(last_day, order_date) AS is_complete",
        "stack(2, 0D, units, double(window_days), 0D) AS (days_later, units)",
    )
    running_total = f"sum(units) {over(keys, 'unix_date(order_date) + days_later')}"
    return (
        endpoints.withColumns(expr_map(running_total=running_total))
        .filter("is_complete")
        .groupBy(*keys, "order_date", "window_days", "trials")
        .agg(*aliased_exprs(demand="round(max(running_total) - min(running_total), 8)"))
    )


def _dated_policy_input(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_policy_input(lines, keys).filter("order_date IS NOT NULL")
