"""Category segmentation by replenishment strategy and profitability."""

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, double, aliased_exprs
from shelfcast.functions.moments import Moments
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.filters import (
    IS_POLICY_INPUT,
    IS_DATED_DEMAND,
    IS_DELIVERED,
    IS_LATE,
)
from shelfcast.operators.kpis import PROFITABILITY, SALES_CV
from shelfcast.operators.policy import DAILY_DEMAND, LEAD_TIME
from shelfcast.operators.policy_views import with_high_risk_flag
from shelfcast.operators.ranking import exact_medians
from shelfcast.settings import BUFFER_STOCK_CV
from shelfcast.sources.scratch import materialize

# Floating-point sums are order-dependent, so segmentation ignores differences this small.
_TOLERANCE = 1e-9
_IS_UNPROFITABLE = f"avg_profit <= {double(_TOLERANCE)}"
_PROFIT = Moments("profit")
_LATENESS = Moments("lateness")


def with_strategy(
    volatility: DataFrame, threshold: float = BUFFER_STOCK_CV
) -> DataFrame:
    """Add ``strategy``: buffer stock where ``cv`` exceeds the threshold, else just in time."""
    strategy = f"""CASE
        WHEN cv > {double(threshold)} THEN 'buffer_stock'
        WHEN cv IS NOT NULL THEN 'just_in_time'
    END"""
    return volatility.withColumns(expr_map(strategy=strategy))


def with_quadrant(health: DataFrame) -> DataFrame:
    """Add ``quadrant`` based on whether ``total_sales`` and ``avg_profit`` exceed their medians."""
    health = materialize(health)
    medians = exact_medians(health, ["total_sales", "avg_profit"])
    high_sales, high_profit = (
        _above_median_expr(metric, median) for metric, median in medians.items()
    )
    quadrant = f"""CASE
        WHEN total_sales IS NULL OR avg_profit IS NULL THEN NULL
        WHEN {high_sales} AND {high_profit} THEN 'core'
        WHEN {high_sales} THEN 'volume_trap'
        WHEN {high_profit} THEN 'niche'
        ELSE 'rationalize'
    END"""
    return health.withColumns(expr_map(quadrant=quadrant))


def rationalization_candidates(lines: DataFrame) -> DataFrame:
    """Find categories and products with zero or negative mean profit in a single scan."""
    return (
        lines.selectExpr(
            "stack(2, 'category', category_name, 'product', product_name) AS (level, name)",
            "sales",
            "order_profit_per_order",
        )
        .filter("name IS NOT NULL")
        .groupBy("level", "name")
        .agg(*aliased_exprs(**PROFITABILITY))
        .filter(_IS_UNPROFITABLE)
        .withColumns(
            expr_map(
                avg_profit=f"if(avg_profit < -{double(_TOLERANCE)}, avg_profit, 0D)"
            )
        )
    )


def category_scorecard(lines: DataFrame) -> DataFrame:
    """Compute profitability, volatility, inventory policy and late-delivery rate per category.

    The recommended ``action`` is to free capital for unprofitable categories and to add safety
    stock for those with volatile demand and a high margin.
    """
    action = f"""CASE
        WHEN {_IS_UNPROFITABLE} THEN 'free_capital'
        WHEN strategy = 'buffer_stock' AND quadrant IN ('core', 'niche') THEN 'add_safety_stock'
        ELSE 'keep'
    END"""
    return with_high_risk_flag(
        with_strategy(with_quadrant(_compute_category_metrics(lines)))
    ).selectExpr(
        "category_name",
        "total_sales",
        "avg_profit",
        "quadrant",
        "cv",
        "strategy",
        "safety_stock",
        "rop",
        "high_risk",
        "late_rate_pct",
        f"{action} AS action",
    )


def _compute_category_metrics(lines: DataFrame) -> DataFrame:
    """Compute all scorecard metrics in a single scan, rolling up by day, month and category.

    Each metric applies its own filter to the order lines.
    """
    daily = (
        with_order_date(lines.filter("category_name IS NOT NULL"))
        .groupBy("category_name", "order_date")
        .agg(
            *aliased_exprs(
                sales="sum(sales)",
                demand_sales=f"sum(sales) FILTER (WHERE {IS_DATED_DEMAND})",
                units=f"sum(order_item_quantity) FILTER (WHERE {IS_POLICY_INPUT})",
                **_PROFIT.of("order_profit_per_order"),
                **_LATENESS.of(f"if({IS_DELIVERED}, int({IS_LATE}), NULL)"),
                **LEAD_TIME.of(f"if({IS_POLICY_INPUT}, days_for_shipping_real, NULL)"),
            )
        )
    )
    rollups = {
        "sales": "sum(sales)",
        **_PROFIT.merged(),
        **_LATENESS.merged(),
        **LEAD_TIME.merged(),
    }
    monthly = daily.groupBy(
        "category_name", *aliased_exprs(month="trunc(order_date, 'month')")
    ).agg(
        *aliased_exprs(
            monthly_sales="sum(demand_sales)",
            **DAILY_DEMAND.of("if(order_date IS NULL, NULL, units)"),
            **rollups,
        )
    )
    formula = StockFormula(
        DAILY_DEMAND.mean, DAILY_DEMAND.deviation, LEAD_TIME.mean, LEAD_TIME.deviation
    )
    return (
        monthly.groupBy("category_name")
        .agg(*aliased_exprs(cv=SALES_CV, **DAILY_DEMAND.merged(), **rollups))
        .select(
            "category_name",
            "cv",
            *aliased_exprs(
                total_sales="sales",
                avg_profit=_PROFIT.mean,
                late_rate_pct=f"100 * {_LATENESS.mean}",
                **formula.levels(),
            ),
        )
    )


def _above_median_expr(metric: str, median: float | None) -> str:
    if median is None:
        return "false"
    return f"{metric} > {double(median + _TOLERANCE * abs(median))}"
