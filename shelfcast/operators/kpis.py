"""Risk indicators: demand volatility, delivery reliability and profitability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfcast.functions.columns import all_not_null, expr_map, aliased_exprs
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.demand import aggregate_monthly_demand
from shelfcast.operators.filters import IS_DATED_DEMAND, compute_delivery_lateness
from shelfcast.operators.ranking import descending_order, get_top_n_rows
from shelfcast.schema import CATEGORY
from shelfcast.settings import REPORT_TOP_N

SALES_CV = "if(avg(monthly_sales) > 0, round(stddev_samp(monthly_sales) / avg(monthly_sales), 4), NULL)"
PROFITABILITY = {
    "total_sales": "sum(sales)",
    "avg_profit": "avg(order_profit_per_order)",
}
_LATENESS = {"total_orders": "count(*)", "late_orders": "count_if(is_late)"}
_LATE_PCT = "100 * count_if(is_late) / count(*)"


def unit_volatility(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Compute the mean, population stddev and coefficient of variation of monthly units.

    Months without order lines are excluded, so a key with sales in only one month scores 0.
    """
    return (
        aggregate_monthly_demand(lines, keys)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                mean="avg(monthly_units)", deviation="stddev_pop(monthly_units)"
            )
        )
        .filter("mean > 0")
        .selectExpr(
            *keys,
            "round(mean, 2) AS avg_demand",
            "round(deviation, 2) AS volatility_std",
            "round(deviation / mean, 4) AS cv_score",
        )
    )


def sales_volatility(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Compute the sample coefficient of variation (``cv``) of monthly sales.

    Keys with fewer than two months of data are excluded.
    """
    return (
        aggregate_monthly_demand(lines.filter(IS_DATED_DEMAND), keys)
        .groupBy(*keys)
        .agg(*aliased_exprs(cv=SALES_CV))
        .filter("cv IS NOT NULL")
    )


def get_most_volatile_categories(lines: DataFrame, n: int = REPORT_TOP_N) -> DataFrame:
    """Return the top ``n`` categories by ``sales_volatility``, with their ``cv_rank``."""
    return get_top_n_rows(
        sales_volatility(lines), descending_order("cv", "category_name"), n, "cv_rank"
    )


def supply_reliability(lines: DataFrame) -> DataFrame:
    """Compute the mean signed delay and late rate of delivered lines per shipping mode.

    Lines with a null shipping mode form their own group.
    """
    return (
        compute_delivery_lateness(lines)
        .groupBy("shipping_mode")
        .agg(
            *aliased_exprs(
                total_orders="count(*)",
                avg_days_late="round(avg(days_late), 2)",
                late_delivery_rate_pct=f"round({_LATE_PCT}, 2)",
            )
        )
    )


def late_delivery_rate(lines: DataFrame) -> DataFrame:
    """Compute delivered and late line counts and the late rate per non-null shipping mode."""
    return (
        compute_delivery_lateness(lines.filter("shipping_mode IS NOT NULL"))
        .groupBy("shipping_mode")
        .agg(*aliased_exprs(**_LATENESS, late_rate_pct=f"round({_LATE_PCT}, 2)"))
    )


def sliding_late_delivery_rate(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute the late delivery rate per shipping mode in sliding windows starting each Monday."""
    delivered = with_order_date(
        compute_delivery_lateness(lines.filter("shipping_mode IS NOT NULL"))
    )
    # Windows are aligned to 1970-01-01, a Thursday, so offset by four days to start on Monday.
    window = F.window(
        expr("cast(order_date AS TIMESTAMP_NTZ)"),
        f"{7 * weeks} days",
        "7 days",
        "4 days",
    )
    return (
        delivered.groupBy("shipping_mode", window)
        .agg(*aliased_exprs(**_LATENESS, late_rate_pct=_LATE_PCT))
        .withColumns(expr_map(window="date(window.start)"))
        .withColumnRenamed("window", "window_start")
    )


def inventory_health(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Compute total sales and mean profit per key, regardless of order status."""
    return (
        lines.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*aliased_exprs(**PROFITABILITY))
    )
