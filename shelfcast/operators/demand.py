"""Demand series and volume totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from shelfcast.functions.columns import (
    all_not_null,
    expr_map,
    double,
    aliased_exprs,
    over,
    string_array_literal,
)
from shelfcast.functions.dates import format_month
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.filters import filter_dated_demand, filter_valid_demand
from shelfcast.operators.ranking import descending_order, get_top_n_rows
from shelfcast.schema import CATEGORY
from shelfcast.settings import SNAPSHOT_TOP_N

_HIERARCHY = ("department_name", "category_name", "product_name")
_SPIKE_TOLERANCE = "1e-9"


def aggregate_monthly_demand(
    lines: DataFrame, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Sum units and sales per key and ``order_month``, including groups for null keys and dates."""
    return (
        with_order_date(filter_valid_demand(lines))
        .groupBy(*keys, *aliased_exprs(order_month="trunc(order_date, 'month')"))
        .agg(
            *aliased_exprs(
                monthly_units="sum(order_item_quantity)", monthly_sales="sum(sales)"
            )
        )
        .withColumns(expr_map(order_month=format_month("order_month")))
    )


def aggregate_daily_totals(
    lines: DataFrame, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Aggregate demand lines into units ``y`` and ``line_count`` per key and date ``ds``."""
    return (
        filter_dated_demand(lines, keys)
        .groupBy(*keys, *aliased_exprs(ds="order_date"))
        .agg(
            *aliased_exprs(y="sum(double(order_item_quantity))", line_count="count(*)")
        )
    )


def daily_demand(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Return the forecast input: one ``(ds, y)`` row per key and day with positive demand."""
    return aggregate_daily_totals(lines, keys).filter("y > 0").drop("line_count")


def get_top_categories(
    lines: DataFrame, n: int = SNAPSHOT_TOP_N, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` categories by units ordered, including cancelled lines."""
    totals = (
        lines.filter(all_not_null(*within, "category_name", "order_item_quantity"))
        .groupBy(*within, "category_name")
        .agg(*aliased_exprs(total_qty="sum(order_item_quantity)"))
    )
    return get_top_n_rows(
        totals,
        descending_order("total_qty", "category_name"),
        n,
        "category_rank",
        within,
    )


def get_top_category_names(lines: DataFrame, n: int = SNAPSHOT_TOP_N) -> list[str]:
    """Return the category names from ``get_top_categories``, highest volume first."""
    return [
        row.category_name
        for row in get_top_categories(lines, n).orderBy("category_rank").take(n)
    ]


def get_category_demand(lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return daily demand for ``categories``, with the 1-based list position as ``category_rank``.

    The filter is pushed down to the scan, enabling data skipping on tables organized by category.
    """
    filtered_lines = lines.filter(col("category_name").isin(list(categories)))
    category_rank = array_position(
        lit(list(categories)).cast("array<string>"), col("category_name")
    )
    return daily_demand(filtered_lines).withColumn(
        "category_rank", category_rank.cast("int")
    )


def get_top_category_demand(lines: DataFrame, n: int = SNAPSHOT_TOP_N) -> DataFrame:
    """Return daily demand for the top ``n`` categories, with their ``category_rank``."""
    return get_category_demand(lines, get_top_category_names(lines, n))


def demand_rollup(lines: DataFrame) -> DataFrame:
    """Roll up demand by product, category, department and grand total, identified by ``level``.

    Lines are shuffled once, by order ID. At each level, an order's first line in each group is
    flagged, which makes distinct order counts additive.
    """
    levels = ("product", "category", "department", "total")
    # Null order IDs are excluded from order counts and salted with the partition ID to avoid skew.
    order_window = over(["order_id", "origin"], ", ".join(_HIERARCHY))
    first_line_flags = {}
    for rollup_depth, level in enumerate(levels):
        group_key = f"struct({', '.join(['order_id', *_HIERARCHY[: len(_HIERARCHY) - rollup_depth]])})"
        first_line_flags[f"in_{level}"] = (
            f"order_id IS NOT NULL AND NOT {group_key} <=> lag({group_key}) {order_window}"
        )
    product_totals = (
        filter_valid_demand(lines)
        .withColumns(expr_map(origin="if(order_id IS NULL, spark_partition_id(), 0)"))
        .withColumns(expr_map(**first_line_flags))
        .groupBy(*_HIERARCHY)
        .agg(
            *aliased_exprs(
                lines="count(*)", units="sum(order_item_quantity)", sales="sum(sales)"
            ),
            *aliased_exprs(**{name: f"count_if({name})" for name in first_line_flags}),
        )
    )
    # A rollup of empty input has no grand total row, so union in a zero-count placeholder.
    placeholder_row = lines.sparkSession.sql("SELECT 0L AS lines, 0L AS in_total")
    level_subscript = "[bit_count(grouping_id())]"
    return (
        product_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*_HIERARCHY)
        .agg(
            *aliased_exprs(
                level=string_array_literal(levels) + level_subscript,
                line_count="sum(lines)",
                order_count=f"array({', '.join(f'sum({name})' for name in first_line_flags)}){level_subscript}",
                units="sum(units)",
                total_sales="sum(sales)",
            )
        )
        .filter("line_count > 0 OR level = 'total'")
        .selectExpr(
            "level", *_HIERARCHY, "line_count", "order_count", "units", "total_sales"
        )
    )


def trim_spikes(
    series: DataFrame, keys: Sequence[str] = CATEGORY, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute daily demand statistics after iteratively removing high outliers (sigma clipping).

    ``rounds`` counts the iterations that removed a day. Each iteration keeps the lowest-demand days,
    so one cumulative window gives the statistics for every possible cutoff. A fold in descending
    order of demand then runs all iterations without another shuffle. The folded array has one
    entry per day, so its size is bounded by the date range of the series.
    """
    cumulative_window = over(keys, "y")
    cumulative_stats = series.withColumns(
        expr_map(
            kept_days=f"count(*) {cumulative_window}",
            mean=f"avg(y) {cumulative_window}",
            deviation=f"coalesce(stddev_samp(y) {cumulative_window}, 0D)",
        )
    )
    upper_bound_expr = (
        f"mean + {double(num_stddevs)} * deviation + {_SPIKE_TOLERANCE} AS ceiling"
    )
    stats_struct = f"struct(y, kept_days, mean, deviation, {upper_bound_expr})"
    sigma_clip_expr = """aggregate(
        days,
        named_struct('largest', days[0], 'passes', 0),
        (kept, day) -> if(
            kept.largest.y > kept.largest.ceiling AND day.y <= kept.largest.ceiling,
            named_struct('largest', day, 'passes', kept.passes + 1),
            kept
        )
    )"""
    return (
        cumulative_stats.groupBy(*keys)
        .agg(
            *aliased_exprs(
                series_days="count(*)",
                days=f"sort_array(collect_list({stats_struct}), false)",
            )
        )
        .withColumns(expr_map(kept=sigma_clip_expr))
        .selectExpr(
            *keys,
            "series_days",
            "kept.largest.kept_days",
            "kept.passes AS rounds",
            "kept.largest.mean AS avg_daily_demand",
            "kept.largest.deviation AS std_daily_demand",
        )
    )
