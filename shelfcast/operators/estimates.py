"""Approximate aggregations over order lines, using fixed-size sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.columns import all_not_null, expr_map, double, aliased_exprs
from shelfcast.functions.dates import format_month, parse_order_day
from shelfcast.operators.filters import IS_DELIVERED, filter_dated_demand
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


def estimate_lead_time_percentiles(
    lines: DataFrame,
    keys: Sequence[str] = ("category_name", "shipping_mode"),
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate lead-time percentiles ``p<n>`` for delivered lines, with rank error 1/accuracy."""
    quantiles = ", ".join(double(percentile / 100) for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx(days_for_shipping_real, array({quantiles}), {accuracy:d})"
    )
    percentile_columns = (
        f"estimates[{index}] AS p{value}" for index, value in enumerate(percentiles)
    )
    return (
        lines.filter(
            f"{IS_DELIVERED} AND {all_not_null(*keys, 'days_for_shipping_real')}"
        )
        .groupBy(*keys)
        .agg(*aliased_exprs(line_count="count(*)", estimates=percentiles_expr))
        .selectExpr(*keys, "line_count", *percentile_columns)
    )


def estimate_distinct_orders(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct orders and products per market and month, and per market (null month).

    Theta sketches keep the smallest ``2**sketch_bits`` hashes. Counts are exact up to that size,
    with about 0.8% relative error beyond it at the default setting, and are unaffected by row order
    or duplicates. Market totals are unions of the monthly sketches.
    """

    def build_sketch_expr(column: str) -> str:
        # Hash the values first because sketches ignore empty strings.
        return f"theta_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {sketch_bits:d})"

    def build_estimate_expr(sketch_column: str) -> str:
        return (
            f"theta_sketch_estimate(theta_union_agg({sketch_column}, {sketch_bits:d}))"
        )

    monthly_sketches = (
        filter_dated_demand(lines, ["market"])
        .groupBy("market", *aliased_exprs(month="trunc(order_date, 'month')"))
        .agg(
            *aliased_exprs(
                lines="count(*)",
                orders=build_sketch_expr("order_id"),
                products=build_sketch_expr("product_name"),
            )
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"explode(array({format_month('month')}, NULL)) AS order_month"
        )
        .groupBy("market", "order_month")
        .agg(
            *aliased_exprs(
                line_count="sum(lines)",
                order_estimate=build_estimate_expr("orders"),
                product_estimate=build_estimate_expr("products"),
            )
        )
    )


def find_heavy_hitter_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of their market's units, across all statuses.

    Partial aggregation already reduces the lines to one total per product, so the totals are exact.
    """
    valid_lines = lines.filter(
        all_not_null("market", "product_name", "order_item_quantity")
    )
    product_totals = materialize(
        valid_lines.groupBy("market", "product_name").agg(
            *aliased_exprs(estimated_units="sum(order_item_quantity)")
        )
    )
    market_totals = product_totals.groupBy("market").agg(
        *aliased_exprs(market_units="sum(estimated_units)")
    )
    market_totals = materialize(market_totals)
    # Allow for floating-point error so that summation order cannot exclude a product at the threshold.
    is_heavy_hitter = (
        f"estimated_units >= {double(min_share * (1 - 1e-9))} * market_units"
    )
    return join_lookup(product_totals, market_totals, ["market"]).filter(
        f"market_units > 0 AND {is_heavy_hitter}"
    )


def estimate_date_range(
    lines: DataFrame, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the date range by parsing only a random sample of the non-null order timestamps."""
    sampled_date_expr = (
        f"if(is_sampled, {parse_order_day('order_date_dateorders')}, NULL)"
    )
    return (
        lines.filter(all_not_null("order_date_dateorders"))
        .withColumns(expr_map(is_sampled=f"rand({seed:d}) < {double(fraction)}"))
        .agg(
            *aliased_exprs(
                dated_rows="count(*)",
                sampled_rows="count_if(is_sampled)",
                first_date=f"min({sampled_date_expr})",
                last_date=f"max({sampled_date_expr})",
            )
        )
    )
