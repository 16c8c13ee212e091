"""Demand rates for series that are too short for the additive model (Croston, 1972)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, double, aliased_exprs, over
from shelfcast.schema import PRODUCT
from shelfcast.settings import HORIZON_DAYS, MIN_SERIES_DAYS


def estimate_croston_rates(
    series: DataFrame,
    keys: Sequence[str] = PRODUCT,
    smoothing: float = 0.1,
    series_days_threshold: int = MIN_SERIES_DAYS,
) -> DataFrame:
    """Estimate the daily rate as smoothed demand size divided by smoothed inter-demand interval.

    The rate is null for a series with only one day of demand. Exponential smoothing initialized
    with the first value is a weighted sum, so it can be computed without iteration.
    """
    date_window = over(keys, "ds")
    decay_expr = f"pow({double(1 - smoothing)}, series_days - day_no)"
    return (
        series.withColumns(
            expr_map(
                day_no=f"row_number() {date_window}",
                gap=f"datediff(ds, lag(ds) {date_window})",
                series_days=f"count(*) {over(keys)}",
            )
        )
        .filter(f"series_days < {series_days_threshold:d}")
        .groupBy(*keys, "series_days")
        .agg(
            *aliased_exprs(
                cutoff="max(ds)",
                smoothed_size=f"sum(y * {decay_expr} * if(day_no = 1, 1D, {double(smoothing)}))",
                smoothed_gap=f"sum(gap * {decay_expr} * if(day_no = 2, 1D, {double(smoothing)}))",
            )
        )
        .withColumns(expr_map(daily_rate="smoothed_size / smoothed_gap"))
        .withColumns(expr_map(units_90=f"{HORIZON_DAYS} * daily_rate"))
    )
