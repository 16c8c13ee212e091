"""Compute inventory policies from order lines: demand and lead-time statistics and stock levels.

Demand is measured per day and lead time per order line. Both are computed in a single scan by
aggregating lines per key and day, then merging the daily aggregates per key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, double, aliased_exprs
from shelfcast.functions.moments import Moments
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.filters import filter_policy_input
from shelfcast.schema import CATEGORY
from shelfcast.settings import DEFAULT_Z

DAILY_DEMAND = Moments("daily_demand")
LEAD_TIME = Moments("lead_time")
REAL_LEAD_TIME = {LEAD_TIME: "days_for_shipping_real"}


def aggregate_by_day(
    filtered_lines: DataFrame,
    keys: Sequence[str],
    measures: Mapping[Moments, str] = REAL_LEAD_TIME,
) -> DataFrame:
    """Aggregate ``units`` and the moments of line-level measures per key and ``order_date``."""
    agg_exprs = {"units": "sum(double(order_item_quantity))"}
    for moments, column in measures.items():
        agg_exprs |= moments.of(column)
    return filtered_lines.groupBy(*keys, "order_date").agg(*aliased_exprs(**agg_exprs))


def merge_daily_statistics(
    daily_stats: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Moments] = (LEAD_TIME,),
) -> DataFrame:
    """Merge daily aggregates into ``avg_`` and ``std_`` columns for daily demand and each measure.

    Days without order lines are excluded. Undated lines contribute to the measures but not to
    demand, and keys with only undated lines are dropped. ``line_count`` counts the lines used.
    """
    agg_exprs = DAILY_DEMAND.of("if(order_date IS NULL, NULL, units)")
    for moments in measures:
        agg_exprs |= moments.merged()
    stat_exprs = {}
    for moments in (DAILY_DEMAND, *measures):
        stat_exprs[f"avg_{moments.measure}"] = moments.mean
        stat_exprs[f"std_{moments.measure}"] = moments.deviation
    return (
        daily_stats.groupBy(*keys)
        .agg(*aliased_exprs(**agg_exprs))
        .filter(f"{DAILY_DEMAND.count} > 0")
        .select(*keys, *aliased_exprs(**stat_exprs, line_count=LEAD_TIME.count))
    )


def policy_statistics(
    lines: DataFrame,
    keys: Sequence[str] = CATEGORY,
    extra_measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the mean and sample standard deviation of daily demand and lead time per key.

    Undefined statistics default to 0. ``extra_measures`` maps measure names to additional input
    columns. Each adds ``avg_<name>`` and ``std_<name>`` without another scan.
    """
    extra_moments = {
        Moments(name): column for name, column in (extra_measures or {}).items()
    }
    measures = REAL_LEAD_TIME | extra_moments
    daily_stats = aggregate_by_day(filter_policy_input(lines, keys), keys, measures)
    return merge_daily_statistics(daily_stats, keys, list(measures))


def lead_time_statistics(lines: DataFrame, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Compute only the lead-time columns of ``policy_statistics``; dates need not be parseable."""
    return (
        filter_policy_input(lines, keys)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                avg_lead_time="avg(days_for_shipping_real)",
                std_lead_time="coalesce(stddev_samp(days_for_shipping_real), 0D)",
                line_count="count(*)",
            )
        )
    )


def with_stock_levels(statistics: DataFrame, z: float = DEFAULT_Z) -> DataFrame:
    """Add ``safety_stock``, ``cycle_stock`` and the reorder point ``rop`` for the given z-score."""
    return statistics.withColumns(expr_map(**StockFormula(z=double(z)).levels()))


def inventory_policy(
    lines: DataFrame, keys: Sequence[str] = CATEGORY, z: float = DEFAULT_Z
) -> DataFrame:
    """Compute demand and lead-time statistics, stock levels and ``line_count`` per key."""
    return compute_policy_from_observations(filter_policy_input(lines, keys), keys, z)


def compute_policy_from_observations(
    observations: DataFrame, keys: Sequence[str] = CATEGORY, z: float = DEFAULT_Z
) -> DataFrame:
    """Compute ``inventory_policy`` from prefiltered rows with parsed dates.

    The input must contain the key columns, ``order_date``, ``order_item_quantity`` and
    ``days_for_shipping_real``.
    """
    return with_stock_levels(
        merge_daily_statistics(aggregate_by_day(observations, keys), keys), z
    )
