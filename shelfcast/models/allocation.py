"""Top-down allocation of each category's forecast to the sites that sell it."""

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, aliased_exprs
from shelfcast.operators.demand import aggregate_daily_totals
from shelfcast.operators.joins import join_lookup
from shelfcast.schema import CATEGORY, SITE_CATEGORY
from shelfcast.sources.scratch import materialize


def allocate_to_sites(
    forecast: DataFrame, lines: DataFrame, recent_days: int = 365
) -> DataFrame:
    """Allocate category forecasts to sites by their share of demand over the last ``recent_days``.

    ``expected_units`` is the site's share of total future ``yhat`` and ``plan_units`` its share of
    total future ``yhat_upper``, so the site plans sum to the category plan.
    """
    category_plans = materialize(
        forecast.filter("is_future")
        .groupBy("category_name", "cutoff")
        .agg(*aliased_exprs(expected="sum(yhat)", worst_case="sum(yhat_upper)"))
    )
    site_demand = materialize(
        join_lookup(
            materialize(aggregate_daily_totals(lines, SITE_CATEGORY)),
            category_plans,
            CATEGORY,
        )
        .filter(f"datediff(cutoff, ds) BETWEEN 0 AND {recent_days - 1:d}")
        .groupBy(*SITE_CATEGORY, "cutoff", "expected", "worst_case")
        .agg(*aliased_exprs(units="sum(y)"))
        .filter("units > 0")
    )
    category_totals = site_demand.groupBy(*CATEGORY).agg(
        *aliased_exprs(category_units="sum(units)")
    )
    return (
        join_lookup(site_demand, materialize(category_totals), CATEGORY)
        .withColumns(expr_map(share="units / category_units"))
        .selectExpr(
            "category_name",
            "site_id",
            "cutoff",
            "share",
            "share * expected AS expected_units",
            "share * worst_case AS plan_units",
        )
    )
