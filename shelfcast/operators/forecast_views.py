"""Planning views over a saved or newly fitted forecast table.

Each series has one row per day, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.columns import expr_map, aliased_exprs, over
from shelfcast.functions.stock import StockFormula
from shelfcast.operators.policy_views import with_lead_time_deviation
from shelfcast.operators.ranking import get_top_n_rows
from shelfcast.schema import SITE_CATEGORY
from shelfcast.settings import NEAR_TERM_DAYS, SNAPSHOT_TOP_N

IN_BAND = "y BETWEEN yhat_lower AND yhat_upper"
SUMMARY_MEAN_COLUMNS = ("avg_30_mean", "avg_30_upper", "avg_90_mean", "avg_90_upper")
SUMMARY_PEAK_COLUMNS = ("peak_date", "peak_upper")


def get_future_rows(
    forecast: DataFrame, actuals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return forecast rows after each series' ``cutoff`` (last actual date) with ``days_ahead``."""
    return (
        forecast.join(_get_cutoff_dates(actuals, keys), list(keys))
        .filter("ds > cutoff")
        .withColumns(expr_map(days_ahead="datediff(ds, cutoff)"))
    )


def align_actuals(
    forecast: DataFrame, actuals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the actual ``y``, ``cutoff``, ``is_future`` and ``in_band`` to every forecast row.

    A union with a single sort replaces two joins, one at the day level and one at the series level.
    """
    unioned = forecast.unionByName(
        actuals.select(*keys, "ds", "y"), allowMissingColumns=True
    )
    return (
        unioned.withColumns(
            expr_map(
                cutoff=f"max(if(y IS NULL, NULL, ds)) {over(keys)}",
                y=f"max(y) {over(keys, 'ds', 'RANGE CURRENT ROW')}",
            )
        )
        .filter("yhat IS NOT NULL")
        .withColumns(expr_map(is_future="ds > cutoff", in_band=IN_BAND))
    )


def summarize_future(
    future: DataFrame, keys: Sequence[str], near_term_days: int = NEAR_TERM_DAYS
) -> DataFrame:
    """Summarize mean and upper-bound daily demand over the near term and the full horizon.

    Also returns the peak date, which has the highest upper bound. Ties go to the earliest date.
    """
    near_term_filter = f"FILTER (WHERE day_no <= {near_term_days:d})"
    return (
        future.withColumns(expr_map(day_no=f"row_number() {over(keys, 'ds')}"))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                cutoff="max(cutoff)",
                future_days="count(*)",
                avg_30_mean=f"avg(yhat) {near_term_filter}",
                avg_30_upper=f"avg(yhat_upper) {near_term_filter}",
                avg_90_mean="avg(yhat)",
                avg_90_upper="avg(yhat_upper)",
                peak_date="max_by(ds, struct(yhat_upper, -unix_date(ds)))",
                peak_upper="max(yhat_upper)",
            )
        )
    )


def get_forecast_categories(
    forecast: DataFrame, n: int = SNAPSHOT_TOP_N, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` categories of a saved forecast in file order (descending volume)."""
    first_lines = forecast.groupBy(*within, "category").agg(
        *aliased_exprs(line_no="min(line_no)")
    )
    ranked = get_top_n_rows(
        first_lines, ["line_no", "category"], n, "category_rank", within
    )
    return ranked.drop("line_no")


def score_forecast(
    forecast: DataFrame, actuals: DataFrame, demand: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute error and interval coverage per series over future days with observed demand."""
    # Spark pushes this filter below the daily aggregation, so older order lines are never shuffled.
    recent_demand = demand.filter(
        col("ds") > _get_cutoff_dates(actuals, keys).selectExpr("min(cutoff)").scalar()
    )
    return (
        get_future_rows(forecast, actuals, keys)
        .join(recent_demand, [*keys, "ds"])
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                scored_days="count(*)",
                mae="avg(abs(yhat - y))",
                bias="avg(yhat - y)",
                coverage_pct=f"100 * count_if({IN_BAND}) / count(*)",
                days_above_plan="count_if(y > yhat_upper)",
            )
        )
    )


def plan_breaches(demand: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the days after a site's forecast was saved when demand exceeded its upper bound."""
    upper_bounds = forecasts.filter("ds > date(saved_at)").selectExpr(
        "site_id", "category AS category_name", "ds", "yhat_upper"
    )
    return (
        demand.join(upper_bounds, [*SITE_CATEGORY, "ds"])
        .filter("y > yhat_upper")
        .selectExpr(*SITE_CATEGORY, "ds", "y AS units", "yhat_upper")
        .withColumns(expr_map(excess_units="units - yhat_upper"))
    )


def forecast_reorder_points(summary: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute stock levels using the near-term forecast from ``summarize_future`` as demand."""
    forecast_demand = summary.selectExpr(
        "site_id",
        "category AS category_name",
        "greatest(avg_30_mean, 0D) AS forecast_demand",
    )
    level_exprs = StockFormula(demand="forecast_demand").levels()
    saved_policies = with_lead_time_deviation(policies).withColumnRenamed(
        "rop", "saved_rop"
    )
    return forecast_demand.join(saved_policies, list(SITE_CATEGORY)).select(
        *SITE_CATEGORY, "forecast_demand", *aliased_exprs(**level_exprs), "saved_rop"
    )


def _get_cutoff_dates(actuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return actuals.groupBy(*keys).agg(*aliased_exprs(cutoff="max(ds)"))
