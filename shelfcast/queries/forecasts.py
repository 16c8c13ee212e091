"""Demand forecasts fitted to the order lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import forecast
from shelfcast.models.allocation import allocate_to_sites
from shelfcast.models.intermittent import estimate_croston_rates
from shelfcast.operators.demand import daily_demand, get_top_category_demand
from shelfcast.operators.forecast_views import align_actuals
from shelfcast.plans import forecasts as jobs
from shelfcast.queries import PLANNING_TIME
from shelfcast.schema import (
    CATEGORY,
    FORECAST_BAND,
    FORECAST_COMPONENTS,
    PRODUCT,
    SITE_SERIES,
)
from shelfcast.settings import SNAPSHOT_TOP_N
from shelfcast.sources.datasets import read_order_lines, read_table
from shelfcast.sources.scratch import new_run_path
from shelfcast.sources.snapshots import ForecastSnapshot


def forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast of the highest-volume category; empty if its history is too short."""
    lines = read_order_lines(spark, data_dir)
    output_dir = new_run_path(spark, "forecast")
    return jobs.publish_forecast_report(lines, output_dir, strict=False).selectExpr(
        "category_name", "ds", "y", "is_future", *FORECAST_BAND, *FORECAST_COMPONENTS
    )


def forecast_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish actuals and forecasts of the top five categories, and return them aligned by date."""
    snapshot = _publish_snapshot(spark, data_dir)
    aligned = align_actuals(snapshot.forecast(), snapshot.actuals(), ["category"])
    return aligned.selectExpr("category", "category_rank", "ds", "y", *FORECAST_BAND)


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot and read its forecast dataset back from the CSV files."""
    return _publish_snapshot(spark, data_dir).forecast()


def forecast_view_job(
    spark: SparkSession, data_dir: str, as_of: datetime = PLANNING_TIME
) -> DataFrame:
    """Publish each site's top five forecasts.

    Uses the site's saved forecasts and actuals if it has both, and fits new forecasts otherwise.
    """
    view = jobs.publish_site_forecasts(
        read_table(spark, data_dir, "saved_forecasts"),
        read_table(spark, data_dir, "saved_actuals"),
        read_order_lines(spark, data_dir),
        new_run_path(spark, "site-forecasts"),
        as_of,
    )
    return view.selectExpr(
        *SITE_SERIES, "ds", "source", "category_rank", "y", "is_future", *FORECAST_BAND
    )


def forecast_choices(
    spark: SparkSession, data_dir: str, n: int = SNAPSHOT_TOP_N
) -> DataFrame:
    """List the categories that each site can request a forecast for, flagging the default."""
    return jobs.site_choices(
        read_table(spark, data_dir, "saved_forecasts"),
        read_table(spark, data_dir, "saved_actuals"),
        read_order_lines(spark, data_dir),
        n,
    )


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which categories have enough history for a forecast and for yearly seasonality."""
    return forecast.compute_series_eligibility(_load_daily_demand(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates covered by each category's forecast."""
    return forecast.build_forecast_calendar(_load_daily_demand(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days of daily demand, with a 95% interval, per category with enough history."""
    predictions = forecast.forecast_demand(_load_daily_demand(spark, data_dir))
    return predictions.selectExpr("category_name", "ds", "is_future", *FORECAST_BAND)


def seasonal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, weekly and yearly components of each category's forecast."""
    predictions = forecast.forecast_demand(_load_daily_demand(spark, data_dir))
    return predictions.selectExpr(
        "category_name", "ds", "use_yearly", *FORECAST_COMPONENTS, "yhat"
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's demand trend changepoints, with the slopes before and after."""
    return forecast.find_trend_changepoints(_load_daily_demand(spark, data_dir))


def top_category_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand of the five highest-volume categories."""
    return get_top_category_demand(read_order_lines(spark, data_dir))


def top_category_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the five highest-volume categories."""
    keys = ("category_name", "category_rank")
    series = top_category_actuals(spark, data_dir)
    predictions = forecast.forecast_demand(series, keys, tasks=SNAPSHOT_TOP_N)
    return predictions.selectExpr(*keys, "ds", *FORECAST_BAND)


def product_procurement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each product's forecast, and return its expected and worst-case demand."""
    series = daily_demand(read_order_lines(spark, data_dir), PRODUCT)
    return jobs.publish_procurement_plan(
        series, PRODUCT, new_run_path(spark, "procurement")
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's forecast against a mean baseline, holding out the last 90 days."""
    output_dir = new_run_path(spark, "backtest")
    return jobs.publish_backtest(
        _load_daily_demand(spark, data_dir), CATEGORY, output_dir
    ).drop("prior_scale")


def forecast_flexibility_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of four changepoint prior scales per category and flag the best."""
    return forecast.tune_prior_scale(_load_daily_demand(spark, data_dir)).drop(
        "baseline_mae", "coverage_pct"
    )


def site_forecast_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each category's 90-day forecast to sites by their share of trailing-year demand."""
    lines = read_order_lines(spark, data_dir)
    return allocate_to_sites(forecast.forecast_demand(daily_demand(lines)), lines)


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Croston daily demand rates for products with too little history for the main model."""
    return estimate_croston_rates(
        daily_demand(read_order_lines(spark, data_dir), PRODUCT)
    )


def _load_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_demand(read_order_lines(spark, data_dir))


def _publish_snapshot(spark: SparkSession, data_dir: str) -> ForecastSnapshot:
    lines = read_order_lines(spark, data_dir)
    return jobs.publish_snapshot(lines, new_run_path(spark, "snapshot"))
