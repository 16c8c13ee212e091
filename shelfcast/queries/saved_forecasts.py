"""Planning views of each site's saved forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import forecast_views as views
from shelfcast.operators.demand import daily_demand
from shelfcast.schema import FORECAST_BAND, SITE, SITE_CATEGORY, SITE_SERIES
from shelfcast.sources.datasets import read_order_lines, read_table


def procurement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved forecast's future rows; ``yhat_upper`` is the planning quantity."""
    return _read_future_forecasts(spark, data_dir).selectExpr(
        *SITE_SERIES, "ds", "days_ahead", *FORECAST_BAND
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each saved daily forecast and its upper bound over 30 days and the full horizon."""
    summary_df = views.summarize_future(
        _read_future_forecasts(spark, data_dir), SITE_SERIES
    )
    return summary_df.selectExpr(
        *SITE_SERIES, "cutoff", "future_days", *views.SUMMARY_MEAN_COLUMNS
    )


def peak_risk_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the future date with the highest upper bound in each saved forecast."""
    summary_df = views.summarize_future(
        _read_future_forecasts(spark, data_dir), SITE_SERIES
    )
    return summary_df.selectExpr(*SITE_SERIES, *views.SUMMARY_PEAK_COLUMNS)


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join saved forecasts to actuals on series and date."""
    aligned_df = views.align_actuals(
        *_read_forecasts_and_actuals(spark, data_dir), SITE_SERIES
    )
    return aligned_df.selectExpr(
        *SITE_SERIES, "ds", "y", *FORECAST_BAND, "is_future", "in_band"
    )


def forecast_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-volume categories in each site's saved forecast."""
    return views.get_forecast_categories(
        read_table(spark, data_dir, "saved_forecasts"), within=SITE
    )


def saved_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved forecast against the demand observed after its cutoff."""
    demand_df = daily_demand(read_order_lines(spark, data_dir), SITE_CATEGORY)
    observed_df = demand_df.withColumnRenamed("category_name", "category")
    return views.score_forecast(
        *_read_forecasts_and_actuals(spark, data_dir), observed_df, SITE_SERIES
    )


def forecast_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder points from the 30-day forecast instead of historical mean demand."""
    summary_df = views.summarize_future(
        _read_future_forecasts(spark, data_dir), SITE_SERIES
    )
    return views.forecast_reorder_points(
        summary_df, read_table(spark, data_dir, "saved_policies")
    )


def _read_forecasts_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    forecasts_df = read_table(spark, data_dir, "saved_forecasts")
    return forecasts_df, read_table(spark, data_dir, "saved_actuals")


def _read_future_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.get_future_rows(
        *_read_forecasts_and_actuals(spark, data_dir), SITE_SERIES
    )
