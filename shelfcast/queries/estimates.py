"""Sketch-based, sampled and machine learning queries over the order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.lateness import backtest_lateness
from shelfcast.models.patterns import cluster_profiles, compute_weekday_profiles
from shelfcast.operators import estimates
from shelfcast.operators.demand import daily_demand
from shelfcast.schema import PRODUCT
from shelfcast.sources.datasets import read_order_lines


def lead_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time percentiles per category and shipping mode."""
    return estimates.estimate_lead_time_percentiles(read_order_lines(spark, data_dir))


def distinct_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and product counts per market, by month and overall."""
    return estimates.estimate_distinct_orders(read_order_lines(spark, data_dir))


def heavy_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products that account for at least 0.5% of a market's units."""
    return estimates.find_heavy_hitter_products(read_order_lines(spark, data_dir))


def sampled_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order table's date range from a sample of about 1% of its rows."""
    return estimates.estimate_date_range(read_order_lines(spark, data_dir))


def late_delivery_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict late-delivery probabilities from ``split_date`` on, training on earlier deliveries."""
    return backtest_lateness(read_order_lines(spark, data_dir), split_date).selectExpr(
        "order_item_id",
        "order_date",
        "shipping_mode",
        "category_name",
        "is_late",
        "late_probability",
    )


def demand_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into three clusters by their day-of-week demand profile."""
    series = daily_demand(read_order_lines(spark, data_dir), PRODUCT)
    return cluster_profiles(compute_weekday_profiles(series))
