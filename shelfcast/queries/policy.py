"""Queries that compute and analyze inventory policies from order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import budget, filters, policy, policy_studies, policy_views
from shelfcast.operators.ranking import descending_order
from shelfcast.plans.reports import publish_policy
from shelfcast.schema import POLICY_STATISTICS, SITE_CATEGORY, STOCK_LEVELS
from shelfcast.sources.datasets import read_order_lines, read_table
from shelfcast.sources.policy_files import read_policy, write_policy
from shelfcast.sources.scratch import new_run_path


def inventory_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, rank and publish each category's safety stock and reorder point."""
    return publish_policy(
        read_order_lines(spark, data_dir), new_run_path(spark, "policy")
    )


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's inventory policy, sorted by reorder point descending."""
    return _compute_policy(spark, data_dir).orderBy(
        *descending_order("rop", "category_name")
    )


def policy_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines used to compute the inventory policy."""
    return filters.filter_policy_input(read_order_lines(spark, data_dir)).selectExpr(
        "category_name", "order_date", "order_item_quantity", "days_for_shipping_real"
    )


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of daily demand per category."""
    return policy_stats(spark, data_dir).drop("avg_lead_time", "std_lead_time")


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of lead time per category."""
    return policy.lead_time_statistics(read_order_lines(spark, data_dir)).drop(
        "line_count"
    )


def policy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand and lead time statistics used in each category's policy."""
    return _compute_policy(spark, data_dir).selectExpr(
        "category_name", *POLICY_STATISTICS
    )


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's safety stock, covering demand and lead time variability."""
    return _compute_policy(spark, data_dir).selectExpr("category_name", "safety_stock")


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's reorder point with its safety stock and cycle stock components."""
    return _compute_policy(spark, data_dir).selectExpr("category_name", *STOCK_LEVELS)


def top_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest reorder points."""
    return policy_views.top_reorder_points(reorder_point(spark, data_dir))


def policy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the policy for procurement as CSV with two decimal places, then read it back."""
    path = write_policy(
        inventory_policy(spark, data_dir), new_run_path(spark, "policy-export")
    )
    return read_policy(spark, path)


def product_market_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inventory policy per product and market."""
    policy_df = policy.inventory_policy(
        read_order_lines(spark, data_dir), ["product_name", "market"]
    )
    return policy_views.with_high_risk_flag(policy_df.drop("line_count"))


def safety_stock_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's additional safety stock due to lead time variability."""
    stats_df = policy.policy_statistics(read_order_lines(spark, data_dir))
    return policy_studies.safety_stock_uplift(stats_df)


def scheduled_lead_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reorder points for actual and scheduled lead times by category and shipping mode."""
    return policy_studies.scheduled_lead_time_gap(read_order_lines(spark, data_dir))


def modal_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shipping mode that minimizes each category's safety stock."""
    return policy_studies.modal_shift_savings(read_order_lines(spark, data_dir))


def zero_filled_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's policy, treating days without orders as zero demand."""
    return policy_studies.zero_filled_policy(read_order_lines(spark, data_dir))


def rolling_policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly reorder point over a trailing 12-month window."""
    return policy_studies.rolling_policy_history(read_order_lines(spark, data_dir))


def policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's saved reorder points with those recomputed from current orders."""
    current_policy_df = policy.inventory_policy(
        read_order_lines(spark, data_dir), SITE_CATEGORY
    )
    return policy_studies.policy_drift(
        read_table(spark, data_dir, "saved_policies"), current_policy_df
    )


def service_level_backtest(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Backtest the service level of reorder points computed from orders before ``split_date``."""
    return policy_studies.service_level_backtest(
        read_order_lines(spark, data_dir), split_date
    )


def safety_stock_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the current safety stock budget across categories to minimize shortage."""
    return budget.allocate_budget(
        budget.compute_risk_and_price(read_order_lines(spark, data_dir))
    )


def _compute_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.inventory_policy(read_order_lines(spark, data_dir)).drop("line_count")
