"""Tables maintained by merges and streaming jobs. Each stream stops once it has caught up."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.upserts import MergedOrders, StoredDailyDemand, StoredPolicies
from shelfcast.queries import PLANNING_TIME
from shelfcast.sources.datasets import read_order_lines, read_table, stream_table
from shelfcast.sources.scratch import new_run_path
from shelfcast.streaming.change_feed import FeedDailyDemand, FeedQuality, OrderState
from shelfcast.streaming.exports import ExportIngest
from shelfcast.streaming.order_lines import (
    LateDeliveryRate,
    PlanBreaches,
    PolicyRefresh,
)
from shelfcast.streaming.stock_counts import ReorderAlerts

_MAIN_LINE_COLUMNS = (
    "order_id",
    "site_id",
    "order_date_dateorders",
    "order_status",
    "category_name",
    "order_item_quantity",
    "days_for_shipping_real",
    "sales",
)


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored copy of the order table and return the result."""
    orders = MergedOrders(spark, new_run_path(spark, "order-merge"))
    orders.load(read_order_lines(spark, data_dir))
    orders.merge(read_table(spark, data_dir, "order_updates"))
    return orders.read().selectExpr("order_item_id", *_MAIN_LINE_COLUMNS, "update_id")


def daily_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to stored daily demand and return the new and previous values."""
    lines = read_order_lines(spark, data_dir)
    demand = StoredDailyDemand(spark, new_run_path(spark, "demand-merge"))
    demand.load(lines)
    return demand.refresh(lines, read_table(spark, data_dir, "order_updates"))


def policy_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = PLANNING_TIME
) -> DataFrame:
    """Recompute stale or missing site policies and upsert them into a copy of the saved policies."""
    policies = StoredPolicies(spark, new_run_path(spark, "policy-merge"))
    policies.load(read_table(spark, data_dir, "saved_policies"))
    return policies.refresh(read_order_lines(spark, data_dir), as_of)


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive; return each file's validation result and what was stored."""
    job = ExportIngest(spark, new_run_path(spark, "export-stream"))
    return job.catch_up(stream_table(spark, data_dir, "extract_files"))


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each order line in the change feed."""
    job = OrderState(spark, new_run_path(spark, "order-state"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates")).selectExpr(
        "order_item_id", "update_id", "changed_at", "versions", *_MAIN_LINE_COLUMNS
    )


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand from the change feed, net of cancellations, corrections and deletes."""
    job = FeedDailyDemand(spark, new_run_path(spark, "feed-demand"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily null rate of each required column in the change feed."""
    job = FeedQuality(spark, new_run_path(spark, "feed-quality"))
    return job.catch_up(stream_table(spark, data_dir, "order_updates"))


def stream_late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipping mode's late-delivery rate over sliding four-week windows."""
    job = LateDeliveryRate(spark, new_run_path(spark, "late-rate"))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


def stream_policy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's inventory policy as order lines arrive."""
    job = PolicyRefresh(spark, new_run_path(spark, "policy-stream"))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


def stream_plan_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which incoming demand exceeded the saved forecast's upper bound."""
    forecasts = read_table(spark, data_dir, "saved_forecasts")
    job = PlanBreaches(spark, new_run_path(spark, "plan-breaches"), forecasts)
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a site's stock count falls to or below its reorder point."""
    policies = read_table(spark, data_dir, "saved_policies")
    job = ReorderAlerts(spark, new_run_path(spark, "reorder-alerts"), policies)
    return job.catch_up(stream_table(spark, data_dir, "stock_counts"))
