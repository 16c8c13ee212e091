"""Demand, risk KPI and portfolio segmentation queries over the order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.operators import demand, filters, kpis, segments
from shelfcast.operators.ranking import descending_order, with_row_number
from shelfcast.plans.reports import publish_risk_reports
from shelfcast.schema import SITE
from shelfcast.sources.datasets import read_order_lines
from shelfcast.sources.scratch import new_run_path

_DEMAND_COLUMNS = (
    "order_item_id",
    "category_name",
    "order_date_dateorders",
    "order_status",
    "order_item_quantity",
)


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the volatility, reliability and health reports, and return their union."""
    reports = publish_risk_reports(
        read_order_lines(spark, data_dir), new_run_path(spark, "kpis")
    )
    column_renames = {"category_name": "name", "shipping_mode": "name"}
    combined, *remaining_reports = (
        report.withColumnsRenamed(column_renames).withColumn("report", lit(name))
        for name, report in reports.items()
    )
    for report in remaining_reports:
        combined = combined.unionByName(report, allowMissingColumns=True)
    return combined.selectExpr(
        "report", "name", "report_rank", "* EXCEPT (report, name, report_rank)"
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines of the highest-volume category, using predicate pushdown on its name."""
    lines = read_order_lines(spark, data_dir)
    top_category_names = demand.get_top_category_names(lines, 1)
    return lines.filter(col("category_name").isin(top_category_names)).selectExpr(
        *_DEMAND_COLUMNS
    )


def valid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that count as demand."""
    return filters.filter_valid_demand(read_order_lines(spark, data_dir)).selectExpr(
        *_DEMAND_COLUMNS
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order line with its delay."""
    delivered = filters.compute_delivery_lateness(read_order_lines(spark, data_dir))
    return delivered.selectExpr(
        "order_item_id", "shipping_mode", "days_late", "is_late"
    )


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and sales by category and month."""
    return demand.aggregate_monthly_demand(read_order_lines(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand series of each category."""
    return demand.daily_demand(read_order_lines(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top five categories by units ordered."""
    return demand.get_top_categories(read_order_lines(spark, data_dir), within=SITE)


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand by product, category and department, with a grand total."""
    return demand.demand_rollup(read_order_lines(spark, data_dir))


def spike_trimmed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily demand with promotion and bulk-order spikes trimmed."""
    return demand.trim_spikes(daily_demand(spark, data_dir))


def unit_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by the coefficient of variation of their monthly units."""
    volatility = kpis.unit_volatility(read_order_lines(spark, data_dir))
    return with_row_number(
        volatility, descending_order("cv_score", "category_name"), "cv_rank"
    )


def sales_volatility_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the most volatile monthly sales."""
    return kpis.get_most_volatile_categories(read_order_lines(spark, data_dir))


def supply_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay and late-delivery rate per shipping mode, least reliable first."""
    mode_stats = kpis.supply_reliability(read_order_lines(spark, data_dir))
    return with_row_number(
        mode_stats,
        descending_order("late_delivery_rate_pct", "shipping_mode"),
        "late_rank",
    )


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered and late line counts per known shipping mode, least reliable first."""
    mode_stats = kpis.late_delivery_rate(read_order_lines(spark, data_dir))
    return mode_stats.orderBy(*descending_order("late_rate_pct", "shipping_mode"))


def inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and mean profit per category, highest sales first."""
    health = kpis.inventory_health(read_order_lines(spark, data_dir))
    return health.orderBy(*descending_order("total_sales", "category_name"))


def replenishment_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category a buffer stock or just-in-time strategy based on sales volatility."""
    return segments.with_strategy(
        kpis.sales_volatility(read_order_lines(spark, data_dir))
    )


def health_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category as core, volume trap, niche or a rationalisation candidate."""
    return segments.with_quadrant(
        kpis.inventory_health(read_order_lines(spark, data_dir))
    )


def rationalization_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and products with zero or negative profit."""
    return segments.rationalization_candidates(read_order_lines(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all KPIs and the recommended action for each category."""
    return segments.category_scorecard(read_order_lines(spark, data_dir))
