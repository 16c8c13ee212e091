"""Views and what-if scenarios for each site's saved inventory policies."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import policy_views, scenarios
from shelfcast.operators.demand import get_top_category_names
from shelfcast.operators.scenarios import Scenario
from shelfcast.plans.reports import publish_policy_view, publish_scenario
from shelfcast.schema import POLICY_METRICS, SITE, SITE_CATEGORY, STOCK_LEVELS
from shelfcast.settings import REPORT_TOP_N
from shelfcast.sources.datasets import read_order_lines, read_table
from shelfcast.sources.policy_files import read_policy_report
from shelfcast.sources.scratch import new_run_path

SUPPLY_CRISIS = Scenario(service_level="99%", lead_time_multiplier=1.5)
_NEW_LEAD_TIME = ("adj_avg_lt", "adj_std_lt")
_NEW_LEVELS = ("safety_stock_new", "cycle_stock_new", "rop_new")
_CHANGE = ("rop_base", "rop_delta")


def scenario_report_job(
    spark: SparkSession,
    data_dir: str,
    scenario: Scenario = SUPPLY_CRISIS,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Publish a scenario's effect on each site's top reorder points, largest increase first."""
    run_dir = new_run_path(spark, "scenario")
    report_df = publish_scenario(
        _read_saved_policies(spark, data_dir), run_dir, scenario, categories, SITE
    )
    summary_columns = ("total_rop_new", "total_rop_base", "delta_pct")
    output_df = report_df.selectExpr(
        *SITE_CATEGORY, *_NEW_LEAD_TIME, *_NEW_LEVELS, *_CHANGE, *summary_columns
    )
    return scenarios.sort_by_rop_delta_desc(output_df, SITE)


def scenario_policy(
    spark: SparkSession, data_dir: str, scenario: Scenario = SUPPLY_CRISIS
) -> DataFrame:
    """Recompute each saved policy under the given scenario."""
    recomputed_df = scenarios.apply_scenario(
        _read_saved_policies(spark, data_dir), scenario
    )
    return recomputed_df.selectExpr(*SITE_CATEGORY, *_NEW_LEAD_TIME, *_NEW_LEVELS)


def scenario_delta(
    spark: SparkSession, data_dir: str, scenario: Scenario = SUPPLY_CRISIS
) -> DataFrame:
    """Return the change in each saved reorder point under a scenario, largest increase first."""
    recomputed_df = scenarios.apply_scenario(
        _read_saved_policies(spark, data_dir), scenario
    )
    deltas_df = recomputed_df.selectExpr(*SITE_CATEGORY, "rop_new", *_CHANGE)
    return scenarios.sort_by_rop_delta_desc(deltas_df, SITE)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each saved policy under every configured scenario."""
    scenarios_df = read_table(spark, data_dir, "scenario_settings")
    grid_df = scenarios.scenario_grid(
        _read_saved_policies(spark, data_dir), scenarios_df
    )
    return grid_df.selectExpr(*SITE_CATEGORY, "scenario_id", *_NEW_LEVELS, *_CHANGE)


def scenario_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reorder points per site and scenario for the ten best-selling categories overall."""
    top_categories = get_top_category_names(
        read_order_lines(spark, data_dir), REPORT_TOP_N
    )
    scenarios_df = read_table(spark, data_dir, "scenario_settings")
    return scenarios.site_scenario_totals(
        _read_saved_policies(spark, data_dir), scenarios_df, top_categories
    )


def tolerable_delay_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum lead time multiplier at which a site's stock meets each service level."""
    return scenarios.tolerable_delay(_read_saved_policies(spark, data_dir))


def policy_report_job(
    spark: SparkSession,
    data_dir: str,
    search: str = "kit|gear|^é|s/l",
    sort_by: str = "rop",
) -> DataFrame:
    """Filter and sort each site's policy, flag high-risk categories and export as CSV."""
    run_dir = new_run_path(spark, "policy-report")
    report_df = publish_policy_view(
        _read_saved_policies(spark, data_dir), run_dir, search, sort_by, SITE
    )
    return report_df.selectExpr(
        *SITE_CATEGORY, "list_position", *POLICY_METRICS, "high_risk"
    )


def policy_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all policies with display labels, sorted by category name, and read them back."""
    run_dir = new_run_path(spark, "policy-report")
    publish_policy_view(
        _read_saved_policies(spark, data_dir),
        run_dir,
        sort_by="category_name",
        within=SITE,
    )
    return read_policy_report(spark, run_dir, within=SITE)


def policy_search(
    spark: SparkSession, data_dir: str, search: str = "kit|gear"
) -> DataFrame:
    """Return saved stock levels for categories matching the ``search`` pattern."""
    matched_df = policy_views.search_policy(
        _read_saved_policies(spark, data_dir), search
    )
    return matched_df.selectExpr(*SITE_CATEGORY, *STOCK_LEVELS)


def select_categories(
    spark: SparkSession, data_dir: str, categories: Collection[str] | None = None
) -> DataFrame:
    """Return saved stock levels for ``categories``, defaulting to each site's top ten."""
    selected_df = policy_views.select_categories(
        _read_saved_policies(spark, data_dir), categories, SITE
    )
    return selected_df.selectExpr(*SITE_CATEGORY, *STOCK_LEVELS)


def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag saved policies whose safety stock exceeds their cycle stock."""
    stock_levels_df = _read_saved_policies(spark, data_dir).selectExpr(
        *SITE_CATEGORY, *STOCK_LEVELS
    )
    return policy_views.with_high_risk_flag(stock_levels_df)


def policy_summary(
    spark: SparkSession, data_dir: str, search: str = "kit|gear"
) -> DataFrame:
    """Summarize each site's search matches, high-risk categories and highest reorder point."""
    return policy_views.summarize_policy(
        _read_saved_policies(spark, data_dir), search, SITE
    )


def policy_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank saved policies across all sites for each sort order."""
    policies_df = _read_saved_policies(spark, data_dir)
    ranked_df = policy_views.compute_sort_positions(
        policies_df, ["category_name", "site_id"]
    )
    return ranked_df.selectExpr(*SITE_CATEGORY, *policy_views.SORT_POSITIONS.values())


def _read_saved_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_policies")
