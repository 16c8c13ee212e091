"""Data-quality reports on exports, order lines and saved files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, quality
from shelfcast.queries import PLANNING_TIME
from shelfcast.schema import COUNT_COLUMNS, REQUIRED_COLUMNS, SITE
from shelfcast.sources.datasets import read_table, read_table_all_columns


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each required column in the order extract after cleaning."""
    extract_df = read_table(spark, data_dir, "order_extract").selectExpr(
        *REQUIRED_COLUMNS
    )
    cleaned_df = cleaning.coerce_numerics(cleaning.clean_strings(extract_df))
    return quality.null_rates(cleaned_df).drop("row_count")


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative quantities and durations in the order extract, which indicate corruption."""
    extract_df = read_table(spark, data_dir, "order_extract")
    return quality.negative_values(cleaning.coerce_numerics(extract_df, COUNT_COLUMNS))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable values in each numeric column of the order extract."""
    return quality.coercion_losses(read_table(spark, data_dir, "order_extract"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate order IDs to show whether the table's grain is orders or order lines."""
    return quality.duplicate_keys(
        read_table_all_columns(spark, data_dir, "order_lines")
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order table's size, categories, statuses and date range."""
    return quality.dataset_summary(
        read_table_all_columns(spark, data_dir, "order_lines")
    )


def snapshot_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = PLANNING_TIME
) -> DataFrame:
    """Return the age of each site's saved forecast and flag stale snapshots."""
    return quality.snapshot_freshness(
        read_table(spark, data_dir, "saved_forecasts"), as_of, SITE
    )


def policy_input_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines included in or excluded from the policy, by category and reason."""
    return quality.policy_input_exclusions(read_table(spark, data_dir, "order_lines"))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names that differ only in case or accents, splitting a category's demand."""
    return quality.find_spelling_variants(read_table(spark, data_dir, "order_lines"))
