"""Queries comparing stock counts with reorder points, incoming orders and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stock
from shelfcast.sources.datasets import read_order_lines, read_table


def reorder_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites and categories whose stock is at or below the reorder point."""
    counts_df = read_table(spark, data_dir, "stock_counts")
    return stock.reorder_triggers(
        counts_df, read_table(spark, data_dir, "saved_policies")
    )


def stockout_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lines, units and sales ordered while the latest count showed a stockout."""
    counts_df = read_table(spark, data_dir, "stock_counts")
    return stock.stockout_exposure(read_order_lines(spark, data_dir), counts_df)


def projected_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project stockout dates from the latest counts under expected and worst-case demand."""
    counts_df = read_table(spark, data_dir, "stock_counts")
    return stock.projected_stockout(
        counts_df, read_table(spark, data_dir, "saved_forecasts")
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover and stock value per site and category."""
    counts_df = read_table(spark, data_dir, "stock_counts")
    return stock.inventory_turnover(counts_df, read_order_lines(spark, data_dir))
