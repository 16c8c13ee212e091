"""Read and write the inventory policy CSV files used by procurement teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.policy_views import with_lead_time_deviation
from shelfcast.schema import CATEGORY, ORDER_LINE_TYPES, POLICY_METRICS
from shelfcast.sources import files
from shelfcast.sources.csv_files import CsvFormat
from shelfcast.sources.datasets import read_csv, write_csv

POLICY_DATASET = "inventory_policy"
REPORT_DATASET = "policy_report"

# Column headers of the policy report.
REPORT_LABELS = {
    "category_name": "Category",
    "avg_daily_demand": "Avg Daily Demand",
    "std_daily_demand": "σ Daily Demand",
    "avg_lead_time": "Avg Lead Time (days)",
    "safety_stock": "Safety Stock",
    "cycle_stock": "Cycle Stock",
    "rop": "ROP",
}


def write_policy(
    policy_df: DataFrame,
    folder: str,
    name: str = POLICY_DATASET,
    keys: Sequence[str] = CATEGORY,
) -> str:
    """Write the keys and policy metrics (two decimal places) as CSV, preserving row order."""
    metric_exprs = (
        f"replace(format_number({metric}, 2), ',', '') AS {metric}"
        for metric in POLICY_METRICS
        if metric in policy_df.columns
    )
    return write_csv(policy_df.selectExpr(*keys, *metric_exprs), folder, name)


def read_policy(
    spark: SparkSession, path: str, keys: Sequence[str] = CATEGORY
) -> DataFrame:
    """Read all policy files under ``path``, matching columns by name.

    A missing path yields an empty DataFrame. Legacy files without ``std_lead_time`` default it to 0.
    """
    types = _column_types(keys)
    if not files.exists(spark, path):
        null_exprs = (
            f"cast(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return spark.range(0).selectExpr(*null_exprs)
    raw_df = CsvFormat("UTF-8", tuple(types)).read(spark, path).records
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in types.items()
    )
    return with_lead_time_deviation(raw_df.selectExpr(*cast_exprs))


def write_policy_report(
    view_df: DataFrame,
    folder: str,
    name: str = REPORT_DATASET,
    within: Sequence[str] = (),
) -> str:
    """Export a policy view with display labels as headers, preserving row order."""
    report_df = view_df.selectExpr(*within, "category_name", *POLICY_METRICS)
    return write_csv(report_df.withColumnsRenamed(REPORT_LABELS), folder, name)


def read_policy_report(
    spark: SparkSession,
    folder: str,
    name: str = REPORT_DATASET,
    within: Sequence[str] = (),
) -> DataFrame:
    """Read an exported policy view and restore the standard column names."""
    types = _column_types([*within, "category_name"])
    schema = ", ".join(
        f"`{REPORT_LABELS.get(key, key)}` {dtype}" for key, dtype in types.items()
    )
    report_df = read_csv(spark, files.join_path(folder, name), schema)
    return report_df.toDF(*types).fillna("", ["category_name"])


def _column_types(keys: Sequence[str]) -> dict[str, str]:
    return {key: ORDER_LINE_TYPES[key] for key in keys} | dict.fromkeys(
        POLICY_METRICS, "double"
    )
