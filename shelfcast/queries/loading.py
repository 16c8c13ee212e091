"""Queries that read, clean and load order exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import aliased_exprs
from shelfcast.functions.dates import ORDER_TIME_FORMAT, TimeFormats, format_month
from shelfcast.operators import cleaning
from shelfcast.plans import ingest
from shelfcast.plans.parallel import run_together
from shelfcast.plans.refresh import refresh, refresh_incrementally, build_status_table
from shelfcast.schema import COUNT_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from shelfcast.sources import exports
from shelfcast.sources.csv_files import CsvFiles
from shelfcast.sources.database import DatabaseTable, configured_database
from shelfcast.sources.datasets import read_table, read_table_all_columns
from shelfcast.sources.order_table import (
    OrderTable,
    build_reconciliation_report,
    write_layout,
)
from shelfcast.sources.scratch import new_run_path

_MAIN_COLUMNS = (
    "file_id",
    "order_date_dateorders",
    "order_date",
    "category_name",
    "order_status",
    "shipping_mode",
    "product_name",
)
_AMOUNTS = (*COUNT_COLUMNS, "sales", "order_profit_per_order")
_MIXED_TIME_FORMATS = (ORDER_TIME_FORMAT, "M/d/yyyy H:mm:ss", "dd.MM.yyyy HH:mm")


def order_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid exports into the order table and return its main columns."""
    orders_df = ingest.ingest_orders(
        _load_exports(spark, data_dir), new_run_path(spark, "ingest")
    )
    return orders_df.selectExpr(*_MAIN_COLUMNS, *_AMOUNTS)


def database_ingest_job(
    spark: SparkSession,
    data_dir: str,
    database: DatabaseTable | None = None,
    time_formats: TimeFormats = None,
) -> DataFrame:
    """Ingest valid exports into a database table and return its main columns."""
    database = database or configured_database(spark, "exported_orders")
    run_dir = new_run_path(spark, "ingest")
    orders_df = ingest.ingest_into_database(
        _load_exports(spark, data_dir), database, run_dir, time_formats
    )
    return orders_df.selectExpr(
        *_MAIN_COLUMNS, "order_country", *_AMOUNTS, "order_note"
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, KPIs, policy and forecast; return a status and control total per output."""
    results = refresh(_load_exports(spark, data_dir), new_run_path(spark, "refresh"))
    return build_status_table(spark, results).drop("seconds")


def analytics_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh on the existing order table, skipping ingestion."""
    results = refresh(
        read_table(spark, data_dir, "order_lines"), new_run_path(spark, "rerun")
    )
    return build_status_table(spark, results).drop("seconds")


def incremental_refresh_run(
    spark: SparkSession, data_dir: str, time_formats: TimeFormats = _MIXED_TIME_FORMATS
) -> DataFrame:
    """Ingest the exports, merge the change feed into the order table and rebuild all outputs."""
    results = refresh_incrementally(
        _load_exports(spark, data_dir),
        read_table(spark, data_dir, "order_updates"),
        new_run_path(spark, "update"),
        time_formats,
        initial_lines=read_table(spark, data_dir, "order_lines"),
    )
    return build_status_table(spark, results).drop("stage_no", "seconds")


def extract_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export records as raw strings, mapped to columns by each file's header."""
    return _load_exports(spark, data_dir).records.selectExpr(
        "file_id",
        "order_id",
        "order_date_dateorders",
        "category_name",
        "order_status",
        "order_country",
        *_AMOUNTS,
        "order_note",
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's headers to normalized column names and flag collisions."""
    return exports.header_mapping(_load_exports(spark, data_dir))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required columns are present in each export."""
    return exports.required_columns(_load_exports(spark, data_dir))


def extract_file_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each export and report rejection reasons; if ``strict``, raise on any rejection."""
    validation_df = exports.gate_exports(_load_exports(spark, data_dir))
    if strict:
        exports.require_all_accepted(validation_df)
    return validation_df.selectExpr(
        "file_id", "record_count", "verdict", "detail", "negative_count"
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the order extract's string columns."""
    extract_df = read_table(spark, data_dir, "order_extract")
    return cleaning.clean_strings(extract_df.selectExpr("row_id", *TEXT_COLUMNS))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order extract's numeric columns, setting unparseable values to null."""
    extract_df = read_table(spark, data_dir, "order_extract")
    return cleaning.coerce_numerics(extract_df.selectExpr("row_id", *NUMERIC_COLUMNS))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and month of each row in the order extract and flag unparseable values."""
    parsed_df = cleaning.parse_order_dates(read_table(spark, data_dir, "order_extract"))
    return parsed_df.selectExpr("row_id", "order_date", "order_month", "unreadable")


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order extract, quarantine corrupt rows and return each row's destination."""
    extract_df = read_table_all_columns(spark, data_dir, "order_extract")
    loaded_df, quarantined_df = ingest.load_with_quarantine(
        extract_df, new_run_path(spark, "quarantine")
    )
    output_columns = ("category_name", *COUNT_COLUMNS)
    cleaned_quarantine_df = cleaning.coerce_numerics(
        cleaning.clean_strings(quarantined_df)
    )
    row_id_expr = "bigint(extra_columns['row_id']) AS row_id"
    return loaded_df.selectExpr(
        row_id_expr,
        "'loaded' AS destination",
        "string(NULL) AS reason",
        *output_columns,
    ).unionByName(
        cleaned_quarantine_df.selectExpr(
            "row_id", "'quarantine' AS destination", "reason", *output_columns
        )
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, loads: int = 1
) -> DataFrame:
    """Load the order lines and reconcile the target table against the source."""
    lines_df = read_table_all_columns(spark, data_dir, "order_lines")
    table = OrderTable(spark, new_run_path(spark, "reload"))
    expected_rows = lines_df.count()
    for _ in range(loads):
        table.reload(lines_df, expected_rows)
    return build_reconciliation_report(table.read(), expected_rows)


def table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table after a second load, which must overwrite rather than append."""
    return load_reconciliation(spark, data_dir, loads=2)


def database_reload_scan(
    spark: SparkSession,
    data_dir: str,
    category: str = "Baker's Tools",
    database: DatabaseTable | None = None,
) -> DataFrame:
    """Load and reload the order lines into a database, then read one category's demand back."""
    database = database or configured_database(spark)
    lines_df = read_table_all_columns(spark, data_dir, "order_lines")
    database.reload(lines_df)
    database.reload(lines_df)
    database.ensure_indexes(spark)
    return database.read_demand(spark, category).selectExpr(
        "order_item_id",
        "order_id",
        "category_name",
        "product_name",
        "order_date_dateorders",
        "order_status",
        "order_item_quantity",
        "order_note",
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both order table layouts and return row counts and units by clustering key."""
    lines_df = read_table_all_columns(spark, data_dir, "order_lines")
    run_dir = new_run_path(spark, "layout")
    layout_keys = {
        "category_date": ("category_name", format_month("order_date")),
        "mode_status": ("shipping_mode", "order_status"),
    }
    writers = {
        layout: partial(write_layout, lines_df, run_dir, layout)
        for layout in layout_keys
    }
    futures = run_together(spark, writers)
    count_dfs = (
        futures[layout]
        .result()
        .groupBy(
            *aliased_exprs(
                layout=repr(layout), first_key=first_key, second_key=second_key
            )
        )
        .agg(*aliased_exprs(line_count="count(*)", units="sum(order_item_quantity)"))
        for layout, (first_key, second_key) in layout_keys.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def _load_exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    return exports.split_exports(read_table(spark, data_dir, "extract_files"))
