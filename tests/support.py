"""Shared helpers for building test data and comparing results."""

import csv
import importlib
import io
import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.queries.catalog import QUERIES
from shelfcast.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS

FIRST_DAY = date(2024, 1, 1)

_DEFAULT_ORDER_LINE = {
    "order_item_id": 1,
    "order_id": 1,
    "site_id": 1,
    "order_date_dateorders": "1/1/2024 9:30",
    "order_status": "COMPLETE",
    "category_name": "Crates",
    "product_name": "Small crate",
    "market": "North",
    "shipping_mode": "Road",
    "days_for_shipping_real": 3,
    "days_for_shipment_scheduled": 4,
    "order_item_quantity": 10,
    "sales": 50,
    "order_profit_per_order": 5,
}


def day(day_offset):
    return FIRST_DAY + timedelta(days=int(day_offset))


def order_time(day_offset):
    return "{0.month}/{0.day}/{0.year} 9:30".format(day(day_offset))


def line(day=0, **overrides):
    """Build a default order line dated ``day`` days after ``FIRST_DAY``, with optional overrides."""
    return {
        **_DEFAULT_ORDER_LINE,
        "order_date_dateorders": order_time(day),
        **overrides,
    }


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(_parse_schema(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    """Create a DataFrame from dicts or tuples. ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), _parse_schema(schema)
    )


def order_lines(spark, *records):
    return make_df(spark, "order_lines", records)


def make_export_bytes(records, columns=REQUIRED_COLUMNS, newline="\n"):
    """Serialize order lines as a Latin-1 CSV export with title-case headers."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerow(name.replace("_", " ").title() for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in records)
    return buffer.getvalue().encode("latin-1")


def make_extract_file_rows(*contents, first_id=1):
    """Build ``extract_files`` rows from the given file contents."""
    return [
        {"file_id": file_id, "file_name": f"export-{file_id}.csv", "content": content}
        for file_id, content in enumerate(contents, start=first_id)
    ]


def rows(df, *columns):
    """Collect a DataFrame as tuples, selecting the given SQL expressions or all columns."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_csv_rows(path):
    """Return the header and records of a CSV dataset, reading part files in path order."""
    header, records = None, []
    for part_file in sorted(Path(path).rglob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            header, *part_records = csv.reader(stream)
        records += part_records
    return header, records


def run_duckdb(data_dir, statement):
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(statement)


def get_reference_sql(query):
    """Return the reference SQL from the query's ``_sql`` module, or None if it defines none."""
    return getattr(
        importlib.import_module(f"{QUERIES[query].__module__}_sql"), query.upper(), None
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_schema(schema):
    return StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))


def _is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def _values_match(actual, expected):
    if isinstance(actual, float) and _is_number(expected):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    non_numeric_key = ["" if _is_number(value) else repr(value) for value in row]
    return non_numeric_key, [round(value, 6) for value in row if _is_number(value)]
