"""Cleaning of raw order exports. Every step preserves all rows and skips missing columns."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.errors import InvalidSourceError
from shelfcast.functions.columns import expr_map, evaluate_once
from shelfcast.functions.dates import TimeFormats, parse_date_with_formats, format_month
from shelfcast.functions.text import (
    clean_text,
    finite_or_null,
    normalize_header,
    to_number,
)
from shelfcast.schema import (
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    STORED_LINE_TYPES,
    TEXT_COLUMNS,
)


def normalize_columns(export: DataFrame) -> DataFrame:
    """Normalize headers to standard column names, raising ``InvalidSourceError`` on a collision."""
    names = [normalize_header(header) for header in export.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise InvalidSourceError(f"colliding columns: {', '.join(duplicate_names)}")
    return export.toDF(*names)


def clean_strings(
    export: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Trim string columns and replace the ``nan`` placeholder with null."""
    existing_columns = [name for name in export.columns if name in columns]
    return export.withColumns(
        expr_map(**{name: clean_text(f"`{name}`") for name in existing_columns})
    )


def coerce_numerics(
    export: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast columns to double, replacing values that are not finite decimal numbers with null."""
    numeric_exprs = {
        name: (
            to_number(f"`{name}`") if dtype == "string" else finite_or_null(f"`{name}`")
        )
        for name, dtype in export.dtypes
        if name in columns
    }
    return export.withColumns(expr_map(**numeric_exprs))


def with_order_date(lines: DataFrame, time_formats: TimeFormats = None) -> DataFrame:
    """Add ``order_date``, which is null if the order timestamp cannot be parsed.

    ``time_formats`` holds Spark datetime patterns. If none are given, an existing ``order_date``
    column is kept; if that column is missing too, timestamps are parsed as ``M/d/yyyy H:mm``.
    """
    if "order_date" in lines.columns and not time_formats:
        return lines
    date_expr = parse_date_with_formats("order_date_dateorders", time_formats)
    return lines.withColumns(expr_map(order_date=evaluate_once(date_expr)))


def parse_order_dates(export: DataFrame, time_formats: TimeFormats = None) -> DataFrame:
    """Add ``order_date``, ``order_month`` and an ``unreadable`` flag for malformed non-null dates."""
    return with_order_date(export, time_formats).withColumns(
        expr_map(
            order_month=format_month("order_date"),
            unreadable="order_date_dateorders IS NOT NULL AND order_date IS NULL",
        )
    )


def clean_export(export: DataFrame, time_formats: TimeFormats = None) -> DataFrame:
    """Convert raw records with normalized column names into cleaned order lines."""
    return with_order_date(coerce_numerics(clean_strings(export)), time_formats)


def to_stored_schema(lines: DataFrame) -> DataFrame:
    """Conform cleaned lines from any source to the ``STORED_LINE_TYPES`` schema.

    String IDs of 1 to 18 digits are cast to numbers. To avoid data loss, all other string IDs and
    unknown columns are preserved as strings in the ``extra_columns`` map.
    """
    lines = with_order_date(lines)
    dtypes = dict(lines.dtypes)
    column_exprs = {
        name: name if name in dtypes else "NULL" for name in STORED_LINE_TYPES
    }
    extra_exprs = {
        name: f"string(`{name}`)" for name in dtypes if name not in STORED_LINE_TYPES
    }
    for name in ID_COLUMNS:
        if dtypes.get(name) == "string":
            is_numeric = (
                f"length({name}) BETWEEN 1 AND 18 AND btrim({name}, '0123456789') = ''"
            )
            column_exprs[name] = f"if({is_numeric}, {name}, NULL)"
            extra_exprs[name] = f"if({is_numeric}, NULL, {name})"
    if extra_exprs:
        existing_map = column_exprs["extra_columns"]
        map_entries = ", ".join(
            f"{name!r}, {value}" for name, value in extra_exprs.items()
        )
        new_map = f"map_filter(map({map_entries}), (name, value) -> value IS NOT NULL)"
        has_new_entries = f"coalesce({', '.join(extra_exprs.values())}) IS NOT NULL"
        merged_map = f"map_concat(coalesce({existing_map}, map()), {new_map})"
        column_exprs["extra_columns"] = (
            f"if({has_new_entries}, {merged_map}, {existing_map})"
        )
    return lines.selectExpr(
        *(
            f"cast({column_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in STORED_LINE_TYPES.items()
        )
    )
