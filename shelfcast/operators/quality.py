"""Data quality reports and pre-load validation."""

import logging
import unicodedata
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import StringType

from shelfcast.errors import InvalidSourceError
from shelfcast.functions.columns import expr_map, double, aliased_exprs, over
from shelfcast.functions.dates import days_between, timestamp_literal
from shelfcast.functions.text import to_number
from shelfcast.operators.cleaning import clean_strings, coerce_numerics, with_order_date
from shelfcast.operators.filters import IS_DEMAND
from shelfcast.schema import COUNT_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from shelfcast.settings import NULL_WARNING_PCT, STALE_AFTER_DAYS

log = logging.getLogger(__name__)


def require_columns(
    lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``InvalidSourceError`` if any required column is missing."""
    missing = [name for name in required if name not in lines.columns]
    if missing:
        raise InvalidSourceError(f"missing required columns: {', '.join(missing)}")


def validate_source(source_df: DataFrame) -> int:
    """Validate raw or cleaned rows in a single scan and return the row count.

    Missing columns and negative counts raise ``InvalidSourceError``. Null rates are logged, at
    warning level when high. Values that fail numeric conversion also trigger a warning.
    """
    require_columns(source_df)
    numeric_cols = [name for name in NUMERIC_COLUMNS if name in source_df.columns]
    flagged = source_df.selectExpr(
        "*", *(f"{name} IS NOT NULL AS _had_{name}" for name in numeric_cols)
    )
    row_count, negative_counts, cast_failures, null_counts = (
        coerce_numerics(clean_strings(flagged))
        .selectExpr(
            "count(*)",
            _counts_by_column(COUNT_COLUMNS, "{0} < 0"),
            _counts_by_column(numeric_cols, "_had_{0} AND {0} IS NULL"),
            _counts_by_column(REQUIRED_COLUMNS, "{0} IS NULL"),
        )
        .first()
    )
    for name in COUNT_COLUMNS:
        if negative_counts[name]:
            raise InvalidSourceError(
                f"{negative_counts[name]} negative values in {name}"
            )
    for name in numeric_cols:
        if cast_failures[name]:
            log.warning(
                "%d values of %s are not numbers and load as null",
                cast_failures[name],
                name,
            )
    for name in REQUIRED_COLUMNS:
        null_pct = 100 * null_counts[name] / max(row_count, 1)
        severity = logging.WARNING if null_pct > NULL_WARNING_PCT else logging.INFO
        log.log(severity, "%s is null in %.1f%% of the rows", name, null_pct)
    return row_count


def log_duplicate_order_ids(lines: DataFrame) -> None:
    """Warn about duplicate order IDs, which indicate that rows are order lines, not orders."""
    duplicate_stats = duplicate_keys(lines).first()
    if duplicate_stats and duplicate_stats.warn:
        log.warning(
            "%d rows repeat an order_id; count lines, not orders",
            duplicate_stats.duplicate_rows,
        )


def null_rates(
    lines: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    by: Sequence[str] = (),
    warning_pct: float = NULL_WARNING_PCT,
) -> DataFrame:
    """Report null count, percentage and severity ``level`` per column, optionally grouped."""
    level_expr = f"""CASE
        WHEN null_pct > {double(warning_pct)} THEN 'warning'
        WHEN null_pct > 0 THEN 'acceptable'
        ELSE 'none'
    END"""
    return (
        _aggregate_per_column(
            lines, columns, by, row_count="count(*)", null_count="count_if({} IS NULL)"
        )
        .withColumns(expr_map(null_pct="try_divide(100 * null_count, row_count)"))
        .withColumns(expr_map(level=level_expr))
    )


def negative_values(
    lines: DataFrame, columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Count negative values per numeric column and flag the first column that has any."""
    counts = lines.agg(
        *aliased_exprs(**{name: f"count_if({name} < 0)" for name in columns})
    )
    when_clauses = " ".join(f"WHEN {name} > 0 THEN '{name}'" for name in columns)
    stack_args = ", ".join(
        f"'{name}', {name}, '{name}' <=> CASE {when_clauses} END" for name in columns
    )
    return counts.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, negative_count, first_offender)"
    )


def coercion_losses(
    source_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Count null, unparseable and valid values in each numeric column of a raw export."""
    existing_cols = [name for name in columns if name in source_df.columns]
    return _aggregate_per_column(
        source_df,
        existing_cols,
        raw_nulls="count_if({} IS NULL)",
        raw_values="count({})",
        number_count=f"count({to_number('string({})')})",
    ).selectExpr(
        "column_name",
        "raw_nulls",
        "raw_values - number_count AS lost_values",
        "number_count",
    )


def duplicate_keys(lines: DataFrame, key: str = "order_id") -> DataFrame:
    """Return a one-row summary of duplicates in ``key``, treating nulls as a single value.

    The result is empty if the column is missing.
    """
    if key not in lines.columns:
        return duplicate_keys(lines.withColumn(key, lit(None)), key).limit(0)
    return (
        lines.groupBy(key)
        .agg(*aliased_exprs(uses="count(*)"))
        .agg(
            *aliased_exprs(
                total_rows="coalesce(sum(uses), 0)",
                distinct_ids="count(*)",
                duplicate_rows="coalesce(sum(uses - 1), 0)",
                repeated_ids="count_if(uses > 1)",
                warn="count_if(uses > 1) > 0",
            )
        )
    )


def dataset_summary(lines: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's size, categories, statuses and exact date range."""
    return (
        with_order_date(lines)
        .groupBy("category_name", "order_status")
        .agg(
            *aliased_exprs(
                lines="count(*)",
                first_date="min(order_date)",
                last_date="max(order_date)",
            )
        )
        .agg(
            *aliased_exprs(
                total_rows="coalesce(sum(lines), 0)",
                total_columns=str(len(lines.columns)),
                categories="count(DISTINCT category_name)",
                statuses="array_join(sort_array(collect_set(order_status)), ',')",
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )


def snapshot_freshness(
    snapshots: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
    stale_after_days: float = STALE_AFTER_DAYS,
) -> DataFrame:
    """Report the age and staleness of the latest ``saved_at``, overall or per ``by`` group."""
    age = days_between("max(saved_at)", timestamp_literal(as_of))
    return snapshots.groupBy(*by).agg(
        *aliased_exprs(
            saved_at="max(saved_at)",
            age_days=age,
            stale=f"{age} > {double(stale_after_days)}",
        )
    )


def policy_input_exclusions(lines: DataFrame) -> DataFrame:
    """Count order lines and units per category and ``outcome``.

    The outcome is either ``used`` or the reason a line is excluded from the inventory policy.
    """
    outcome_expr = f"""CASE
        WHEN order_status IS NULL THEN 'no_status'
        WHEN NOT ({IS_DEMAND}) THEN 'not_demand'
        WHEN category_name IS NULL THEN 'no_category'
        WHEN order_item_quantity IS NULL THEN 'no_quantity'
        WHEN days_for_shipping_real IS NULL THEN 'no_lead_time'
        WHEN order_date_dateorders IS NULL THEN 'no_date'
        WHEN order_date IS NULL THEN 'lead_time_only'
        ELSE 'used'
    END"""
    return (
        with_order_date(lines)
        .groupBy("category_name", *aliased_exprs(outcome=outcome_expr))
        .agg(*aliased_exprs(line_count="count(*)", units="sum(order_item_quantity)"))
    )


def find_spelling_variants(
    lines: DataFrame, column: str = "category_name"
) -> DataFrame:
    """Find names that differ only in case or accents and map each to its most frequent spelling."""

    # Spark has no built-in Unicode decomposition, so run a Python UDF once per distinct name.
    @arrow_udf(StringType())
    def normalize_names(names: pa.Array) -> pa.Array:
        keys = []
        for text in names.to_pylist():
            decomposed = unicodedata.normalize("NFD", text)
            keys.append(
                "".join(
                    c for c in decomposed if unicodedata.category(c)[0] != "M"
                ).lower()
            )
        return pa.array(keys, pa.string())

    window = over(["match_key"])
    return (
        lines.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*aliased_exprs(line_count="count(*)"))
        .select(column, normalize_names(column).alias("match_key"), "line_count")
        .withColumns(
            expr_map(
                preferred_name=f"min_by({column}, struct(-line_count, {column})) {window}",
                spellings=f"count(*) {window}",
            )
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def _counts_by_column(columns: Sequence[str], condition: str) -> str:
    """Build a struct expression that counts the rows matching ``condition`` for each column.

    ``{0}`` in the condition is a placeholder for the column name.
    """
    count_exprs = (f"count_if({condition.format(name)}) AS {name}" for name in columns)
    return f"struct({', '.join(count_exprs)})"


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Compute ``measures`` in a single scan, returning one row per column and ``by`` group.

    ``{}`` in a measure is a placeholder for the column name.
    """
    structs = []
    for column in columns:
        agg_exprs = (
            f"{template.replace('{}', column)} AS {name}"
            for name, template in measures.items()
        )
        structs.append(f"struct('{column}' AS column_name, {', '.join(agg_exprs)})")
    aggregated = df.groupBy(*by).agg(
        *aliased_exprs(reports=f"array({', '.join(structs)})")
    )
    return aggregated.selectExpr(*by, "inline(reports)")
