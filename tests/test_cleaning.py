"""Tests for cleaning and validating raw exports."""

import logging
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.errors import InvalidSourceError
from shelfcast.functions.text import normalize_header_expr, normalize_header
from shelfcast.operators import cleaning, quality
from tests.brute_force import parse_date, parse_number, clean_text
from tests.support import make_df, line, order_lines, rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def fixed_size_lists(elements):
    return st.lists(elements, min_size=150, max_size=150)


def make_string_column_df(spark, column, values):
    return make_df(spark, f"{column} string", [(value,) for value in values])


def test_normalizes_column_names(spark):
    raw_df = (
        spark.range(1)
        .selectExpr(*"1234")
        .toDF("Order  ID", "Sales$", "_a.b (%)", "Größe")
    )
    assert cleaning.normalize_columns(raw_df).columns == [
        "order_id",
        "sales",
        "a_b",
        "gr_e",
    ]


def test_rejects_columns_that_collide_after_normalization(spark):
    with pytest.raises(InvalidSourceError, match="colliding columns: sales"):
        cleaning.normalize_columns(spark.sql("SELECT 1 AS Sales, 2 AS `Sales (%)`"))


@few_examples
@given(fixed_size_lists(st.text(st.characters(max_codepoint=255), max_size=8)))
def test_spark_header_normalization_matches_python_and_is_idempotent(spark, headers):
    names = [
        name
        for (name,) in rows(
            make_string_column_df(spark, "h", headers), normalize_header_expr("h")
        )
    ]
    assert names == [normalize_header(header) for header in headers]
    assert names == [normalize_header(name) for name in names]


@few_examples
@given(fixed_size_lists(st.text("na \t\n\x0b\x1f\x85\xa0 ​　é", max_size=6)))
def test_clean_strings_trims_whitespace_and_is_idempotent(spark, values):
    cleaned_df = cleaning.clean_strings(make_string_column_df(spark, "market", values))
    assert rows(cleaned_df) == [(clean_text(value),) for value in values]
    assert rows(cleaning.clean_strings(cleaned_df)) == rows(cleaned_df)


@few_examples
@given(fixed_size_lists(st.text("00112299..++-eEdx \t\x01٣", max_size=6)))
def test_coerce_numerics_accepts_only_finite_decimals(spark, values):
    coerced_df = cleaning.coerce_numerics(make_string_column_df(spark, "sales", values))
    assert rows(coerced_df) == [(parse_number(value),) for value in values]
    assert rows(cleaning.coerce_numerics(coerced_df)) == rows(coerced_df)


def test_date_parsing_matches_reference_on_edge_cases(spark):
    parts = [
        "",
        "0",
        "00",
        "2",
        "02",
        "002",
        "12",
        "13",
        "29",
        "31",
        "32",
        "+1",
        "1T",
        "٣",
    ]
    years = ["0000", "0001", "1900", "2000", "2024", "9999", "24", "02024", "-024"]
    times = [
        "0:00",
        "09:59",
        "23:59",
        "24:00",
        "9:60",
        "9:5",
        "009:00",
        "9:00 ",
        "9:00:00",
        "",
    ]
    values = [f"{m}/{d}/{y} 2:30" for m in parts for d in parts for y in years]
    values += [f"3/9/2025 {time}" for time in times]
    parsed_df = cleaning.with_order_date(
        make_string_column_df(spark, "order_date_dateorders", values)
    )
    assert rows(parsed_df) == [(value, parse_date(value)) for value in values]


def test_parses_order_dates_with_custom_format(spark):
    raw_df = make_string_column_df(
        spark, "order_date_dateorders", ["18.03.2025", "soon", None]
    )
    assert rows(
        cleaning.parse_order_dates(raw_df, "dd.MM.yyyy"), "order_date", "unreadable"
    ) == [
        (date(2025, 3, 18), False),
        (None, True),
        (None, False),
    ]


def test_accepts_valid_order_line(spark):
    quality.validate_source(order_lines(spark, line()))


def test_rejects_missing_required_column(spark):
    with pytest.raises(ValueError, match="missing required columns: category_name"):
        quality.validate_source(order_lines(spark, line()).drop("category_name"))


@pytest.mark.parametrize("column", ["order_item_quantity", "days_for_shipping_real"])
def test_rejects_negative_values(spark, column):
    lines_df = order_lines(
        spark, line(**{column: -1}), line(days_for_shipment_scheduled=-1)
    )
    with pytest.raises(ValueError, match=f"1 negative values in {column}"):
        quality.validate_source(lines_df)


def test_non_numeric_values_high_null_rates_and_duplicate_order_ids_only_warn(
    spark, caplog
):
    with caplog.at_level(logging.WARNING):
        lines_df = order_lines(spark, line(), line(sales=None))
        assert (
            quality.validate_source(
                lines_df.withColumn("order_item_total", lines_df.market)
            )
            == 2
        )
        quality.log_duplicate_order_ids(lines_df)
    assert "2 values of order_item_total are not numbers" in caplog.text
    assert "sales is null in 50.0%" in caplog.text
    assert "1 rows repeat an order_id" in caplog.text


@pytest.mark.parametrize(
    "nulls, level", [(0, "none"), (1, "acceptable"), (2, "warning")]
)
def test_null_rate_warns_only_above_20_percent(spark, nulls, level):
    lines_df = order_lines(
        spark, *(line(sales=None if n < nulls else 1) for n in range(5))
    )
    assert rows(quality.null_rates(lines_df, ["sales"]), "level") == [(level,)]


def test_skips_duplicate_check_without_order_id_column(spark):
    assert quality.duplicate_keys(
        order_lines(spark, line(), line()).drop("order_id")
    ).isEmpty()


def test_snapshot_age_ignores_dst_transition(spark):
    snapshots = [
        (1, datetime(2025, 3, 9, 2, 30)),
        (2, datetime(2025, 3, 9, 2, 29, 59, 999999)),
    ]
    freshness_df = quality.snapshot_freshness(
        make_df(spark, "site_id bigint, saved_at timestamp_ntz", snapshots),
        as_of=datetime(2025, 3, 16, 2, 30),
        by=["site_id"],
    )
    assert sorted(rows(freshness_df, "site_id", "age_days = 7", "stale")) == [
        (1, True, False),
        (2, False, True),
    ]
