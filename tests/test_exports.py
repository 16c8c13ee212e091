"""Tests for reading, validating and loading CSV exports."""

import logging
import random
from pathlib import Path

import pytest
from shelfcast.plans.refresh import refresh
from shelfcast.queries import incremental, loading, loading_sql
from shelfcast.schema import REQUIRED_COLUMNS
from tests import awkward_data, brute_force
from tests.support import (
    assert_same_rows,
    run_duckdb,
    make_export_bytes,
    line,
    rows,
)

VALID_EXPORT = make_export_bytes([line(), line(day=1)])
# Synthetic export with an invalid (negative) quantity.
CORRUPT_EXPORT = make_export_bytes([line(), line(order_item_quantity=-1)])


def assert_matches_records(df, records):
    assert_same_rows(rows(df), [tuple(map(r.get, df.columns)) for r in records])


def test_records_match_reference_csv_reader(spark, data_dir):
    records = [
        record
        for export in brute_force.read_exports(data_dir)
        for record in export.records
    ]
    assert_matches_records(loading.extract_csv_scan(spark, data_dir), records)


def test_headers_match_reference_csv_reader(spark, data_dir):
    exports = brute_force.read_exports(data_dir)
    expected_mapping = [
        (export.file_id, position, header, name, export.names.count(name) > 1)
        for export in exports
        for position, (header, name) in enumerate(
            zip(export.headers, export.names), start=1
        )
    ]
    expected_required = [
        (export.file_id, name, name in export.names)
        for export in exports
        for name in REQUIRED_COLUMNS
    ]
    assert_same_rows(rows(loading.normalize_columns(spark, data_dir)), expected_mapping)
    assert_same_rows(rows(loading.required_columns(spark, data_dir)), expected_required)


def test_file_validation_results_match_reference(spark, data_dir):
    exports = brute_force.read_exports(data_dir)
    expected = [
        (export.file_id, len(export.records), *export.ruling) for export in exports
    ]
    assert_same_rows(rows(loading.extract_file_gate(spark, data_dir)), expected)


def test_streaming_ingest_loads_only_accepted_records(spark, data_dir):
    expected = []
    for export in brute_force.read_exports(data_dir):
        quantities = [record["order_item_quantity"] or 0 for record in export.loaded]
        expected.append(
            (export.file_id, export.ruling[0], len(quantities), sum(quantities))
        )
    assert_same_rows(rows(incremental.stream_extract_ingest(spark, data_dir)), expected)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_order_table_contains_accepted_records(spark, data_dir):
    loaded_records = [
        record
        for export in brute_force.read_exports(data_dir)
        for record in export.loaded
    ]
    assert_matches_records(loading.order_ingest_job(spark, data_dir), loaded_records)


def test_full_refresh_runs_analytics_on_loaded_records(spark, awkward_dir, tmp_path):
    loaded_records = [
        {name: record[name] for name in (*REQUIRED_COLUMNS, "shipping_mode")}
        for export in brute_force.read_exports(awkward_dir)
        for record in export.loaded
    ]
    loaded_dir = awkward_data.write_tables(tmp_path, {"order_lines": loaded_records})
    total_quantity = sum(
        record["order_item_quantity"] or 0 for record in loaded_records
    )
    expected = run_duckdb(loaded_dir, loading_sql.ANALYTICS_RERUN).fetchall()
    expected.append(
        (1, "ingest", "orders", "PASS", len(loaded_records), total_quantity)
    )
    assert_same_rows(rows(loading.full_refresh_run(spark, awkward_dir)), expected)


def test_refresh_without_exports_stops_at_ingest(spark, empty_dir):
    assert rows(loading.full_refresh_run(spark, empty_dir)) == [
        (1, "ingest", "orders", "FAIL", 0, 0)
    ]
