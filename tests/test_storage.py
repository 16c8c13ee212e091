"""Tests for order tables, layouts, databases, policy files and keyed tables."""

import os
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.cli import main
from shelfcast.errors import InvalidSourceError, ReconciliationError
from shelfcast.operators.joins import BROADCAST_LIMIT_CONF
from shelfcast.queries import loading
from shelfcast.schema import POLICY_METRICS
from shelfcast.sources import files, keyed_table, scratch
from shelfcast.sources.database import URL_SETTING, DatabaseTable
from shelfcast.sources.datasets import read_order_lines, read_table, write_dataset
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.order_table import LAYOUTS, OrderTable, write_layout
from shelfcast.sources.policy_files import read_policy, write_policy
from shelfcast.sources.snapshots import ForecastSnapshot
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    day,
    make_export_bytes,
    make_df,
    line,
    order_lines,
    get_physical_plan,
    rows,
    session_settings,
)

FAILURE_MESSAGE = "stopped on purpose"


def with_task_failure(df, column):
    """Return the DataFrame with a filter that makes a Spark task fail on evaluation."""
    error_expr = f"raise_error('{FAILURE_MESSAGE}') IS NULL OR {column} IS NULL"
    return df.repartition(2).filter(f"if(spark_partition_id() = 0, true, {error_expr})")


def test_reload_preserves_table_schema(spark, folder):
    table = OrderTable(spark, folder)
    table.reload(order_lines(spark, line(), line()), 2)
    original_dtypes = table.read().dtypes
    lines = order_lines(spark, line(sales=7))
    drifted_df = lines.select(*reversed(lines.columns)).withColumn(
        "sales", lines.sales.cast("int")
    )
    table.reload(drifted_df, 1)
    assert rows(table.read()) == rows(lines) and table.read().dtypes == original_dtypes

    table.reload(order_lines(spark), 0)
    assert table.read().isEmpty() and table.read().dtypes == original_dtypes


def test_failed_reload_preserves_existing_rows(spark, folder):
    table = OrderTable(spark, folder)
    lines = order_lines(spark, *[line()] * 20)
    table.reload(lines.limit(3), 3)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.reload(with_task_failure(lines, "sales"), 20)
    with pytest.raises(InvalidSourceError, match="lacks the columns dock"):
        table.reload(lines.selectExpr("*", "7 AS dock"), 20)
    assert table.read().count() == 3


def test_reload_fills_missing_column_with_null(spark, folder):
    table = OrderTable(spark, folder)
    lines = order_lines(spark, line())
    table.reload(lines, 1)
    table.reload(lines.drop("market"), 1)
    assert rows(table.read()) == rows(order_lines(spark, line(market=None)))


def test_table_persists_across_sessions(spark, folder):
    table = OrderTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.reload(order_lines(spark, line(), line()), 2)
    table = OrderTable(spark.newSession(), folder)
    assert table.read().count() == 2
    assert table.reload(order_lines(spark, line()), 1).reconciled


def test_reload_fails_on_row_count_mismatch_and_warns_on_null_quantities(
    spark, folder, caplog
):
    table = OrderTable(spark, folder)
    lines = order_lines(spark, line(order_item_quantity=None))
    table.reload(lines, 1)
    assert "1 stored rows have no quantity" in caplog.text
    with pytest.raises(ReconciliationError, match="loaded 2 rows but stored 1"):
        table.reload(order_lines(spark, line()), 2)
    assert rows(table.read()) == rows(lines)


@pytest.mark.parametrize(
    "layout, wanted",
    [
        ("category_date", {"category_name": "Rain Gear"}),
        ("mode_status", {"shipping_mode": "Express Air", "order_status": "COMPLETE"}),
    ],
)
def test_layout_enables_row_group_skipping(spark, sample_dir, folder, layout, wanted):
    total_rows = write_layout(
        read_order_lines(spark, sample_dir), folder, layout
    ).count()
    rows_to_scan = 0
    for metadata in map(pq.read_metadata, Path(folder).rglob("*.parquet")):
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            columns = map(row_group.column, range(row_group.num_columns))
            stats = {column.path_in_schema: column.statistics for column in columns}
            if all(
                stats[key].min <= value <= stats[key].max
                for key, value in wanted.items()
            ):
                rows_to_scan += row_group.num_rows
    assert 0 < rows_to_scan < total_rows / 4


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout_sort_partitions_fit_in_memory(spark, folder, layout):
    key_exprs = [
        f"string(id % 97) AS {name}" for name in ("category_name", "shipping_mode")
    ]
    other_exprs = (
        "'COMPLETE' AS order_status",
        "date_from_unix_date(int(id % 89)) AS order_date",
    )
    note_expr = "repeat(sha2(string(id), 512), 8) AS order_note"
    source = spark.range(20_000).selectExpr("id", *key_exprs, *other_exprs, note_expr)
    pq.write_table(
        source.toArrow(), f"{folder}.parquet", row_group_size=100, write_statistics=[]
    )
    settings = {
        "spark.shelfcast.sortBytesPerTask": "500000",
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        layout_df = write_layout(
            spark.read.parquet(f"{folder}.parquet"), folder, layout
        )
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"
    assert sorted(rows(layout_df)) == rows(source)
    assert (
        max(pq.read_metadata(path).num_rows for path in layout_df.inputFiles()) <= 1000
    )


def test_read_uses_layout_unless_stale(spark, folder):
    table = OrderTable(spark, folder)
    table.reload(order_lines(spark, line(sales=1)), 1)
    table.lay_out("mode_status")
    assert all(
        "orders_by_mode_status" in file
        for file in table.read("mode_status").inputFiles()
    )
    table.reload(order_lines(spark, line(sales=2)), 1)
    assert rows(table.read("mode_status"), "sales") == [(2,)]


def test_database_ingest_loads_exports_and_indexes_once(
    spark, awkward_dir, tmp_path, folder
):
    url = "jdbc:derby:memory:exports;create=true"
    database = DatabaseTable(url, connections=2)
    stored = loading.database_ingest_job(spark, awkward_dir, database)
    exports = brute_force.read_exports(awkward_dir)
    loaded = [record for export in exports for record in export.loaded]
    assert_same_rows(
        rows(stored), [tuple(map(record.get, stored.columns)) for record in loaded]
    )

    export = tmp_path / "export.csv"
    export.write_bytes(make_export_bytes([line(order_date_dateorders="01.01.2024")]))
    command = [
        "load-database",
        "--exports",
        str(export),
        "--store",
        folder,
        "--connections",
        "1",
    ]
    assert main([*command, "--jdbc-url", "jdbc:derby:memory:absent"]) == 1
    assert main([*command, "--jdbc-url", url, "--time-format", "dd.MM.yyyy"]) == 0
    assert rows(database.read(spark), "order_date") == [(day(0),)]

    other_table = DatabaseTable(url, "other")
    other_table.reload(database.read(spark))
    assert len(
        other_table.ensure_indexes(spark)
    ) == 3 and not other_table.ensure_indexes(spark)
    order_lines(spark, line()).write.jdbc(url, "other", mode="append")
    assert other_table.read(spark, "Crates").count() == 2


def test_database_category_filter_matches_arbitrary_strings_exactly(spark):
    # The third name simulates a SQL injection attempt.
    names = ["Crates", "crates ", "x' OR '1'='1' --", "%", "\\", ""]
    database = DatabaseTable("jdbc:derby:memory:tests;create=true", connections=2)
    database.reload(order_lines(spark, line(category_name="Gone")))
    database.reload(order_lines(spark, *(line(category_name=name) for name in names)))
    for name in names:
        assert rows(database.read_demand(spark, name), "category_name") == [(name,)]
    assert database.read(spark).count() == len(names)


def test_preexisting_table_is_readable_and_not_truncated_on_schema_mismatch(
    spark, folder, capsys
):
    lines = order_lines(spark, *(line(day=n) for n in range(60)))
    url = "jdbc:derby:memory:foreign;create=true"
    lines.write.jdbc(url, "orders")
    database = DatabaseTable(url)
    database.reload(lines)
    with pytest.raises(InvalidSourceError, match="lacks the columns dock"):
        database.reload(lines.selectExpr("*", "7 AS dock"))
    assert_same_rows(rows(database.read(spark, "Crates")), rows(lines))
    with session_settings(spark, {URL_SETTING: url}):
        assert main(["refresh", "--from-database", "--store", folder]) == 0
    assert capsys.readouterr().out.count("PASS") == 5


def test_database_reloads_when_task_retry_duplicates_rows(spark, monkeypatch, caplog):
    original_save = DataFrameWriter.save
    save_calls = []

    def duplicate_first_save(writer, **options):
        original_save(writer, **options)
        if not save_calls:
            original_save(writer, mode="append")
        save_calls.append(options)

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database = DatabaseTable("jdbc:derby:memory:retried;create=true")
    database.reload(order_lines(spark, line()))
    assert "stored 2; loading once more" in caplog.text
    assert database.read(spark).count() == 1


def test_reload_rejects_jdbc_dialect_without_truncate_support(spark):
    with pytest.raises(ValueError, match="without dropping"):
        DatabaseTable("jdbc:unheard-of:orders").reload(order_lines(spark, line()))


def test_policy_files_have_two_decimals_and_are_read_by_column_name(spark, folder):
    schema = "category_name string, " + ", ".join(
        f"{name} double" for name in POLICY_METRICS
    )
    policy = [
        (' A, "b" ', 1, 1, 1, 1, 1, 1, 12345.6),
        ("Low", 0.125, 2.675, 1, 0, 0, 1, 1),
    ]
    header, (high, low) = read_csv_rows(
        write_policy(make_df(spark, schema, policy), folder)
    )
    assert header == ["category_name", *POLICY_METRICS]
    assert [high[0], high[-1], *low[1:3]] == [' A, "b" ', "12345.60", "0.12", "2.67"]

    Path(folder, "older.csv").write_text("rop,category_name\r\n9.5,NA\r\n")
    actual = rows(read_policy(spark, folder), "category_name", "std_lead_time", "rop")
    assert sorted(actual) == [(' A, "b" ', 1, 12345.6), ("Low", 0, 1), ("NA", 0, 9.5)]

    missing = read_policy(spark, f"{folder}/none")
    assert missing.isEmpty() and missing.dtypes == read_policy(spark, folder).dtypes


def test_snapshot_freshness_uses_file_modification_time(spark, awkward_dir, folder):
    snapshot = ForecastSnapshot(spark, folder)
    saved_forecasts = read_table(spark, awkward_dir, "saved_forecasts")
    forecast = saved_forecasts.selectExpr("*", "1 AS category_rank")
    assert not snapshot.exists()
    snapshot.write(read_table(spark, awkward_dir, "saved_actuals"), forecast)
    assert snapshot.exists() and not snapshot.freshness().first().stale
    assert_same_rows(
        rows(snapshot.forecast()), rows(forecast, *snapshot.forecast().columns)
    )

    for part_file in Path(folder).rglob("*.csv"):
        os.utime(part_file, (0, datetime(2025, 12, 1, 12).timestamp()))
    assert not snapshot.freshness(datetime(2025, 12, 7)).first().stale
    assert snapshot.freshness(datetime(2025, 12, 10)).first().stale


def test_partial_write_invalidates_snapshot(spark, awkward_dir, folder):
    snapshot = ForecastSnapshot(spark, folder)
    actuals = read_table(spark, awkward_dir, "saved_actuals")
    unranked = read_table(spark, awkward_dir, "saved_forecasts")
    snapshot.write(actuals, unranked.selectExpr("*", "1 AS category_rank"))
    with pytest.raises(Exception, match="category_rank"):
        snapshot.write(actuals, unranked)
    assert not snapshot.exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_write_dataset_rejects_names_that_overwrite_parent_folder(spark, folder, name):
    with pytest.raises(ValueError, match="plain dataset name"):
        write_dataset(spark.range(1), folder, name)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first, second = (scratch.new_run_path(spark, "job") for _ in range(2))
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def pairs(spark, *records):
    return make_df(spark, "key int, value int", records)


@pytest.mark.parametrize("bucket_by", [(), ("key",)])
def test_merge_replaces_all_rows_per_key_across_rewrites(spark, folder, bucket_by):
    table = KeyedTable(spark, folder, "pairs", ["key"], bucket_by, merges_per_rewrite=2)
    expected = [(1, 0), (1, 0), (None, 0), (9, 0)]
    table.replace(pairs(spark, *expected))
    initial_snapshot = table.read()
    batches = [
        ([1], []),
        ([None, 2, 2], [1]),
        ([1], [1, 7]),
        ([], [2]),
        ([2], [None]),
        ([], []),
    ]
    for commit, (upserts, deletes) in enumerate(batches, start=1):
        new_rows = [(key, commit) for key in upserts]
        written = table.merge(
            pairs(spark, *new_rows), pairs(spark, *[(key,) for key in deletes])
        )
        assert_same_rows(rows(written), new_rows)
        assert_same_rows(rows(table.read(before=commit)), expected)
        expected = [
            row for row in expected if row[0] not in upserts + deletes
        ] + new_rows
        assert_same_rows(rows(table.read()), expected)
    assert initial_snapshot.count() == 4

    active_files = (
        table.read().inputFiles() + table.read(before=len(batches)).inputFiles()
    )
    superseded = [Path(path).name for path in table.superseded()]
    assert superseded and not any(
        name in path for name in superseded for path in active_files
    )


def test_merge_is_atomic_and_idempotent(spark, folder):
    table = KeyedTable(spark, folder, "pairs", ["key"])
    table.merge(pairs(spark, (1, 1)), commit=0)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.merge(with_task_failure(pairs(spark, *[(1, 2)] * 20), "value"), commit=1)
    assert rows(table.read()) == [(1, 1)]
    table.merge(pairs(spark, (1, 3)), commit=1)
    assert rows(table.merge(pairs(spark, (1, 4)), commit=1)) == [(1, 3)]
    assert rows(table.read()) == [(1, 3)]


def test_small_merge_avoids_file_rewrites_and_shuffle_on_read(spark, folder):
    table = KeyedTable(spark, folder, "pairs", ["key"])
    table.replace(spark.range(0, 800, 1, 8).selectExpr("int(id) AS key", "0 AS value"))
    original_files = set(table.read().inputFiles())
    table.merge(pairs(spark, (5, 1)))
    assert original_files < set(table.read().inputFiles())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(table.read())


def test_large_merge_rewrites_only_affected_files_and_skips_null_join_keys(
    spark, folder, as_if_large, monkeypatch
):
    def checked_join(stored, keys, on, how):
        assert stored.filter("key IS NULL").isEmpty()
        joined = original_join(stored, keys, on, how)
        assert "explode" not in get_physical_plan(joined)
        return joined

    table = KeyedTable(spark, folder, "pairs", ["key"])
    original_join = keyed_table.join_lookup
    key_expr = "if(id % 4 = 0, NULL, int(id)) AS key"
    table.replace(spark.range(0, 800, 1, 8).selectExpr(key_expr, "0 AS value"))
    original_files = set(table.read().inputFiles())
    monkeypatch.setattr(keyed_table, "join_lookup", checked_join)
    table.merge(pairs(spark, (5, 1), (799, 1), (900, 1)))

    assert len(original_files - set(table.read().inputFiles())) == 2
    assert "Exchange" not in get_physical_plan(table.read())
    assert rows(table.read(), "count(*)", "count(key)", "sum(value)") == [(801, 601, 3)]


def test_large_merge_copies_unchanged_rows_without_shuffle(spark, folder):
    table = KeyedTable(spark, folder, "pairs", ["key"])
    column_exprs = "int(id * 7919 % 40000) AS key", "spark_partition_id() AS value"
    stored = spark.range(0, 40_000, 1, 8).selectExpr(*column_exprs)
    upserts = {key: -1 for key in range(0, 44_000, 40)}
    table.replace(stored)
    settings = {
        BROADCAST_LIMIT_CONF: "10000",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with session_settings(spark, settings):
        table.merge(pairs(spark, *upserts.items()))

    assert sorted(rows(table.read())) == sorted((dict(rows(stored)) | upserts).items())
    partition_ids_per_file = [
        pq.read_table(path)["value"] for path in table.read().inputFiles()
    ]
    assert sum(
        len(ids) for ids in partition_ids_per_file if len(ids.unique()) > 1
    ) < len(upserts)


def test_key_lookup_prunes_buckets_without_listing_files(spark, folder, monkeypatch):
    table = KeyedTable(spark, folder, "pairs", ["key", "value"], bucket_by=["key"])
    table.replace(
        spark.range(900).selectExpr("int(id % 90) AS key", "int(id) AS value")
    )
    monkeypatch.delattr(files, "find")
    pruned_df = table.read(near=pairs(spark, (7, 0)))
    assert (len(pruned_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)
    assert pruned_df.filter("key = 7").count() == 10
