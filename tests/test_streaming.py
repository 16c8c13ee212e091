"""Tests that streams match batch results across micro-batch splits, arrival orders and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.cli import main
from shelfcast.queries import loading
from shelfcast.sources.datasets import read_table, stream_table
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.streaming.change_feed import FeedDailyDemand, FeedQuality, OrderState
from shelfcast.streaming.exports import ExportIngest
from shelfcast.streaming.order_lines import (
    LateDeliveryRate,
    PlanBreaches,
    PolicyRefresh,
)
from shelfcast.streaming.stock_counts import ReorderAlerts
from tests.support import (
    assert_same_rows,
    run_duckdb,
    make_export_bytes,
    line,
    rows,
    get_reference_sql,
)

STREAMS = {
    "stream_order_state": (OrderState, "order_updates"),
    "stream_daily_demand": (FeedDailyDemand, "order_updates"),
    "stream_feed_quality": (FeedQuality, "order_updates"),
    "stream_late_delivery_rate": (LateDeliveryRate, "order_lines"),
    "stream_policy_refresh": (PolicyRefresh, "order_lines"),
    "stream_plan_breaches": (PlanBreaches, "order_lines", "saved_forecasts"),
    "stream_reorder_alerts": (ReorderAlerts, "stock_counts", "saved_policies"),
}


class IncrementalSource:
    """Streaming file source that delivers a table's rows in random order, in three parts."""

    def __init__(self, spark, source_dir, table, folder):
        self.spark = spark
        self.table = table
        self.folder = folder
        full_table = pq.read_table(f"{source_dir}/{table}.parquet")
        indices = random.Random(3).sample(range(len(full_table)), len(full_table))
        self.parts = [full_table.take(indices[start::3]) for start in range(3)]
        (folder / f"{table}.parquet").mkdir()

    def stream_with(self, *part_indices):
        for index in part_indices:
            pq.write_table(
                self.parts[index], self.folder / f"{self.table}.parquet" / f"{index}"
            )
        return stream_table(self.spark, str(self.folder), self.table, batch_bytes=1)


@pytest.mark.parametrize("query", STREAMS)
def test_stream_is_exactly_once_after_failure_between_writes(
    spark, awkward_dir, tmp_path, folder, monkeypatch, query
):
    job_cls, table, *lookups = STREAMS[query]
    lookup_dfs = [read_table(spark, awkward_dir, name) for name in lookups]
    source = IncrementalSource(spark, awkward_dir, table, tmp_path)
    original_merge = KeyedTable.merge

    def fail_after_first_write_of_second_batch(self, rows, removed=None, commit=None):
        written = original_merge(self, rows, removed, commit)
        if commit == 1:
            raise RuntimeError("stopped on purpose")
        return written

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(KeyedTable, "merge", fail_after_first_write_of_second_batch)
        job_cls(spark, folder, *lookup_dfs).catch_up(source.stream_with(0, 1))
    result = job_cls(spark, folder, *lookup_dfs).catch_up(source.stream_with(2))

    expected = run_duckdb(awkward_dir, get_reference_sql(query))
    actual = rows(result, *(column[0] for column in expected.description))
    assert actual
    assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    "query", ["stream_daily_demand", "stream_policy_refresh", "stream_reorder_alerts"]
)
def test_small_batch_prunes_most_state_files(
    spark, sample_dir, tmp_path, folder, as_if_large, monkeypatch, query
):
    job_cls, table, *lookups = STREAMS[query]
    job = job_cls(
        spark, folder, *(read_table(spark, sample_dir, name) for name in lookups)
    )
    source = IncrementalSource(spark, sample_dir, table, tmp_path)
    original_read = KeyedTable.read
    scan_ratios = []
    full_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    source.parts = [full_table[:-2], full_table[-2:]]
    job.catch_up(source.stream_with(0))

    def spy_read(self, before=None, near=None):
        df = original_read(self, before, near)
        scan_ratios.append(
            len(df.inputFiles()) / len(original_read(self, before).inputFiles())
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        job.start(source.stream_with(1)).awaitTermination()
    assert 0 < max(scan_ratios) <= 3 / 8
    expected = run_duckdb(sample_dir, get_reference_sql(query))
    actual = rows(job.result(), *(column[0] for column in expected.description))
    assert_same_rows(actual, expected.fetchall())


def test_export_ingest_is_idempotent_on_batch_replay(
    spark, awkward_dir, tmp_path, folder
):
    class FailingExportIngest(ExportIngest):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            raise RuntimeError("stopped on purpose")

    source = IncrementalSource(spark, awkward_dir, "extract_files", tmp_path)
    job = ExportIngest(spark, folder)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        FailingExportIngest(spark, folder).catch_up(source.stream_with(0))
    actual = job.catch_up(source.stream_with(1, 2))

    expected = loading.extract_file_gate(spark, awkward_dir)
    expected_orders = loading.order_ingest_job(spark, awkward_dir)
    assert_same_rows(
        rows(actual, "file_id", "verdict"), rows(expected, "file_id", "verdict")
    )
    assert_same_rows(
        rows(job.orders(), *expected_orders.columns), rows(expected_orders)
    )


def test_watch_ingests_each_file_once_regardless_of_age(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for sales in (1, 2):
        (landing_dir / f"{sales}.csv").write_bytes(
            make_export_bytes([line(sales=sales)])
        )
        os.utime(landing_dir / f"{sales}.csv", (0, 1e9 / sales))
        assert main(["watch", "--exports", str(landing_dir), "--store", folder]) == 0
    assert sorted(rows(ExportIngest(spark, folder).orders(), "sales")) == [(1,), (2,)]
