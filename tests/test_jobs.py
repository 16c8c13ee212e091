"""Tests for batch job outputs, failure handling and the CLI."""

import logging
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.cli import main
from shelfcast.errors import JobError
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.joins import BROADCAST_LIMIT_CONF, join_lookup
from shelfcast.operators.scenarios import Scenario
from shelfcast.plans import reports
from shelfcast.plans.refresh import refresh
from shelfcast.plans.upserts import (
    MergedOrders,
    StoredDailyDemand,
    StoredPolicies,
    apply_feed,
)
from shelfcast.queries import PLANNING_TIME, incremental_sql, loading, loading_sql
from shelfcast.queries.catalog import QUERIES
from shelfcast.schema import ORDER_LINE_COLUMNS, REQUIRED_COLUMNS, SITE
from shelfcast.sources.datasets import read_order_lines, read_table
from shelfcast.sources.order_table import OrderTable
from tests import awkward_data, brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    day,
    run_duckdb,
    make_export_bytes,
    make_df,
    line,
    order_lines,
    rows,
    session_settings,
)


def list_datasets(store_dir):
    return {path.name for path in Path(store_dir).iterdir()}


def list_non_empty_reports(spark, store_dir):
    report_dfs = {
        name: spark.read.parquet(f"{store_dir}/{name}") for name in reports.RISK_REPORTS
    }
    return {name for name, df in report_dfs.items() if not df.isEmpty()}


def test_empty_report_is_written_with_warning(spark, folder, caplog):
    reports.publish_risk_reports(order_lines(spark, line()), folder)
    assert list_non_empty_reports(spark, folder) == {"reliability", "health"}
    assert "the volatility report is empty" in caplog.text


def test_failed_report_raises_after_other_reports_are_written(spark, folder):
    lines_df = order_lines(spark, line(), line(day=40)).drop("shipping_mode")
    with pytest.raises(JobError, match="failed reports: reliability"):
        reports.publish_risk_reports(lines_df, folder)
    assert list_non_empty_reports(spark, folder) == {"volatility", "health"}


def test_refresh_leaves_no_stale_data_after_failed_or_empty_outputs(spark, tmp_path):
    def read_store(store_dir):
        table_paths = {
            path.name: path
            for path in store_dir.iterdir()
            if path.name != "inventory_policy"
        }
        tables = {
            name: pq.read_table(path).to_pydict() for name, path in table_paths.items()
        }
        del tables["refresh_status"]["seconds"]
        return tables, read_csv_rows(store_dir)

    refresh(
        order_lines(spark, *(line(day=n) for n in range(70))), str(tmp_path / "used")
    )
    short_history_df = order_lines(spark, line(category_name="New")).drop(
        "shipping_mode"
    )
    for store in ("used", "fresh"):
        refresh(short_history_df, str(tmp_path / store))
    assert read_store(tmp_path / "used") == read_store(tmp_path / "fresh")


def test_policy_summary_is_written_at_any_log_level(spark, folder):
    lines = [line(category_name=f"c{n}", order_item_quantity=n) for n in range(12)] * 2
    reports.publish_policy(order_lines(spark, *lines), folder)
    summary_df = spark.read.parquet(f"{folder}/policy_headlines")
    assert rows(summary_df, "categories", "lines_used", "highest.rop") == [
        (12, 24, [66, 60, 54, 48, 42, 36, 30, 24, 18, 12])
    ]


def test_refresh_continues_after_failed_stage(spark, folder):
    results = refresh(order_lines(spark, line()).drop("shipping_mode"), folder)
    assert [result.status for result in results] == ["FAIL", "PASS", "FAIL"]
    status_df = spark.read.parquet(f"{folder}/refresh_status").where(
        "row_count > 0 AND seconds > 0"
    )
    assert rows(status_df, "stage_no", "output", "control_total") == [(3, "policy", 10)]


def test_published_policy_is_sorted_across_part_files(
    spark, sample_dir, folder, as_if_large, caplog
):
    with caplog.at_level(logging.INFO, "shelfcast"):
        policy_df = reports.publish_policy(read_order_lines(spark, sample_dir), folder)
    categories = [
        category for (category,) in rows(policy_df.orderBy("rop_rank"), "category_name")
    ]
    assert len(list(Path(folder).rglob("*.csv"))) > 1
    assert [record[0] for record in read_csv_rows(folder)[1]] == categories
    assert f"analysed {len(categories)} categories" in caplog.text
    assert f"10. {categories[9]}:" in caplog.text


@pytest.mark.parametrize("sort_by", ["category_name", "avg_lead_time"])
def test_policy_view_is_exported_in_sort_order(
    spark, awkward_dir, folder, as_if_large, sort_by
):
    policies_df = read_table(spark, awkward_dir, "saved_policies")
    reports.publish_policy_view(policies_df, folder, sort_by=sort_by, within=SITE)
    header, records = read_csv_rows(folder)
    sort_expr = "0" if sort_by == "category_name" else f"-{sort_by}"
    expected = sorted(rows(policies_df, "string(site_id)", sort_expr, "category_name"))
    assert [record[:2] for record in records] == [
        [site, category] for site, _, category in expected
    ]
    assert ",".join(header) == (
        "site_id,Category,Avg Daily Demand,σ Daily Demand,Avg Lead Time (days),std_lead_time,"
        "Safety Stock,Cycle Stock,ROP"
    )


def test_scenario_report_totals_selected_categories(spark, awkward_dir, folder):
    policy_df = read_table(spark, awkward_dir, "saved_policies").where("site_id = 1")
    report_df = reports.publish_scenario(
        policy_df, folder, Scenario("99%"), ["NA", "Café Kit", "None"]
    )
    report_pdf = report_df.toPandas()
    assert sorted(report_pdf.category_name) == ["Café Kit", "NA"]
    assert report_pdf.rop_delta.is_monotonic_decreasing
    assert list(report_pdf.total_rop_new) == pytest.approx(
        [report_pdf.rop_new.sum()] * 2
    )


def test_merge_counts_changed_keys_and_is_idempotent(spark, folder):
    def make_update(item_id, change_type):
        version = {"update_id": item_id, "changed_at": datetime(2026, 1, 1)}
        return line(order_item_id=item_id, change_type=change_type, **version)

    orders = MergedOrders(spark, folder)
    orders.load(
        order_lines(spark, *(line(order_item_id=n) for n in (1, 1, 2, 2, None)))
    )
    updates = [
        make_update(1, "upsert"),
        make_update(2, "delete"),
        make_update(3, "upsert"),
        make_update(4, "delete"),
    ]
    assert orders.merge(make_df(spark, "order_updates", updates)) == (1, 1, 1)
    assert orders.merge(make_df(spark, "order_updates", updates)) == (0, 0, 0)
    assert_same_rows(rows(orders.read(), "order_item_id"), [(1,), (3,), (None,)])


def test_overlapping_out_of_order_change_feeds_converge(spark, awkward_dir, folder):
    updates_df = read_table(spark, awkward_dir, "order_updates")
    orders = MergedOrders(spark, folder)
    demand = StoredDailyDemand(spark, folder)
    for predicate in ("day(changed_at) >= 2", "update_id >= 100", "update_id < 150"):
        apply_feed(
            read_order_lines(spark, awkward_dir), updates_df.where(predicate), folder
        )

    expected = run_duckdb(awkward_dir, incremental_sql.ORDER_LINES_UPSERT)
    columns = [column[0] for column in expected.description]
    assert_same_rows(rows(orders.read(), *columns), expected.fetchall())
    assert_same_rows(rows(demand.table.read()), rows(daily_demand(orders.read())))


def test_daily_demand_reflects_order_changes_from_other_jobs(spark, folder):
    empty_updates_df = make_df(spark, "order_updates", [])
    demand = StoredDailyDemand(spark, folder)
    apply_feed(order_lines(spark, line()), empty_updates_df, folder)
    MergedOrders(spark, folder).load(order_lines(spark, line(day=5)))
    apply_feed(None, empty_updates_df, folder)
    assert rows(demand.table.read()) == [("Crates", day(5), 10)]


def test_daily_demand_refresh_is_idempotent(spark, awkward_dir, folder):
    lines_df = read_order_lines(spark, awkward_dir)
    demand = StoredDailyDemand(spark, folder)
    updates_df = read_table(spark, awkward_dir, "order_updates")
    demand.load(lines_df)
    first_run = rows(
        demand.refresh(lines_df, updates_df),
        "category_name",
        "ds",
        "y",
        "y AS previous_y",
    )
    assert_same_rows(rows(demand.refresh(lines_df, updates_df)), first_run)


def test_policy_refresh_is_idempotent(spark, awkward_dir, folder):
    lines_df = read_order_lines(spark, awkward_dir)
    policies = StoredPolicies(spark, folder)
    policies.load(read_table(spark, awkward_dir, "saved_policies"))
    first_run = rows(policies.refresh(lines_df, PLANNING_TIME))
    assert {row[-1] for row in first_run} == {"kept", "updated", "inserted"}
    assert set(rows(policies.refresh(lines_df, PLANNING_TIME))) == {
        (*r[:-1], "kept") for r in first_run
    }


def test_cli_runs_end_to_end_from_exports_to_views(spark, tmp_path, folder, capsys):
    def run_cli(*args):
        return main([*args, "--store", folder]), capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [line(day=n, order_item_quantity=1 + n % 4) for n in range(70)]
    (landing_dir / "a.csv").write_bytes(
        make_export_bytes(lines, [*REQUIRED_COLUMNS, "shipping_mode"])
    )

    assert run_cli("refresh", "--skip-ingest")[0] == 1
    assert run_cli("refresh", "--exports", str(tmp_path / "nowhere"))[0] == 1
    assert run_cli("scenario")[0] == 1

    exit_code, stdout = run_cli("refresh", "--exports", str(landing_dir))
    assert exit_code == 0 and stdout.count("PASS") == 6
    stored_files = set(Path(folder, "orders").rglob("*"))
    Path(folder, "inventory_policy", "part-half-written.csv").write_text(
        "category_name\nStray\n"
    )
    exit_code, stdout = run_cli("refresh", "--skip-ingest")
    assert exit_code == 0 and stdout.count("PASS") == 5
    assert set(Path(folder, "orders").rglob("*")) == stored_files
    assert len(read_csv_rows(f"{folder}/inventory_policy")[1]) == 1

    assert run_cli("forecast", "--list") == (0, "1. Crates (default)\n")
    assert run_cli("snapshot")[0] == 0
    for command in (
        ["forecast"],
        ["scenario", "--multiplier", "2"],
        ["policy", "--search", "^CR"],
    ):
        exit_code, stdout = run_cli(*command)
        assert exit_code == 0 and "Crates" in stdout
    assert run_cli("scenario", "--multiplier", "3")[0] == 1


def test_batch_load_streaming_ingest_and_merge_share_order_table(
    spark, tmp_path, folder, capsys
):
    def run_cli_and_read_orders(*args):
        format_args = [
            "--time-format",
            "M/d/yyyy H:mm:ss",
            "--time-format",
            "dd.MM.yyyy HH:mm",
        ]
        main([*map(str, args), "--store", folder, *format_args])
        return sorted(
            rows(OrderTable(spark, folder).read(), "order_item_id", "order_date")
        )

    def write_export(name, *id_timestamp_pairs):
        lines = [
            line(order_item_id=n, order_date_dateorders=timestamp)
            for n, timestamp in id_timestamp_pairs
        ]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            make_export_bytes(lines, [*REQUIRED_COLUMNS, "order_item_id"])
        )
        return tmp_path / name

    timestamps = ["1/1/2024 9:30:59", "1/1/2024 9:30", "2.1.2024 09:30"]
    first_export = write_export("first.csv", *enumerate(timestamps, start=1))
    other_export = write_export("other.csv", (9, "03.01.2024 09:30"))
    expected_loaded = [(1, day(0)), (2, None), (3, None)]
    assert run_cli_and_read_orders("load", "--export", first_export) == expected_loaded
    assert run_cli_and_read_orders("refresh", "--exports", other_export) == [
        (9, day(2))
    ]
    assert run_cli_and_read_orders("load", "--export", first_export) == expected_loaded
    landing_dir = write_export("landing/a.csv", (4, "02.01.2024 09:30")).parent
    assert run_cli_and_read_orders("watch", "--exports", landing_dir) == [
        *expected_loaded,
        (4, day(1)),
    ]

    write_export("landing/b.csv", (5, "30.02.2024 09:30"), (6, "001/1/2024 9:30:00"))
    date_update = line(
        order_item_id=4, order_date_dateorders="05.01.2024 00:00", change_type="upsert"
    )
    updates = [date_update, line(order_item_id=1, change_type="delete")]
    updates = [
        dict(row, update_id=n, changed_at=datetime(2026, 1, 1))
        for n, row in enumerate(updates)
    ]
    input_dir = awkward_data.write_tables(tmp_path, {"order_updates": updates})
    for _ in range(2):
        actual = run_cli_and_read_orders(
            "update", "--exports", landing_dir, "--data", input_dir
        )
        assert actual == [(2, None), (3, None), (4, day(4)), (5, None), (6, None)]
    assert rows(spark.read.parquet(f"{folder}/health"), "total_sales") == [(250,)]

    capsys.readouterr()
    assert main(["superseded", "--store", folder]) == 0
    assert len(capsys.readouterr().out.split()) == 2


def test_incremental_refresh_runs_analytics_on_ingested_and_merged_lines(
    spark, awkward_dir, tmp_path
):
    def read_records(table_name):
        return pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()

    def make_status_row(stage, output, lines):
        return (
            stage,
            output,
            "PASS",
            len(lines),
            sum(r["order_item_quantity"] or 0 for r in lines),
        )

    ingested_lines = [
        {name: record.get(name) for name in ORDER_LINE_COLUMNS[3:]}
        | {
            "order_item_id": (
                int(raw_id) if (raw_id := record.get("order_item_id")) else None
            )
        }
        for export in brute_force.read_exports(awkward_dir)
        for record in export.loaded
    ]
    updates = sorted(
        read_records("order_updates"),
        key=lambda row: (row["changed_at"], row["update_id"]),
    )
    latest_updates = {row["order_item_id"]: row for row in updates}
    merged_lines = [
        row
        for row in read_records("order_lines") + ingested_lines
        if row["order_item_id"] not in latest_updates
    ]
    merged_lines += [
        row for row in latest_updates.values() if row["change_type"] != "delete"
    ]
    dated_lines = [
        row
        for row in merged_lines
        if brute_force.parse_date(row["order_date_dateorders"])
    ]

    merged_dir = awkward_data.write_tables(tmp_path, {"order_lines": merged_lines})
    expected = [
        row[1:]
        for row in run_duckdb(merged_dir, loading_sql.ANALYTICS_RERUN).fetchall()
    ]
    expected += [
        make_status_row("land", "exports", ingested_lines),
        make_status_row("merge", "orders", merged_lines),
    ]
    expected += [make_status_row("merge", "dated_orders", dated_lines)]
    assert_same_rows(
        rows(loading.incremental_refresh_run(spark, awkward_dir, None)), expected
    )


def test_incremental_refresh_prunes_most_unchanged_lines_before_join(
    spark, tmp_path, monkeypatch
):
    def join_lookup_spy(stored_df, *args):
        join_input_counts.append(stored_df.count())
        return join_lookup(stored_df, *args)

    update_fields = {
        "change_type": "upsert",
        "changed_at": datetime(2026, 1, 1),
        "order_item_quantity": 1,
    }
    tables = {
        "order_lines": [line(day=n % 90, order_item_id=n) for n in range(4000)],
        "order_updates": [
            line(order_item_id=n, update_id=n, **update_fields)
            for n in range(0, 4000, 20)
        ],
    }
    input_dir = awkward_data.write_tables(tmp_path, tables)
    join_input_counts = []
    for module in ("plans.upserts", "sources.keyed_table"):
        monkeypatch.setattr(f"shelfcast.{module}.join_lookup", join_lookup_spy)
    with session_settings(spark, {BROADCAST_LIMIT_CONF: "2000"}):
        outputs = rows(loading.incremental_refresh_run(spark, input_dir))
    assert ("merge", "orders", "PASS", 4000, 38_200) in outputs
    assert 200 <= min(join_input_counts) <= max(join_input_counts) < 300


def test_failed_stage_returns_nonzero_exit_code(spark, tmp_path, folder, capsys):
    export_path = tmp_path / "one_day.csv"
    export_path.write_bytes(
        make_export_bytes([line()], [*REQUIRED_COLUMNS, "shipping_mode"])
    )
    assert main(["load", "--export", str(export_path), "--store", folder]) == 0
    OrderTable(spark, folder).read().write.parquet(f"{folder}/copy")
    assert main(["refresh", "--orders", f"{folder}/copy", "--store", folder]) == 1
    assert capsys.readouterr().out.count("FAIL") == 1


def test_cli_runs_merge_and_stream_commands(spark, awkward_dir, folder, capsys):
    for command in (["merge"], ["stream", "reorder_alerts"]):
        assert main([*command, "--data", awkward_dir, "--store", folder]) == 0
    assert list_datasets(folder) == {"orders", "daily_demand", "streams"}
    assert "previous_on_hand" in capsys.readouterr().out


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE)) == set(QUERIES)


def test_cli_runs_named_query(spark, awkward_dir, folder):
    assert (
        main(["query", "duplicate_keys", "--data", awkward_dir, "--store", folder]) == 0
    )
    assert spark.read.parquet(f"{folder}/query_results/duplicate_keys").first().warn
