"""The command line. Every job works on one store: a folder that holds its tables and reports."""

import argparse
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import JobError, ReconciliationError
from shelfcast.functions.dates import ORDER_TIME_FORMAT
from shelfcast.operators.forecast_views import summarize_future
from shelfcast.operators.policy_views import SORT_POSITIONS, summarize_policy
from shelfcast.operators.scenarios import (
    Scenario,
    sort_by_rop_delta_desc,
    scenario_totals,
)
from shelfcast.plans.forecasts import (
    category_choices,
    category_forecast,
    publish_snapshot,
)
from shelfcast.plans.ingest import (
    ingest_into_database,
    load_export,
    load_with_quarantine,
)
from shelfcast.plans.refresh import (
    StageResult,
    refresh,
    refresh_incrementally,
    build_status_table,
)
from shelfcast.plans.reports import publish_policy_view, publish_scenario
from shelfcast.plans.upserts import apply_feed
from shelfcast.queries.catalog import QUERIES
from shelfcast.session import build_session
from shelfcast.settings import DEFAULT_SERVICE_LEVEL, SERVICE_LEVEL_Z, SNAPSHOT_TOP_N
from shelfcast.sources import files
from shelfcast.sources.database import DEFAULT_CONNECTIONS, URL_SETTING, DatabaseTable
from shelfcast.sources.datasets import (
    read_order_lines,
    read_table,
    stream_table,
    table_path,
    write_dataset,
)
from shelfcast.sources.exports import read_export, read_exports, stream_exports
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.order_table import OrderTable
from shelfcast.sources.policy_files import POLICY_DATASET, read_policy
from shelfcast.sources.scratch import materialize
from shelfcast.sources.snapshots import ForecastSnapshot
from shelfcast.streaming.change_feed import FeedDailyDemand, FeedQuality, OrderState
from shelfcast.streaming.exports import ExportIngest
from shelfcast.streaming.order_lines import (
    LateDeliveryRate,
    PlanBreaches,
    PolicyRefresh,
)
from shelfcast.streaming.stock_counts import ReorderAlerts

log = logging.getLogger(__name__)

# Maps each stream name to its job class, source table and any static lookup tables.
_STREAMING_JOBS = {
    "order_state": (OrderState, "order_updates"),
    "daily_demand": (FeedDailyDemand, "order_updates"),
    "feed_quality": (FeedQuality, "order_updates"),
    "late_delivery_rate": (LateDeliveryRate, "order_lines"),
    "policy_refresh": (PolicyRefresh, "order_lines"),
    "plan_breaches": (PlanBreaches, "order_lines", "saved_forecasts"),
    "reorder_alerts": (ReorderAlerts, "stock_counts", "saved_policies"),
}
_HANDLED_ERRORS = (
    OSError,
    ValueError,
    JobError,
    ReconciliationError,
    PySparkException,
    Py4JJavaError,
)
_MAX_DISPLAY_ROWS = 50
_DATA_HELP = "folder with the input tables"
_EXPORTS_HELP = "CSV export, or folder of exports"
_FEED_HELP = (
    "folder with order_updates, and with the order_lines that a new store starts from"
)
_INTERVAL_HELP = 'interval such as "5 minutes"; without it, catch up and stop'
_Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exports, then publish the risk reports, the stock policy and the forecast."""
    if args.skip_ingest:
        source = OrderTable(spark, args.store)
    elif args.orders:
        source = spark.read.parquet(args.orders)
    elif args.from_database:
        source = materialize(_get_database_table(spark, args).read(spark))
    else:
        source = read_exports(spark, args.exports)
    _report_stage_results(spark, refresh(source, args.store, args.time_format))


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new exports and the change feed to the order table, then publish as refresh does."""
    results = refresh_incrementally(
        read_exports(spark, args.exports),
        read_table(spark, args.data, "order_updates"),
        args.store,
        args.time_format,
        _read_initial_lines(spark, args),
    )
    _report_stage_results(spark, results)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one large export into the order table, and nothing else."""
    load = load_with_quarantine if args.quarantine else load_export
    load(read_export(spark, args.export), args.store, args.time_format)


def _run_load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exports into the order table of a relational database."""
    exports = read_exports(spark, args.exports)
    ingest_into_database(
        exports, _get_database_table(spark, args), args.store, args.time_format
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add exports to the order table as they land in a folder, each once."""
    job = ExportIngest(spark, args.store, args.time_format)
    job.start(stream_exports(spark, args.exports), args.every).awaitTermination()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from an input table to which files are being added."""
    job_class, source_table, *lookup_tables = _STREAMING_JOBS[args.name]
    lookup_dfs = (read_table(spark, args.data, name) for name in lookup_tables)
    job = job_class(
        spark, files.join_path(args.store, "streams", args.name), *lookup_dfs
    )
    job.start(
        stream_table(spark, args.data, source_table), args.every
    ).awaitTermination()
    _show_rounded(job.result())


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the change feed into the order table and its daily demand."""
    updates = read_table(spark, args.data, "order_updates")
    apply_feed(_read_initial_lines(spark, args), updates, args.store, args.time_format)


def _run_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the tables of a store no longer use, and that may be expired."""
    for pattern in ("*/_commits", "streams/*/*/_commits"):
        for commits_dir in files.find(spark, args.store, pattern):
            parent_dir, table_name, _ = commits_dir.rsplit("/", 2)
            for path in KeyedTable(spark, parent_dir, table_name, keys=()).superseded():
                print(path)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish actuals and forecasts of the largest categories."""
    publish_snapshot(OrderTable(spark, args.store).read(), args.store, args.top)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the categories on offer and summarise one, from the snapshot or else from the orders."""
    snapshot = ForecastSnapshot(spark, args.store)
    orders = OrderTable(spark, args.store)
    choices = category_choices(snapshot, orders.read, args.top)
    for rank, name in enumerate(choices, start=1):
        print(f"{rank}. {name}" + (" (default)" if rank == 1 else ""))
    if args.list:
        return
    category = next(iter(choices), None) if args.category is None else args.category
    forecast = category_forecast(snapshot, orders.read, category)
    _show_rounded(summarize_future(forecast.filter("is_future"), ["category"]))


def _run_scenario(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the published policy for another service level and other lead times."""
    scenario = Scenario(args.service_level, args.multiplier)
    report = publish_scenario(
        _load_policy(spark, args), args.store, scenario, args.category
    )
    _show_rounded(
        sort_by_rop_delta_desc(report).select(
            "category_name", "rop_base", "rop_new", "rop_delta"
        )
    )
    _show_rounded(scenario_totals(report))


def _run_policy_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search and sort the published policy, and export that view."""
    policy = _load_policy(spark, args)
    view = publish_policy_view(policy, args.store, args.search, args.sort_by)
    _show_rounded(view.orderBy("list_position"))
    _show_rounded(summarize_policy(policy, args.search))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables, and store its result by its name."""
    result = QUERIES[args.name](spark, args.data)
    _show_rounded(
        write_dataset(result, files.join_path(args.store, "query_results"), args.name)
    )


def _load_policy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    path = files.join_path(args.store, POLICY_DATASET)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"no policy has been published at {path}; run a refresh first"
        )
    return read_policy(spark, path)


def _get_database_table(spark: SparkSession, args: argparse.Namespace) -> DatabaseTable:
    url = args.jdbc_url or spark.conf.get(URL_SETTING, None)
    if not url:
        raise ValueError(f"name the database with --jdbc-url or {URL_SETTING}")
    return DatabaseTable(url, args.table, connections=args.connections)


def _read_initial_lines(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    has_lines = files.exists(spark, table_path(args.data, "order_lines"))
    return read_order_lines(spark, args.data) if has_lines else None


def _report_stage_results(spark: SparkSession, results: Sequence[StageResult]) -> None:
    _show_rounded(build_status_table(spark, results))
    if failed := [result.stage for result in results if result.error]:
        raise JobError(f"failed stages: {', '.join(failed)}")


def _show_rounded(df: DataFrame) -> None:
    rounded = {name: F.round(name, 4) for name, dtype in df.dtypes if dtype == "double"}
    df.withColumns(rounded).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the Spark settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--time-format",
        action="append",
        help=f"Spark pattern of the order times; repeatable; by default {ORDER_TIME_FORMAT}",
    )
    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument("--jdbc-url", help=f"by default {URL_SETTING}")
    db_parser.add_argument(
        "--table", default="orders", help="the order table in the database"
    )
    db_parser.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)

    def add_command(name: str, command: _Command, *parents) -> argparse.ArgumentParser:
        summary = command.__doc__
        sub = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        sub.add_argument("--store", required=True, help="folder for tables and reports")
        sub.set_defaults(command=command)
        return sub

    sub = add_command("refresh", _run_refresh, date_parser, db_parser)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports", help=_EXPORTS_HELP)
    source.add_argument(
        "--skip-ingest", action="store_true", help="use the loaded order table"
    )
    source.add_argument("--orders", help="use this Parquet table of order lines")
    source.add_argument(
        "--from-database", action="store_true", help="use the database's table"
    )

    sub = add_command("update", _run_update, date_parser)
    sub.add_argument("--exports", required=True, help=_EXPORTS_HELP)
    sub.add_argument("--data", required=True, help=_FEED_HELP)

    sub = add_command("load-database", _run_load_database, date_parser, db_parser)
    sub.add_argument("--exports", required=True, help=_EXPORTS_HELP)

    sub = add_command("load", _load, date_parser)
    sub.add_argument(
        "--export", required=True, help="CSV export, or folder with equal headers"
    )
    sub.add_argument(
        "--quarantine", action="store_true", help="set corrupt rows aside, don't fail"
    )

    sub = add_command("watch", _run_watch, date_parser)
    sub.add_argument("--exports", required=True, help="folder in which exports land")
    sub.add_argument("--every", help=_INTERVAL_HELP)

    sub = add_command("stream", _run_stream)
    sub.add_argument("name", choices=_STREAMING_JOBS)
    sub.add_argument("--data", required=True, help=_DATA_HELP)
    sub.add_argument("--every", help=_INTERVAL_HELP)

    sub = add_command("merge", _run_merge, date_parser)
    sub.add_argument("--data", required=True, help=_FEED_HELP)

    add_command("superseded", _run_superseded)

    sub = add_command("snapshot", _run_snapshot)
    sub.add_argument(
        "--top", type=int, default=SNAPSHOT_TOP_N, help="number of categories"
    )

    sub = add_command("forecast", _run_forecast)
    sub.add_argument("--category", help="by default the first on offer")
    sub.add_argument(
        "--top", type=int, default=SNAPSHOT_TOP_N, help="number of categories"
    )
    sub.add_argument("--list", action="store_true", help="only list them")

    sub = add_command("scenario", _run_scenario)
    sub.add_argument(
        "--service-level", choices=SERVICE_LEVEL_Z, default=DEFAULT_SERVICE_LEVEL
    )
    sub.add_argument(
        "--multiplier", type=float, default=1.0, help="factor on lead times"
    )
    sub.add_argument(
        "--category", action="append", help="repeatable; by default the ten highest"
    )

    sub = add_command("policy", _run_policy_view)
    sub.add_argument("--search", default="", help="regular expression; case is ignored")
    sub.add_argument("--sort-by", choices=SORT_POSITIONS, default="rop")

    sub = add_command("query", _run_query)
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    sub.add_argument("--data", required=True, help=_DATA_HELP)
    return parser
