"""Refresh reports, policy and forecast from exports and change feeds, with per-stage status."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import TimeFormats
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.quality import require_columns
from shelfcast.plans.forecasts import publish_forecast_report
from shelfcast.plans.ingest import ingest_orders, land_exports
from shelfcast.plans.reports import publish_policy, publish_risk_reports
from shelfcast.plans.upserts import MergedOrders
from shelfcast.sources.csv_files import CsvFiles
from shelfcast.sources.datasets import write_dataset
from shelfcast.sources.exports import IS_ACCEPTED
from shelfcast.sources.order_table import OrderTable
from shelfcast.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Maps each stage to its outputs, and each output to the column summed for its control total.
STAGE_OUTPUTS = {
    "ingest": {"orders": "order_item_quantity"},
    "land": {"exports": "units"},
    "merge": {"orders": "order_item_quantity", "dated_orders": "order_item_quantity"},
    "kpis": {"volatility": "cv", "reliability": "late_orders", "health": "total_sales"},
    "policy": {"policy": "avg_daily_demand"},
    "forecast": {"forecast": "y"},
}
# The land and merge stages replace ingest in incremental runs, so they share its number.
_STAGE_NUMBERS = {
    "ingest": 1,
    "land": 1,
    "merge": 1,
    "kpis": 2,
    "policy": 3,
    "forecast": 4,
}
# The exports output has one validation result per file, so sum the files' record counts.
_ROW_COUNTS = {"exports": "coalesce(sum(record_count), 0)"}

_STATUS_DATASET = "refresh_status"
_STATUS_SCHEMA = pa.schema(
    {
        "stage_no": pa.int32(),
        "stage": pa.string(),
        "output": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "control_total": pa.float64(),
        "seconds": pa.float64(),
    }
)


@dataclass(frozen=True)
class StageResult:
    """Result of a pipeline stage. ``totals`` holds each output's row count and control total."""

    stage: str
    seconds: float
    outputs: Mapping[str, DataFrame]
    totals: Mapping[str, tuple[int, float]]
    error: Exception | None = None

    @property
    def status(self) -> str:
        """Return ``FAIL`` if the stage raised an error, otherwise ``PASS``."""
        return "FAIL" if self.error else "PASS"


def refresh(
    source: CsvFiles | OrderTable | DataFrame,
    folder: str,
    time_formats: TimeFormats = None,
) -> list[StageResult]:
    """Run all stages on raw exports, skipping ingest if ``source`` is already an order table.

    An ingest failure aborts the run, since downstream stages would read stale orders. Other
    failures do not stop the remaining stages. Stage results are written to ``refresh_status``,
    which is empty while a run is in progress or after an interrupted run.
    """
    spark = run_preflight_checks(source, folder)
    if isinstance(source, CsvFiles):
        ingest = partial(ingest_orders, source, folder, time_formats=time_formats)
        results = [_run_stage("ingest", ingest)]
        if not results[0].error:
            results += _run_analytics_stages(OrderTable(spark, folder), folder)
    else:
        results = _run_analytics_stages(source, folder, time_formats)
    write_dataset(build_status_table(spark, results), folder, _STATUS_DATASET)
    return results


def refresh_incrementally(
    exports: CsvFiles,
    updates: DataFrame,
    folder: str,
    time_formats: TimeFormats = None,
    initial_lines: DataFrame | None = None,
) -> list[StageResult]:
    """Land new exports in the order table, merge a change feed into it, and rebuild all outputs.

    If the order table does not exist, it is seeded from ``initial_lines``. A land or merge failure
    aborts the run; the remaining stages behave as in ``refresh``. This job is idempotent.
    """
    spark = run_preflight_checks(exports, folder)
    table = OrderTable(spark, folder)
    orders = MergedOrders(spark, folder, time_formats)

    def land() -> DataFrame:
        if initial_lines is not None and not table.exists():
            orders.load(initial_lines)
        return land_exports(exports, folder, time_formats).filter(IS_ACCEPTED)

    def merge() -> dict[str, DataFrame]:
        orders.merge(updates)
        lines = with_order_date(table.read(), time_formats)
        return {"orders": lines, "dated_orders": lines.filter("order_date IS NOT NULL")}

    results = [_run_stage("land", land)]
    if not results[-1].error:
        results.append(_run_stage("merge", merge))
    if not results[-1].error:
        results += _run_analytics_stages(table, folder, time_formats)
    write_dataset(build_status_table(spark, results), folder, _STATUS_DATASET)
    return results


def run_preflight_checks(
    source: CsvFiles | OrderTable | DataFrame, folder: str
) -> SparkSession:
    """Fail fast on an unusable config, input or output folder, and clear ``refresh_status``."""
    if isinstance(source, CsvFiles):
        df = source.headers
        df.select("file_id").first()
    else:
        df = source.read() if isinstance(source, OrderTable) else source
        require_columns(df)
    get_shared_folder(df.sparkSession)
    write_dataset(build_status_table(df.sparkSession, []), folder, _STATUS_DATASET)
    return df.sparkSession


def build_status_table(
    spark: SparkSession, results: Sequence[StageResult]
) -> DataFrame:
    """Build one status row per output of each executed stage; failed stages have totals of 0."""
    rows = []
    for result in results:
        stage_no = _STAGE_NUMBERS[result.stage]
        for output in STAGE_OUTPUTS[result.stage]:
            totals = result.totals.get(output, (0, 0.0))
            values = (
                stage_no,
                result.stage,
                output,
                result.status,
                *totals,
                result.seconds,
            )
            rows.append(dict(zip(_STATUS_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(rows, _STATUS_SCHEMA))


def _run_analytics_stages(
    source: OrderTable | DataFrame, folder: str, time_formats: TimeFormats = None
) -> list[StageResult]:
    """Run the stages that only read orders, each using the table layout suited to its queries."""

    def read_lines(layout: str | None = None) -> DataFrame:
        df = source.read(layout) if isinstance(source, OrderTable) else source
        return with_order_date(df, time_formats) if time_formats else df

    return [
        _run_stage(
            "kpis",
            partial(
                publish_risk_reports, read_lines(), folder, read_lines("mode_status")
            ),
        ),
        _run_stage("policy", partial(publish_policy, read_lines(), folder)),
        _run_stage(
            "forecast",
            partial(publish_forecast_report, read_lines("category_date"), folder),
        ),
    ]


def _run_stage(
    stage: str, job: Callable[[], DataFrame | Mapping[str, DataFrame]]
) -> StageResult:
    start_time = time.monotonic()
    control_cols = STAGE_OUTPUTS[stage]
    try:
        job_output = job()
        outputs = (
            dict.fromkeys(control_cols, job_output)
            if isinstance(job_output, DataFrame)
            else job_output
        )
        totals = {
            name: _compute_control_totals(name, outputs[name], column)
            for name, column in control_cols.items()
        }
        result = StageResult(stage, time.monotonic() - start_time, outputs, totals)
    except Exception as error:
        log.exception("stage %s failed", stage)
        result = StageResult(stage, time.monotonic() - start_time, {}, {}, error)
    log.info("stage %s: %s in %.1f s", stage, result.status, result.seconds)
    return result


def _compute_control_totals(
    name: str, output: DataFrame, column: str
) -> tuple[int, float]:
    row_count_expr = _ROW_COUNTS.get(name, "count(*)")
    return tuple(
        output.selectExpr(row_count_expr, f"coalesce(sum({column}), 0D)").first()
    )
