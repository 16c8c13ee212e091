"""Order table storage: full reloads, appends, reconciliation and read-optimised layouts."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from shelfcast.errors import InvalidSourceError, ReconciliationError
from shelfcast.functions.columns import expr_map, aliased_exprs
from shelfcast.operators.changes import (
    LINE_KEY_COLUMNS,
    VERSION_TYPES,
    with_null_version,
    drop_deleted_lines,
)
from shelfcast.operators.cleaning import with_order_date
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class Layout(NamedTuple):
    """Sort columns, and whether rows are sorted globally or only within each file."""

    order: tuple[str, ...]
    across_files: bool


# Category has high cardinality, so each one is clustered into a few files. Mode and status have low
# cardinality, so sorting within files already produces long runs and avoids a shuffle.
LAYOUTS = {
    "category_date": Layout(("category_name", "order_date"), across_files=True),
    "mode_status": Layout(("shipping_mode", "order_status"), across_files=False),
}
SORT_BYTES_SETTING = "spark.shelfcast.sortBytesPerTask"
DEFAULT_SORT_BYTES = 128 * 1024 * 1024

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
_SCAN_TASKS_LOCK = threading.Lock()
_ROW_GROUPS_PER_FILE = 32
_MIN_ROWS_PER_GROUP = 1_000
_VALIDATION_RESULT_SCHEMA = """file_id bigint, file_name string, verdict string, detail string,
    record_count bigint, units double"""


class OrderTable:
    """A store's single order table, holding bulk-loaded, appended and merged order lines.

    New rows are staged and validated before they are published (write-audit-publish), so a failed
    job leaves the table unchanged. ``versions`` is the underlying table, which also includes
    deleted lines and the update that produced each row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.versions = KeyedTable(spark, folder, "orders", LINE_KEY_COLUMNS)

    def exists(self) -> bool:
        """Return whether the table has been loaded, in this session or an earlier one."""
        return self.versions.exists()

    def read(self, layout: str | None = None) -> DataFrame:
        """Read the current order lines, using the copy sorted by ``layout`` if it is up to date."""
        if not self.exists():
            raise FileNotFoundError(
                f"no order table has been loaded at {self.versions.path}"
            )
        if layout and files.exists(self.spark, self._layout_stamp(layout)):
            return self.spark.read.parquet(_layout_path(self.folder, layout))
        return _to_order_lines(self.versions.read())

    def verdicts(self) -> DataFrame:
        """Return the validation result of each export submitted in or after the last reload."""
        names = self.versions.notes()["verdicts"] if self.exists() else []
        paths = (files.join_path(self.versions.path, name) for name in names)
        return self.spark.read.schema(_VALIDATION_RESULT_SCHEMA).parquet(*paths)

    def reload(
        self,
        lines: DataFrame,
        expected_rows: int,
        verdicts: DataFrame | None = None,
        validator: Callable[[DataFrame], object] | None = None,
    ) -> Row:
        """Create or overwrite the table if the new rows pass ``reconcile`` and ``validator``.

        An existing table keeps its schema: missing columns are filled with nulls and unknown
        columns raise an error. Returns the reconciliation result.
        """
        results = []

        def validate_staged(staged_df: DataFrame) -> None:
            results.append(reconcile(staged_df, expected_rows))
            if validator:
                validator(_to_order_lines(staged_df))

        self.versions.replace(
            self._conformed(lines), validate_staged, verdicts=self._keep(verdicts)
        )
        return results[0]

    def append(self, lines: DataFrame, expected_rows: int, verdicts: DataFrame) -> None:
        """Atomically append lines and their exports' validation results if row counts reconcile."""
        if not self.exists():
            self.reload(lines, expected_rows, verdicts)
            return
        self.versions.append(
            self._conformed(lines),
            lambda staged_df: reconcile(staged_df, expected_rows),
            verdicts=[*self.versions.notes()["verdicts"], *self._keep(verdicts)],
        )

    def lay_out(self, layout: str) -> None:
        """Write a sorted copy in one of the ``LAYOUTS``, valid until the table next changes."""
        marker_path = self._layout_stamp(layout)
        write_layout(self.read(), self.folder, layout)
        files.write_text_atomically(self.spark, marker_path, "")

    def _layout_stamp(self, layout: str) -> str:
        return files.join_path(
            _layout_path(self.folder, layout), f"_as_of_{self.versions.version()}"
        )

    def _conformed(self, lines: DataFrame) -> DataFrame:
        if not self.exists():
            return with_null_version(lines)
        types = dict(self.versions.read().dtypes)
        input_columns = lines.columns
        if unknown_columns := [name for name in input_columns if name not in types]:
            raise InvalidSourceError(
                f"the order table lacks the columns {', '.join(unknown_columns)}"
            )
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL" for name in types
        }
        return lines.selectExpr(
            *(f"cast({exprs[n]} AS {types[n]}) AS `{n}`" for n in types)
        )

    def _keep(self, verdicts: DataFrame | None) -> list[str]:
        if verdicts is None:
            return []
        name = f"_verdicts/{uuid.uuid4().hex}"
        verdicts.write.parquet(files.join_path(self.versions.path, name))
        return [name]


def build_reconciliation_report(stored_df: DataFrame, expected_rows: int) -> DataFrame:
    """Build a one-row report of stored versus expected row counts, with quantity statistics."""
    return stored_df.agg(
        *aliased_exprs(
            expected_rows=f"{expected_rows:d}L",
            stored_rows="count(*)",
            reconciled=f"count(*) = {expected_rows:d}",
            null_quantity_rows="count_if(order_item_quantity IS NULL)",
            total_quantity="sum(order_item_quantity)",
        )
    )


def reconcile(stored_df: DataFrame, expected_rows: int) -> Row:
    """Raise ``ReconciliationError`` on a row count mismatch, and warn about null quantities."""
    result = build_reconciliation_report(stored_df, expected_rows).first()
    if not result.reconciled:
        raise ReconciliationError(
            f"loaded {expected_rows} rows but stored {result.stored_rows}"
        )
    if result.null_quantity_rows:
        log.warning("%d stored rows have no quantity", result.null_quantity_rows)
    return result


def write_layout(lines: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the sorted copy of the stored lines for one of the ``LAYOUTS`` and read it back.

    Each Parquet row group covers a narrow range of the sort keys, so filters on those keys can skip
    row groups using min/max statistics. Unlike directory partitioning, this works for any key
    cardinality and for arbitrary strings.

    Rows are many times larger in memory than on disk, so the task count is based on the in-memory
    size. Each task can then sort its partition without spilling, regardless of table size.
    """
    spark, layout = lines.sparkSession, LAYOUTS[name]
    dated_df = with_order_date(lines)
    scan_partitions = max(lines.rdd.getNumPartitions(), 1)
    row_count, estimated_bytes = _estimate_rows_and_bytes(lines)
    sort_bytes = int(spark.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES)))
    file_count = max(scan_partitions, -(-estimated_bytes // sort_bytes))
    if layout.across_files:
        file_count = max(file_count, spark.sparkContext.defaultParallelism)
        # Salt with the source partition ID so that a skewed key and day can span several files.
        salted_df = dated_df.withColumns(expr_map(_origin="spark_partition_id()"))
        dated_df = salted_df.repartitionByRange(
            file_count, *layout.order, "_origin"
        ).drop("_origin")
    rows_per_group = max(
        row_count // (file_count * _ROW_GROUPS_PER_FILE), _MIN_ROWS_PER_GROUP
    )
    path = _layout_path(folder, name)
    writer = dated_df.sortWithinPartitions(*layout.order).write
    needs_more_partitions = file_count > scan_partitions and not layout.across_files
    with (
        _override_scan_partitions(spark, file_count)
        if needs_more_partitions
        else nullcontext()
    ):
        writer.option("parquet.block.row.count.limit", rows_per_group).parquet(
            path, mode="overwrite"
        )
    return spark.read.schema(dated_df.schema).parquet(path)


def _estimate_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size: 8 bytes per field plus variable-length data."""
    varlen_columns = (
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    )
    length_exprs = (
        f"coalesce(sum(octet_length(string(`{name}`))), 0)" for name in varlen_columns
    )
    size_expr = " + ".join([f"{8 * len(df.columns)} * count(*)", *length_exprs])
    return tuple(df.selectExpr("count(*)", size_expr).first())


@contextmanager
def _override_scan_partitions(
    spark: SparkSession, num_partitions: int
) -> Iterator[None]:
    """Temporarily split file scans into about ``num_partitions``. The setting is session-wide."""
    with _SCAN_TASKS_LOCK:
        previous_value = spark.conf.get(_SCAN_TASKS_SETTING, None)
        spark.conf.set(_SCAN_TASKS_SETTING, num_partitions)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_SCAN_TASKS_SETTING)
            else:
                spark.conf.set(_SCAN_TASKS_SETTING, previous_value)


def _layout_path(folder: str, name: str) -> str:
    return files.join_path(folder, f"orders_by_{name}")


def _to_order_lines(versions_df: DataFrame) -> DataFrame:
    return drop_deleted_lines(versions_df).drop(*VERSION_TYPES)
