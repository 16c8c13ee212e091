"""Streaming ingestion of order exports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import aliased_exprs
from shelfcast.functions.dates import TimeFormats
from shelfcast.plans.ingest import land_exports
from shelfcast.sources.exports import read_exports, split_exports
from shelfcast.sources.order_table import OrderTable
from shelfcast.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Validates each incoming export and appends the accepted records to the store's order table.

    The stream carries either file contents, as in ``extract_files``, or paths from ``stream_exports``.
    The table tracks ingested files, so replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time_formats: TimeFormats = None
    ) -> None:
        super().__init__(spark, folder)
        self.table = OrderTable(spark, folder)
        self.time_formats = time_formats

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if "content" in batch_df.columns:
            land_exports(split_exports(batch_df), self.folder, self.time_formats)
        elif paths := [path for (path,) in batch_df.collect()]:
            land_exports(
                read_exports(self.spark, *paths), self.folder, self.time_formats
            )

    def orders(self) -> DataFrame:
        """Return all order lines loaded so far."""
        return self.table.read()

    def result(self) -> DataFrame:
        """Return each file's validation result with its row and unit totals in the order table."""
        file_totals_df = (
            self.orders()
            .groupBy("file_id")
            .agg(*aliased_exprs(records="count(*)", units="sum(order_item_quantity)"))
        )
        verdicts_df = self.table.verdicts().select("file_id", "verdict")
        return verdicts_df.join(file_totals_df, "file_id", "left").selectExpr(
            "file_id",
            "verdict",
            "coalesce(records, 0) AS loaded_rows",
            "coalesce(units, 0) AS loaded_units",
        )
