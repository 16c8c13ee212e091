"""Reorder alerts from a stream of stock counts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.stock import (
    get_affected_counts,
    reorder_alerts,
    filter_valid_counts,
)
from shelfcast.schema import SITE_CATEGORY
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.job import StreamJob


class ReorderAlerts(StreamJob):
    """Emits an alert each time a site's stock of a category falls to its reorder point.

    An out-of-order count can trigger or retract an alert, so the alerts for each site-category pair
    are recomputed from its earliest new count onwards.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policies_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.policies = policies_df
        self.counts = self._table(
            "stock_counts", [*SITE_CATEGORY, "count_id"], SITE_CATEGORY
        )
        self.alerts = self._table("reorder_alerts", ["count_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_counts(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.counts.merge(batch_df.distinct(), commit=batch_id)
        if self.counts.exists(before=batch_id):
            affected_df = materialize(
                get_affected_counts(affected_df, self.counts.read(near=affected_df))
            )
        alerts_df = reorder_alerts(affected_df, self.policies).filter(
            "count_id IS NOT NULL"
        )
        self.alerts.merge(
            alerts_df, affected_df.filter("count_id IS NOT NULL"), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
