"""Streaming jobs over the order line change feed, which contains duplicate and late-arriving updates."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import expr_map
from shelfcast.operators.changes import (
    DEMAND_VERSION_COLUMNS,
    IS_NOT_DELETED,
    LINE_KEY_COLUMNS,
    drop_deleted_lines,
    get_latest_updates,
)
from shelfcast.operators.cleaning import with_order_date
from shelfcast.operators.demand import aggregate_daily_totals
from shelfcast.operators.filters import filter_dated_demand
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.quality import null_rates
from shelfcast.schema import CATEGORY, REQUIRED_COLUMNS
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.job import StreamJob, recompute_groups

_CATEGORY_DAY_KEYS = ("category_name", "ds")
_DEDUP_SALT_BUCKETS = 64


class OrderState(StreamJob):
    """Maintain the latest version of each changed order line and its version count (``versions``)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = self._table("order_state", LINE_KEY_COLUMNS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(_deduplicate_updates(stream), versions="count(*)")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.merge(batch, commit=batch_id)

    def result(self) -> DataFrame:
        return drop_deleted_lines(self.lines.read())


class FeedDailyDemand(StreamJob):
    """Maintain daily demand per category from the latest version of each order line.

    An update may move a line from one day to another. Both days are recomputed from their lines
    to avoid the rounding errors that incremental adjustments would accumulate. This requires
    storing the lines twice: by line key, to look up a line's previous day, and by day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = self._table("demand_lines", LINE_KEY_COLUMNS, LINE_KEY_COLUMNS)
        self.lines_by_day = self._table(
            "lines_by_day", (*_CATEGORY_DAY_KEYS, *LINE_KEY_COLUMNS), _CATEGORY_DAY_KEYS
        )
        self.days = self._table("daily_demand", _CATEGORY_DAY_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_order_date(
            get_latest_updates(stream.selectExpr(*DEMAND_VERSION_COLUMNS))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changed_lines = self.lines.merge(batch, commit=batch_id)
        new_demand = _to_dated_demand(changed_lines)
        old_demand = new_demand.limit(0)
        if self.lines.exists(before=batch_id):
            line_keys = changed_lines.selectExpr(*LINE_KEY_COLUMNS)
            old_lines = self.lines.read(before=batch_id, near=line_keys)
            old_demand = materialize(
                _to_dated_demand(
                    join_lookup(old_lines, line_keys, LINE_KEY_COLUMNS, "left_semi")
                )
            )
        self.lines_by_day.merge(new_demand, old_demand, batch_id)
        affected_lines = new_demand.unionByName(old_demand)
        recompute_groups(
            self.days,
            affected_lines,
            self.lines_by_day,
            _positive_daily_totals,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class FeedQuality(StreamJob):
    """Track null rates of the required columns in upserts, grouped by received date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rates = self._table("feed_quality", ("received_date", "column_name"))

    def transform(self, stream: DataFrame) -> DataFrame:
        upserts = stream.filter(IS_NOT_DELETED).selectExpr(
            "update_id", "date(received_at) AS received_date", *REQUIRED_COLUMNS
        )
        rates = null_rates(_deduplicate_updates(upserts), by=["received_date"])
        return rates.withColumnRenamed("row_count", "updates")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rates.merge(batch, commit=batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id``.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle all copies of an update
    to one task, so a first pass deduplicates with a salt derived from the source partition ID.
    """
    salted = updates.withColumns(
        expr_map(_origin=f"spark_partition_id() % {_DEDUP_SALT_BUCKETS}")
    )
    partially_deduplicated = salted.dropDuplicates(["update_id", "_origin"]).drop(
        "_origin"
    )
    return partially_deduplicated.dropDuplicates(["update_id"])


def _to_dated_demand(versions: DataFrame) -> DataFrame:
    return filter_dated_demand(drop_deleted_lines(versions), CATEGORY).selectExpr(
        "*", "order_date AS ds"
    )


def _positive_daily_totals(lines: DataFrame) -> DataFrame:
    return aggregate_daily_totals(lines).filter("y > 0")
