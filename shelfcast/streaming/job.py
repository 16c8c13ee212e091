"""Base class and helpers for streaming jobs with checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.joins import join_lookup
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared ``folder``.

    Every write is tied to its batch ID, so a job restarted on the same folder resumes where it
    stopped, without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated rows per batch."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", files.join_path(self.folder, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the ``result``."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _table(
        self, name: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, name, keys, bucket_by)


def recompute_groups(
    target: KeyedTable,
    affected_df: DataFrame,
    source: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Recompute the affected keys of ``target`` by applying ``aggregate`` to their ``source`` rows.

    ``source`` must be bucketed by the target's keys; only the affected buckets are read.
    """
    if not target.exists():
        target.merge(aggregate(source.read()), commit=batch_id)
        return
    affected_df = materialize(affected_df.selectExpr(*target.keys).distinct())
    source_df = join_lookup(
        source.read(near=affected_df), affected_df, target.keys, "left_semi"
    )
    target.merge(aggregate(source_df), affected_df, batch_id)
