"""Snapshots of actuals and forecasts, which consumers read instead of refitting the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.quality import snapshot_freshness
from shelfcast.schema import FORECAST_BAND
from shelfcast.settings import SNAPSHOT_TOP_N
from shelfcast.sources import files
from shelfcast.sources.datasets import read_csv, write_csv

_ACTUALS, _FORECAST = "actuals", "forecast"
_ACTUALS_SCHEMA = "ds date, y double, category string"
_FORECAST_SCHEMA = "ds date, yhat double, yhat_lower double, yhat_upper double, category string, category_rank int"


class ForecastSnapshot:
    """Actuals and forecast CSVs in one folder. The forecast is partitioned by ``category_rank``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def exists(self) -> bool:
        """Return whether both datasets are complete and in sync (the forecast is written last)."""
        actuals_mtime, forecast_mtime = (
            files.get_modification_time(
                self._spark, files.join_path(self._folder, name, "_SUCCESS")
            )
            for name in (_ACTUALS, _FORECAST)
        )
        return (
            None not in (actuals_mtime, forecast_mtime)
            and actuals_mtime <= forecast_mtime
        )

    def write(self, actuals_df: DataFrame, forecast_df: DataFrame) -> None:
        """Overwrite both datasets."""
        sorted_actuals_df = actuals_df.sortWithinPartitions("category", "ds")
        write_csv(
            sorted_actuals_df.selectExpr("ds", "y", "category"), self._folder, _ACTUALS
        )
        sorted_forecast_df = forecast_df.sortWithinPartitions("category_rank", "ds")
        output_df = sorted_forecast_df.selectExpr(
            "ds", *FORECAST_BAND, "category", "category_rank"
        )
        write_csv(output_df, self._folder, _FORECAST, partition_by=["category_rank"])

    def actuals(self) -> DataFrame:
        """Read the saved daily demand."""
        return self._named(self._read(_ACTUALS, _ACTUALS_SCHEMA))

    def forecast(self) -> DataFrame:
        """Read the saved forecast, including each category's volume rank."""
        return self._named(self._read(_FORECAST, _FORECAST_SCHEMA))

    def categories(self, n: int = SNAPSHOT_TOP_N) -> list[str]:
        """Return the top ``n`` categories that have a forecast, by descending volume."""
        ranked_df = self.forecast().select("category", "category_rank").distinct()
        return [row.category for row in ranked_df.orderBy("category_rank").take(n)]

    def freshness(self, as_of: datetime | None = None) -> DataFrame:
        """Return the forecast files' age at ``as_of`` (session time zone; defaults to now)."""
        as_of = as_of or self._spark.sql("SELECT localtimestamp()").first()[0]
        mtimes_df = self._read(_FORECAST, _FORECAST_SCHEMA).selectExpr(
            "cast(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS saved_at"
        )
        return snapshot_freshness(mtimes_df, as_of)

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_csv(self._spark, files.join_path(self._folder, name), schema)

    @staticmethod
    def _named(df: DataFrame) -> DataFrame:
        """Restore empty category names, which CSV reads as null. Categories are never null."""
        return df.fillna("", ["category"])
