"""Read and write named datasets within a folder.

Writers take a folder and a dataset name. They overwrite only that dataset, leaving the folder and
its other contents unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.sources.files import join_path, is_folder, require_path

STREAM_BATCH_BYTES = 64 * 1024**3

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, table: str) -> str:
    """Return the path of an input table in a data folder."""
    return join_path(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(folder, table))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``order_lines`` table from a data folder."""
    return read_table(spark, folder, "order_lines")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet().limit(0)


def empty_order_lines(spark: SparkSession) -> DataFrame:
    """Return an empty ``order_lines`` DataFrame, for building an empty version of any report."""
    return empty_dataframe(spark, TABLE_SCHEMAS["order_lines"])


def read_table_all_columns(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its inferred schema, for jobs that copy or profile it."""
    return spark.read.parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream a table's files as they arrive, reading at least one file per micro-batch."""
    path = table_path(folder, table)
    if not is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        require_path(spark, path)
        path = join_path(folder, f"{{{table}.parquet}}")
    return stream_reader(spark, TABLE_SCHEMAS[table], batch_bytes).parquet(path)


def stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Return a file stream reader that also processes late-arriving files.

    By default, Spark skips files more than a week older than the newest file.
    """
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def write_dataset(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads the written files."""
    path = _dataset_path(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Overwrite a UTF-8 CSV dataset and return its path.

    Sort order is preserved when the part files are read in file name order.
    """
    path = _dataset_path(folder, name)
    writer = rows.write.options(**CSV_DIALECT, partitionOverwriteMode="static")
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV dataset. Every file must have the columns of ``schema``, in order."""
    return spark.read.options(**CSV_DIALECT, multiLine=True).schema(schema).csv(path)


def _dataset_path(folder: str, name: str) -> str:
    """Return the dataset path, validating ``name`` so the folder itself is never overwritten."""
    if not re.fullmatch(r"\w[\w=-]*", name):
        raise ValueError(f"{name!r} is not a plain dataset name")
    return join_path(folder, name)
