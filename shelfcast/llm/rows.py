"""Helpers for keying, filtering and repartitioning document rows with any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, xxhash64

from shelfcast.operators.joins import join_lookup


def row_key(id_column: str, text_column: str) -> Column:
    """Build a short, non-null ``row_key`` whose text hash distinguishes rows that share an id."""
    text_hash = F.hex(xxhash64(text_column))
    return concat_ws(":", col(id_column).cast("string"), text_hash).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is in the materialized single-column table ``keys``."""
    return _filter_by_keys(df, key, keys, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in the materialized single-column table ``keys``."""
    return _filter_by_keys(df, key, keys, "left_anti")


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` would use fewer than half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def _filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_name = unique_column_name(df, "row_key")
    return join_lookup(
        df.withColumn(key_name, key), keys.toDF(key_name), [key_name], how
    ).drop(key_name)
