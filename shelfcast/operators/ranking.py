"""Distributed ranking, top-N and medians that avoid moving a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from shelfcast.functions.columns import aliased_exprs
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
SINGLE_TASK_MEDIAN_ROWS = 100_000


def descending_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of ``metric`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [expr(metric).desc(), *(asc_nulls_last(name) for name in tie_breakers)]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number in the given order, restarting for each ``within`` group.

    Rows are range-partitioned, sorted and checkpointed. Each row number is the row's position in
    its partition plus the sizes of all preceding partitions. Only those sizes are collected to the
    driver. Without groups, the output is also sorted by ``order_by``. Group keys must not be null.
    """
    if within:
        return reset_row_numbers_per_group(
            with_row_number(df, [*within, *order_by], output_col), output_col, within
        )

    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    preceding_partitions = range(sorted_df.rdd.getNumPartitions() - 1)
    sizes = (
        dict(sorted_df.groupBy(expr(partition_id)).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.withColumn(
        output_col, expr(f"{offset_expr} + ({output_col} & {2**_ROW_BITS - 1})")
    )


def reset_row_numbers_per_group(
    df: DataFrame, column: str, within: Sequence[str]
) -> DataFrame:
    """Restart global row numbers at 1 for each ``within`` group. Groups must be contiguous."""
    if not within:
        return df
    offsets = df.groupBy(*within).agg(*aliased_exprs(_rows_before=f"min({column}) - 1"))
    return (
        join_lookup(df, materialize(offsets), within)
        .withColumn(column, expr(f"{column} - _rows_before"))
        .drop("_rows_before")
    )


def get_top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``within`` group, with their rank in ``rank_col``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    if within:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(rank_col, expr("int(monotonically_increasing_id()) + 1"))


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    single_task_rows: int = SINGLE_TASK_MEDIAN_ROWS,
) -> dict[str, float | None]:
    """Compute the exact median of each column's non-null values.

    ``df`` should be stored or materialized. Spark's built-in ``median`` holds all values in one
    task, so it is used only when no column has more than ``single_task_rows`` values. Otherwise,
    the median is taken from the middle rows of a distributed sort.
    """
    counts = df.selectExpr(*(f"count({column})" for column in columns)).first()
    if max(counts) <= single_task_rows:
        return (
            df.agg(*aliased_exprs(**{name: f"median({name})" for name in columns}))
            .first()
            .asDict()
        )
    return {
        column: _distributed_median(df, column, count)
        for column, count in zip(columns, counts)
    }


def _distributed_median(df: DataFrame, column: str, count: int) -> float | None:
    # Break ties by source partition ID so that a skewed value can span multiple sort partitions.
    values = df.selectExpr(column, "spark_partition_id() AS origin").dropna()
    numbered = with_row_number(values, [column, "origin"], "place")
    middle_rows = numbered.filter(f"place IN ({(count + 1) // 2}, {count // 2 + 1})")
    return middle_rows.selectExpr(f"avg({column})").first()[0]
