"""Uniform shuffle into exactly sized shards using a communication matrix (Gustedt, 2003).

In a uniformly random permutation, the row counts sent from each source partition to each shard
follow a matrix hypergeometric distribution. It is therefore enough to sample that allocation
matrix, permute each partition, send each shard its allocated rows, and permute within each shard.
Rows cross the network once and are processed entirely by built-in Spark operators.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import new_run_path, stage

SHARDS = 24

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33
_CELL_ROWS = 64
# Cap the cell count so offsets are cheap to compute and broadcast. Larger inputs get larger cells.
_MOST_CELLS = 2**18
_MATRIX_BLOCK_ENTRIES = 1_000_000
_MATRIX_SCHEMA = "source long, ends array<long>"


def shuffle_into_shards(
    df: DataFrame, num_shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, with the larger shards first, and every permutation is
    equally likely. The result is deterministic for a given seed and input partitioning.

    Assignment ignores column values, so nulls, duplicates and hot keys need no special handling.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted = (
        df.drop("shard", "slot")
        .select(struct("*").alias("row"), rand(seed).alias("order"))
        .sortWithinPartitions("order")
        .select("row", monotonically_increasing_id().alias("place"))
    )
    # Stage the rows so that task retries cannot change the generated ids.
    permuted = stage(permuted, "permuted").withColumn(
        "source", shiftright("place", _ROW_BITS)
    )
    source_sizes = dict(sorted(permuted.groupBy("source").count().collect()))
    matrix = _write_allocation_matrix(df.sparkSession, source_sizes, num_shards, seed)

    # A shard may be too large for one task, so split it into random cells and permute each cell.
    cells_per_shard = (
        min(sum(source_sizes.values()) // _CELL_ROWS, _MOST_CELLS) // num_shards + 1
    )
    assigned = join_lookup(permuted, matrix, ["source"], "left").selectExpr(
        "row",
        "place",
        f"{_shard_for_rank(f'(place & {2**_ROW_BITS - 1})', num_shards)} AS shard",
        f"pmod(xxhash64({seed:d}L, 'cell', place), {cells_per_shard}) AS cell",
    )
    cell_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - col("count")
    offsets = (
        assigned.groupBy("shard", "cell").count().select("shard", "cell", cell_offset)
    )
    offsets = stage(offsets.toDF("shard", "cell", "start"), "cells")
    cell_window = Window.partitionBy("shard", "cell").orderBy(
        xxhash64(lit(seed), "place"), "place"
    )
    slot = col("start") + row_number().over(cell_window) - 1
    with_offsets = join_lookup(assigned, offsets, ["shard", "cell"], "left")
    return with_offsets.select("row", "shard", slot.alias("slot")).select(
        "row.*", "shard", "slot"
    )


def sample_allocation_matrix(
    source_sizes: Iterable[int], num_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the per-shard row counts for each source partition."""
    source_sizes = list(source_sizes)
    base_size, remainder = divmod(sum(source_sizes), num_shards)
    free_slots = base_size + (np.arange(num_shards) < remainder)
    for num_rows in source_sizes:
        counts = _sample_hypergeometric(free_slots, num_rows, rng)
        free_slots = free_slots - counts
        yield counts


def _sample_hypergeometric(
    free_slots: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    NumPy requires a population under one billion, so candidate slots are first selected by
    Bernoulli sampling. Every slot is equally likely to be selected, so sampling from enough
    candidates is exactly equivalent to sampling from all slots.
    """
    probability = min(1.0, (1.1 * count + 100) / max(int(free_slots.sum()), 1))
    candidates = rng.binomial(free_slots, probability)
    while candidates.sum() < count:
        candidates = rng.binomial(free_slots, probability)
    return rng.multivariate_hypergeometric(candidates, count)


def _write_allocation_matrix(
    spark: SparkSession, sizes: dict[int, int], num_shards: int, seed: int
) -> DataFrame:
    """Write each ``source``'s cumulative per-shard row counts in blocks and read them back."""
    matrix = sample_allocation_matrix(
        sizes.values(), num_shards, np.random.default_rng(seed)
    )
    records = (
        {"source": s, "ends": counts.cumsum().tolist()}
        for s, counts in zip(sizes, matrix)
    )
    paths = []
    for block in batched(records, max(1, _MATRIX_BLOCK_ENTRIES // num_shards)):
        literal = from_json(lit(json.dumps(block)), f"array<struct<{_MATRIX_SCHEMA}>>")
        paths.append(new_run_path(spark, "matrix"))
        spark.range(1, numPartitions=1).select(inline(literal)).write.parquet(paths[-1])
    return spark.read.schema(_MATRIX_SCHEMA).parquet(*paths)


def _shard_for_rank(rank: str, num_shards: int) -> str:
    """Build a SQL binary search that counts a source's ``ends`` at or below ``rank``."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(num_shards.bit_length()))
    )
    merge_expr = f"if(get(ends, passed + step - 1) <= {rank}, passed + step, passed)"
    return f"aggregate(array({steps}), 0, (passed, step) -> {merge_expr})"
