"""Skew-aware self-joins on hash buckets, where each task holds a bounded part of a bucket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.batches import find_run_starts
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import stage


def partition_into_tiles(entries: DataFrame, slice_rows: int, tasks: int) -> DataFrame:
    """Partition entries into bounded-size tiles that cover each pair in a ``bucket`` exactly once.

    A bucket of up to ``slice_rows`` entries is one tile. Larger buckets are hashed by ``node`` into
    slices of about that size, and each pair of slices forms a tile that any task can process. The
    result is sorted within partitions by ``tile`` and ``side``, as ``iter_tile_slices`` expects.

    The input is scanned twice; one scan reads only the ``bucket`` column.
    """
    sizes = entries.groupBy("bucket").count().filter(f"count > {slice_rows:d}")
    hot_buckets = stage(
        sizes.selectExpr("bucket", f"ceil(count / {slice_rows:d}) AS slices"), "buckets"
    )
    sliced = join_lookup(entries, hot_buckets, ["bucket"], "left").selectExpr(
        "* EXCEPT (slices)",
        "pmod(xxhash64(node), coalesce(slices, 1)) AS own",
        "explode(sequence(0L, coalesce(slices, 1) - 1)) AS other",
    )
    tiled = sliced.selectExpr(
        "* EXCEPT (bucket, own, other)",
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "tinyint(sign(own - other)) AS side",
    )
    return tiled.repartition(tasks, "tile").sortWithinPartitions("tile", "side")


def iter_tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the two row slices to compare per tile; they are equal for a single-slice tile."""
    sides = batch["side"].to_numpy()
    starts = find_run_starts(batch["tile"].to_numpy())
    stops = np.append(starts[1:], len(batch))
    has_pairs = stops - starts > 1
    for start, stop in zip(starts[has_pairs].tolist(), stops[has_pairs].tolist()):
        left_end, right_start = (
            start + np.searchsorted(sides[start:stop], [0, 1])
        ).tolist()
        if left_end < right_start:
            yield slice(left_end, right_start), slice(left_end, right_start)
        if start < left_end and right_start < stop:
            yield slice(start, left_end), slice(right_start, stop)


def get_matching_pairs(
    matches: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch row indices of each unique pair flagged in a tile's match matrix."""
    left_idx, right_idx = np.divmod(np.flatnonzero(matches), matches.shape[1])
    left_idx = left_idx + left.start
    right_idx = right_idx + right.start
    unique_mask = left_idx < right_idx
    return left_idx[unique_mask], right_idx[unique_mask]
