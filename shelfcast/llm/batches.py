"""Helpers for Arrow batches within a task: size limits, group alignment and indexing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

TEXT_BATCH_BYTES = 2 * 1024 * 1024
BATCH_ROWS = 32_768

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size unless already configured, and return ``df`` unchanged.

    By default a text batch can reach 64 MB. Each task holds several copies of a batch off-heap,
    where Spark does not account for them.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)
    return df


def estimate_num_partitions(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the partition count needed to stay within ``size_per_task``, at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // size_per_task)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Batches, column: str, limit: int = TEXT_BATCH_BYTES
) -> Batches:
    """Rebatch rows to about ``limit`` bytes per batch in a non-null string or binary column.

    Operators also have a per-row memory overhead, so short values are counted at a minimum size
    that caps each batch at ``BATCH_ROWS`` rows.
    """
    buffered = []
    buffered_bytes = 0
    min_row_bytes = -(-limit // BATCH_ROWS)
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch[column]).to_numpy(), min_row_bytes)
        for row_slice in slice_by_size(sizes, limit):
            slice_bytes = int(sizes[row_slice].sum())
            if buffered and buffered_bytes + slice_bytes > limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
                pa.default_memory_pool().release_unused()
            buffered.append(batch[row_slice])
            buffered_bytes += slice_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer key so no group is split. Group sizes must be bounded."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as a flat ``dtype`` array, plus the row offsets."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets; the inverse of ``flatten_binary_column``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
