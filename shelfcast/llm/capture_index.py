"""Build a globally sorted index from the sorted capture runs of many archive files.

The runs stay in storage. Sampled boundaries partition the key space into ranges of bounded size.
Each task receives its slice of every run and merges the slices with a loser tree (Knuth, volume 3,
5.4.1). The boundaries include capture time and archive location, so the captures of a hot URL or
host span several ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    count,
    lower,
    max_by,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    trim,
)

from shelfcast.llm.batches import Batches, find_run_starts, estimate_num_partitions
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import stage

ENTRIES_PER_RANGE = 100_000

_SORT_COLUMNS = ("url_key", "captured_at", "page_id", "file", "offset")
# Scheme, user and "www." are skipped; the groups are host, port, path and query.
_URL_REGEX = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url_column: str) -> Column:
    """Build a SURT key that sorts by site: ``https://www.a.org/P?y&x#f`` gives ``org,a)/p?x&y``."""
    url = lower(trim(url_column))
    host, port, path, query = (
        regexp_extract(url, _URL_REGEX, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, r"^:(80|443)$", ""),
        regexp_replace(path, r"^/?", ")/"),
        regexp_replace(
            array_join(sort_array(split(query, "&")), "&"), r"(?s)^(?=.)", "?"
        ),
    )


def capture_order(entry: dict) -> tuple:
    """Return the sort key of an index entry, matching Spark's ordering with null ids first."""
    page_key = (entry["page_id"] is not None, entry["page_id"] or 0)
    return (
        entry["url_key"],
        entry["captured_at"],
        page_key,
        entry["file"],
        entry["offset"],
    )


def build_capture_index(
    runs: DataFrame, range_entries: int = ENTRIES_PER_RANGE
) -> DataFrame:
    """Merge the stored runs of one or more crawls into one index sorted by URL key and time.

    Returns every entry with its global ``position`` and its per-URL ``capture_number``, both
    consecutive from 1. Captures in the same second are ordered by page id, then by file and
    offset. Empty input produces an empty index.
    """
    partitioned = runs.repartitionByRange(
        estimate_num_partitions(runs, runs.count(), range_entries), *_SORT_COLUMNS
    )
    schema = f"{runs.schema.toDDL()}, position long, capture_number long"
    merged = partitioned.mapInArrow(_merge_range, schema).withColumn(
        "range", spark_partition_id()
    )
    merged = stage(merged, "capture-index")
    return join_lookup(merged, _compute_range_offsets(merged), ["range"]).selectExpr(
        *runs.columns,
        "position + entries_before AS position",
        "capture_number + if(capture_number = position, captures_before, 0) AS capture_number",
    )


def loser_tree_merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs using one comparison per item per tree level.

    Each internal node stores the run that lost the comparison there. After the winning run yields
    an item, only the comparisons on the path from its leaf to the root are replayed.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not sentinel and (
            heads[other] is sentinel or heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Batches) -> Batches:
    input_batches = list(batches)
    if not input_batches:
        return
    entries = pa.concat_batches(input_batches)
    keys = [
        (*capture_order(row), i)
        for i, row in enumerate(entries.select(_SORT_COLUMNS).to_pylist())
    ]
    # Sorted slices arrive consecutively, so a new one starts wherever the sort key decreases.
    starts = [i for i in range(len(keys)) if i == 0 or keys[i] < keys[i - 1]]
    slices = [keys[start:stop] for start, stop in pairwise([*starts, len(keys)])]
    entries = entries.take([key[-1] for key in loser_tree_merge(slices)])

    positions = np.arange(1, len(entries) + 1)
    url_ids = entries["url_key"].dictionary_encode().indices.to_numpy()
    entries = entries.append_column("position", pa.array(positions))
    yield entries.append_column(
        "capture_number", pa.array(positions - find_run_starts(url_ids)[url_ids])
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the entries in earlier ranges and how many share its first URL."""
    range_stats = merged.groupBy("range").agg(
        count("*"),
        md5(F.min("url_key")),
        md5(F.max("url_key")),
        max_by("capture_number", "position"),
    )
    offsets = []
    entries_before = 0
    prev_url = None
    prev_captures = 0
    for range_id, size, first_url, last_url, last_captures in sorted(
        range_stats.collect()
    ):
        captures_before = prev_captures if first_url == prev_url else 0
        offsets.append(
            {
                "range": range_id,
                "entries_before": entries_before,
                "captures_before": captures_before,
            }
        )
        entries_before += size
        prev_url = last_url
        prev_captures = last_captures + captures_before * (first_url == last_url)
    fields = {
        "range": pa.int32(),
        "entries_before": pa.int64(),
        "captures_before": pa.int64(),
    }
    return merged.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, pa.schema(fields))
    )
