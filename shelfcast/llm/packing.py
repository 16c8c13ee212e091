"""Packing documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents longer than a sequence are split, and each full-length piece becomes its own sequence. The
remaining pieces are balanced across as few sequences as will hold them.
"""

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.batches import (
    Batches,
    build_binary_column,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    rebatch_by_size,
)
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.tokenizing import Encoder, broadcast_tokenizer
from shelfcast.llm.words import text_or_empty

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
MAX_PADDING = 0.01
POOL_BYTES = 8 * 1024 * 1024

_SEQUENCE_BITS_PER_TASK = 32
_WINDOW_GROWTH_RATE = 0.005
_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long,
    offset long, token_ids binary"""


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_padding: float = MAX_PADDING,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``token_ids`` as
    little-endian uint32 values. A sequence's pieces are returned as adjacent rows, in order, with
    no gaps between them. Sequence ids are unique but not consecutive. Documents are split more than
    their length requires only if the padding ratio would exceed roughly ``max_padding``; set it to
    1 to disable these extra splits.

    Null or empty text is encoded as just ``end_id``. Every row is packed, even if its id is null or
    duplicated, and ties in length are broken by input order. Empty input produces an empty result.

    Each task packs its own partition in pools of ``pool_bytes`` of text. There is no shuffle, so a
    failed task can be retried independently.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    pack = partial(
        _pack_batches,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
        max_padding=max_padding,
        pool_bytes=pool_bytes,
    )
    return limit_arrow_batch_size(texts).mapInArrow(pack, _PIECE_SCHEMA)


def pack_into_windows(
    sizes: np.ndarray, capacity: int, max_padding: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items into windows of ``capacity``; return the resulting sizes and their window ids.

    Starts with the minimum number of windows for the total size and adds more while any overflows.
    If overflow remains once the padding ratio reaches ``max_padding``, there are too few small
    items to balance the windows. From then on, each iteration splits the overflow into new items
    and adds just one window.
    """
    total_size = int(sizes.sum())
    n_windows = -(-total_size // capacity)
    split_threshold = max(
        n_windows + 1, total_size // max(capacity * (1 - max_padding), 1)
    )
    while True:
        is_full = sizes == capacity
        window_ids = np.cumsum(is_full) - 1
        n_full = int(is_full.sum())
        window_ids[~is_full] = n_full + largest_differencing(
            sizes[~is_full], n_windows - n_full
        )
        overflows = np.maximum(
            np.bincount(window_ids, sizes).astype(np.int64) - capacity, 0
        )
        if not overflows.any():
            return sizes, window_ids
        if n_windows < split_threshold:
            n_windows = int(
                min(n_windows * (1 + _WINDOW_GROWTH_RATE) + 1, split_threshold)
            )
        else:
            sizes = _trim_overflow(sizes, window_ids, overflows)
            n_windows = n_windows + 1


def largest_differencing(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Balance items by size across at most ``n_windows`` windows and return each item's window id.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum window sums are merged, pairing the largest sums of one with
    the smallest of the other, until one remains. A partial partition stores only its non-empty
    windows, in ascending order of sum, each identified by a representative item.
    """
    items = np.arange(len(sizes))
    heap = [
        (-size, i, sizes[i : i + 1], items[i : i + 1])
        for i, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    parents = items.copy()
    while len(heap) > 1:
        _, tie_break, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        overlap = max(0, len(sums) + len(other_sums) - n_windows)
        sums = np.concatenate([sums, other_sums[overlap:]])
        members = np.concatenate([members, other_members[overlap:]])
        if overlap:
            sums[:overlap] += other_sums[:overlap][::-1]
            parents[other_members[:overlap][::-1]] = members[:overlap]
        order = sums.argsort(kind="stable")
        sums, members = sums[order], members[order]
        min_sum = sums[0] if len(sums) == n_windows else 0
        heapq.heappush(heap, (int(min_sum - sums[-1]), tie_break, sums, members))
    return np.unique(
        find_component_roots(items, parents, len(items)), return_inverse=True
    )[1]


def _pack_batches(
    batches: Batches,
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    max_padding: float,
    pool_bytes: int,
) -> Batches:
    encoder = Encoder(tokenizer.value)
    next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
    for pool in rebatch_by_size(batches, "text", pool_bytes):
        pieces = _pack_pool(
            pool, encoder, capacity, end_id, max_padding, next_sequence_id
        )
        next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
        yield from rebatch_by_size([pieces], "token_ids")
        del pieces, pool


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    max_padding: float,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids, doc_starts = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, doc_starts[1:], end_id)
    doc_tokens = np.diff(doc_starts) + 1

    n_pieces = -(-doc_tokens // capacity)
    doc_starts = sizes_to_offsets(doc_tokens)
    remaining = np.repeat(doc_tokens, n_pieces) - capacity * concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    lengths, sequence_ids = pack_into_windows(
        np.minimum(remaining, capacity), capacity, max_padding
    )
    piece_starts = sizes_to_offsets(lengths)
    doc_idx = np.searchsorted(doc_starts, piece_starts[:-1], "right") - 1

    order = sequence_ids.argsort(kind="stable")
    sequence_ids = sequence_ids[order]
    packed_offsets = sizes_to_offsets(lengths[order])[:-1]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_idx[order]),
            "start": piece_starts[order] - doc_starts[doc_idx[order]],
            "length": lengths[order],
            "doc_tokens": doc_tokens[doc_idx[order]],
            "sequence_id": first_sequence_id + sequence_ids,
            "offset": packed_offsets
            - packed_offsets[find_run_starts(sequence_ids)][sequence_ids],
            "token_ids": build_binary_column(token_ids, piece_starts).take(order),
        }
    )


def _trim_overflow(
    sizes: np.ndarray, window_ids: np.ndarray, overflows: np.ndarray
) -> np.ndarray:
    """Split each window's overflow off the end of its largest item, capped at that item's size."""
    order = np.lexsort([-sizes, window_ids])
    largest_idx = order[find_run_starts(window_ids[order])]
    offsets = sizes_to_offsets(sizes)
    return np.diff(
        np.union1d(
            offsets,
            offsets[largest_idx + 1] - np.minimum(overflows, sizes[largest_idx]),
        )
    )
