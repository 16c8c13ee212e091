"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007).

When split into b blocks, fingerprints that differ in at most k bits match on at least b - k blocks.
One table is built for each combination of b - k blocks. Fingerprints are joined on those bits, and
the candidate pairs are verified by Hamming distance. No pair within the threshold is missed.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfcast.llm.batches import (
    Batches,
    flatten_binary_column,
    limit_arrow_batch_size,
    concat_ranges,
    rebatch_by_size,
    estimate_num_partitions,
    rebatch_by_key,
)
from shelfcast.llm.buckets import (
    partition_into_tiles,
    get_matching_pairs,
    iter_tile_slices,
)
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    assign_component_ids,
)
from shelfcast.llm.rows import row_key, spread, semi_join_keys, anti_join_keys
from shelfcast.llm.words import WHITE_SPACE, split_into_words, text_or_empty
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import stage

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SLICE_ROWS = 1024

_RANDOM_COLLISION_ROWS = 512
_MAX_KEY_BLOCKS = 4
_ENTRIES_PER_TASK = 4_000_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``row_key``, ``fingerprint`` (a signed long),
    ``component`` (the group's lowest fingerprint) and ``component_id`` (its lowest id).

    A fingerprint covers every shingle in the text, including duplicates, with ASCII letters
    lowercased. A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts
    with no words have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the group is null. Empty input produces an empty
    result.

    Identical fingerprints are collapsed into one node, and ``slice_rows`` limits how much of a
    bucket a task compares at once, so groups of exact duplicates are never expanded into pairs.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            "shingles need a word, and the distance must be under half the bits"
        )
    texts = limit_arrow_batch_size(docs).select(
        col(id_column).cast("long").alias("doc_id"),
        row_key(id_column, text_column),
        text_or_empty(text_column).alias("text"),
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = spread(texts).mapInArrow(
        fingerprint_fn, "doc_id long, row_key string, node long"
    )
    fingerprints = stage(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = stage(nodes, "classes")

    components = assign_component_ids(
        nodes, find_similarity_edges(nodes, max_distance, slice_rows)
    )
    duplicate_groups = (
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "node", "component", "coalesce(component_id, first_id) AS component_id"
        )
    )
    return join_lookup(
        fingerprints, stage(duplicate_groups, "groups"), ["node"], "left"
    ).selectExpr(
        "doc_id",
        "row_key",
        "node AS fingerprint",
        "coalesce(component, node) AS component",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` group.

    The row with the lowest id is kept, nulls last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text.
    """
    groups = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    members = groups.groupBy("component", "doc_id", "row_key").count()
    members = stage(members, "members")
    canonical = (
        members.groupBy("component")
        .agg(
            expr("min(struct(doc_id IS NULL, doc_id, row_key, count)) AS first"),
            F.sum("count").alias("size"),
        )
        .filter("size > 1")
        .selectExpr("component", "first.row_key AS kept_key", "first.count AS repeats")
    )
    canonical = stage(canonical, "kept")
    duplicates = join_lookup(members, canonical, ["component"]).filter(
        "row_key != kept_key OR repeats > 1"
    )
    key = row_key(id_column, text_column)
    unique_docs = anti_join_keys(
        docs, key, stage(duplicates.select("row_key"), "surplus")
    )

    tied_keys = canonical.filter("repeats > 1").selectExpr("kept_key AS row_key")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(docs, key, tied_keys).dropDuplicates([id_column, text_column])
    )


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints (``node``).

    They form the same connected components as the full set of pairs within ``max_distance``.
    """
    num_fingerprints = fingerprints.count()
    masks = np.array(build_table_masks(num_fingerprints, max_distance), np.uint64).view(
        np.int64
    )
    masks_sql = f"array({', '.join(f'{mask}L' for mask in masks)})"
    entries = fingerprints.selectExpr(
        "node", f"explode({masks_sql}) AS mask"
    ).selectExpr("node", "xxhash64(mask, node & mask) AS bucket")
    num_partitions = estimate_num_partitions(
        entries, num_fingerprints * len(masks), _ENTRIES_PER_TASK
    )
    verify_fn = partial(_verify_tiles, max_distance=max_distance)
    return partition_into_tiles(entries, slice_rows, num_partitions).mapInArrow(
        verify_fn, EDGE_SCHEMA
    )


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return each table's join key bitmask. Pairs within ``max_distance`` match on at least one.

    Larger inputs use more blocks, and therefore longer keys, to keep random collisions rare. This
    affects the cost but never which pairs are found.
    """
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + num_key_blocks
        if num_fingerprints <= _RANDOM_COLLISION_ROWS * 2 ** (
            FINGERPRINT_BITS // num_blocks * num_key_blocks
        ):
            break
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return [sum(key_masks) for key_masks in combinations(block_masks, num_key_blocks)]


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        hashes, shingle_counts = _hash_shingles(batch["text"], shingle_words)
        yield batch.drop_columns("text").append_column(
            "node", _majority_bits(hashes, shingle_counts)
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count of each text."""
    words, text_offsets = split_into_words(texts, WHITE_SPACE)
    joined_words, word_offsets = flatten_binary_column(
        pc.binary_join_element_wise(words, "", " "), np.uint8
    )
    word_counts = np.diff(text_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word_indices = concat_ranges(text_offsets[:-1], shingle_counts)
    end_offsets = (
        word_offsets[first_word_indices + np.repeat(widths, shingle_counts)] - 1
    )

    data = joined_words.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(memoryview(word_offsets[first_word_indices]), memoryview(end_offsets))
    hashes = (hash_fn(data[start:end], HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(first_word_indices)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> pa.Array:
    """Return the bits set in more than half of each text's hashes, counted via byte histograms."""
    histogram_offsets = np.repeat(256 * np.arange(len(shingle_counts)), shingle_counts)
    fingerprint_bytes = np.empty((len(shingle_counts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            histogram_offsets + values, minlength=256 * len(shingle_counts)
        )
        bit_counts = histograms.reshape(-1, 256) @ _BYTE_TO_BITS
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        )
    return pa.array(fingerprint_bytes.view("<i8").ravel())


def _verify_tiles(batches: Batches, max_distance: int) -> Batches:
    def iter_matching_pairs():
        for batch in rebatch_by_key(batches, "tile"):
            nodes = batch["node"].to_numpy()
            bits = nodes.view(np.uint64)
            for left, right in iter_tile_slices(batch):
                is_match = (
                    np.bitwise_count(bits[left, None] ^ bits[right]) <= max_distance
                )
                left_indices, right_indices = get_matching_pairs(is_match, left, right)
                if len(left_indices):
                    yield np.stack([nodes[left_indices], nodes[right_indices]])

    return contract_to_stars(iter_matching_pairs())
