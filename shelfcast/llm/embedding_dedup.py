"""Find near-duplicate embeddings with p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each LSH table buckets the
vectors by several Gaussian projections, each randomly offset and quantized with a bucket width of
four radii. Vectors that share a bucket in any table are compared by exact cosine similarity.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from shelfcast.llm.batches import (
    Batches,
    concat_ranges,
    estimate_num_partitions,
    rebatch_by_key,
)
from shelfcast.llm.buckets import (
    partition_into_tiles,
    get_matching_pairs,
    iter_tile_slices,
)
from shelfcast.llm.components import assign_component_ids, find_component_roots
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import stage

MIN_COSINE = 0.95
RECALL = 0.999
SLICE_ROWS = 1024

_BUCKET_WIDTH_IN_RADII = 4
_RANDOM_COLLISION_ROWS = 512
_MIN_PROJECTIONS = 2
_ENTRIES_PER_TASK = 100_000
_IS_FINITE_NONZERO = """forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x != 0)"""
_VECTOR_HASH_EXPR = "concat(hex(xxhash64(0, vector)), ':', hex(xxhash64(1, vector)))"


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH tables, each keyed by ``projections`` projections of bucket width ``step``."""

    tables: int
    projections: int
    step: float
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to keep buckets small and enough tables to reach ``recall``."""
        radius = math.sqrt(2 - 2 * min_cosine)
        bucket_width = _BUCKET_WIDTH_IN_RADII * radius
        random_collision_prob = collision_probability(math.sqrt(2), bucket_width)
        required_projections = math.log(
            _RANDOM_COLLISION_ROWS / max(num_vectors, 1), random_collision_prob
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        miss_prob = 1 - collision_probability(radius, bucket_width) ** projections
        return cls(
            math.ceil(math.log(1 - recall, miss_prob)), projections, bucket_width, seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in each table.

        Buckets are not shared across tables or between vectors of different lengths.
        """
        num_vectors, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        buckets = np.empty((num_vectors, self.tables), np.int64)
        for table in range(self.tables):
            directions = rng.standard_normal((dimensions, self.projections))
            bins = np.floor(
                unit_vectors @ directions / self.step + rng.random(self.projections)
            )
            hash_coeffs = rng.integers(-(2**63), 2**63, self.projections + 1)
            buckets[:, table] = bins.astype(np.int64) @ hash_coeffs[1:] + hash_coeffs[0]
        return buckets


def collision_probability(distance: float, bucket_width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide under one projection."""
    ratio = bucket_width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slice_rows: int = SLICE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``min_cosine`` and cluster the matches.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    the row has that id). Similarity is computed in double precision. Pairs at the threshold are
    found with probability ``recall``, closer pairs with higher probability, and exact duplicates
    always. Pairs below the threshold never match.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Vectors of different lengths never match. Duplicate rows match each other and are all returned.
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty
    result.

    Identical vectors are deduplicated before LSH and comparison. Pairs are counted within each tile
    and never shuffled, but counting matches among m distinct similar vectors still takes m * m
    comparisons.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    vectors = embeddings.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    ).withColumn("digest", expr(f"if({_IS_FINITE_NONZERO}, {_VECTOR_HASH_EXPR}, NULL)"))
    distinct_vectors = (
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    distinct_vectors = stage(distinct_vectors, "vectors")

    num_vectors = distinct_vectors.count()
    hashing = HashTables.sized_for(num_vectors, min_cosine, recall, seed)
    edges = stage(
        _find_similarity_edges(
            distinct_vectors, num_vectors, hashing, min_cosine, slice_rows
        ),
        "neighbours",
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        distinct_vectors, edges.filter("parent < node").select("node", "parent")
    )
    duplicates = (
        distinct_vectors.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
        .filter("n_links > 0")
    )
    duplicates = stage(duplicates, "groups")
    return join_lookup(
        vectors.drop("vector"), duplicates, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame,
    num_vectors: int,
    hashing: HashTables,
    min_cosine: float,
    slice_rows: int,
) -> DataFrame:
    """Return each matched ``node`` with its per-tile match count (``links``) and root (``parent``)."""
    vectors = distinct_vectors.select("node", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, buckets array<long>"
    hashed = stage(
        vectors.mapInArrow(partial(_hash_batches, hashing=hashing), schema), "hashed"
    )
    entries = hashed.selectExpr(
        "*", "posexplode(buckets) AS (place, bucket)"
    ).selectExpr(
        *vectors.columns, "bucket", "slice(buckets, 1, place) AS earlier_buckets"
    )
    num_partitions = estimate_num_partitions(
        entries, num_vectors * hashing.tables, _ENTRIES_PER_TASK
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    tiles = partition_into_tiles(entries, slice_rows, num_partitions)
    return tiles.mapInArrow(verify, "node long, parent long, links long")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest magnitude first to avoid overflow or underflow when squaring.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _ListColumn:
    """Arrow list column wrapper that returns selected rows of equal length as a NumPy matrix."""

    def __init__(self, column: pa.Array):
        self.values = column.values.to_numpy()
        self.offsets = column.offsets.to_numpy()
        self.lengths = np.diff(self.offsets)

    def __getitem__(self, rows: slice | np.ndarray) -> np.ndarray:
        lengths = self.lengths[rows]
        if isinstance(rows, slice):
            values = self.values[self.offsets[rows.start] : self.offsets[rows.stop]]
        else:
            values = self.values[concat_ranges(self.offsets[rows], lengths)]
        return values.reshape(len(lengths), lengths[0])


def _hash_batches(batches: Batches, hashing: HashTables) -> Batches:
    for batch in batches:
        vectors = _ListColumn(batch["vector"])
        buckets = np.empty((len(batch), hashing.tables), np.int64)
        for dimensions in np.unique(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == dimensions)
            buckets[rows] = hashing.buckets(_l2_normalize(vectors[rows]))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * hashing.tables
        yield batch.append_column(
            "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
        )


def _verify_tiles(batches: Batches, min_cosine: float) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        vectors = _ListColumn(batch["vector"])
        earlier_buckets = _ListColumn(batch["earlier_buckets"])
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        degrees = np.zeros(len(batch), np.int64)
        parents = nodes.copy()
        for left, right in iter_tile_slices(batch):
            is_similar = (
                _l2_normalize(vectors[left]) @ _l2_normalize(vectors[right]).T
                >= min_cosine
            )
            src, dst = get_matching_pairs(is_similar, left, right)
            if not len(src):
                continue
            # Count each pair only in the first table where it collides, to avoid double counting.
            for left_buckets, right_buckets in zip(
                earlier_buckets[left].T, earlier_buckets[right].T
            ):
                is_new = (
                    left_buckets[src - left.start] != right_buckets[dst - right.start]
                )
                src, dst = src[is_new], dst[is_new]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])

            tile = slice(left.start, right.stop)
            tile_nodes, node_indices = np.unique(nodes[tile], return_inverse=True)
            endpoints = node_indices[src - tile.start], node_indices[dst - tile.start]
            parents[tile] = tile_nodes[
                find_component_roots(*endpoints, len(tile_nodes))[node_indices]
            ]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": degrees}
        ).filter(degrees > 0)
