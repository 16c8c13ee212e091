"""A persistent positional inverted index for exact phrase and proximity search.

Words are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased. The
index is partitioned by document: each *segment* covers a few megabytes of text and has one row per
term, holding its delta-encoded positions (gaps). Building the index therefore needs no shuffle, and
frequent terms cause no skew. Each segment also has a directory row, keyed by the empty term, that
lists its documents and their start positions.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from shelfcast.llm.batches import (
    Batches,
    build_binary_column,
    slice_by_size,
    flatten_binary_column,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from shelfcast.llm.rows import row_key
from shelfcast.llm.words import NOT_ALPHANUMERIC, split_into_words, text_or_empty
from shelfcast.sources.scratch import STAGING_OPTIONS, stage

SEGMENT_BYTES = 8 * 1024 * 1024
QUERY_BLOCK_BYTES = 4 * 1024 * 1024

_DIRECTORY_TERM = ""
_GAP_TYPE = np.dtype("<u4")
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_SEGMENT_BITS_PER_TASK = 24
_CANDIDATE_BATCH_SIZE = 500_000
_POSTING_SCHEMA = """segment long, term string, gaps binary,
    documents array<struct<doc_id: long, row_key: string>>"""
_MATCH_SCHEMA = """segment long, document int, doc_id long, query_id string, query_start long,
    start long, end long"""

# Equal-length phrases as parallel arrays: query index, start position in the query, and term ids.
Phrases = tuple[np.ndarray, np.ndarray, np.ndarray]


class PositionalIndex:
    """A positional index stored at ``path``, reusable across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.postings = spark.read.schema(_POSTING_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word in ``docs`` and write the index to a new path.

        Null text is treated as empty. Each row is indexed as a separate document, even if its id is
        null or duplicated. Empty input produces an index that matches nothing.
        """
        identity = struct(
            col(id_column).cast("long").alias("doc_id"), row_key(id_column, text_column)
        )
        texts = docs.select(
            identity.alias("identity"), text_or_empty(text_column).alias("text")
        )
        build_postings = partial(_build_postings, limit=segment_bytes)
        postings = limit_arrow_batch_size(texts).mapInArrow(
            build_postings, _POSTING_SCHEMA
        )
        postings.write.options(**STAGING_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``row_key`` and ``n_words`` for each (``segment``, ``document``)."""
        directories = self.postings.filter(col("term") == _DIRECTORY_TERM).drop("term")
        schema = "segment long, document int, doc_id long, row_key string, n_words long"
        return directories.mapInArrow(_list_documents, schema)

    def search(
        self,
        queries: DataFrame,
        id_column: str,
        text_column: str,
        window_words: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return every match of the query phrases as word positions ``start`` to ``end``.

        By default each query is a single phrase. With ``window_words``, each sliding window of that
        many words is a phrase; shorter queries remain a single phrase. Queries with no words match
        nothing. ``query_start`` is the position of the phrase's first occurrence in its query, and
        ``query_id`` is the id cast to a string, or empty if null.

        ``slop`` is the maximum total number of extra words allowed between the words of a phrase;
        only minimal matching spans are returned. Matches never cross document boundaries.

        Queries are broadcast in blocks of ``block_bytes``, and only the postings of a block's terms
        are shuffled.
        """
        if slop < 0 or (window_words is not None and window_words < 1):
            raise ValueError("a window needs a word, and the slop cannot be negative")
        query_id = coalesce(col(id_column).cast("string"), lit(""))
        queries = queries.select(query_id, text_or_empty(text_column)).distinct()
        block_matches = [
            self._search_block(*zip(*block), window_words, slop)
            for block in _iter_query_blocks(queries, block_bytes)
        ]
        return reduce(
            DataFrame.union,
            block_matches,
            self.spark.read.schema(_MATCH_SCHEMA).parquet(),
        )

    def _search_block(
        self,
        query_ids: tuple[str, ...],
        texts: tuple[str, ...],
        window_words: int | None,
        slop: int,
    ) -> DataFrame:
        words, offsets = split_into_words(pa.array(texts), NOT_ALPHANUMERIC)
        words = words.dictionary_encode()
        terms = pa.concat_arrays([words.dictionary, pa.array([_DIRECTORY_TERM])])
        phrase_groups = list(
            _extract_phrases(words.indices.to_numpy(), offsets, window_words)
        )
        query_block = self.spark.sparkContext.broadcast(
            (pa.array(query_ids), terms, phrase_groups)
        )

        query_terms = broadcast(self.spark.createDataFrame(pa.table({"term": terms})))
        segments = self.postings.join(query_terms, "term", "left_semi").groupBy(
            "segment"
        )

        def search(postings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _search_segment(pa.concat_batches(list(postings)), query_block, slop)

        matches = stage(segments.applyInArrow(search, _MATCH_SCHEMA), "matches")
        query_block.unpersist()
        return matches


def _build_postings(batches: Batches, limit: int) -> Batches:
    first_segment_id = TaskContext.get().partitionId() << _SEGMENT_BITS_PER_TASK
    for segment_id, batch in enumerate(
        rebatch_by_size(batches, "text", limit), first_segment_id
    ):
        yield from rebatch_by_size([_build_segment_postings(segment_id, batch)], "gaps")


def _build_segment_postings(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, doc_starts = _dictionary_encode_words(batch)
    offsets = sizes_to_offsets(
        np.concatenate([[len(doc_starts)], np.bincount(term_ids)])
    )
    keys = term_ids.astype(np.int64)
    keys <<= _POSITION_BITS
    keys |= np.arange(len(keys), dtype=_GAP_TYPE)
    keys.sort()

    positions = np.concatenate([doc_starts, keys], dtype=_GAP_TYPE, casting="unsafe")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    identities = batch["identity"].cast(
        pa.struct({"doc_id": pa.int64(), "row_key": pa.string()})
    )
    directory = pa.ListArray.from_arrays([0, len(batch)], identities)
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, segment_id),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), terms]),
            "gaps": build_binary_column(gaps, offsets),
            "documents": pa.concat_arrays(
                [directory, pa.nulls(len(terms), directory.type)]
            ),
        }
    )


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term id at each position, and the document offsets."""
    parts = [
        split_into_words(chunk["text"], NOT_ALPHANUMERIC)
        for chunk in rebatch_by_size([batch], "text")
    ]
    words = (
        pa.chunked_array(words for words, _ in parts)
        .dictionary_encode()
        .combine_chunks()
    )
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return words.dictionary, words.indices.to_numpy(), sizes_to_offsets(lengths)


def _list_documents(batches: Batches) -> Batches:
    for batch in batches:
        gaps, offsets = flatten_binary_column(batch["gaps"], _GAP_TYPE)
        doc_counts = np.diff(offsets) - 1
        doc_ids, row_keys = batch["documents"].flatten().flatten()
        yield pa.record_batch(
            {
                "segment": np.repeat(batch["segment"].to_numpy(), doc_counts),
                "document": concat_ranges(np.zeros_like(doc_counts), doc_counts).astype(
                    np.int32
                ),
                "doc_id": doc_ids,
                "row_key": row_keys,
                "n_words": np.delete(gaps, offsets[:-1]).astype(np.int64),
            }
        )


def _iter_query_blocks(
    queries: DataFrame, limit: int
) -> Iterator[list[tuple[str, str]]]:
    block, block_size = [], 0
    for query_id, text in queries.toLocalIterator():
        query_size = len(query_id) + len(text.encode())
        if block and block_size + query_size > limit:
            yield block
            block, block_size = [], 0
        block.append((query_id, text))
        block_size += query_size
    if block:
        yield block


def _extract_phrases(
    term_ids: np.ndarray, offsets: np.ndarray, window_words: int | None
) -> Iterator[Phrases]:
    """Yield the distinct phrases of each query, grouped by phrase length."""
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, window_words or lengths)
    for width in np.unique(widths[widths > 0]):
        query_idx = np.flatnonzero(widths == width)
        counts = lengths[query_idx] - width + 1
        starts = concat_ranges(offsets[query_idx], counts)
        query_idx = np.repeat(query_idx, counts)
        phrases = np.lib.stride_tricks.sliding_window_view(term_ids, width)[starts]
        dedup_keys = np.column_stack([query_idx.astype(phrases.dtype), phrases])
        unique_idx = np.unique(dedup_keys, axis=0, return_index=True)[1]
        yield query_idx[unique_idx], (starts - offsets[query_idx])[unique_idx], phrases[
            unique_idx
        ]


class _PostingLists:
    """Posting lists from one segment, decoded into a sorted array of (list id, position) keys."""

    def __init__(self, gaps: pa.Array):
        gaps, self.starts = flatten_binary_column(gaps, _GAP_TYPE)
        self.sizes = np.diff(self.starts)
        prefix_sums = sizes_to_offsets(gaps)
        bases = (np.arange(len(self.sizes)) << _POSITION_BITS) - prefix_sums[
            self.starts[:-1]
        ]
        self.keys = prefix_sums[1:] + np.repeat(bases, self.sizes)

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        return (
            self.keys[concat_ranges(self.starts[list_ids], self.sizes[list_ids])]
            & _POSITION_MASK
        )

    def nearest(
        self, list_ids: np.ndarray, targets: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each list's nearest position at or after (1), or at or before (-1), its target.

        If there is no such position, the result is a sentinel far outside the segment.
        """
        bases = list_ids << _POSITION_BITS
        if direction > 0:
            key_idx = self.keys.searchsorted(bases + np.maximum(targets, 0))
            exists = key_idx < self.starts[list_ids + 1]
        else:
            key_idx = (
                self.keys.searchsorted(
                    bases + np.minimum(targets, _POSITION_MASK), "right"
                )
                - 1
            )
            exists = key_idx >= self.starts[list_ids]
        return np.where(
            exists, self.keys.take(key_idx, mode="clip") - bases, direction << 40
        )

    def matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield matches as arrays with three rows: phrase index, start and end.

        Each row of ``phrases`` holds the posting list ids of one phrase.
        """
        by_rarity = self.sizes[phrases].argsort(axis=1, kind="stable")
        rarest_lists = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        for chunk in slice_by_size(self.sizes[rarest_lists], _CANDIDATE_BATCH_SIZE):
            phrase_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), self.sizes[rarest_lists[chunk]]
            )
            start = self.positions(rarest_lists[chunk]) - by_rarity[phrase_idx, 0]
            for offsets in by_rarity.T[1:]:
                expected = start + offsets[phrase_idx]
                actual = self.nearest(
                    phrases[phrase_idx, offsets[phrase_idx]], expected - slop, 1
                )
                within_slop = actual <= expected + slop
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            if slop:
                yield self._tightest(phrases, phrase_idx, start, slop)
            else:
                yield np.stack([phrase_idx, start, start + phrases.shape[1]])

    def _tightest(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Find minimal spans by scanning forward from each candidate start, then backward."""
        spans = []
        for shift in range(slop + 1):
            end = latest_start - shift
            for list_ids in phrases.T:
                end = self.nearest(list_ids[phrase_idx], end, 1) + 1
            start = end
            for list_ids in phrases.T[::-1]:
                start = self.nearest(list_ids[phrase_idx], start - 1, -1)
            spans.append(
                np.stack([phrase_idx, start, end])[
                    :, end - start <= phrases.shape[1] + slop
                ]
            )
        return np.unique(np.hstack(spans), axis=1)


def _search_segment(
    postings: pa.RecordBatch, query_block: Broadcast, slop: int
) -> Batches:
    query_ids, terms, phrase_groups = query_block.value
    posting_lists = _PostingLists(postings["gaps"])
    term_to_list = (
        pc.index_in(terms, postings["term"]).fill_null(-1).to_numpy().astype(np.int64)
    )
    doc_starts = posting_lists.positions(term_to_list[-1:])
    doc_ids = postings["documents"][term_to_list[-1]].values.field("doc_id")
    for query_idx, query_starts, phrases in phrase_groups:
        candidates = np.flatnonzero((term_to_list >= 0)[phrases].all(axis=1))
        for matches in posting_lists.matches(term_to_list[phrases[candidates]], slop):
            doc_idx = np.searchsorted(doc_starts, matches[1], "right") - 1
            within_doc = matches[2] <= doc_starts[doc_idx + 1]
            (phrase_idx, start, end), doc_idx = (
                matches[:, within_doc],
                doc_idx[within_doc],
            )
            yield pa.record_batch(
                {
                    "segment": pa.repeat(postings["segment"][0], len(doc_idx)),
                    "document": doc_idx.astype(np.int32),
                    "doc_id": doc_ids.take(doc_idx),
                    "query_id": query_ids.take(query_idx[candidates[phrase_idx]]),
                    "query_start": query_starts[candidates[phrase_idx]],
                    "start": start - doc_starts[doc_idx],
                    "end": end - doc_starts[doc_idx],
                }
            )
