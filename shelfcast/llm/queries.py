"""Queries that run each corpus operator with default settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role,
text). Most results contain digests instead of large values, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfcast.functions.columns import string_array_literal
from shelfcast.llm.capture_index import build_capture_index
from shelfcast.llm.chat import render_per_participant, with_token_masks
from shelfcast.llm.decontamination import measure_contamination
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.inverted_index import PositionalIndex
from shelfcast.llm.language_id import fit_language_profiles
from shelfcast.llm.lm_scoring import score_documents
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.rows import spread
from shelfcast.llm.sharding import shuffle_into_shards
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.warc import read_records, write_archives
from shelfcast.sources.datasets import read_table_all_columns
from shelfcast.sources.scratch import new_run_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages as WARC, then read back each record and its position via the merged index."""
    index_runs = write_archives(
        read_table_all_columns(spark, data_dir, "pages"), new_run_path(spark, "warc")
    )
    index_columns = "url_key", "position", "capture_number"
    return read_records(build_capture_index(index_runs), index_columns).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *index_columns
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, as text and masked tokens."""
    return with_token_masks(
        render_per_participant(read_table_all_columns(spark, data_dir, "conversations"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shuffled shards, balanced by row count.

    ``size`` is the text length in bytes plus 8 for the id. Row-balanced shards cannot grow without
    a reshuffle, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probabilities, holding out 10% of documents from training."""
    return score_documents(
        _read_documents(spark, data_dir), held_out=_in_fold(0, of=10)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95), duplicate group and keep flag."""
    return find_near_duplicate_vectors(
        read_table_all_columns(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents when fitting the profiles."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = fit_language_profiles(docs.filter(~held_out)).identify("text")
    classified = spread(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.lang_pred", "verdict.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return with_piece_checksums(pack_documents(_read_documents(spark, data_dir))).drop(
        "token_ids"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    index = PositionalIndex.build(
        _read_documents(spark, data_dir), new_run_path(spark, "postings")
    )
    return measure_contamination(
        index, read_table_all_columns(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so a loader can verify their token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    position_columns = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_columns, "token_ids"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_all_columns(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a deterministic hash of ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
