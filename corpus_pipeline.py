"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language_id import filter_by_language_score, fit_language_profiles
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.queries import with_piece_checksums
from shelfcast.llm.secret_scan import PLACEHOLDER, BlobLedger, redact_secrets
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.datasets import read_table_all_columns
from shelfcast.sources.scratch import new_run_path, stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Profiles are fitted on all rows with a ``lang``. The filter itself ignores a row's own label.
    """
    return filter_by_language_score(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null texts and texts without words form a single group. Repeated rows count as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole ``benchmark`` item or ten consecutive words of one.

    Null texts and texts without words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table_all_columns(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    redacted = redact_secrets(docs, BlobLedger(spark, new_run_path(spark, "ledger")))
    redacted_length = when(col("text").contains(PLACEHOLDER), length("text"))
    return redacted.withColumn("n_chars", redacted_length.otherwise(col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences; a null text yields only the end token.

    Returns one row per piece, with its position, token ids and their checksum.
    """
    return with_piece_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = read_table_all_columns(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
