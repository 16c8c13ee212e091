"""Detect and remove training documents that share word n-grams with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit

from shelfcast.llm.inverted_index import PositionalIndex
from shelfcast.llm.rows import row_key, anti_join_keys
from shelfcast.sources.scratch import new_run_path, stage

WINDOW_WORDS = 10

_DOCUMENT_KEYS = ["segment", "document"]


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure each indexed document's overlap with benchmark n-grams of ``window_words`` words.

    Returns one row per document: ``doc_id``, ``row_key``, ``n_words``, ``n_hit`` (the number of
    words covered by any match) and ``items`` (the sorted string ids of the matching items).

    An item shorter than ``window_words`` is matched as a single n-gram, and one with null text or
    no words matches nothing. Rows with the same item id count as one item, and a null id becomes
    the empty string. If the benchmark is empty, no document is contaminated.
    """
    matches = index.search(benchmark, item_column, text_column, window_words, slop)
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        matches.withColumn("new_words", new_word_count)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sum("new_words").alias("n_hit"), collect_set("query_id").alias("items"))
    )
    return (
        index.documents()
        .join(hits, _DOCUMENT_KEYS, "left")
        .selectExpr(
            "doc_id",
            "row_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "sort_array(coalesce(items, array())) AS items",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``measure_contamination`` finds a match, preserving all columns."""
    path = new_run_path(docs.sparkSession, "postings")
    index = PositionalIndex.build(docs, path, id_column, text_column)
    contaminated_keys = (
        measure_contamination(index, benchmark, window_words)
        .filter("n_hit > 0")
        .select("row_key")
    )
    return anti_join_keys(
        docs,
        row_key(id_column, text_column),
        stage(contaminated_keys.distinct(), "hit"),
    )
