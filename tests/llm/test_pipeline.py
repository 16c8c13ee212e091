"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from shelfcast.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"quoted{n}" for n in range(12))


def write_corpus(data_dir, records):
    docs = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in records
    ]
    pq.write_table(make_arrow_table(SCHEMA, docs), data_dir / "documents.parquet")
    benchmark = make_arrow_table("item_id long, text string", [(1, PASSAGE)])
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_filters_deduplicates_redacts_and_packs_documents(spark, tmp_path):
    clean_docs = {n: generate_text(n, 500) for n in range(5)}
    dirty_docs = [
        (10, None),
        (11, "12345 !!!"),
        (12, clean_docs[0]),
        (13, clean_docs[1].upper() + " w1"),
        (2, clean_docs[2]),
        (14, f"{generate_text(14, 200)} {PASSAGE}"),
        (15, f"{generate_text(15, 200)} password=madeup123"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*clean_docs.items(), *dirty_docs])
    )
    decoded_docs = [
        (doc_id, tokenizer().decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in rows(packed_df, "doc_id", "token_ids")
    ]
    assert_same_rows(
        decoded_docs,
        [*clean_docs.items(), (15, f"{generate_text(15, 200)} password=<REDACTED>")],
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "token=madeup1"),
        *[(20, generate_text(0, 100_000))] * 2,
    ]
    data_dir = write_corpus(tmp_path, records)
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    results = {
        name: stage(transform(spark, docs_df, data_dir), name)
        for name, transform in corpus_pipeline.STAGES
    }
    assert results.pop("packing").filter("start = 0").count() == 13
    assert all(df.dtypes == docs_df.dtypes for df in results.values())
    assert [df.count() for df in results.values()] == [9, 10, 13, 13]
    assert rows(results["secret_scan"].filter("doc_id IS NULL"), "text", "n_chars") == [
        ("token=<REDACTED>", 16)
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
