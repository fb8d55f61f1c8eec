"""End-to-end tests of the named queries and the corpus pipeline on the sample datasets."""

import hashlib
import re

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from panelmart.llm import queries
from panelmart.llm.__main__ import main
from panelmart.llm.pii.patterns import base_spans
from panelmart.llm.tokenizer import Tokenizer
from tests.conftest import data_folder
from tests.llm.support import create_documents_df, table
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_text_dedup import deduplicate_brute_force
from tests.support import assert_same_rows, read_pandas, collect_sorted_rows

# Expected leading columns of each query's output schema.
RESULT_SCHEMAS = {
    queries.near_duplicate_vectors: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.source_schedule: "doc_id bigint, source string, epoch int, start bigint, end bigint",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string",
    queries.length_bucket_batches: "doc_id bigint, token_start bigint, n_tokens int, bucket int",
}
TABLE_BY_ID_COLUMN = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}


@pytest.fixture(scope="module")
def docs(small_dir) -> pd.DataFrame:
    return read_pandas(small_dir, "documents")


@pytest.mark.parametrize("query", RESULT_SCHEMAS)
def test_query_returns_expected_schema_and_all_input_ids(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(RESULT_SCHEMAS[query])
    input_ids = read_pandas(small_dir, TABLE_BY_ID_COLUMN[result_df.columns[0]]).iloc[
        :, 0
    ]
    assert {row[0] for row in result_df.collect()} == set(input_ids)


@pytest.mark.parametrize(
    "name, source", [("nearest_vectors", "embeddings"), ("url_verdicts", "pages")]
)
def test_cli_output_matches_reference_sql(spark, medium_dir, tmp_path, name, source):
    main([name, medium_dir, str(tmp_path / "result")])
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {source} AS SELECT * FROM '{medium_dir}/{source}.parquet'"
        )
        expected = pa.table(connection.sql(getattr(queries, f"{name.upper()}_SQL")))
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")).toArrow(), expected)


def test_personal_data(spark, small_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_dir).collect()
    }
    for doc_id, text in zip(docs.doc_id, docs.text):
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(rows_by_id[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(",".join(reference_spans).encode()).hexdigest(),
        ]
        card_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", text)
        ]
        assert {*reference_spans, *card_spans} <= set(
            rows_by_id[doc_id].spans.split(",")
        )
        assert re.search("[0-9@]", text) or not rows_by_id[doc_id].spans


def test_near_duplicate_documents(spark, small_dir, docs):
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, small_dir)
    ) == deduplicate_brute_force(zip(docs.doc_id, docs.text), 85)


def test_document_quality(spark, medium_dir):
    scored_pdf = (
        queries.document_quality(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "labels"))
    )
    retention_rates = scored_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.2


def test_document_languages(spark, medium_dir):
    predictions_pdf = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "documents"))
    )
    assert (
        0.2 < predictions_pdf.held_out.mean() < 0.3
        and predictions_pdf.score.between(0, 1).all()
    )
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.95


def test_held_out_rejection_rate_is_about_one_percent(spark):
    # Only the largest dataset has enough documents to estimate such an extreme quantile.
    predictions_pdf = queries.document_languages(spark, data_folder("sf0.1")).toPandas()
    assert 0.003 < predictions_pdf.rejected[predictions_pdf.held_out].mean() < 0.02


def test_length_bucket_batches_decode_to_original_texts(spark, small_dir, docs):
    sequences_pdf = (
        queries.length_bucket_batches(spark, small_dir)
        .toPandas()
        .sort_values("token_start")
    )
    decode = Tokenizer.load().encoding().decode
    decoded_texts = sequences_pdf.groupby("doc_id").token_ids.agg(
        lambda chunks: decode([token for ids in chunks for token in ids])
    )
    assert (sequences_pdf.token_ids.map(len) == sequences_pdf.n_tokens).all()
    assert decoded_texts.to_dict() == dict(zip(docs.doc_id, docs.text))


def test_pipeline_output_is_filtered_deduplicated_and_redacted(spark, small_dir, docs):
    sequences_pdf = (
        corpus_pipeline.run(spark, small_dir).toPandas().sort_values("token_start")
    )
    decode = Tokenizer.load().encoding().decode
    decoded_texts = sequences_pdf.groupby("doc_id").token_ids.agg(
        lambda chunks: decode([token for ids in chunks for token in ids])
    )
    original_texts = docs.set_index("doc_id").text[decoded_texts.index]
    assert sequences_pdf.batch_id.notna().all() and len(decoded_texts) > len(docs) / 2
    assert all(
        is_retained
        for *_, is_retained in deduplicate_brute_force(original_texts.items(), 80)
    )
    assert any(map(base_spans, original_texts)) and not any(
        map(base_spans, decoded_texts)
    )
    assert (decoded_texts == original_texts)[
        ~original_texts.str.contains("[0-9@]")
    ].all()
    labels_pdf = read_pandas(small_dir, "labels")
    assert (
        labels_pdf[labels_pdf.quality == 0].doc_id.isin(decoded_texts.index).mean()
        < 0.3
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
