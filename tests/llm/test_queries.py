"""Integration tests for the corpus jobs and pipeline, run against the shared tables."""

from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationcast.llm import fingerprints, pieces, quality, queries, secret_scan, sql
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import read_table, table_path
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    count_rows,
    with_clashing_columns,
)
from tests.llm.test_substrings import reference_substring_dedup


@pytest.mark.parametrize(
    "job, name",
    [
        (queries.archive_pages, "page_records"),
        (queries.judge_document_quality, "quality_counts"),
        (queries.classify_near_duplicates, "near_duplicate_classes"),
    ],
)
def test_jobs_match_reference_sql(spark, data_dir, job, name):
    with duckdb.connect() as conn:
        for table in "documents", "pages":
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = conn.sql(sql.load_sql(name))
        assert count_rows(job(spark, data_dir), *expected.columns) == Counter(
            expected.fetchall()
        )


def test_repeated_passage_removal_matches_reference(spark, small_dir):
    expected = reference_substring_dedup(
        read_table(spark, small_dir, "documents").collect(), 50
    )
    digests = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
    assert count_rows(queries.remove_repeated_passages(spark, small_dir)) == Counter(
        digests
    )


def test_predicts_toxicity_for_held_out_documents(spark, data_dir):
    scored_df = queries.score_document_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(scored_df.where("held_out"), "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]


def test_encoding_is_lossless(spark, small_dir):
    assert count_rows(
        queries.encode_documents(spark, small_dir), "lossless"
    ).keys() == {(True,)}


def test_packed_sequences_contain_each_document_once(spark, small_dir):
    segments_df = queries.pack_documents(spark, small_dir).selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    )
    expected_ids = count_rows(read_table(spark, small_dir, "documents"), "doc_id")
    assert count_rows(segments_df.where("doc_offsets = 0"), "doc_ids") == expected_ids


def test_wider_stored_fingerprints_fully_decode_more_often(spark, small_dir):
    def get_decode_status(width):
        difference = fingerprints.decode_difference(
            fingerprints.deserialize_sketch(F.col("fingerprint")), width
        )
        return queries.fingerprint_documents(spark, small_dir, width).select(
            difference.complete
        )

    assert (
        count_rows(get_decode_status(128))[True,]
        > count_rows(get_decode_status(8))[True,]
        > 0
    )


def test_embeddings_are_whitened_and_periodic_runs_are_collapsed(spark, small_dir):
    vectors = np.stack(queries.whiten_embeddings(spark, small_dir).toPandas().whitened)
    np.testing.assert_allclose(
        np.cov(vectors.T, bias=True), np.eye(vectors.shape[1]), atol=1e-12
    )
    collapsed_df = queries.collapse_periodic_runs(spark, small_dir).join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    assert count_rows(
        collapsed_df.selectExpr("size(runs) > 0", "collapsed <> text")
    ).keys() == {(True, True), (False, False)}


def test_expression_operators_avoid_python_udfs_and_shuffles(spark, small_dir, capsys):
    docs_df = read_table(spark, small_dir, "documents")
    for result_df in (
        fingerprints.compare_versions(docs_df, "source"),
        secret_scan.scan_secrets(docs_df),
        quality.measure(docs_df),
    ):
        result_df.explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_pipeline_applies_every_stage(spark, data_dir):
    result_df = materialize(
        pieces.decode(corpus_pipeline.run(spark, data_dir)), "decoded"
    )
    copy_counts = count_rows(result_df, "doc_id", "text", "n_chars")
    assert 1 < max(copy_counts.values()) <= 3
    assert len({text for _, text, _ in copy_counts}) == len(copy_counts) > 400
    assert all(len(text) == n_chars for _, text, n_chars in copy_counts)
    assert any("[SECRET]" in text for _, text, _ in copy_counts)
    assert secret_scan.scan_secrets(result_df).where("size(secrets) > 0").count() == 0
    label_counts = count_rows(
        result_df.join(read_table(spark, data_dir, "labels"), "doc_id"), "toxic"
    )
    assert label_counts[(1,)] < 0.02 * label_counts[(0,)]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "awkward"])
def test_stages_preserve_schema_for_empty_and_edge_case_input(spark, small_dir, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        assert docs_df.dtypes == input_df.dtypes
    assert (
        encode(spark, docs_df, small_dir).count() == docs_df.count() >= len(rows) // 4
    )
