"""Tests for the built-in reports and the corpus pipeline, using the sample tables and a small synthetic corpus."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import queries, statements
from strata.session import create_local_df
from tests.compare import assert_same_rows, read_input_rows, collect_rows, query_table
from tests.llm.corpus import make_docs_df, generate_text


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.repetition_coverage, statements.REPETITION_COUNTS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.archive_round_trip, statements.ARCHIVE_ROUND_TRIP_SQL),
    ],
    ids=["repetition", "benchmark", "archives"],
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    expected = query_table(sample_dir, statement)
    assert_same_rows(
        report(spark, sample_dir).select(*expected.column_names), expected.to_pylist()
    )


@pytest.mark.parametrize(
    ("report", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, report, label):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in collect_rows(report(spark, data_dir))
        if row["held_out"]
    }
    held_out = [
        row
        for row in read_input_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for value in (0, 1):
        correct = [
            predictions[row["doc_id"]] == value
            for row in held_out
            if row[label] == value
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


@pytest.mark.parametrize("report", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path, report):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs_df.drop("lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.where("crc32(string(doc_id)) % 4 != 2").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        report(spark, str(tmp_path)), collect_rows(report(spark, data_dir))
    )


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    benchmark_text = generate_text(3, 15)
    clean_docs = [
        (1, original),
        (2, f"{generate_text(4, 100)} ({passage})"),
        (None, generate_text(5, 20_000)),
    ]
    rejected_docs = [
        (3, "buy now " * 50),
        (4, None),
        (5, ""),
        (6, f"{original} again"),
        (7, f"{generate_text(6, 100)} {benchmark_text}"),
    ]
    partial_duplicate = (8, f"[{passage}] {generate_text(7, 100)}")
    docs_df = make_docs_df(
        spark, [*clean_docs, *clean_docs, *rejected_docs, partial_duplicate]
    ).selectExpr("*", "0L AS n_chars")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in [*clean_docs, (8, f"[] {generate_text(7, 100)}")]:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            {"doc_id": doc_id, "ids": token_ids, "n_tokens": len(token_ids)}
        )
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_schema(data_dir / name).empty_table(), tmp_path / name)
    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.dtypes for result in results[:-1]] == [docs_df.dtypes] * 4
    assert all(result.isEmpty() for result in results)
