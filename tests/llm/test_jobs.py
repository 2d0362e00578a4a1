"""End-to-end tests for the corpus jobs on a full project directory."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

from limnery.llm import jobs, jobs_sql
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
)


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS_SQL),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, sql))


@pytest.mark.parametrize(
    ("job", "source", "truth", "guess", "fold", "folds", "least"),
    [
        (jobs.document_languages, "documents", "lang", "lang_pred", 2, 4, 0.99),
        (jobs.document_toxicity, "labels", "toxic", "predicted", 2, 4, 0.94),
        (jobs.document_quality, "labels", "quality", "predicted", 0, 5, 0.97),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_accuracy(
    spark, data_dir, job, source, truth, guess, fold, folds, least
):
    rows = collect_by_key("doc_id", job(spark, data_dir))
    assert len(rows) == len(table(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(key).encode()) % folds == fold)
        for key, row in rows.items()
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    is_correct = [
        rows[record["doc_id"]][guess] == record[truth]
        for record in table(data_dir, source)
        if rows[record["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= least


def test_secret_report_is_consistent_with_spans(spark, data_dir):
    rows = collect_by_key("doc_id", jobs.document_secrets(spark, data_dir))
    for doc in table(data_dir, "documents"):
        row = rows[doc["doc_id"]]
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]+", doc["text"])
            if len(match[0]) >= 16
        ]
        assert re.findall(r"hex:\d+:\d+", row["spans"]) == hex_spans and row[
            "n_hex"
        ] == len(hex_spans)
        assert row["n_assign"] == row["spans"].count("assign")
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_packing_plan_overhead_is_under_one_percent(spark, data_dir):
    pieces = collect_rows(jobs.packing_plan(spark, data_dir))
    assert (
        len({piece["sequence_id"] for piece in pieces})
        < 1.01 * sum(piece["length"] for piece in pieces) / 1024
    )


def test_conversations_without_quotes_preserve_turn_order(spark, data_dir):
    pages = collect_rows(jobs.threaded_conversations(spark, data_dir))
    assert sum(page["n_messages"] for page in pages) == len(
        table(data_dir, "conversations")
    )
    assert all(page["turns"] == sorted(page["turns"]) for page in pages)
