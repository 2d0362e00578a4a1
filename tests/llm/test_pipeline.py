"""Tests for the pipeline stages from raw documents to packed sequences. The password is a dummy value."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from limnery.llm.tables import SCHEMAS
from limnery.runtime.store import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support.compare import collect_by_key, collect_rows

ITEM, CLEAN, OTHER, LONG = (
    " ".join(random_words(seed, num_words))
    for seed, num_words in enumerate([15, 200, 50, 100_000])
)
TEXTS = [
    CLEAN,
    CLEAN,
    f"{CLEAN} more",
    f"{OTHER} {ITEM}",
    ITEM,
    "my password=made.up.password",
    None,
    "",
    "12 34",
    LONG,
]


@pytest.fixture
def project(spark, tmp_path):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in enumerate(TEXTS)
    ]
    spark.createDataFrame(rows + rows[:1], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_rows_and_preserves_schema(spark, project):
    docs_df = spark.read.parquet(f"{project}/documents.parquet").withColumns(
        {"score": F.lit(7), "row": F.lit("x")}
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, project))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row["doc_id"] for row in collect_rows(docs_df)))
    assert doc_ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 9],
        [0, 3, 4, 5, 9],
        [0, 3, 5, 9],
        [0, 3, 5, 9],
    ]
    rows = collect_by_key("doc_id", docs_df)
    assert {key: row["text"] for key, row in rows.items()} == {
        0: CLEAN,
        3: f"{OTHER} ",
        5: "my password=<SECRET>",
        9: LONG,
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == 7
        for row in rows.values()
    )


def test_full_pipeline_packs_remaining_documents(spark, project):
    pieces = collect_rows(corpus_pipeline.run(spark, project))
    assert {piece["doc_id"] for piece in pieces} == {0, 3, 5, 9}
    assert all(len(piece["token_ids"]) == 4 * piece["length"] for piece in pieces)


@pytest.mark.parametrize(("number", "rows_left"), list(enumerate([5, 9, 11, 11, 11])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, project, number, rows_left
):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")], 1
    ).withColumn("lang", F.lit(None))
    _, stage_fn = corpus_pipeline.STAGES[number]
    assert len(collect_rows(stage_fn(spark, docs_df, project))) == rows_left
    assert collect_rows(stage_fn(spark, docs_df.filter("doc_id < 0"), project)) == []
