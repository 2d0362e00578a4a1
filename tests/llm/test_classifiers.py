"""Tests for the toxicity and quality classifiers. All toxic terms and low-quality texts are synthetic."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnery.llm import quality
from limnery.llm.documents import select_texts_with_id
from limnery.llm.fitting import sample_labelled_texts
from limnery.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, random_words
from tests.support.compare import collect_by_key, collect_rows


def sentences(seed, count):
    return " ".join(
        " ".join(random_words(seed * 1000 + i, 8, 300)) + "." for i in range(count)
    )


def test_sample_respects_row_and_byte_limits_and_skips_invalid_labels(spark):
    texts_df = select_texts_with_id(
        documents(
            spark, [(i % 50, "ten bytes.") for i in range(60)] + [(50, "x" * 999)]
        )
    )
    labels_df = labels(
        spark, [(i, 1) for i in range(1, 500)] + [(0, None), (None, 1), (1, 0)]
    )
    full_sample = collect_by_key(
        "doc_id", sample_labelled_texts(texts_df, labels_df, 100, 900)
    )
    assert {key: row["label"] for key, row in full_sample.items()} == dict.fromkeys(
        range(1, 50), 1
    )
    assert sample_labelled_texts(texts_df, labels_df, 7, 5000).count() == 7
    assert sample_labelled_texts(texts_df, labels_df, 100, 55).count() == 5


def test_learns_toxic_sentences_from_document_labels(spark):
    texts = [
        f"{sentences(n, 1 + n % 9)} {'w1 blorg w2!' if n % 5 == 0 else 'w1 w2!'} {sentences(-n, 3)}"
        for n in range(200)
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    model = fit_toxicity_model(
        docs_df, labels(spark, [(i, int(i % 5 == 0)) for i in range(205)])
    )

    long_text = sentences(999, 20_000)
    test_texts = [f"Ünï 😀. W7 BLORG é! {long_text}", long_text, None, "", "..."]
    rows = collect_by_key("doc_id", score_toxicity(documents(spark, test_texts), model))
    assert [
        test_texts[0][span["start"] : span["end"]]
        for span in rows[0]["toxic_sentences"]
    ] == ["W7 BLORG é"]
    assert (
        rows[0]["score"] > 0.9
        and rows[1]["toxic_sentences"] == []
        and rows[1]["n_sentences"] == 20_000
    )
    assert [rows[i]["score"] for i in (2, 3, 4)] == [0, 0, 0]


def test_learns_toxic_term_that_always_cooccurs_with_more_frequent_term(spark):
    insults = {0: "w1 blorg! w2 zarf!", 5: "w1 blorg! w2!"}
    texts = [f"{sentences(i, 4)} {insults.get(i % 10, 'w1! w2!')}" for i in range(200)]
    model = fit_toxicity_model(
        documents(spark, texts),
        labels(spark, [(i, int(i % 5 == 0)) for i in range(200)]),
    )
    rows = collect_by_key(
        "doc_id", score_toxicity(documents(spark, ["w3 zarf w4.", "w3 w4."]), model)
    )
    assert rows[0]["score"] > 0.9 and rows[1]["score"] < 0.1


def test_label_noise_does_not_inflate_toxicity_of_long_documents(spark):
    texts = [
        f"Good day. {'You blorg' if i % 5 == 0 else 'You there'}!" for i in range(200)
    ]
    noisy_labels_df = labels(
        spark, [(i, int(i % 5 == 0 or i % 20 == 1)) for i in range(200)]
    )
    model = fit_toxicity_model(documents(spark, texts), noisy_labels_df)
    rows = collect_by_key(
        "doc_id",
        score_toxicity(documents(spark, ["Good day. " * 20_000, "Blorg."]), model),
    )
    assert rows[0]["score"] == 0 and rows[1]["score"] > 0.9


def test_forward_matches_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(30, 5))
    features = rng.permutation(30)[:9]
    values = rng.normal(size=9)
    logits, _ = quality.forward(weights, np.array([1, 8]), features, values)
    scaled_weights = weights[features] * values[:, None]
    interaction_sum = sum(
        left[1:] @ right[1:]
        for left, right in itertools.combinations(scaled_weights[1:], 2)
    )
    assert logits == pytest.approx(
        [scaled_weights[0, 0], scaled_weights[1:, 0].sum() + interaction_sum]
    )


def test_quality_model_learns_interaction_between_symbols_and_metadata(spark):
    texts = [(" | " if i % 2 else " ").join(random_words(i, 30)) for i in range(400)]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS + ["long " * 300_000])
    docs_df = docs_df.withColumns(
        {
            "kind": F.expr("if(doc_id % 4 < 2, 'table', NULL)"),
            "pages": F.expr("nullif(doc_id % 3, 0)"),
        }
    )
    true_labels = [(i, int(i % 4 in (1, 2))) for i in range(400)]
    model = quality.fit_quality_model(
        docs_df, labels(spark, true_labels[:300]), metadata=["kind", "pages"]
    )
    rows = collect_by_key("doc_id", quality.score_quality(docs_df, model))
    assert all(
        (rows[doc_id]["score"] > 0.5) == label for doc_id, label in true_labels[300:]
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())


def test_handles_empty_labels_and_empty_documents(spark):
    docs_df = documents(spark, [(None, "Some text.")] * 2)
    empty_df = documents(spark, [])
    toxicity_model = fit_toxicity_model(docs_df, labels(spark, []))
    quality_model = quality.fit_quality_model(empty_df, labels(spark, [(1, 1)]))
    assert [
        row["score"] for row in collect_rows(score_toxicity(docs_df, toxicity_model))
    ] == pytest.approx([0, 0], abs=1e-6)
    assert [
        row["score"]
        for row in collect_rows(quality.score_quality(docs_df, quality_model))
    ] == [0.5, 0.5]
    assert (
        collect_rows(score_toxicity(empty_df, toxicity_model))
        == collect_rows(quality.score_quality(empty_df, quality_model))
        == []
    )
