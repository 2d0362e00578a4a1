"""Tests for language identification."""

import itertools

import numpy as np
import pytest

from limnery.errors import InputError
from limnery.llm.language import viterbi_decode, fit_language_model, identify_languages
from tests.llm.corpus import documents
from tests.support.compare import collect_by_key

ENGLISH = "the weather was fine and they walked through the town with their friends"
GERMAN = "das Wetter war schön und sie gingen mit ihren Freunden durch die Stadt"
RUSSIAN = "погода была хорошая и они гуляли по городу с друзьями"


def examples(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING")


def test_viterbi_matches_brute_force():
    def score_path(emissions, path):
        return emissions[
            np.arange(len(emissions)), path
        ].sum() - 1.5 * np.count_nonzero(np.diff(path))

    rng = np.random.default_rng(1)
    counts = rng.integers(0, 7, 40)
    scores = rng.integers(-4, 1, (counts.sum(), 3)).astype(np.float32)
    boundaries = np.cumsum(counts)[:-1]
    for emissions, path in zip(
        np.split(scores, boundaries),
        np.split(viterbi_decode(scores, counts, 1.5), boundaries),
    ):
        candidates = (
            np.array(candidate, int)
            for candidate in itertools.product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == max(
            score_path(emissions, candidate) for candidate in candidates
        )


def test_identifies_document_and_span_languages(spark):
    training_rows = [
        (ENGLISH * 2, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (GERMAN, None),
        (None, "fr"),
        ("123", "es"),
    ]
    model = fit_language_model(examples(spark, training_rows))
    assert model.languages == ["en", "de", "ru"]
    mixed = f"😀 {ENGLISH}. {GERMAN} {GERMAN}. Москва!"
    texts = [
        ENGLISH.upper(),
        mixed,
        f"{ENGLISH} die {ENGLISH}",
        "ελληνικά",
        None,
        "",
        "12 + 3",
        f"{GERMAN} " * 5000,
    ]
    rows = collect_by_key("doc_id", identify_languages(documents(spark, texts), model))

    assert [rows[doc_id]["lang_pred"] for doc_id in range(8)] == [
        "en",
        "de",
        "en",
        "en",
        "und",
        "und",
        "und",
        "de",
    ]
    spans = [
        (mixed[span["start"] : span["end"]], span["lang"]) for span in rows[1]["spans"]
    ]
    assert spans == [(ENGLISH, "en"), (f"{GERMAN} {GERMAN}", "de"), ("Москва", "ru")]
    assert 0.5 < rows[1]["score"] < 0.7 and rows[0]["score"] == pytest.approx(1)
    assert len(rows[2]["spans"]) == len(rows[7]["spans"]) == 1
    assert [rows[doc_id]["score"] for doc_id in (3, 4, 5, 6)] == [0, 0, 0, 0]
    assert rows[0]["found"] == "extra"


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(examples(spark, []))
    rows = identify_languages(documents(spark, [(None, ENGLISH)] * 2), model).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 2
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(InputError, match="more than 1 languages"):
        fit_language_model(examples(spark, [("a", "x"), ("b", "y")]), max_languages=1)
