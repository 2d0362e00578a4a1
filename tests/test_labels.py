"""Tests for jobs that use an existing clustering: stored outputs, diversity estimates and the classifier."""

from collections import Counter, defaultdict
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from limnery.errors import EmptyInputError
from limnery.operators import classifier
from limnery.operators.classifier import (
    NaiveBayesModel,
    fit_classifier,
    with_predicted_cluster,
)
from limnery.operators.joins import lookup
from limnery.plans import labels as jobs
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import read_caption_texts
from limnery.sources.tables import Project
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import read_rows, record, write_project


def test_labeled_output_is_partitioned_by_cluster(spark, odd_dir, output):
    labeled_df = jobs.attach_labels(spark, odd_dir, output=output)
    (partition_dir,) = Path(output).glob("labeled/*/cluster_id=3")
    assert_same_rows(
        spark.read.parquet(str(partition_dir)),
        labeled_df.filter("cluster_id = 3").drop("cluster_id"),
    )


def test_renumber_clusters_preserves_labels_and_assigns_new_ids(spark, odd_dir, output):
    mapping_df = jobs.renumber_clusters(spark, odd_dir, output=output)
    renumbered = Project(
        odd_dir,
        {name: f"{output}/{name}" for name in ("cluster_rows", "cluster_labels")},
    )
    assert_same_rows(
        *(
            jobs.attach_labels(spark, project).drop("cluster_id")
            for project in (renumbered, odd_dir)
        )
    )
    sizes = sorted(mapping_df.select("new_cluster_id", "captions").collect())
    assert jobs.cluster_counts(spark, renumbered).collect() == sizes


def test_label_chart_shows_all_labels_in_order_on_shared_scale(spark, tmp_path, output):
    sizes = {"kites & <boats>": 8, "100%d \0 café": 4, "]]>": 1}
    rows = [
        (1, "", cluster)
        for cluster, size in enumerate([*sizes.values(), 20])
        for _ in range(size)
    ]
    project = write_project(
        tmp_path, cluster_rows=rows, cluster_labels=list(enumerate(sizes))
    )
    pages = sorted(
        jobs.draw_label_chart(spark, project, bars_per_page=2, output=output).collect()
    )
    charts = [ElementTree.parse(f"{output}/files/{page.path}") for page in pages]
    assert [
        [float(bar.get("height")) for bar in chart.findall("{*}rect")]
        for chart in charts
    ] == [[400, 200], [50]]
    texts = [text.text for chart in charts for text in chart.findall("{*}text")]
    assert texts == ["8", "kites & <boats>", "4", "100%d   café", "1", "]]>"]


def test_label_chart_is_empty_without_labels(spark, empty_dir):
    assert jobs.draw_label_chart(spark, empty_dir).collect() == []


def test_diversity_estimates_are_within_tolerance_for_any_cluster_size(
    spark, odd_dir, tmp_path
):
    large_cluster_rows = [
        (i % 70_000, f"text {i % 9_000}", 100) for i in range(150_000)
    ]
    rows = read_rows(odd_dir, "cluster_rows") + large_cluster_rows
    estimates = collect_by_key(
        "cluster_id",
        jobs.approx_cluster_diversity(
            spark, write_project(tmp_path, cluster_rows=rows)
        ),
    )
    assert {cluster: row["captions"] for cluster, row in estimates.items()} == Counter(
        row[2] for row in rows
    )
    for cluster, estimate in estimates.items():
        for column_index, name in enumerate(("approx_images", "approx_texts")):
            exact_count = len(
                {row[column_index] for row in rows if row[2] == cluster} - {None}
            )
            assert abs(estimate[name] - exact_count) <= 0.03 * exact_count


def train_naive_bayes(examples: list[tuple]):
    """Train multinomial naive Bayes with add-one smoothing and return a function that predicts a text's cluster."""
    sizes = Counter(cluster for _, _, cluster in examples)
    clusters = list(sizes)
    counts = defaultdict(lambda: np.ones(len(sizes)))
    for _, text, cluster in examples:
        for word in plain.words(text):
            counts[word][clusters.index(cluster)] += 1
    totals = sum(counts.values())
    log_prior = np.log(list(sizes.values()))

    def classify(text: str) -> int:
        log_likelihood = sum(
            np.log(counts[word] / totals)
            for word in plain.words(text)
            if word in counts
        )
        return clusters[np.argmax(log_prior + log_likelihood)]

    return classify


def test_extend_clusters_predicts_all_training_captions_and_saves_reloadable_model(
    spark, any_dir, output
):
    result = collect_by_key(
        "caption_id", jobs.extend_clusters(spark, any_dir, output=output)
    )
    examples = sorted(
        (row for row in read_rows(any_dir, "cluster_rows") if row[1] is not None),
        key=lambda row: -row[2],
    )
    known_clusters = {(image_id, text): cluster for image_id, text, cluster in examples}
    rows = plain.read_training_captions(any_dir)
    assert {key: row["known_cluster"] for key, row in result.items()} == {
        key: known_clusters.get((row["image_id"], row["caption"]))
        for key, row in rows.items()
    }
    assert {row["predicted_cluster"] for row in result.values()} <= {
        row[2] for row in examples
    }
    predictions = {
        (row["caption"].lower(), result[key]["predicted_cluster"])
        for key, row in rows.items()
    }
    assert len(predictions) == len(dict(predictions)), "case changes an answer"

    report = OutputFolder(spark, output).table("report").read().first()
    assert 0 < report.withheld < len(examples) / 2 and 0 <= report.agreement <= 1
    saved_model = NaiveBayesModel(
        *(
            OutputFolder(spark, output).table(f"model/{name}").read()
            for name in NaiveBayesModel._fields
        )
    )
    predicted_df = with_predicted_cluster(
        read_caption_texts(spark, any_dir), saved_model
    )
    assert dict(predicted_df.select("caption_id", "predicted_cluster").collect()) == {
        key: row["predicted_cluster"] for key, row in result.items()
    }


def test_holdout_accuracy_is_comparable_to_reference_naive_bayes(
    spark, data_dir, tmp_path
):
    examples = [
        row for row in read_rows(data_dir, "cluster_rows") if row[1] is not None
    ]
    texts = plain.shuffle_keys({row[1] for row in examples}, 1)
    holdout_rows = [row for row in examples if row[1] in texts[: len(texts) // 5]]
    train_rows = [row for row in examples if row not in holdout_rows]
    project = write_project(
        tmp_path,
        cluster_rows=train_rows,
        caption_records=[record(key, row[1]) for key, row in enumerate(holdout_rows)],
    )
    result = collect_by_key("caption_id", jobs.extend_clusters(spark, project))
    baseline = train_naive_bayes(train_rows)
    accuracy = np.mean(
        [
            result[key]["predicted_cluster"] == row[2]
            for key, row in enumerate(holdout_rows)
        ]
    )
    assert accuracy >= max(
        0.75,
        np.mean([baseline(text) == cluster for _, text, cluster in holdout_rows])
        - 0.05,
    )


def test_rare_word_determines_prediction_among_ten_thousand_clusters(
    spark, tmp_path, as_if_large
):
    examples = [(1, f"kind{i % 500} thing{i}", i) for i in range(10_000)]
    project = write_project(
        tmp_path,
        cluster_rows=examples,
        caption_records=[record(1, "kind376 THING9876")],
    )
    assert jobs.extend_clusters(spark, project).collect() == [(1, None, 9876)]


@pytest.mark.parametrize("broadcast_votes", [0, 30, 10_000])
def test_predictions_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, as_if_large, broadcast_votes
):
    monkeypatch.setattr(classifier, "_BROADCAST_VOTES", broadcast_votes)
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word_id}" for word_id in rng.zipf(1.5, 5)) for _ in range(300)
    ] + ["unheard", "tied", "?"]
    examples = [(text, i % 7) for i, text in enumerate(texts[:150])] + [
        ("tied", 9),
        ("tied", 8),
    ]
    model = fit_classifier(
        spark.createDataFrame(examples, "caption STRING, cluster_id LONG"), 1
    ).model
    clusters = collect_by_key("cluster_id", model.clusters)
    lifts = defaultdict(dict)
    for word, cluster, lift in model.lifts.collect():
        lifts[word][cluster] = lift

    def predict(text: str) -> int:
        known_lifts = [lifts[word] for word in plain.words(text) if word in lifts]
        scores = {
            key: clusters[key]["prior"]
            + sum(
                clusters[key]["unseen"] + word_lifts.get(key, 0)
                for word_lifts in known_lifts
            )
            for key in set().union(*known_lifts) or clusters
        }
        return min(scores, key=lambda key: (-round(scores[key], 9), key))

    predicted_df = with_predicted_cluster(
        spark.createDataFrame([(text,) for text in texts], "caption STRING"), model
    )
    assert sorted(predicted_df.collect()) == sorted(
        (text, predict(text)) for text in texts
    )


def test_frequent_words_are_excluded_from_shuffle_join(spark, monkeypatch, as_if_large):
    joined_words = set()

    def lookup_spy(df, lookup_df, keys, *how):
        joined_df = lookup(df, lookup_df, keys, *how)
        if keys == ["word"]:
            joined_words.update(row.word for row in joined_df.select("word").collect())
        return joined_df

    examples_df = spark.range(200).selectExpr(
        "concat('a photo of the thing', id) AS caption", "id AS cluster_id"
    )
    texts_df = spark.range(400).selectExpr(
        "id", "concat('a photo of the thing', id % 200, ' take', id) AS caption"
    )
    model = fit_classifier(examples_df, 1).model
    monkeypatch.setattr(classifier, "lookup", lookup_spy)
    assert all(
        row.predicted_cluster == row.id % 200
        for row in with_predicted_cluster(texts_df, model).collect()
    )
    assert not joined_words & {"a", "photo", "of", "the"}


@pytest.mark.parametrize("text", ["a kite", "?!"])
def test_extend_clusters_handles_single_example(spark, tmp_path, text):
    project = write_project(
        tmp_path,
        cluster_rows=[(1, text, 2**60 + 1)],
        caption_records=[record(1, "a boat")],
    )
    assert jobs.extend_clusters(spark, project).collect() == [(1, None, 2**60 + 1)]


def test_extend_clusters_raises_without_examples(spark, tmp_path):
    project = write_project(
        tmp_path, cluster_rows=[(1, None, 3)], caption_records=[record(1, "a boat")]
    )
    with pytest.raises(EmptyInputError, match="no examples"):
        jobs.extend_clusters(spark, project)
