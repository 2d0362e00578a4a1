"""Multinomial naive Bayes classifier that predicts cluster ids from caption text alone.

The model is stored as two DataFrames, so neither the vocabulary nor the number of clusters is capped. A word has
weights only for the clusters it occurs in. Weights of frequent words are broadcast; all others are joined.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.errors import EmptyInputError
from limnery.functions.draws import random_uniform
from limnery.functions.text import words
from limnery.operators.joins import lookup
from limnery.runtime.store import drop_staged, stage
from limnery.runtime.tasks import BatchFunction, map_batches

_SMOOTHING = 0.1
_HOLDOUT_FRACTION = 0.2

# Maximum number of votes to broadcast. A vote is one word's weight for one cluster and takes 32 bytes.
_BROADCAST_VOTES = 1 << 20
_MAX_SCORES_PER_BATCH = 1 << 14


class NaiveBayesModel(NamedTuple):
    """Model that scores a text for a cluster as ``prior`` plus ``unseen + lift`` for each in-vocabulary word.

    ``clusters`` has (``cluster_id``, ``prior``, ``unseen``) and ``lifts`` has (``word``, ``cluster_id``, ``lift``).
    """

    clusters: DataFrame
    lifts: DataFrame


class FittedClassifier(NamedTuple):
    """A model fitted on all examples, with the holdout size and accuracy from a train/test split."""

    model: NaiveBayesModel
    withheld: int
    agreement: float | None


def fit_classifier(examples_df: DataFrame, seed: int) -> FittedClassifier:
    """Train a classifier that predicts ``cluster_id`` from ``caption``.

    Duplicate examples are collapsed into one row whose weight grows logarithmically with their count,
    so a repeated placeholder text cannot dominate its cluster. The holdout split is keyed on the words,
    so duplicates of a held-out text cannot leak into the training set.
    """
    tokenized_df = examples_df.where(F.col("caption").isNotNull()).select(
        _caption_words().alias("words"), "cluster_id"
    )
    distinct_df = stage(tokenized_df.groupBy("words", "cluster_id").count())
    is_holdout = random_uniform(seed, "withheld", F.col("words")) < _HOLDOUT_FRACTION
    total_count, holdout_count = distinct_df.agg(
        F.sum("count"), F.sum(F.when(is_holdout, F.col("count")))
    ).first()
    if not total_count:
        raise EmptyInputError(
            "there are no examples with a caption to learn clusters from"
        )
    if holdout_count in (None, total_count):
        return FittedClassifier(_fit_model(distinct_df), 0, None)
    predictions_df = _predict(
        distinct_df.where(is_holdout), _fit_model(distinct_df.where(~is_holdout))
    )
    correct_count = (
        predictions_df.where(F.col("predicted_cluster") == F.col("cluster_id"))
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    return FittedClassifier(
        _fit_model(distinct_df), holdout_count, correct_count / holdout_count
    )


def with_predicted_cluster(captions_df: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``predicted_cluster`` for each non-null ``caption``: the top-scoring cluster that shares a word with it.

    Ties go to the smaller id. A text with only out-of-vocabulary words falls back to the largest cluster.
    """
    return _predict(
        stage(captions_df.withColumn("words", _caption_words())), model
    ).select(*captions_df.columns, "predicted_cluster")


def _fit_model(examples_df: DataFrame) -> NaiveBayesModel:
    weighted_df = examples_df.withColumn("weight", 1 + F.log("count"))
    by_word_and_cluster = weighted_df.withColumn("word", F.explode("words")).groupBy(
        "word", "cluster_id"
    )
    lifts_df = stage(
        by_word_and_cluster.agg(F.log1p(F.sum("weight") / _SMOOTHING).alias("lift"))
    )
    smoothed_word_count = (
        F.sum(F.col("weight") * F.size("words"))
        + _SMOOTHING * lifts_df.select("word").distinct().count()
    )
    agg_exprs = F.log(F.sum("weight")).alias("prior"), (
        math.log(_SMOOTHING) - F.log(smoothed_word_count)
    ).alias("unseen")
    return NaiveBayesModel(
        stage(weighted_df.groupBy("cluster_id").agg(*agg_exprs)), lifts_df
    )


def _predict(rows: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``predicted_cluster`` to each row, scoring each distinct text only once."""
    keyed_df = rows.withColumn("text_key", F.unhex(F.md5(F.array_join("words", " "))))
    predictions_df = _score_texts(
        keyed_df.select("text_key", "words").distinct(), model
    )
    largest_cluster_id = (
        model.clusters.orderBy(F.desc(F.round("prior", 9)), "cluster_id")
        .first()
        .cluster_id
    )
    prediction = F.coalesce("predicted_cluster", F.lit(largest_cluster_id))
    return (
        lookup(keyed_df, predictions_df, ["text_key"])
        .withColumn("predicted_cluster", prediction)
        .drop("text_key")
    )


def _score_texts(texts_df: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Replace each ``text_key``'s ``words`` with ``predicted_cluster``, null if all words are out of vocabulary.

    Frequent words have votes for nearly every cluster, so a join would replicate that long list for every
    occurrence. They are broadcast instead, and each text's votes are summed locally within its task.
    """
    texts_df = stage(texts_df)
    tokens_df = texts_df.select("text_key", F.explode("words").alias("word"))
    votes = F.collect_list(F.struct("cluster_id", "prior", "unseen", "lift")).alias(
        "votes"
    )
    word_votes_df = (
        lookup(model.lifts, model.clusters, ["cluster_id"]).groupBy("word").agg(votes)
    )
    word_votes_df = stage(
        word_votes_df.join(
            tokens_df.groupBy("word").agg(F.floor(F.log2(F.count("*"))).alias("tier")),
            "word",
        )
    )
    min_tier, max_votes = _compute_broadcast_tiers(word_votes_df)

    frequent_df = word_votes_df.where(F.col("tier") >= min_tier)
    rare_df = word_votes_df.where(F.col("tier") < min_tier)
    rare_tokens_df = stage(
        tokens_df.join(F.broadcast(frequent_df.select("word")), "word", "left_anti")
    )
    rare_votes_df = (
        lookup(rare_tokens_df, rare_df, ["word"], "inner")
        .groupBy("text_key")
        .agg(F.collect_list("votes").alias("rare"))
    )
    broadcast_votes = texts_df.sparkSession.sparkContext.broadcast(
        frequent_df.select("word", "votes").toArrow()
    )

    def load() -> BatchFunction:
        vocabulary = pd.Index(broadcast_votes.value["word"].to_numpy())
        frequent_votes = broadcast_votes.value["votes"].combine_chunks()

        def predict_batch(word_lists: pa.Array, rare_votes: pa.Array) -> list[pa.Array]:
            vocab_idx = vocabulary.get_indexer(
                word_lists.flatten().to_numpy(zero_copy_only=False)
            )
            vote_arrays = [
                frequent_votes.take(vocab_idx[vocab_idx >= 0]),
                rare_votes.flatten().cast(frequent_votes.type),
            ]
            word_to_text = np.r_[
                _parent_row_indices(word_lists)[vocab_idx >= 0],
                _parent_row_indices(rare_votes),
            ]
            return [
                _select_best_clusters(
                    pa.concat_arrays(vote_arrays), word_to_text, len(word_lists)
                )
            ]

        return predict_batch

    output_schema = f"predicted_cluster {model.clusters.schema['cluster_id'].dataType.simpleString()}"
    batch_size = math.ceil(_MAX_SCORES_PER_BATCH / max_votes)
    predictions_df = stage(
        map_batches(
            texts_df.join(rare_votes_df, "text_key", "left"),
            ["words", "rare"],
            output_schema,
            load,
            batch_size,
        )
    )
    broadcast_votes.destroy()
    drop_staged(texts_df, word_votes_df, rare_tokens_df)
    return predictions_df


def _compute_broadcast_tiers(word_votes_df: DataFrame) -> tuple[int, int]:
    """Return the lowest frequency ``tier`` cutoff that fits the broadcast limit, and the maximum votes per word."""
    tier_stats = sorted(
        word_votes_df.groupBy("tier")
        .agg(F.sum(F.size("votes")), F.max(F.size("votes")))
        .collect()
    )
    min_tier = 0
    remaining_votes = sum(num_votes for _, num_votes, _ in tier_stats)
    for tier, num_votes, _ in tier_stats:
        if remaining_votes > _BROADCAST_VOTES:
            min_tier = tier + 1
            remaining_votes = remaining_votes - num_votes
    return min_tier, max((max_votes for _, _, max_votes in tier_stats), default=1)


def _select_best_clusters(
    votes: pa.Array, word_to_text: np.ndarray, num_texts: int
) -> pa.Array:
    """Return the top-scoring cluster for each text, given each in-vocabulary word's ``votes`` and text index."""
    table = pa.Table.from_struct_array(votes.flatten()).append_column(
        "text", pa.array(word_to_text[_parent_row_indices(votes)])
    )
    aggregations = [("prior", "max"), ("unseen", "max"), ("lift", "sum")]
    candidates = table.group_by(["text", "cluster_id"], use_threads=False).aggregate(
        aggregations
    )
    text_idx, prior, unseen, lift = (
        candidates[name].to_numpy()
        for name in ("text", "prior_max", "unseen_max", "lift_sum")
    )
    scores = np.round(prior + np.bincount(word_to_text)[text_idx] * unseen + lift, 9)
    max_scores = np.full(num_texts, -np.inf)
    np.maximum.at(max_scores, text_idx, scores)
    top_candidates = candidates.filter(scores == max_scores[text_idx])
    best_clusters = top_candidates.group_by("text", use_threads=False).aggregate(
        [("cluster_id", "min")]
    )
    row_idx = pd.Index(best_clusters["text"].to_numpy()).get_indexer(
        np.arange(num_texts)
    )
    return (
        best_clusters["cluster_id_min"]
        .combine_chunks()
        .take(pa.array(row_idx, mask=row_idx < 0))
    )


def _parent_row_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a flattened list column."""
    return np.arange(len(list_array)).repeat(list_array.value_lengths().fill_null(0))


def _caption_words() -> Column:
    """Tokenize ``caption``. A text without words yields one empty token, so the vocabulary is never empty."""
    tokens = words("caption")
    return F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("")))
