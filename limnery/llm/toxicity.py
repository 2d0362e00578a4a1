"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A logistic model scores each sentence from its cue features, and a document is toxic if any of its
sentences is (noisy-OR). Training on document labels therefore attributes toxicity to individual
sentences, so a single insult can be detected and located in a long text.

Cues are words and word prefixes. Spark counts them in the training sample and selects those
associated with toxic documents; the weights are then fitted on the sentences that contain a cue.

Under noisy-OR, one common insult fully explains a label, so a rarer one that co-occurs with it would
never be learned. To prevent this, each training step applies sentence dropout to the toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.functions.batches import flatten_lists
from limnery.llm.documents import (
    annotate_documents,
    select_texts_with_id,
    slice_batches,
)
from limnery.llm.fitting import AdamOptimizer, sample_labelled_texts, sigmoid
from limnery.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_class,
    combine_hashes,
    build_list_column,
    offsets,
    owners,
    is_run_start,
)
from limnery.runtime.session import MEGABYTE
from limnery.runtime.store import drop_staged, stage

_SENTENCE_END_BYTES = byte_class(rb"[.!?\n]")
_UTF8_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")
_STEM_LENGTHS = range(4, 9)

# Minimum G-test statistic for a cue, corresponding to a p-value of about 0.01.
_MIN_EVIDENCE = 6.6
# Minimum effect size for a cue. Common words can be weakly correlated with the label without being predictive.
_MIN_ODDS_RATIO = 3
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.5
# L1 penalty, scaled by the square root of the number of examples because sampling noise grows at that rate.
_SPARSITY_PENALTY = 0.004
_DROPOUT_RATE = 0.3

_COUNT_COLUMNS = ("docs", "toxic_docs", "sentences", "toxic_sentences")
_OUTPUT_SCHEMA = "score DOUBLE, n_sentences LONG, toxic_sentences ARRAY<STRUCT<start: LONG, end: LONG, score: DOUBLE>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's logit is ``bias`` plus the weights of its distinct cues.

    A sentence without cues scores 0, so length alone never flags a text. During training only, such
    sentences use the bias as their logit, which absorbs the labels that no cue explains.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class _Sentences:
    """A batch of texts split into sentences at periods, question marks, exclamation marks and newlines."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC)
        is_sentence_start = np.zeros(len(self.words) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                self.words.starts,
                np.flatnonzero(self.words.bytes_in(_SENTENCE_END_BYTES)),
            )
        ] = True
        self.first_words = np.flatnonzero(is_sentence_start[:-1])
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.counts = np.diff(np.searchsorted(self.first_words, self.words.first))
        self.text_of = owners(self.counts)

    def features(self) -> np.ndarray:
        """Return the hashes of each word and its prefixes: one row for full words, then one per prefix length."""
        prefix_hashes = [
            combine_hashes(self.words.hashes(length), length)
            for length in _STEM_LENGTHS
        ]
        return np.stack([self.words.hashes(), *prefix_hashes]).view(np.int64)

    def cue_hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
        cue_idx = (
            pc.index_in(self.features().ravel(), pa.array(cues))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(cue_idx >= 0)
        packed_pairs = np.unique(
            self.of_word[positions % max(len(self.words), 1)] << 32 | cue_idx[positions]
        )
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def spans(self, sentence_idx: np.ndarray) -> list[np.ndarray]:
        """Return the code point offsets of each given sentence's first word start and last word end in its text."""
        last_words = np.append(self.first_words[1:], len(self.words))[sentence_idx] - 1
        byte_spans = (
            self.words.starts[self.first_words[sentence_idx]],
            self.words.ends[last_words],
        )
        text_starts = self.words.borders[self.text_of[sentence_idx]]
        continuations = np.flatnonzero(self.words.bytes_in(_UTF8_CONTINUATION_BYTES))
        return [
            pos
            - text_starts
            - (
                np.searchsorted(continuations, pos)
                - np.searchsorted(continuations, text_starts)
            )
            for pos in byte_spans
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_bytes: int = 48 * MEGABYTE,
    max_cues: int = 20_000,
    seed: int = 42,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Training uses a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text, and
    the model has at most ``max_cues`` weights. Without toxic examples it scores every text near 0.
    """
    sample_df = stage(
        sample_labelled_texts(
            select_texts_with_id(docs), labels, max_examples, max_bytes
        )
    )
    cues = _select_toxic_features(sample_df, max_cues)

    def extract_features(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        sentence_idx, cue_idx = sentences.cue_hits(cues)
        text_idx = sentences.text_of[sentence_idx]
        hits_per_text = np.bincount(text_idx, minlength=len(batch))
        local_sentence_idx = sentence_idx - offsets(sentences.counts)[text_idx]
        return [
            sentences.counts,
            *(
                build_list_column(hits_per_text, values.astype(np.int32))
                for values in (local_sentence_idx, cue_idx)
            ),
        ]

    features_df = annotate_documents(
        sample_df,
        "sentences LONG, sentence ARRAY<INT>, cue ARRAY<INT>",
        lambda: extract_features,
    )
    bags = (
        features_df.filter(F.col("sentences") > 0)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    drop_staged(sample_df)
    weights, bias = _fit_noisy_or(bags, len(cues), seed)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``n_sentences`` and ``toxic_sentences`` columns, computed from the full ``text``.

    ``toxic_sentences`` holds the start, end (in code points) and score of each sentence at or above
    ``sentence_threshold``. A text that is null or has no words has no sentences and scores 0.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences = _Sentences(batch["text"])
        sentence_idx, cue_idx = sentences.cue_hits(model.cues)
        weight_sums = np.bincount(
            sentence_idx, model.weights[cue_idx], len(sentences.text_of)
        )
        logits = np.where(weight_sums > 0, model.bias + weight_sums, -np.inf)
        hazard = np.bincount(sentences.text_of, np.logaddexp(0, logits), len(batch))
        probs = sigmoid(logits)
        toxic_idx = np.flatnonzero(probs >= sentence_threshold)
        toxic_spans = pa.StructArray.from_arrays(
            [*sentences.spans(toxic_idx), probs[toxic_idx]], ["start", "end", "score"]
        )
        spans_per_text = np.bincount(sentences.text_of[toxic_idx], minlength=len(batch))
        return [
            1 - np.exp(-hazard),
            sentences.counts,
            build_list_column(spans_per_text, toxic_spans),
        ]

    return annotate_documents(docs, _OUTPUT_SCHEMA, lambda: score_batch)


def _select_toxic_features(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features that are overrepresented in toxic documents, by both document and sentence count.

    The G-test uses sentence counts, so a word repeated throughout three toxic texts ranks higher than
    one that appears once in each.
    """
    sentence_counts_df = annotate_documents(
        sample_df,
        "sentences LONG",
        lambda: lambda batch: [_Sentences(batch["text"]).counts],
    )
    agg_exprs = (
        F.count("*"),
        F.sum("label"),
        F.sum("sentences"),
        F.sum(F.col("sentences") * F.col("label")),
    )
    totals = dict(zip(_COUNT_COLUMNS, sentence_counts_df.agg(*agg_exprs).first()))
    if not totals["toxic_sentences"] or totals["toxic_docs"] == totals["docs"]:
        return np.zeros(0, np.int64)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences = _Sentences(batch["text"])
            features, inverse = np.unique(sentences.features(), return_inverse=True)
            packed_pairs = np.sort((inverse << 32 | sentences.of_word).ravel())
            packed_pairs = packed_pairs[is_run_start(packed_pairs)]
            feature_idx = packed_pairs >> 32
            text_idx = sentences.text_of[packed_pairs & 0xFFFFFFFF]
            is_first = is_run_start(feature_idx, text_idx)
            is_toxic = batch["label"].to_numpy()[text_idx] == 1
            occurrences = (
                feature_idx[is_first],
                feature_idx[is_first & is_toxic],
                feature_idx,
                feature_idx[is_toxic],
            )
            columns = [
                np.bincount(indices, minlength=len(features)) for indices in occurrences
            ]
            yield pa.record_batch(
                [features, *columns], names=["feature", *_COUNT_COLUMNS]
            )

    def get_contingency_counts(unit: str) -> tuple[Column, ...]:
        """Return the toxic and total ``unit`` counts for a feature, then the same two for the whole sample."""
        names = f"toxic_{unit}", unit
        return *map(F.col, names), *(F.lit(totals[name]) for name in names)

    def meets_min_odds_ratio(unit: str) -> Column:
        toxic_hits, total_hits, toxic, total = get_contingency_counts(unit)
        return (
            toxic_hits * (total - toxic)
            >= _MIN_ODDS_RATIO * (total_hits - toxic_hits) * toxic
        )

    counts_df = sample_df.mapInArrow(
        count_features,
        ", ".join(f"{name} LONG" for name in ("feature", *_COUNT_COLUMNS)),
    )
    counts_df = counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    toxic_hits, total_hits, toxic, total = get_contingency_counts("sentences")
    alt_log_likelihood = _log_likelihood(toxic_hits, total_hits) + _log_likelihood(
        toxic - toxic_hits, total - total_hits
    )
    g_statistic = 2 * (alt_log_likelihood - _log_likelihood(toxic, total))
    is_associated = (
        meets_min_odds_ratio("docs")
        & meets_min_odds_ratio("sentences")
        & (F.col("toxic_docs") > 1)
    )
    candidates_df = counts_df.filter(is_associated & (g_statistic >= _MIN_EVIDENCE))
    return (
        candidates_df.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed success rate."""
    counts = successes, trials - successes
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(count, trials))).otherwise(0)
        for count in counts
    )


def _fit_noisy_or(bags: pa.Table, num_cues: int, seed: int) -> tuple[np.ndarray, float]:
    """Fit sparse, non-negative cue weights and a bias by maximising the L1-penalised label likelihood."""
    labels = bags["label"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    local_sentence_idx, hits_per_bag = flatten_lists(bags["sentence"].combine_chunks())
    cue_idx, _ = flatten_lists(bags["cue"].combine_chunks())
    is_sentence_start = is_run_start(owners(hits_per_bag), local_sentence_idx)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = owners(hits_per_bag)[is_sentence_start]
    no_cue_counts = sentence_counts - np.bincount(bag_idx, minlength=len(labels))

    # A sentence's hazard is -log(1 - p), which is additive within a document. The last parameter is the bias.
    optimizer = AdamOptimizer(
        np.append(
            np.zeros(num_cues),
            np.log((labels.sum() + 1e-9) / (sentence_counts.sum() + 1)),
        )
    )
    weights = optimizer.parameters[:-1]
    bias = optimizer.parameters[-1:]
    rng = np.random.default_rng(seed)
    in_toxic_doc = labels[bag_idx] == 1
    for step in range(_TRAINING_STEPS):
        is_dropped = in_toxic_doc & (rng.random(len(bag_idx)) < _DROPOUT_RATE)
        logits = (
            bias
            + np.bincount(sentence_idx, weights[cue_idx], len(bag_idx)) * ~is_dropped
        )
        hazard = np.bincount(
            bag_idx, np.logaddexp(0, logits), len(labels)
        ) + no_cue_counts * np.logaddexp(0, bias)
        hazard_grad = np.where(labels == 1, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[bag_idx] * sigmoid(logits)
        weight_grad = np.bincount(
            cue_idx, (logit_grad * ~is_dropped)[sentence_idx], num_cues
        ) + _SPARSITY_PENALTY * np.sqrt(len(labels))
        bias_grad = logit_grad.sum() + hazard_grad @ no_cue_counts * sigmoid(bias)
        optimizer.step(
            np.append(weight_grad, bias_grad),
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
