"""A quality classifier: a factorisation machine over words, text structure and metadata (Rendle, 2010).

Each feature has a weight and a latent vector, and each pair of features in a document contributes the
inner product of their vectors. This lets the model learn interactions, such as a high symbol ratio being
normal in one kind of text but a sign of low quality in another. The sum over all pairs equals half of
(square of the sum - sum of the squares), which takes a single pass over a document's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from limnery.errors import require_positive
from limnery.functions.batches import flatten_lists
from limnery.llm.documents import annotate_documents, clean_text
from limnery.llm.fitting import sample_labelled_texts, sigmoid
from limnery.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    byte_class,
    build_list_column,
    offsets,
    owners,
    concat_ranges,
    is_run_start,
)
from limnery.runtime.session import MEGABYTE

# Byte classes whose frequencies are features: uppercase, digits, periods, other punctuation, symbols, newlines.
_BYTE_CLASSES = [
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.]",
        rb"""[,;:?'"()-]""",
        rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
        rb"\n",
    )
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_KNOTS = 12

# Feature index layout: knots of the text statistics, then hashed metadata values, then hashed words.
_METADATA_OFFSET = _NUM_STATISTICS * (_NUM_KNOTS + 1)
_METADATA_BUCKETS = 1 << 12
_WORDS_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_WORD_BITS = 17
NUM_FEATURES = _WORDS_OFFSET + (1 << _WORD_BITS)

_BATCH_SIZE = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine.

    ``table`` has one row per feature: its weight followed by its latent vector. ``metadata`` lists
    the metadata columns the model reads.
    """

    bias: float
    table: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    epochs: int = 3,
    max_examples: int = 20_000,
    max_bytes: int = 32 * MEGABYTE,
    seed: int = 42,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    ``metadata`` columns are treated as categorical, with numeric columns bucketed by order of magnitude
    and null as its own category. Training uses a sample of at most ``max_examples`` labelled documents
    and ``max_bytes`` of text, with features extracted in Spark. With no examples, every score is 0.5.
    """
    require_positive(rank=rank, epochs=epochs)
    texts = docs.select(
        F.col("doc_id").cast("long"), clean_text(), _hash_metadata(docs, metadata)
    )

    def featurize_batch(batch: pa.RecordBatch) -> list:
        counts, features, values = _extract_features(batch)
        return [
            build_list_column(counts, features.astype(np.int32)),
            build_list_column(counts, values),
        ]

    sample = sample_labelled_texts(texts, labels, max_examples, max_bytes)
    featurized = annotate_documents(
        sample,
        "features ARRAY<INT>, values ARRAY<FLOAT>",
        lambda: featurize_batch,
        "metadata",
    )
    examples = (
        featurized.select("doc_id", "label", "features", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    features, counts = flatten_lists(examples["features"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    bias, table = train(
        counts, features, values, examples["label"].to_numpy(), rank, epochs, seed
    )
    return QualityModel(bias, table, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of high quality, computed from the full ``text``. Null is treated as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        logits, _ = forward(broadcast_model.value.table, *_extract_features(batch))
        return [sigmoid(broadcast_model.value.bias + logits.astype(np.float64))]

    return annotate_documents(
        docs, "score DOUBLE", lambda: score_batch, _hash_metadata(docs, model.metadata)
    )


def forward(
    table: np.ndarray, counts: np.ndarray, features: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit without the bias (linear plus pairwise terms) and its weighted sum of table rows.

    ``features`` and ``values`` are concatenated across documents, with lengths given by ``counts``.
    """
    starts = offsets(counts)[:-1]
    terms = table.take(features, axis=0) * values[:, None]
    sums = np.add.reduceat(terms, starts)
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
    )
    return (
        sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares),
        sums,
    )


def train(
    counts: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    rank: int,
    epochs: int,
    seed: int,
) -> tuple[float, np.ndarray]:
    """Minimise the logistic loss with mini-batch AdaGrad and return the bias and parameter table."""
    rng = np.random.default_rng(seed)
    table = np.zeros((NUM_FEATURES, 1 + rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(features))
    table[seen_features, 1:] = rng.normal(0, 0.02, (len(seen_features), rank))
    squared_grad_sum = np.full_like(table, 0.1)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    starts = offsets(counts)

    n_batches = -(-len(labels) // _BATCH_SIZE)
    for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            entry_idx = concat_ranges(starts[batch], counts[batch])
            doc_idx = owners(counts[batch])
            batch_features = features[entry_idx]
            batch_values = values[entry_idx]
            logits, sums = forward(table, counts[batch], batch_features, batch_values)
            entry_grads = sums[doc_idx] - table[batch_features] * batch_values[:, None]
            entry_grads[:, 0] = 1
            entry_grads *= (
                (sigmoid(bias + logits) - labels[batch])[doc_idx] * batch_values
            )[:, None]

            active_features, inverse = np.unique(batch_features, return_inverse=True)
            gradient = (
                np.stack([np.bincount(inverse, column) for column in entry_grads.T], 1)
                + _WEIGHT_DECAY * table[active_features]
            )
            squared_grad_sum[active_features] += np.square(gradient)
            table[active_features] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_features])
            )
    return bias, table


def _hash_metadata(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(name) * F.floor(
                F.log2(F.abs(F.col(name).cast("double")) + 1)
            )
        return F.col(name).cast("string")

    return (
        F.array(*(F.xxhash64(F.lit(name), to_category(name)) for name in column_names))
        .cast("array<long>")
        .alias("metadata")
    )


def _extract_features(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature count per document, and the feature indices and values concatenated across documents."""
    words = TokenizedTexts(batch["text"], NON_SPACE)
    hashes = words.hashes()
    buckets = (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    text_bucket_keys, term_counts = np.unique(
        words.owners() << _WORD_BITS | buckets, return_counts=True
    )
    word_text_idx, word_bucket = np.divmod(text_bucket_keys, 1 << _WORD_BITS)

    # Interpolate each statistic between its two adjacent knots, so the model is piecewise linear in it.
    position = np.clip(
        _compute_text_statistics(
            words, hashes, np.bincount(word_text_idx, minlength=len(batch))
        ),
        0,
        1,
    ) * (_NUM_KNOTS - 1)
    upper_weight, knot = np.modf(position.ravel())
    knot_text_idx, statistic_idx = np.divmod(np.arange(position.size), _NUM_STATISTICS)
    knot = statistic_idx * (_NUM_KNOTS + 1) + knot.astype(np.int64)

    metadata, metadata_counts = flatten_lists(batch["metadata"])
    text_idx = np.concatenate(
        [knot_text_idx, knot_text_idx, owners(metadata_counts), word_text_idx]
    )
    features = np.concatenate(
        [
            knot,
            knot + 1,
            _METADATA_OFFSET + metadata % _METADATA_BUCKETS,
            _WORDS_OFFSET + word_bucket,
        ]
    )
    values = np.concatenate(
        [
            1 - upper_weight,
            upper_weight,
            np.ones(len(metadata)),
            np.sqrt(term_counts / words.counts[word_text_idx]),
        ]
    )
    order = np.argsort(text_idx, kind="stable")
    return np.bincount(text_idx), features[order], values[order].astype(np.float32)


def _compute_text_statistics(
    words: TokenizedTexts, hashes: np.ndarray, n_distinct_words: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to roughly [0, 1]."""
    n_texts = len(words.counts)
    text_idx = words.owners()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.borders)
    class_positions = (
        np.flatnonzero(words.bytes_in(byte_cls)) for byte_cls in _BYTE_CLASSES
    )
    byte_stats = [
        np.sqrt(np.diff(np.searchsorted(positions, words.borders)) / n_bytes)
        for positions in class_positions
    ]

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[mask], minlength=n_texts) / n_words

    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.bytes_in(_BYTE_CLASSES[-1]))
    )
    line_starts = np.unique(line_ends[line_ends < len(words)])
    line_hashes = np.add.reduceat(hashes, line_starts)
    line_text_idx = text_idx[line_starts]
    order = np.lexsort([line_hashes, line_text_idx])
    duplicate_lines = order[~is_run_start(line_text_idx[order], line_hashes[order])]
    n_duplicate_line_words = np.bincount(
        line_text_idx[duplicate_lines],
        np.diff(line_starts, append=len(words))[duplicate_lines],
        n_texts,
    )

    word_stats = [
        np.log2(words.counts + 1) / 16,
        n_bytes / n_words / 20,
        n_distinct_words / n_words,
        word_fraction(words.ends - words.starts <= 3),
        np.sqrt(word_fraction(~is_run_start(text_idx, hashes))),
        n_duplicate_line_words / n_words,
    ]
    return np.stack(byte_stats + word_stats, axis=1)
