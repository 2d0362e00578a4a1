"""Shared training utilities for classifiers: bounded sampling of labelled documents and the Adam optimizer."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.llm.documents import deduplicate_by_id


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of ``texts`` (``doc_id``, ``text``, ...) with a binary ``label``.

    The sample is limited to ``max_examples`` whole documents and ``max_bytes`` of text. Null labels and
    ids are ignored; if an id has several labels, the maximum is used. Only the sampled ids are
    broadcast; the corpus is not shuffled.
    """
    require_positive(max_examples=max_examples, max_bytes=max_bytes)
    spark = texts.sparkSession
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("label").cast("int") > 0).cast("int").alias("label"),
    )
    binary_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_labels = binary_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = spark.createDataFrame(
        matched_labels.orderBy(*sort_keys).limit(max_examples).toArrow()
    )
    sizes_df = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(F.octet_length("text")))
    )
    sizes_df = sizes_df.toDF("doc_id", "label", "bytes").filter(
        F.col("bytes") <= max_bytes
    )
    sizes = (
        sizes_df.withColumn("draw", sort_keys[0])
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    within_budget = sizes.filter(
        pa.array(
            np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) <= max_bytes,
            pa.bool_(),
        )
    )
    return deduplicate_by_id(
        texts.join(
            F.broadcast(
                spark.createDataFrame(within_budget.select(["doc_id", "label"]))
            ),
            "doc_id",
        )
    )


class AdamOptimizer:
    """Gradient descent with adaptive per-parameter moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step for ``gradient``, updating the parameters in place."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self.parameters -= learning_rate / (1 - 0.9**self._steps) * self._mean / scale


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
