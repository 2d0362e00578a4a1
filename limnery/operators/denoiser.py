"""A text-conditioned linear noise predictor, fitted in closed form from sufficient statistics.

Each element of a clean latent is modeled as a linear function of the caption embedding, plus a
residual of known variance. Under that model, the minimum-MSE noise predictor has a closed form at
every timestep, as does its expected error over random timesteps and noise. Fitting therefore
reduces to weighted least squares, whose sufficient statistics Spark aggregates in one pass.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import BATCH_SIZE, LATENT_SCALE
from limnery.functions.arrays import aggregate_elementwise
from limnery.functions.batches import to_list_array, to_matrix
from limnery.functions.pixels import Transform
from limnery.models import ImageEncoder
from limnery.operators.encoding import load_image_encoder
from limnery.operators.noising import ALPHA_BARS, LOG_VARIANCE_RANGE
from limnery.runtime.session import task_slots
from limnery.runtime.store import create_small_dataframe
from limnery.runtime.tasks import estimate_heavy_task_count, sum_over_tasks

# Per-sample L2 penalty on the text weights. Keeps the fit well-posed when captions are few or similar.
_RIDGE_PENALTY = 1e-4

_IMAGES_PER_MATMUL = 256
_MERGE_FAN_IN = 4


class SufficientStats(NamedTuple):
    """Sums over samples: the feature Gram matrix, feature-latent cross products and squared latents.

    The features are an intercept of 1 followed by the caption embedding.
    """

    gram: np.ndarray
    cross: np.ndarray
    squares: np.ndarray

    @property
    def samples(self) -> int:
        """The number of aggregated samples."""
        return round(self.gram[0, 0])

    def plus(self, other: Self) -> Self:
        """Merge these statistics with those of another set of samples."""
        return SufficientStats(*map(np.add, self, other))

    def unexplained(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean squared residual of each latent element under ``weights``."""
        explained = (weights * (2 * self.cross - self.gram @ weights)).sum(axis=0)
        return ((self.squares - explained) / self.samples).clip(0)


class Denoiser(NamedTuple):
    """Linear model of a caption's latent: ``weights`` (features x elements) and residual ``variance``."""

    weights: np.ndarray
    variance: np.ndarray

    @classmethod
    def fit(cls, stats: SufficientStats) -> Self:
        """Fit the model by ridge regression on the sufficient statistics."""
        penalty = np.diag(
            [0.0] + [_RIDGE_PENALTY * stats.samples] * (len(stats.gram) - 1)
        )
        # Avoid ``solve``: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark does.
        weights = np.linalg.pinv(stats.gram + penalty, hermitian=True) @ stats.cross
        return cls(weights, stats.unexplained(weights))

    def predict(
        self, noisy_latent: np.ndarray, timestep: int, embedding: np.ndarray
    ) -> np.ndarray:
        """Predict the noise in a noisy latent, given its caption embedding."""
        expected_latent = self.weights[0] + embedding @ self.weights[1:]
        return self._gain(ALPHA_BARS[timestep]) * (
            noisy_latent - np.sqrt(ALPHA_BARS[timestep]) * expected_latent
        )

    def expected_mse(self, stats: SufficientStats) -> float | None:
        """Return the expected training loss over all timesteps and noise, or None if there are no samples."""
        if not stats.samples:
            return None
        residual_mse = stats.unexplained(self.weights)
        total = 0.0
        for alpha_bar in ALPHA_BARS:
            gain = self._gain(alpha_bar)
            noise_error = np.square(1 - gain * np.sqrt(1 - alpha_bar))
            signal_error = np.square(gain) * alpha_bar * residual_mse
            total += (noise_error + signal_error).mean()
        return float(total / len(ALPHA_BARS))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per latent element."""
        elements = np.arange(len(self.variance))
        weights = to_list_array(self.weights.T)
        return create_small_dataframe(
            spark, {"element": elements, "weights": weights, "variance": self.variance}
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by ``to_frame``."""
        table = model_df.toArrow().sort_by("element")
        return cls(
            to_matrix(table["weights"].combine_chunks()).T, table["variance"].to_numpy()
        )

    def _gain(self, alpha_bar: float) -> np.ndarray:
        return np.sqrt(1 - alpha_bar) / (alpha_bar * self.variance + 1 - alpha_bar)


def compute_sufficient_stats(
    samples: DataFrame,
    num_groups: int,
    images: DataFrame,
    transforms: list[Transform],
    encoder: ImageEncoder,
) -> list[SufficientStats]:
    """Compute the sufficient statistics for each group of ``samples``.

    ``samples`` has columns ``group``, ``picture_key``, ``embedding`` and ``visits``. ``images`` has
    ``picture_key`` and ``image``, and may contain duplicates. Features are pre-aggregated per image,
    so each image is shuffled and encoded once regardless of its caption count. Its latent is
    accumulated into the statistics without being stored or shuffled.
    """
    num_features = samples.select(F.size("embedding") + 1).first()[0]
    samples = samples.withColumn(
        "features", F.array_prepend(F.col("embedding").cast("array<double>"), 1.0)
    )
    feature_totals = (
        samples.groupBy("picture_key", "group")
        .agg(
            aggregate_elementwise("sum(visits * features[{}])", num_features).alias(
                "features"
            )
        )
        .groupBy("picture_key")
        .agg(F.collect_list(F.struct("group", "features")).alias("totals"))
    )
    grams = _sum_feature_products(samples, num_groups, num_features)
    latent_sums = _sum_latent_products(
        images, feature_totals, num_groups, num_features, transforms, encoder
    )
    return [
        SufficientStats(gram, latent[:-1], latent[-1])
        for gram, latent in zip(grams, latent_sums)
    ]


def _sum_feature_products(
    samples: DataFrame, num_groups: int, num_features: int
) -> np.ndarray:
    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        visits = batch["visits"].to_numpy()
        group_masks = [
            batch["group"].to_numpy() == group for group in range(num_groups)
        ]
        return np.ravel(
            [(features[mask].T * visits[mask]) @ features[mask] for mask in group_masks]
        )

    num_tasks = task_slots(samples.sparkSession)
    features_df = samples.select("group", "visits", "features").coalesce(num_tasks)
    return sum_over_tasks(features_df, num_tasks, lambda: sum_batch).reshape(
        num_groups, num_features, num_features
    )


def _sum_latent_products(
    images: DataFrame,
    totals: DataFrame,
    num_groups: int,
    num_features: int,
    transforms: list[Transform],
    encoder: ImageEncoder,
) -> np.ndarray:
    """Return, per group, one row of summed feature-latent products per feature, then a row of summed squared latents."""

    def load_batch_fn():
        encode = load_image_encoder(transforms, encoder)

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            encoded = [
                encode(batch["image"].slice(start, BATCH_SIZE))
                for start in range(0, len(batch), BATCH_SIZE)
            ]
            means, log_variances = (
                np.concatenate(arrays, dtype=float) for arrays in zip(*encoded)
            )
            second_moments = np.square(means) + np.exp(
                log_variances.clip(*LOG_VARIANCE_RANGE)
            )
            features = _densify_feature_totals(
                batch["totals"], num_groups, num_features
            )
            visits = features[:, :1]
            return np.hstack(
                [
                    LATENT_SCALE * features @ means,
                    LATENT_SCALE**2 * visits @ second_moments,
                ]
            ).ravel()

        return sum_batch

    # A join reshuffles any side that has fewer partitions than spark.sql.shuffle.partitions.
    spark = images.sparkSession
    num_partitions = max(
        estimate_heavy_task_count(images),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    images, totals = (
        side.repartition(num_partitions, "picture_key") for side in (images, totals)
    )
    joined_df = images.dropDuplicates(["picture_key"]).join(
        totals.hint("merge"), "picture_key"
    )

    # Each task returns a partial aggregate as large as the model, so run only one task per core.
    num_tasks = task_slots(spark)
    sums = sum_over_tasks(
        joined_df.coalesce(num_tasks),
        num_tasks,
        load_batch_fn,
        _IMAGES_PER_MATMUL,
        _MERGE_FAN_IN,
    )
    return sums.reshape(num_groups, num_features + 1, -1)


def _densify_feature_totals(
    totals: pa.Array, num_groups: int, num_features: int
) -> np.ndarray:
    """Convert each image's list of per-group feature sums to a dense groups x features x images array."""
    dense = np.zeros((num_groups, num_features, len(totals)))
    entries = totals.flatten()
    group_idx = entries.field("group").to_numpy()
    image_idx = totals.value_parent_indices().to_numpy()
    dense[group_idx, :, image_idx] = to_matrix(entries.field("features"))
    return dense
