"""Forward diffusion on tables of latents (Ho, Jain and Abbeel, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import BETA_END, BETA_START, LATENT_SCALE, NUM_TIMESTEPS
from limnery.functions.arrays import all_finite, constant_array, is_finite_pair
from limnery.functions.batches import flatten_lists, unflatten_lists
from limnery.functions.draws import random_stream_seed, standard_normals, random_int
from limnery.functions.status import BAD_LATENT, status_from_check
from limnery.operators.joins import lookup
from limnery.runtime.session import fits_broadcast
from limnery.runtime.store import stage
from limnery.runtime.tasks import map_batches, spread

# A latent's log variance is clipped to this range before sampling.
LOG_VARIANCE_RANGE = (-30.0, 20.0)

# Width of the timestep buckets used to report losses and fit predictors.
TIMESTEP_BUCKET_SIZE = 100

BETAS = np.linspace(BETA_START, BETA_END, NUM_TIMESTEPS)
ALPHA_BARS = np.cumprod(1 - BETAS)

# Per-timestep coefficients for the unscaled latent and its noise.
_SIGNAL_SCALES = LATENT_SCALE * np.sqrt(ALPHA_BARS)
_NOISE_SCALES = np.sqrt(1 - ALPHA_BARS)

# A row of full-size latents takes 32 KB, so cap the number of rows computed or stored together.
LATENTS_PER_GROUP = 256


def build_noise_schedule(spark: SparkSession) -> DataFrame:
    """Return ``beta`` and ``alpha_bar`` (the fraction of signal variance remaining) for each ``timestep``."""
    timestep = F.col("id").cast("int")
    return spark.range(NUM_TIMESTEPS, numPartitions=1).select(
        timestep.alias("timestep"),
        _at(BETAS, timestep).alias("beta"),
        _at(ALPHA_BARS, timestep).alias("alpha_bar"),
    )


def timestep_bucket(timestep_col: str = "timestep") -> Column:
    """Return the lower bound of the bucket that contains the timestep."""
    return (
        F.floor(F.col(timestep_col) / TIMESTEP_BUCKET_SIZE) * TIMESTEP_BUCKET_SIZE
    ).cast("int")


def draw_latents(latents: DataFrame, seed: int) -> DataFrame:
    """Sample one scaled ``latent`` per image from the encoder's distribution, flagging invalid rows in ``status``."""

    def sample_batch(
        means: pa.Array, log_variances: pa.Array, stream_seeds: pa.Array
    ) -> list[pa.Array]:
        flat_means, lengths = flatten_lists(means)
        normals = standard_normals(stream_seeds.to_numpy(), lengths)
        return [
            means.value_lengths(),
            unflatten_lists(means, normals),
            unflatten_lists(
                means,
                LATENT_SCALE
                * (flat_means + _std_from_log_variance(log_variances) * normals),
            ),
        ]

    is_valid = is_finite_pair("latent_mean", "latent_logvar")
    moment_cols = ["latent_mean", "latent_logvar"]
    input_df = latents.select(
        "image_id",
        status_from_check(is_valid, BAD_LATENT).alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in moment_cols),
        random_stream_seed(seed, "latent", F.col("image_id")).alias("stream"),
    )
    output_schema = "elements INT, draw ARRAY<FLOAT>, latent ARRAY<FLOAT>"
    return map_batches(
        input_df,
        [*moment_cols, "stream"],
        output_schema,
        lambda: sample_batch,
        LATENTS_PER_GROUP,
    )


def build_noised_examples(
    captions: DataFrame, latents: DataFrame, seed: int, epoch: int
) -> DataFrame:
    """Sample a timestep and noise per caption and noise its image's latent, flagging invalid rows in ``status``."""

    def add_noise(
        means: pa.Array, timesteps: pa.Array, stream_seeds: pa.Array
    ) -> list[pa.Array]:
        flat_means, lengths = flatten_lists(means)
        noise = standard_normals(stream_seeds.to_numpy(), lengths)
        return [
            means.value_lengths(),
            timesteps,
            unflatten_lists(means, noise),
            unflatten_lists(means, _add_noise(flat_means, noise, timesteps, lengths)),
        ]

    seed_parts = (seed, epoch, F.col("caption_id"))
    ids_df = spread(captions.select("caption_id", "image_id"), "caption_id")
    input_df = lookup(ids_df, _select_valid_means(latents), ["image_id"]).select(
        "caption_id",
        "image_id",
        status_from_check(F.col("latent_mean").isNotNull(), BAD_LATENT).alias("status"),
        "latent_mean",
        random_int(NUM_TIMESTEPS, "timestep", *seed_parts).alias("timestep"),
        random_stream_seed("noise", *seed_parts).alias("stream"),
    )
    schema = "elements INT, timestep INT, noise ARRAY<FLOAT>, noisy ARRAY<FLOAT>"
    return map_batches(
        input_df,
        ["latent_mean", "timestep", "stream"],
        schema,
        lambda: add_noise,
        LATENTS_PER_GROUP,
    )


def filter_valid_moments(latents: DataFrame) -> DataFrame:
    """Keep the images whose mean and log variance are valid for sampling a latent."""
    return latents.filter(is_finite_pair("latent_mean", "latent_logvar")).select(
        "image_id", "latent_mean", "latent_logvar"
    )


def sample_visit_noise(visits: DataFrame, seed: int) -> DataFrame:
    """Replace the latent moments with random samples seeded per (``epoch``, ``caption_id``).

    Adds ``timestep``, ``draw`` (the standard normals used to sample the latent), ``noise`` and the ``noisy`` latent.
    """

    def sample_batch(
        means: pa.Array, log_variances: pa.Array, timesteps: pa.Array, *seeds: pa.Array
    ) -> list[pa.Array]:
        flat_means, lengths = flatten_lists(means)
        normals, noise = (
            standard_normals(stream_seeds.to_numpy(), lengths) for stream_seeds in seeds
        )
        noisy = _add_noise(
            flat_means + _std_from_log_variance(log_variances) * normals,
            noise,
            timesteps,
            lengths,
        )
        return [
            timesteps,
            *(unflatten_lists(means, values) for values in (normals, noise, noisy)),
        ]

    seed_parts = (seed, F.col("epoch"), F.col("caption_id"))
    random_cols = {
        "timestep": random_int(NUM_TIMESTEPS, "timestep", *seed_parts),
        "latent_stream": random_stream_seed("latent", *seed_parts),
        "noise_stream": random_stream_seed("noise", *seed_parts),
    }
    input_cols = ["latent_mean", "latent_logvar", *random_cols]
    schema = "timestep INT, draw ARRAY<FLOAT>, noise ARRAY<FLOAT>, noisy ARRAY<FLOAT>"
    return map_batches(
        visits.withColumns(random_cols),
        input_cols,
        schema,
        lambda: sample_batch,
        LATENTS_PER_GROUP,
    )


def reconstruct_noisy_latents(
    outputs: DataFrame, captions: DataFrame, latents: DataFrame
) -> DataFrame:
    """Recompute the ``noisy`` latent for each logged example with a valid image, latent and noise."""
    valid_df = outputs.filter(
        F.col("timestep").between(0, NUM_TIMESTEPS - 1) & all_finite("noise")
    )
    deduped_df = (
        valid_df.select("output_id", "caption_id", "timestep", "noise")
        .dropna()
        .dropDuplicates(["output_id"])
    )
    caption_images = captions.select("caption_id", "image_id").dropDuplicates(
        ["caption_id"]
    )

    # Detect hot keys from the id columns only, so the noise column is read once.
    ids_df = outputs.select("output_id", "caption_id").dropna()
    output_images = lookup(
        ids_df.distinct(), caption_images, ["caption_id"], "inner", counted=ids_df
    )
    if fits_broadcast(caption_images):
        joined_df = lookup(deduped_df, caption_images, ["caption_id"], "inner")
    else:
        # Deduplication already partitioned the noise by output_id, so join on that key to avoid reshuffling it.
        output_images = stage(output_images)
        joined_df = _join_on_output_id(deduped_df, output_images)
    matched_df = lookup(
        joined_df,
        _select_valid_means(latents),
        ["image_id"],
        "inner",
        counted=output_images,
    ).filter(F.size("noise") == F.size("latent_mean"))
    weighted_df = matched_df.withColumns(
        {
            "signal": _at(_SIGNAL_SCALES, F.col("timestep")),
            "spread": _at(_NOISE_SCALES, F.col("timestep")),
        }
    )
    noisy = F.zip_with(
        "latent_mean",
        "noise",
        lambda mean, noise: F.col("signal") * mean + F.col("spread") * noise,
    )
    return weighted_df.select(*matched_df.columns, noisy.alias("noisy"))


def fit_linear_regressions(examples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``noise`` on ``noisy`` per timestep bucket, over all array elements.

    The fit only needs running moments, so the exploded points are partially aggregated before the shuffle.
    """
    points = examples.select(
        timestep_bucket().alias("timestep_from"),
        F.inline(F.arrays_zip("noisy", "noise")),
    )
    moments = points.groupBy("timestep_from").agg(
        F.count("*").alias("points"),
        F.avg("noisy").alias("mean_x"),
        F.avg("noise").alias("mean_y"),
        F.var_pop("noisy").alias("var_x"),
        F.var_pop("noise").alias("var_y"),
        F.covar_pop("noisy", "noise").alias("covariance"),
        (F.min("noisy") < F.max("noisy")).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.col("covariance") / F.col("var_x")).otherwise(0.0)
    return moments.select(
        "timestep_from",
        "points",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.greatest(F.col("var_y") - slope * F.col("covariance"), F.lit(0.0)).alias(
            "mse"
        ),
    )


def _std_from_log_variance(log_variances: pa.Array) -> np.ndarray:
    return np.exp(
        flatten_lists(log_variances)[0].clip(*LOG_VARIANCE_RANGE) / 2, dtype=float
    )


def _add_noise(
    latents: np.ndarray, noise: np.ndarray, timesteps: pa.Array, lengths: np.ndarray
) -> np.ndarray:
    signal_scale, noise_scale = (
        np.repeat(scales[timesteps.to_numpy()], lengths)
        for scales in (_SIGNAL_SCALES, _NOISE_SCALES)
    )
    return signal_scale * latents + noise_scale * noise


def _join_on_output_id(outputs: DataFrame, output_images: DataFrame) -> DataFrame:
    """Add ``image_id`` by ``output_id``. The mapping grows with the log, so use a sort-merge join, not a broadcast.

    If an id was logged with several captions, ``image_id`` is null for all but the one that survived deduplication.
    """
    mapping_df = output_images.withColumnRenamed("caption_id", "_caption_id")
    image_id = F.when(F.col("caption_id") == F.col("_caption_id"), F.col("image_id"))
    return (
        outputs.join(mapping_df.hint("merge"), "output_id")
        .withColumn("image_id", image_id)
        .drop("_caption_id")
    )


def _select_valid_means(latents: DataFrame) -> DataFrame:
    return latents.filter(all_finite("latent_mean")).select("image_id", "latent_mean")


def _at(values: np.ndarray, timestep: Column) -> Column:
    return F.get(constant_array(values.tolist(), "double"), timestep)
