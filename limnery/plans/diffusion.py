"""Jobs that build and replay latent-space denoising examples and fit a baseline to them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import SEED
from limnery.errors import require_positive
from limnery.functions.status import filter_rejected_rows, filter_valid_rows
from limnery.models import Tokenizer
from limnery.operators import noising
from limnery.operators.batching import Schedule, plan_epochs
from limnery.operators.joins import lookup
from limnery.operators.tokens import build_vocabulary, word_tokenizer
from limnery.runtime.session import MAX_TASKS, task_slots
from limnery.runtime.store import OutputFolder, stage
from limnery.sources.captions import read_caption_texts
from limnery.sources.tables import DataDir, read_table

log = logging.getLogger(__name__)

_VISITS_PER_TASK = 20_000


def sample_latents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Sample one latent per image from the encoder's distribution and scale it for training.

    Writes ``latents``, partitioned by status to separate invalid rows.
    """
    latents = noising.draw_latents(read_table(spark, data_dir, "image_latents"), seed)
    table = OutputFolder(spark, output, "sample_latents").table(
        "latents", noising.LATENTS_PER_GROUP
    )
    return filter_valid_rows(table.replace(latents, ["status"]))


def noise_schedule(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the noise schedule with the number of times each timestep was sampled in the logged runs."""
    outputs = (
        read_table(spark, data_dir, "denoiser_outputs")
        .select("output_id", "timestep")
        .distinct()
    )
    timestep_counts = outputs.groupBy("timestep").agg(F.count("*").alias("draws"))
    return (
        noising.build_noise_schedule(spark)
        .join(timestep_counts, "timestep", "left")
        .fillna(0, "draws")
    )


def noised_training_examples(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    seed: int = SEED,
    epoch: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Build one epoch of examples: a random timestep, sampled noise and noised latent per training caption.

    Writes ``examples``, partitioned by status to separate captions without a valid latent.
    """
    captions = read_caption_texts(spark, data_dir)
    latents = read_table(spark, data_dir, "image_latents")
    table = OutputFolder(spark, output, "noised_training_examples").table(
        "examples", noising.LATENTS_PER_GROUP
    )
    examples = table.replace(
        noising.build_noised_examples(captions, latents, seed, epoch), ["status"]
    )
    if num_skipped := filter_rejected_rows(examples).count():
        log.warning("%d captions have no usable latent", num_skipped)
    return filter_valid_rows(examples)


def assemble_training_examples(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    epochs: int = 2,
    schedule: Schedule = Schedule(),
    tokenizer: Tokenizer | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build all training inputs: token ids, a resampled latent, a timestep and noise per caption and epoch.

    Writes ``examples``, partitioned by epoch; reading a partition's files in name order yields the rows
    in batch order. Also writes ``skipped``, the captions whose image has no valid latent.
    """
    require_positive(epochs=epochs)
    folder = OutputFolder(spark, output, "assemble_training_examples")
    moments = noising.filter_valid_moments(read_table(spark, data_dir, "image_latents"))
    valid_images = stage(moments.select("image_id", F.lit(True).alias("usable")))
    captions = stage(
        lookup(
            read_caption_texts(spark, data_dir).drop("split"),
            valid_images,
            ["image_id"],
        )
    )
    skipped = folder.table("skipped").replace(
        captions.filter(F.col("usable").isNull()).select("caption_id", "image_id")
    )
    if num_skipped := skipped.count():
        log.warning("%d captions have no usable latent", num_skipped)

    valid_captions = captions.filter("usable").drop("usable")
    tokens = (tokenizer or word_tokenizer(stage(build_vocabulary(captions))))(
        valid_captions.drop("image_id")
    )
    epoch_plan = stage(
        plan_epochs(
            valid_captions.drop("caption"),
            valid_captions.count(),
            schedule,
            range(epochs),
        )
    )
    training_rows = lookup(epoch_plan, moments, ["image_id"], "inner").join(
        tokens, "caption_id"
    )
    columns = (
        "epoch",
        "caption_id",
        "position",
        "batch",
        "input_ids",
        "attention_mask",
        "latent_mean",
        "latent_logvar",
    )

    # Positions are contiguous, so range partitioning needs no sampling. Generate the large arrays after the shuffle.
    num_partitions = min(
        MAX_TASKS, max(task_slots(spark), epoch_plan.count() // _VISITS_PER_TASK)
    )
    partition_id = F.floor(
        F.col("position") * num_partitions / max(valid_captions.count(), 1)
    ).cast("int")
    examples = noising.sample_visit_noise(
        training_rows.select(*columns).repartitionById(num_partitions, partition_id),
        schedule.seed,
    )
    table = folder.table("examples", noising.LATENTS_PER_GROUP)
    return table.replace(examples.sortWithinPartitions("epoch", "position"), ["epoch"])


def replay_noising(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconstruct the noised latent input of each logged example from its timestep and noise."""
    return _load_replayed_latents(spark, data_dir).select(
        "output_id", "image_id", "timestep", "noisy"
    )


def fit_linear_denoiser(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Fit a linear regression per noise level to the logged examples, as a baseline for a trained network's loss.

    Writes ``coefficients``.
    """
    table = OutputFolder(spark, output, "fit_linear_denoiser").table("coefficients")
    return table.replace(
        noising.fit_linear_regressions(_load_replayed_latents(spark, data_dir))
    )


def _load_replayed_latents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    table_names = ("denoiser_outputs", "caption_records", "image_latents")
    return noising.reconstruct_noisy_latents(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
