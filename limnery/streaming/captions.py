"""Streaming jobs on the caption source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery import defaults
from limnery.functions.pixels import Transform
from limnery.functions.status import filter_valid_rows
from limnery.models import SentenceEncoder, Tokenizer
from limnery.operators.encoding import embed
from limnery.operators.ordering import with_sorted_position
from limnery.operators.tokens import build_vocabulary, word_tokenizer
from limnery.operators.training_set import ITEM_SUMMARY, TrainingSet
from limnery.operators.validation import row_status
from limnery.plans.clustering import resolve_encoder, cluster_embeddings
from limnery.runtime.store import OutputFolder, drop_staged, stage
from limnery.runtime.tasks import spread
from limnery.sources.captions import read_caption_texts, stream_captions
from limnery.sources.tables import DataDir
from limnery.streaming.runner import (
    append_to_table,
    deduplicate_stream,
    for_each_batch,
    has_stream_started,
    take_first_distinct,
)

_TEXT_COLUMNS = ("caption_id", "image_id", "caption")


def stream_ingest_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest deduplicated source rows without decoding their images, and return the valid ones.

    Appends to ``landed``, partitioned by status and split, so each split can be read on its own
    and rows missing a caption or an image are quarantined under the corresponding status.
    """
    folder = OutputFolder(spark, output, "stream_ingest_captions")
    deduplicated_df = deduplicate_stream(
        stream_captions(spark, data_dir, layout, None, files_per_batch), "caption_id"
    )
    validated_df = deduplicated_df.withColumns(
        {
            "image_bytes": F.length("image").cast("long"),
            "status": row_status(F.col("image").isNotNull(), F.lit(True)),
        }
    )
    valid_df = filter_valid_rows(
        append_to_table(validated_df, folder, "landed", ["status", "split"])
    )
    # Partition values cannot be empty strings, so Spark writes an empty split to the null partition.
    return valid_df.fillna("", "split").select(
        "caption_id", "image_id", "split", "caption", "image_bytes"
    )


def stream_take_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    size: int = defaults.TRIAL_SAMPLE_SIZE,
    layout: str = "nested",
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Take the first ``size`` training captions from an unbounded stream, oldest files first.

    Stores them in ``kept``. The limit applies across micro-batches and restarts.
    """
    folder = OutputFolder(spark, output, "stream_take_captions")
    folder.pin({"size": size}, resuming=has_stream_started(folder))
    sample_df = take_first_distinct(
        _stream_caption_texts(spark, data_dir, layout, files_per_batch),
        "caption_id",
        size,
        folder,
    )
    numbered_df = with_sorted_position(sample_df, "caption_id")
    return numbered_df.select(
        F.col("position").cast("int").alias("slot"), *_TEXT_COLUMNS
    )


def stream_embed_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    encoder: SentenceEncoder | None = None,
    model_name: str | None = None,
    models_dir: str = ".",
    batch_size: int = defaults.ENCODER_BATCH_SIZE,
    layout: str = "nested",
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate and embed incoming training captions, and append them to ``vectors``."""
    folder = OutputFolder(spark, output, "stream_embed_captions")
    texts_df = _stream_caption_texts(spark, data_dir, layout, files_per_batch)
    encoder = resolve_encoder(spark, encoder, models_dir, model_name)
    return _embed_caption_stream(texts_df, folder, encoder, batch_size).drop("caption")


def cluster_streamed_caption_lists(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "list",
    limit: int | None = None,
    k: int = defaults.NUM_CLUSTERS,
    starts: int = defaults.KMEANS_N_INIT,
    encoder: SentenceEncoder | None = None,
    model_name: str | None = None,
    models_dir: str = ".",
    batch_size: int = defaults.ENCODER_BATCH_SIZE,
    seed: int = defaults.SEED,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Embed incoming training captions, then cluster all embeddings so far and write the cluster CSV.

    ``limit`` caps the total number of captions across runs. Appends to ``vectors``, and overwrites
    ``centers`` and ``clusters_csv``.
    """
    folder = OutputFolder(spark, output, "cluster_streamed_caption_lists")
    folder.pin({"limit": limit}, resuming=has_stream_started(folder))
    texts_df = _stream_caption_texts(spark, data_dir, layout, files_per_batch)
    encoder = resolve_encoder(spark, encoder, models_dir, model_name)
    if limit is None:
        embeddings_df = _embed_caption_stream(texts_df, folder, encoder, batch_size)
    else:
        vectors_table = folder.table("vectors")
        new_texts_df = vectors_table.missing(
            take_first_distinct(texts_df, "caption_id", limit, folder), ["caption_id"]
        )
        vectors_table.append(
            embed(spread(new_texts_df, "caption_id"), encoder, batch_size)
        )
        vectors_table.compact()
        embeddings_df = vectors_table.read()
    return cluster_embeddings(embeddings_df, folder, k, starts, seed)


def prepare_streamed_training_set(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "list",
    limit: int | None = None,
    seed: int = defaults.SEED,
    image_size: int = defaults.IMAGE_SIZE,
    tokenizer: Tokenizer | None = None,
    transforms: Sequence[Transform] | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Add incoming training rows to a stored training set and quarantine invalid ones.

    ``limit`` caps the total number of rows across runs. Without a ``tokenizer``, the vocabulary is built
    from the nested-layout captions and frozen once the stream has started, so token ids stay stable.
    """
    folder = OutputFolder(spark, output, "prepare_streamed_training_set")
    training_set = TrainingSet(folder)
    resuming = has_stream_started(folder) or training_set.pictures.exists()
    folder.pin({"image_size": image_size, "seed": seed, "limit": limit}, resuming)
    if tokenizer is None:
        if not (has_stream_started(folder) and training_set.vocabulary.exists()):
            training_set.vocabulary.replace(
                build_vocabulary(read_caption_texts(spark, data_dir))
            )
        tokenizer = word_tokenizer(training_set.vocabulary.read())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        index_df = training_set.add_pictures(staged_df, image_size, transforms)
        training_set.append_items(index_df, tokenizer, seed, batch_id)
        drop_staged(staged_df, index_df)

    captions_df = stream_captions(
        spark, data_dir, layout, defaults.TRAIN_SPLIT, files_per_batch
    )
    if limit is None:
        for_each_batch(
            deduplicate_stream(captions_df, "caption_id"),
            folder,
            process_batch,
            "append",
        )
    else:
        sample_df = take_first_distinct(captions_df, "caption_id", limit, folder)
        training_set.replace_items(
            training_set.add_pictures(sample_df, image_size, transforms),
            tokenizer,
            seed,
        )
    return training_set.items.read().select(*ITEM_SUMMARY)


def _stream_caption_texts(
    spark: SparkSession, data_dir: DataDir, layout: str, files_per_batch: int | None
) -> DataFrame:
    captions_df = stream_captions(
        spark, data_dir, layout, defaults.TRAIN_SPLIT, files_per_batch
    )
    return captions_df.filter(F.col("caption").isNotNull()).select(*_TEXT_COLUMNS)


def _embed_caption_stream(
    texts_df: DataFrame, folder: OutputFolder, encoder: SentenceEncoder, batch_size: int
) -> DataFrame:
    return append_to_table(
        embed(deduplicate_stream(texts_df, "caption_id"), encoder, batch_size),
        folder,
        "vectors",
    )
