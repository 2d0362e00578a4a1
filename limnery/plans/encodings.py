"""Jobs that precompute the output of a frozen encoder for reuse by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import BATCH_SIZE, ENCODER_BATCH_SIZE, IMAGE_SIZE
from limnery.functions.pixels import resize_and_crop
from limnery.models import (
    ImageEncoder,
    SentenceEncoder,
    TokenEncoder,
    Tokenizer,
    pretrained,
    stand_ins,
)
from limnery.operators.encoding import embed, encode_images, encode_tokens
from limnery.operators.joins import lookup
from limnery.operators.noising import LATENTS_PER_GROUP
from limnery.operators.pictures import one_picture_per_id
from limnery.operators.tokens import build_vocabulary, word_tokenizer
from limnery.runtime.store import OutputFolder
from limnery.runtime.tasks import split_into_waves, spread
from limnery.sources.captions import read_captions, read_caption_texts
from limnery.sources.tables import DataDir

_SEQUENCES_PER_TASK = 10_000


def embed_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    encoder: SentenceEncoder | None = None,
    batch_size: int = ENCODER_BATCH_SIZE,
    layout: str = "nested",
    output: str | None = None,
) -> DataFrame:
    """Embed every training caption, using word hashing if no ``encoder`` is given. Writes ``vectors``."""
    folder = OutputFolder(spark, output, "embed_captions")
    captions = read_caption_texts(spark, data_dir, layout)
    return _embed_and_write(
        captions, encoder or stand_ins.word_hash_encoder(), batch_size, folder
    )


def embed_captions_pretrained(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    model_name: str,
    models_dir: str,
    batch_size: int = ENCODER_BATCH_SIZE,
    layout: str = "nested",
    output: str | None = None,
) -> DataFrame:
    """Embed the captions of all splits with the sentence encoder at ``<models_dir>/<model_name>``.

    Writes ``vectors``.
    """
    encoder = pretrained.resolve_sentence_encoder(spark, models_dir, model_name)
    folder = OutputFolder(spark, output, "embed_captions_pretrained")
    captions = read_caption_texts(spark, data_dir, layout, split=None)
    return _embed_and_write(captions, encoder, batch_size, folder)


def encode_token_states(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tokenizer: Tokenizer | None = None,
    encoder: TokenEncoder | None = None,
    batch_size: int = ENCODER_BATCH_SIZE,
    layout: str = "nested",
    output: str | None = None,
) -> DataFrame:
    """Write the text encoder's hidden states for every caption and return a per-caption summary.

    Hidden states are about 1000x larger than their text, so token sequences are deduplicated before
    being encoded and written to ``states``, which ``captions`` references by the join key
    ``sequence_key``. A resumed run encodes only the missing sequences.
    """
    folder = OutputFolder(spark, output, "encode_token_states")
    tokenizer = tokenizer or word_tokenizer(
        build_vocabulary(read_caption_texts(spark, data_dir, layout))
    )
    token_columns = ["input_ids", "attention_mask"]
    tokenized = tokenizer(
        read_caption_texts(spark, data_dir, layout, split=None).select(
            "caption_id", "caption"
        )
    )
    sequence_key = F.md5(F.to_json(F.struct(*token_columns))).alias("sequence_key")
    captions = folder.table("captions").replace(
        tokenized.select("caption_id", sequence_key, *token_columns)
    )

    states_table = folder.table("states")
    missing = states_table.missing(
        captions.drop("caption_id").dropDuplicates(["sequence_key"]), ["sequence_key"]
    )
    for chunk in split_into_waves(
        missing, missing.count(), ["sequence_key"], _SEQUENCES_PER_TASK
    ):
        states_table.append(
            encode_tokens(chunk, encoder or stand_ins.token_hash_encoder(), batch_size)
        )
    summaries = lookup(
        captions.drop(*token_columns),
        states_table.read().drop("states"),
        ["sequence_key"],
    )
    return summaries.select("caption_id", "sequence_key", "tokens", "dims", "mean_norm")


def encode_image_latents(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    encoder: ImageEncoder | None = None,
    image_size: int = IMAGE_SIZE,
    batch_size: int = BATCH_SIZE,
    layout: str = "nested",
    output: str | None = None,
) -> DataFrame:
    """Compute the unscaled latent mean and log variance of every decodable image and return a per-image summary.

    Writes ``latents``, a drop-in replacement for the ``image_latents`` table.
    """
    images = one_picture_per_id(
        read_captions(spark, data_dir, layout), must_decode=True
    ).dropna()
    latents = encode_images(
        images,
        [resize_and_crop(image_size)],
        encoder or stand_ins.patch_image_encoder(),
        batch_size,
    )
    table = OutputFolder(spark, output, "encode_image_latents").table(
        "latents", LATENTS_PER_GROUP
    )
    return table.replace(latents).drop("latent_mean", "latent_logvar")


def _embed_and_write(
    captions: DataFrame, encoder: SentenceEncoder, batch_size: int, folder: OutputFolder
) -> DataFrame:
    embeddings = embed(spread(captions, "caption_id"), encoder, batch_size)
    return folder.table("vectors").replace(
        embeddings.select("caption_id", "image_id", "embedding")
    )
