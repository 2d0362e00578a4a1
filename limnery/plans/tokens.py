"""Jobs that convert captions to fixed-length token id sequences for the text encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import TOKEN_LENGTH
from limnery.operators.tokens import (
    SOURCE_MARKERS,
    build_vocabulary,
    padded,
    room,
    summarize_truncation,
    word_tokenizer,
)
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import read_caption_texts
from limnery.sources.tables import DataDir, read_table


def caption_vocabulary(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    output: str | None = None
) -> DataFrame:
    """Assign token ids to the words in the training captions by frequency. Writes ``vocabulary``."""
    vocabulary_df = build_vocabulary(read_caption_texts(spark, data_dir, layout))
    return (
        OutputFolder(spark, output, "caption_vocabulary")
        .table("vocabulary")
        .replace(vocabulary_df)
    )


def tokenize_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    length: int = TOKEN_LENGTH
) -> DataFrame:
    """Compute token ids and attention masks for the captions in all splits, using the training vocabulary."""
    tokenize = word_tokenizer(
        build_vocabulary(read_caption_texts(spark, data_dir, layout)), length
    )
    captions_df = read_caption_texts(spark, data_dir, layout, split=None).drop(
        "image_id"
    )
    return tokenize(captions_df).select(
        "caption_id", "split", "input_ids", "attention_mask", "truncated"
    )


def pad_source_token_ids(
    spark: SparkSession, data_dir: DataDir, *, length: int = TOKEN_LENGTH
) -> DataFrame:
    """Drop nulls from the nested source's existing token ids, then pad or truncate them to a fixed length."""
    token_ids_df = read_table(spark, data_dir, "caption_records").select(
        "caption_id", "sentences.token_ids"
    )
    ids = F.col("ids")
    return (
        token_ids_df.filter(F.col("token_ids").isNotNull())
        .distinct()
        .select("caption_id", F.array_compact("token_ids").alias("ids"))
        .withColumns(
            {
                **padded(ids, SOURCE_MARKERS, length),
                "truncated": F.size(ids) > room(length),
            }
        )
        .drop("ids")
    )


def truncation_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    length: int = TOKEN_LENGTH
) -> DataFrame:
    """Report truncation counts and the padding fraction of the token matrix for each split."""
    return summarize_truncation(
        read_caption_texts(spark, data_dir, layout, split=None), "split", length
    )
