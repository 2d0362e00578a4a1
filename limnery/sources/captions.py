"""Read the caption source in either of its two layouts and normalize it to a flat schema.

The batch and streaming readers both return ``caption_id, image_id, split, caption, image``. The
source may redeliver rows: rows with the same ``caption_id`` are duplicates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import TRAIN_SPLIT
from limnery.errors import InputError, SchemaMismatchError
from limnery.sources.tables import (
    DataDir,
    read_table,
    validate_declared_columns,
    get_stored_schema,
    stream_table,
)


class Layout(NamedTuple):
    """A layout's source table, its distinguishing column, and the SQL expression that extracts the caption."""

    table: str
    column: str
    caption: str


LAYOUTS = {
    "nested": Layout("caption_records", "sentences", "sentences.raw"),
    "list": Layout("caption_lists", "sentences_raw", "get(sentences_raw, 0)"),
}


def read_captions(
    spark: SparkSession,
    data_dir: DataDir,
    layout: str = "nested",
    split: str | None = None,
) -> DataFrame:
    """Read all rows of one split, or of all splits, including duplicates and null captions."""
    df = read_table(spark, data_dir, _resolve_validated_table(spark, data_dir, layout))
    return _flatten_captions(df, layout, split)


def stream_captions(
    spark: SparkSession,
    data_dir: DataDir,
    layout: str = "nested",
    split: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the same rows as ``read_captions`` as a streaming DataFrame."""
    df = stream_table(
        spark,
        data_dir,
        _resolve_validated_table(spark, data_dir, layout),
        files_per_batch,
    )
    return _flatten_captions(df, layout, split)


def read_caption_texts(
    spark: SparkSession,
    data_dir: DataDir,
    layout: str = "nested",
    split: str | None = TRAIN_SPLIT,
) -> DataFrame:
    """Read the distinct rows with a non-null caption, without the ``image`` column."""
    return (
        read_captions(spark, data_dir, layout, split)
        .drop("image")
        .dropna(subset="caption")
        .distinct()
    )


def read_training_rows(
    spark: SparkSession, data_dir: DataDir, layout: str, *columns: Column | str
) -> DataFrame:
    """Read ``caption_id`` and ``columns`` for deduplicated training rows that have both a caption and an image."""
    df = read_captions(spark, data_dir, layout, TRAIN_SPLIT)
    complete_df = df.filter(F.col("caption").isNotNull() & F.col("image").isNotNull())
    return complete_df.select("caption_id", *columns).dropDuplicates(["caption_id"])


def deduplicate_captions(df: DataFrame) -> DataFrame:
    """Drop null captions and deduplicate by ``caption_id``. Each task deduplicates locally before the shuffle."""
    return df.filter(F.col("caption").isNotNull()).dropDuplicates(["caption_id"])


def validate_single_layout(spark: SparkSession, data_dir: DataDir, layout: str) -> None:
    """Check every file footer and raise if any file uses another layout. The readers check only the first file."""
    table = LAYOUTS[layout].table
    stored_schema = get_stored_schema(spark, data_dir, table, every_file=True)
    for name, other_layout in LAYOUTS.items():
        if name != layout and other_layout.column in stored_schema:
            raise SchemaMismatchError(
                f"{table} also holds files of the {name} layout, with column {other_layout.column}"
            )


def _resolve_validated_table(
    spark: SparkSession, data_dir: DataDir, layout: str
) -> str:
    if layout not in LAYOUTS:
        raise InputError(f"unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    validate_declared_columns(spark, data_dir, LAYOUTS[layout].table)
    return LAYOUTS[layout].table


def _flatten_captions(df: DataFrame, layout: str, split: str | None) -> DataFrame:
    if split is not None:
        df = df.filter(F.col("split") == split)
    return df.selectExpr(
        "caption_id",
        "image_id",
        "split",
        f"{LAYOUTS[layout].caption} AS caption",
        "image",
    )
