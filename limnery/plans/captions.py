"""Jobs that project, validate, merge and profile the caption source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import TRAIN_SPLIT
from limnery.functions.status import filter_rejected_rows
from limnery.operators.captions import count_captions, merge_release
from limnery.operators.copies import split_unique_and_duplicates
from limnery.operators.validation import check_rows, require_valid
from limnery.runtime.session import session_settings
from limnery.runtime.store import OutputFolder
from limnery.sources.captions import (
    read_captions,
    read_caption_texts,
    validate_single_layout,
)
from limnery.sources.tables import DataDir

# Allow more concurrent writers than there are statuses, so the partitioned write need not sort images by status.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def lean_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    layout: str = "nested",
    split: str = TRAIN_SPLIT,
    output: str | None = None,
) -> DataFrame:
    """Select the ids and caption from the source to build the input table for clustering.

    Images are never read. Rows without text are kept with a null caption. Writes the ``captions`` table.
    """
    df = read_captions(spark, data_dir, layout, split).select(
        "caption_id", "image_id", "caption"
    )
    validate_single_layout(spark, data_dir, layout)
    return (
        OutputFolder(spark, output, "lean_captions")
        .table("captions")
        .replace(df.dropDuplicates(["caption_id"]))
    )


def lean_captions_from_lists(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    split: str = TRAIN_SPLIT,
    output: str | None = None,
) -> DataFrame:
    """Select the ids and each row's first sentence from the list layout, with no fallback to later sentences."""
    return lean_captions(spark, data_dir, layout="list", split=split, output=output)


def validate_captions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Return the rows in either layout that would abort training, with the rejection reason.

    Writes all distinct rows to the ``rows`` table, partitioned by ``status`` (``ok`` or the reason).
    With ``strict``, the first invalid row fails the job before anything is written.
    """
    df = _read_both_layouts(spark, data_dir)
    if strict:
        require_valid(df)
    # Only rows with a repeated id can be duplicates, so all other rows are written without a shuffle.
    unique_df, duplicates_df = split_unique_and_duplicates(df, ["layout", "caption_id"])
    # Validate images at the scan, while identical ones are still colocated.
    validated_df = check_rows(unique_df).unionByName(
        check_rows(duplicates_df).distinct()
    )
    with session_settings(spark, _UNSORTED_WRITE_CONF):
        saved_df = (
            OutputFolder(spark, output, "validate_captions")
            .table("rows")
            .replace(validated_df, ["status"])
        )
    return filter_rejected_rows(saved_df).select(
        "layout", "caption_id", "image_id", "split", "reason"
    )


def merge_caption_releases(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Maintain a single caption table across releases by upserting the list release into the nested one.

    Rows without text are ignored, so they never overwrite existing captions. Updates the keyed table
    ``captions`` and returns it with each row's merge action: kept, inserted, updated or unchanged.
    """
    table = OutputFolder(spark, output, "merge_caption_releases").keyed_table(
        "captions", ["caption_id"]
    )
    if not table.exists():
        table.replace(read_caption_texts(spark, data_dir, "nested", split=None))
    return merge_release(table, read_caption_texts(spark, data_dir, "list", split=None))


def dataset_sizes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rows, captions and images per layout and split, to help choose sample sizes."""
    return count_captions(_read_both_layouts(spark, data_dir), ["layout", "split"])


def _read_both_layouts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    nested_df, list_df = (
        read_captions(spark, data_dir, layout).withColumn("layout", F.lit(layout))
        for layout in ("nested", "list")
    )
    return nested_df.unionByName(list_df)
