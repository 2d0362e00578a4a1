"""Read folders of image files into rows compatible with the caption tables."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.functions import png
from limnery.runtime import storage
from limnery.runtime.session import session_settings
from limnery.runtime.store import stage
from limnery.runtime.tasks import map_rows
from limnery.sources.listings import list_source_files, decode_file_uri

# A JPEG starts with these magic bytes and is complete if an end-of-image marker follows its last start-of-scan marker.
_JPEG_MAGIC_BYTES = b"\xff\xd8\xff"
_JPEG_SCAN, _JPEG_END = "\xff\xda", "\xff\xd9"

# Spark's default open cost adds 4 MB to each file's size, which limits a task to a few dozen images.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "32k"}


def read_picture_files(
    spark: SparkSession, path: str, file_names_df: DataFrame | None = None
) -> DataFrame:
    """Read JPEG, PNG, GIF and BMP files as ``file_name`` and an RGB PNG ``image``.

    If ``file_names_df`` is given, only the files it lists are included. Decoding uses Spark's image
    data source; files it cannot decode produce a null image.
    """

    def to_png(height: int, width: int, channels: int, data: bytes) -> dict:
        if width <= 0:
            return {}
        bgr_pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
        return {
            "image": png.encode(
                bgr_pixels[..., [0, 0, 0] if channels == 1 else [2, 1, 0]]
            )
        }

    storage.require_path_exists(spark, path, "picture files")
    input_cols = ["height", "width", "nChannels", "data"]
    decoded_df = spark.read.format("image").load(path).select("image.*")
    decoded_df = decoded_df.select(
        decode_file_uri(F.col("origin")).alias("file_name"), *input_cols
    )
    return map_rows(
        (
            decoded_df
            if file_names_df is None
            else decoded_df.join(file_names_df, "file_name")
        ),
        input_cols,
        "image BINARY",
        to_png,
        16,
    )


def read_picture_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``image`` per ``image_id``, parsed from the trailing number of the file name before any extension.

    The format is detected from the content, not the name. Complete JPEGs are converted to PNG; all other
    files keep their original bytes, so PNGs lose no data. If several files share an id, the first by name is used.

    Opening many small files is slow, so their contents are staged and the result never rereads the source files.
    """
    storage.require_path_exists(spark, path, "picture folder")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .toDF("file_name", "image")
    )
    with session_settings(spark, _SMALL_FILES_CONF):
        contents_df = stage(
            files_df.withColumn("image", F.when(~_is_complete_jpeg(), F.col("image")))
        )
        jpegs_df = stage(
            contents_df.filter(F.col("image").isNull()).select("file_name")
        )
        if not jpegs_df.isEmpty():
            contents_df = contents_df.dropna(subset="image").union(
                stage(read_picture_files(spark, path, jpegs_df))
            )
    image_id = (
        F.regexp_extract("file_name", r"((?:(?<=/)-)?\d+)(?:\.[^./]*)?\z", 1)
        .try_cast("long")
        .alias("image_id")
    )
    selected_df = stage(
        list_source_files(files_df)
        .groupBy(image_id)
        .agg(F.min("file_name").alias("file_name"))
        .dropna()
    )
    # Force a sort-merge join: duplicate images compress well when staged, which could mislead Spark into a broadcast.
    images_df = selected_df.join(contents_df.hint("merge"), "file_name", "left")
    return images_df.select("image_id", F.coalesce("image", F.lit(b"")).alias("image"))


def _is_complete_jpeg() -> Column:
    """Check the JPEG start and end markers. Java pads truncated images, so decoding alone cannot detect them."""
    last_scan = F.substring_index(F.decode("image", "ISO-8859-1"), _JPEG_SCAN, -1)
    return F.startswith("image", F.lit(_JPEG_MAGIC_BYTES)) & last_scan.contains(
        _JPEG_END
    )
