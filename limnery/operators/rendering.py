"""Render sheet cells with a user-supplied model and tile the images into contact sheets."""

import functools
import hashlib
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.functions import pixels, png
from limnery.models import Renderer
from limnery.operators.joins import lookup
from limnery.runtime.store import StoredTable
from limnery.runtime.tasks import split_into_waves, map_batches, map_rows, spread

IMAGES_PER_TASK = 2_000
SHEET_KEY = ("workspace_id", "folder", "sheet_name")

# Columns that uniquely identify an image. Changing a prompt or setting re-renders the same file name.
_IMAGE_KEY_COLUMNS = (
    "workspace_id",
    "folder",
    "file_name",
    "checkpoint_name",
    "prompt",
    "num_steps",
    "guidance",
)

# A model with more images than this is loaded by several tasks, each rendering roughly this many.
_IMAGES_PER_MODEL_LOAD = 128
_IMAGES_PER_BATCH = 64
_TILES_PER_BATCH = 512


def with_picture_key(cells: DataFrame) -> DataFrame:
    """Add ``picture_key``, the hash used to join a cell to its stored image.

    Blank cells are salted with their grid position and match nothing, since a null key would skew the join.
    """
    salt_cols = [
        F.when(F.col("prompt").isNull(), F.col(name)).alias(name)
        for name in ("row_idx", "col_idx")
    ]
    return cells.withColumn(
        "picture_key", F.md5(F.to_json(F.struct(*_IMAGE_KEY_COLUMNS, *salt_cols)))
    )


def render_missing(
    cells: DataFrame, image_table: StoredTable, renderer: Renderer, images_per_task: int
) -> None:
    """Render each cell whose ``picture_key`` is not in ``image_table`` yet, and append the images to the table."""
    model_key = ["workspace_id", "checkpoint_name"]
    requested_df = cells.filter(F.col("prompt").isNotNull()).select(
        "picture_key", *_IMAGE_KEY_COLUMNS
    )
    images_per_load = min(_IMAGES_PER_MODEL_LOAD, images_per_task)
    load_counts = requested_df.groupBy(*model_key).agg(
        F.ceil(F.count("*") / images_per_load).alias("loads")
    )
    missing_df = image_table.missing(requested_df, ["picture_key"])
    salted_df = lookup(missing_df, load_counts, model_key).withColumn(
        "load", F.pmod(F.xxhash64("picture_key"), "loads")
    )
    for wave in split_into_waves(
        salted_df, missing_df.count(), [*model_key, "load"], images_per_task
    ):
        image_table.append(
            _render_images(
                wave.select(requested_df.columns).sortWithinPartitions(*model_key),
                renderer,
            )
        )


def compose_sheets(
    tiles: DataFrame,
    sheet_key: Sequence[str],
    rows: int,
    columns: int,
    trim: bool = False,
) -> DataFrame:
    """Tile each ``image`` by ``row_idx`` and ``col_idx`` into one PNG file per ``sheet_key`` and page.

    A page has ``rows`` x ``columns`` equally sized slots, so a task holds at most one page of a sheet regardless
    of its size. ``trim`` drops unused trailing rows and columns. Images that fail to decode leave a white slot and
    have their ``tile_id`` listed in ``undecodable``. A page with no decodable images has 0 ``tiles`` and no ``image``.
    """
    require_positive(rows=rows, columns=columns)
    page_key = [*sheet_key, "page_row", "page_col"]
    slots = tiles.selectExpr(
        *sheet_key,
        f"row_idx DIV {rows} AS page_row",
        f"col_idx DIV {columns} AS page_col",
        f"struct(row_idx % {rows} AS down, col_idx % {columns} AS across, tile_id, image) AS slot",
    )
    pages = spread(
        slots.groupBy(*page_key).agg(F.collect_list("slot").alias("slots")), *page_key
    )
    id_type = tiles.schema["tile_id"].dataType.simpleString()
    schema = f"tiles INT, width INT, height INT, pixel_sha256 STRING, image BINARY, undecodable ARRAY<{id_type}>"
    compose = functools.partial(_compose_page, shape=None if trim else (rows, columns))
    return map_rows(
        pages,
        ["slots"],
        schema,
        compose,
        math.ceil(_TILES_PER_BATCH / (rows * columns)),
    )


def _compose_page(slots: list[dict], shape: tuple[int, int] | None) -> dict:
    decoded_tiles, undecodable_ids = [], []
    for slot in slots:
        if image := png.parse_png(slot["image"]):
            decoded_tiles.append((slot["down"], slot["across"], png.to_rgb(image)))
        else:
            undecodable_ids.append(slot["tile_id"])
    page = {"tiles": len(decoded_tiles), "undecodable": sorted(undecodable_ids)}
    if not decoded_tiles:
        return page
    rgb = pixels.tile(
        decoded_tiles,
        *(
            shape
            or [1 + max(slot[axis] for slot in slots) for axis in ("down", "across")]
        ),
    )
    height, width, _ = rgb.shape
    digest = hashlib.sha256(rgb).hexdigest()
    return {
        **page,
        "width": width,
        "height": height,
        "pixel_sha256": digest,
        "image": png.encode(rgb),
    }


def _render_images(df: DataFrame, renderer: Renderer) -> DataFrame:
    """Render one image per row. ``df`` is sorted by model, so caching the last model loads each once per task."""

    def make_render_fn():
        get_model = functools.lru_cache(1)(renderer)

        def render_batch(requests: pa.Array) -> list[list[bytes]]:
            rows = zip(*(field.to_pylist() for field in requests.flatten()))
            return [
                [
                    get_model(workspace_id, checkpoint)(*request)
                    for workspace_id, checkpoint, *request in rows
                ]
            ]

        return render_batch

    requests_df = df.withColumn(
        "request",
        F.struct("workspace_id", "checkpoint_name", "prompt", "num_steps", "guidance"),
    )
    rendered_df = map_batches(
        requests_df, ["request"], "image BINARY", make_render_fn, _IMAGES_PER_BATCH
    )
    return rendered_df.withColumn("image_bytes", F.length("image").cast("long"))
