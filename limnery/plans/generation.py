"""Jobs that render each workspace's prompts and arrange the images on contact sheets.

Each takes a ``renderer`` (see ``limnery.models``; defaults to a color swatch placeholder) and writes:

- ``layout``: one row per cell, with its sheet, position, labels and ``picture_key``;
- ``pictures``: one PNG per row, identified by workspace and file name.

Images are written in chunks, and a rerun with the same ``output`` renders only the missing ones.
Reduce ``pictures_per_task`` for a slow model so that less work is lost if the job is interrupted.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery import defaults
from limnery.functions.names import sanitize_png_name
from limnery.models import Renderer, stand_ins
from limnery.operators import folders, grids
from limnery.operators.figures import draw_grids
from limnery.operators.joins import lookup
from limnery.operators.rendering import (
    IMAGES_PER_TASK,
    SHEET_KEY,
    compose_sheets,
    render_missing,
    with_picture_key,
)
from limnery.runtime.files import write_files
from limnery.runtime.store import OutputFolder
from limnery.sources.tables import DataDir, read_table
from limnery.sources.workspaces import read_listing, read_prompts

log = logging.getLogger(__name__)


def generate_prompt_matrix(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    num_steps: int = defaults.MATRIX_INFERENCE_STEPS,
    guidance: float = defaults.GUIDANCE_SCALE,
    renderer: Renderer | None = None,
    pictures_per_task: int = IMAGES_PER_TASK,
    output: str | None = None,
) -> DataFrame:
    """Render every subject in every setting with the workspace's first style, as a labeled grid."""
    cells = grids.build_matrix_cells(
        read_table(spark, data_dir, "prompt_entries"), num_steps, guidance
    )
    folder = OutputFolder(spark, output, "generate_prompt_matrix")
    return _generate_images(cells, folder, renderer, pictures_per_task).drop(
        "checkpoint_name"
    )


def generate_all_combinations(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    columns: int = 5,
    num_steps: int = defaults.MATRIX_INFERENCE_STEPS,
    guidance: float = defaults.GUIDANCE_SCALE,
    renderer: Renderer | None = None,
    pictures_per_task: int = IMAGES_PER_TASK,
    output: str | None = None,
) -> DataFrame:
    """Render each workspace's subject, style and setting combinations, padding the last row with blank cells."""
    cells = grids.build_combination_cells(
        read_table(spark, data_dir, "prompt_entries"), columns, num_steps, guidance
    )
    folder = OutputFolder(spark, output, "generate_all_combinations")
    return _generate_images(cells, folder, renderer, pictures_per_task).drop(
        "checkpoint_name", "sheet_name"
    )


def generate_listed_prompts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    columns: int = 2,
    num_steps: int = defaults.LIST_INFERENCE_STEPS,
    guidance: float = defaults.GUIDANCE_SCALE,
    renderer: Renderer | None = None,
    pictures_per_task: int = IMAGES_PER_TASK,
    output: str | None = None,
) -> DataFrame:
    """Render each workspace's full prompts once in list order, padding the last row with blank cells."""
    prompts = read_prompts(spark, data_dir)
    cells = grids.build_prompt_list_cells(prompts, columns, num_steps, guidance)
    folder = OutputFolder(spark, output, "generate_listed_prompts")
    return _generate_images(cells, folder, renderer, pictures_per_task).drop(
        "checkpoint_name", "sheet_name"
    )


def generate_parameter_grids(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_step: int = defaults.MAX_STEPS,
    step_counts: Sequence[int] = defaults.GRID_INFERENCE_STEPS,
    guidance_scales: Sequence[float] = defaults.GRID_GUIDANCE_SCALES,
    renderer: Renderer | None = None,
    pictures_per_task: int = IMAGES_PER_TASK,
    output: str | None = None,
) -> DataFrame:
    """Render every prompt at each step count and guidance scale, into its workspace's next run folder.

    Appends one tiled image per prompt to ``sheets``, keeping those from earlier runs. Workspaces
    missing the checkpoint are skipped and listed in ``skipped_workspaces``.
    """
    folder = OutputFolder(spark, output, "generate_parameter_grids")
    run_folders = folders.compute_next_run_folders(
        read_table(spark, data_dir, "folder_entries"), [checkpoint_step]
    )
    prompts = _read_renderable_prompts(spark, data_dir, [checkpoint_step], folder)
    prompts_with_folder = lookup(
        prompts, run_folders.select("workspace_id", "folder_name"), ["workspace_id"]
    )
    cells = grids.build_parameter_cells(
        prompts_with_folder, checkpoint_step, step_counts, guidance_scales
    )
    rendered = _generate_images(cells, folder, renderer, pictures_per_task)

    sheets_table = folder.table("sheets")
    key_columns = [*SHEET_KEY, "sheet_path", "entry_id", "prompt", "axes"]
    axes = f"steps={list(step_counts)} guidance={list(guidance_scales)}"
    tiles = _join_rendered_images(
        sheets_table.missing(
            folder.table("layout").read().withColumn("axes", F.lit(axes)), key_columns
        ),
        folder,
    )
    sheets_table.append(
        compose_sheets(
            tiles, key_columns, len(set(step_counts)), len(set(guidance_scales))
        )
    )
    return rendered.drop("checkpoint_name", "sheet_name", "file_name")


def generate_checkpoint_evolution(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_steps: Sequence[int] = defaults.CHECKPOINT_STEPS,
    num_steps: int = defaults.EVOLUTION_INFERENCE_STEPS,
    guidance: float = defaults.GUIDANCE_SCALE,
    renderer: Renderer | None = None,
    pictures_per_task: int = IMAGES_PER_TASK,
    output: str | None = None,
) -> DataFrame:
    """Render every prompt with each checkpoint, to show how the output changes over training.

    Workspaces missing any of the checkpoints are skipped and listed in ``skipped_workspaces``.
    """
    folder = OutputFolder(spark, output, "generate_checkpoint_evolution")
    prompts = _read_renderable_prompts(spark, data_dir, checkpoint_steps, folder)
    cells = grids.build_evolution_cells(prompts, checkpoint_steps, num_steps, guidance)
    return _generate_images(cells, folder, renderer, pictures_per_task).drop(
        "sheet_name", "file_name"
    )


def export_generated_files(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    page_size: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Export a generation job's images as PNG files, and each sheet as a tiled PNG and a labeled SVG.

    ``data_dir`` is that job's output folder. Sheets with more than ``page_size`` rows or columns are
    paginated across multiple files. Writes and returns the ``manifest``, with paths relative to
    ``<output>/files``.
    """
    source_folder = OutputFolder(spark, str(data_dir))
    folder = OutputFolder(spark, output, "export_generated_files")
    layout = source_folder.table("layout").read()
    images = _join_rendered_images(layout, source_folder)
    image_file_name = sanitize_png_name("file_name")
    sheets = compose_sheets(images, SHEET_KEY, page_size, page_size, trim=True).filter(
        F.col("tiles") > 0
    )
    figures = draw_grids(layout, SHEET_KEY, image_file_name, page_size)
    page_prefix = F.when(
        F.col("page_row") + F.col("page_col") > 0,
        F.format_string("page_%d_%d", "page_row", "page_col"),
    )
    sheet_file_name = sanitize_png_name(F.concat_ws("_", page_prefix, "sheet_name"))
    files = (
        _to_file_rows(images, "picture", image_file_name, "image")
        .union(_to_file_rows(sheets, "sheet", sheet_file_name, "image"))
        .union(
            _to_file_rows(
                figures, "figure", F.concat(sheet_file_name, F.lit(".svg")), "svg"
            )
        )
    )
    return write_files(files, folder, "content")


def _to_file_rows(
    df: DataFrame, kind: str, file_name: Column, content_column: str
) -> DataFrame:
    path = F.format_string("workspace_%d/%s/%s", "workspace_id", "folder", file_name)
    return df.select(
        "workspace_id",
        F.lit(kind).alias("kind"),
        path.alias("path"),
        F.col(content_column).alias("content"),
    )


def _join_rendered_images(cells: DataFrame, folder: OutputFolder) -> DataFrame:
    """Join cells to their rendered images to produce tiles, dropping blank cells."""
    images = folder.table("pictures").read().select("picture_key", "image")
    return cells.join(images, "picture_key").withColumn("tile_id", F.col("file_name"))


def _read_renderable_prompts(
    spark: SparkSession,
    data_dir: DataDir,
    checkpoint_steps: Sequence[int],
    folder: OutputFolder,
) -> DataFrame:
    """Return the full prompts of workspaces that have every checkpoint; write the rest to ``skipped_workspaces``."""
    workspaces = folders.find_missing_checkpoints(
        read_listing(spark, data_dir), checkpoint_steps
    )
    has_all_checkpoints = F.size("missing") == 0
    skipped_table = folder.table("skipped_workspaces")
    if num_skipped := skipped_table.replace(
        workspaces.filter(~has_all_checkpoints)
    ).count():
        log.warning(
            "%d workspaces lack a checkpoint; see %s", num_skipped, skipped_table.path
        )
    prompts = read_prompts(spark, data_dir)
    return lookup(
        prompts,
        workspaces.filter(has_all_checkpoints).select("workspace_id"),
        ["workspace_id"],
        "inner",
    )


def _generate_images(
    cells: DataFrame,
    folder: OutputFolder,
    renderer: Renderer | None,
    pictures_per_task: int,
) -> DataFrame:
    """Write the layout, render any missing images, and return the cells with their ``image_bytes``."""
    layout = folder.table("layout").replace(with_picture_key(cells))
    images_table = folder.table("pictures")
    render_missing(
        layout, images_table, renderer or stand_ins.swatch_renderer(), pictures_per_task
    )
    image_sizes = images_table.read().select("picture_key", "image_bytes")
    return layout.join(image_sizes, "picture_key", "left").drop("picture_key", "folder")
