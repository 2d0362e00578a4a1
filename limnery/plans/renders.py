"""Jobs that process the images returned by external render workers."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.defaults import (
    CHECKPOINT_STEPS,
    EVOLUTION_INFERENCE_STEPS,
    GRID_GUIDANCE_SCALES,
    GRID_INFERENCE_STEPS,
    GUIDANCE_SCALE,
    MAX_STEPS,
)
from limnery.functions.arrays import constant_array
from limnery.operators import renders
from limnery.operators.grids import build_evolution_cells, steps_caption
from limnery.operators.joins import lookup
from limnery.operators.rendering import compose_sheets
from limnery.operators.renders import CELL_KEY, RenderSetting, build_settings_grid
from limnery.runtime.files import write_files
from limnery.runtime.store import OutputFolder
from limnery.runtime.tasks import spread
from limnery.sources.tables import DataDir, read_table
from limnery.sources.workspaces import read_prompts

log = logging.getLogger(__name__)

EVOLUTION_SETTINGS = build_settings_grid(
    CHECKPOINT_STEPS, [EVOLUTION_INFERENCE_STEPS], [GUIDANCE_SCALE]
)
GRID_SETTINGS = build_settings_grid(
    [MAX_STEPS], GRID_INFERENCE_STEPS, GRID_GUIDANCE_SCALES
)

_SHEET_SUMMARY_COLUMNS = ("tiles", "width", "height", "pixel_sha256")


def pending_renders(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    settings: Sequence[RenderSetting] | None = None,
    output: str | None = None,
) -> DataFrame:
    """List the renders still pending after an interruption. Writes ``jobs``.

    Each prompt needs one render per entry in ``settings``, which defaults to the evolution and parameter grid settings.
    """
    attempts_df = read_table(spark, data_dir, "render_results")
    pending_df = renders.find_pending_cells(
        read_prompts(spark, data_dir),
        attempts_df,
        settings or EVOLUTION_SETTINGS + GRID_SETTINGS,
    )
    jobs_df = pending_df.select(*CELL_KEY, "workspace_id", "prompt", "failed_attempts")
    return OutputFolder(spark, output, "pending_renders").table("jobs").replace(jobs_df)


def upsert_renders(
    spark: SparkSession, batches: Iterable[DataFrame], *, output: str | None = None
) -> DataFrame:
    """Upsert batches of render attempts into the keyed table ``current``, keeping the latest image per cell.

    The upsert is idempotent and independent of batch order.
    """
    table = OutputFolder(spark, output, "upsert_renders").keyed_table(
        "current", CELL_KEY
    )
    for batch_df in batches:
        renders.upsert_latest_renders(table, batch_df)
    return table.read().drop("image")


def export_render_files(
    spark: SparkSession, data_dir: DataDir, *, output: str | None = None
) -> DataFrame:
    """Export the latest renders of existing prompts as PNG files, with one folder per workspace.

    Writes and returns the ``manifest``, with paths relative to ``<output>/files``.
    """
    folder = OutputFolder(spark, output, "export_render_files")
    entries_df = read_table(spark, data_dir, "prompt_entries").select(
        "entry_id", "workspace_id"
    )
    latest_df = spread(
        renders.get_latest_renders(read_table(spark, data_dir, "render_results")),
        "render_id",
    )
    path = F.format_string(
        "workspace_%d/entry_%d_render_%d.png", "workspace_id", "entry_id", "render_id"
    )
    files_df = lookup(latest_df, entries_df, ["entry_id"], "inner").select(
        "render_id", "workspace_id", "entry_id", path.alias("path"), "image"
    )
    return write_files(files_df, folder, "image").withColumnRenamed(
        "file_bytes", "image_bytes"
    )


def checkpoint_comparison_table(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_steps: Sequence[int] = CHECKPOINT_STEPS,
    num_steps: int = EVOLUTION_INFERENCE_STEPS,
    guidance: float = GUIDANCE_SCALE,
) -> DataFrame:
    """Pivot the latest render ids to one row per prompt and one column per checkpoint, to track training progress."""
    settings_by_column = {
        f"step_{step}": RenderSetting(step, num_steps, guidance)
        for step in checkpoint_steps
    }
    render_ids_df = renders.pivot_latest_render_ids(
        read_table(spark, data_dir, "render_results"), settings_by_column
    )
    return read_prompts(spark, data_dir).join(render_ids_df, "entry_id", "left")


def parameter_grid_table(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_step: int = MAX_STEPS,
    step_counts: Sequence[int] = GRID_INFERENCE_STEPS,
    guidance_scales: Sequence[float] = GRID_GUIDANCE_SCALES,
) -> DataFrame:
    """Pivot each prompt's latest render ids to one row per step count and one column per guidance scale."""
    guidance_cols = {
        scale: f"g_{float(scale)}".replace(".", "_") for scale in guidance_scales
    }
    settings = build_settings_grid([checkpoint_step], step_counts, guidance_scales)
    settings_by_column = {
        f"{guidance_cols[setting.guidance]}_{setting.num_steps}": setting
        for setting in settings
    }
    render_ids_df = renders.pivot_latest_render_ids(
        read_table(spark, data_dir, "render_results"), settings_by_column
    )
    row_structs = [
        F.struct(
            F.lit(steps).alias("num_steps"),
            *(F.col(f"{name}_{steps}").alias(name) for name in guidance_cols.values()),
        )
        for steps in dict.fromkeys(step_counts)
    ]
    grid_df = (
        read_prompts(spark, data_dir)
        .join(render_ids_df, "entry_id", "left")
        .select("*", F.inline(F.array(*row_structs)))
    )
    return grid_df.select(
        "entry_id",
        "num_steps",
        "workspace_id",
        "prompt",
        steps_caption().alias("row_label"),
        *guidance_cols.values(),
    )


def compose_parameter_sheets(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_step: int = MAX_STEPS,
    step_counts: Sequence[int] = GRID_INFERENCE_STEPS,
    guidance_scales: Sequence[float] = GRID_GUIDANCE_SCALES,
    output: str | None = None,
) -> DataFrame:
    """Tile each prompt's latest renders into one image, with step counts as rows and guidance scales as columns.

    Writes ``sheets``, with the PNG file and the ids of any ``undecodable`` renders.
    """
    settings = build_settings_grid([checkpoint_step], step_counts, guidance_scales)
    tiles_df = renders.get_latest_renders(
        renders.filter_by_settings(
            read_table(spark, data_dir, "render_results"), settings
        )
    ).withColumns(
        {
            "row_idx": F.array_position(
                constant_array(step_counts, "int"), F.col("num_steps")
            )
            - 1,
            "col_idx": F.array_position(
                constant_array(guidance_scales, "double"), F.col("guidance")
            )
            - 1,
            "tile_id": F.col("render_id"),
        }
    )
    sheets_df = compose_sheets(
        tiles_df, ["entry_id"], len(step_counts), len(guidance_scales)
    )
    saved_df = _write_sheets(
        sheets_df, OutputFolder(spark, output, "compose_parameter_sheets")
    )
    return saved_df.select("entry_id", *_SHEET_SUMMARY_COLUMNS)


def compose_evolution_sheets(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    checkpoint_steps: Sequence[int] = CHECKPOINT_STEPS,
    num_steps: int = EVOLUTION_INFERENCE_STEPS,
    guidance: float = GUIDANCE_SCALE,
    prompts_per_page: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Tile each workspace's latest renders into an evolution sheet, with checkpoints as rows and prompts as columns.

    Long prompt lists are split into pages, numbered from 0. Writes ``sheets``, with the PNG file
    and the ids of any ``undecodable`` renders.
    """
    cells_df = build_evolution_cells(
        read_prompts(spark, data_dir), checkpoint_steps, num_steps, guidance
    )
    attempts_df = renders.filter_by_settings(
        read_table(spark, data_dir, "render_results"),
        build_settings_grid(checkpoint_steps, [num_steps], [guidance]),
    )
    tiles_df = (
        renders.get_latest_renders(attempts_df)
        .join(cells_df, list(CELL_KEY))
        .withColumnRenamed("render_id", "tile_id")
    )
    sheets_df = compose_sheets(
        tiles_df, ["workspace_id"], len(checkpoint_steps), prompts_per_page
    )
    saved_df = _write_sheets(
        sheets_df, OutputFolder(spark, output, "compose_evolution_sheets")
    )
    return saved_df.select(
        "workspace_id", F.col("page_col").alias("page"), *_SHEET_SUMMARY_COLUMNS
    )


def _write_sheets(sheets_df: DataFrame, folder: OutputFolder) -> DataFrame:
    table = folder.table("sheets")
    saved_df = table.replace(sheets_df)
    if undecodable_count := saved_df.select(F.explode("undecodable")).count():
        log.warning(
            "%d current renders do not decode; see %s", undecodable_count, table.path
        )
    return saved_df.filter(F.col("tiles") > 0)
