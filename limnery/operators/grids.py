"""Expand each workspace's prompt lists into the grid cells of its sheets.

Each builder returns one row per cell, with its location (``workspace_id``, ``folder``, ``sheet_name``,
``row_idx``, ``col_idx``) and its render settings (``file_name``, ``checkpoint_name``, ``prompt``,
``num_steps``, ``guidance``).

Phrases can be heavily skewed toward one workspace. Lists are therefore indexed with a global sort
instead of a per-workspace window, and Cartesian products avoid a per-workspace cross join:
cell indices are generated in evenly distributed chunks, and each cell looks up its phrases.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.functions import names
from limnery.functions.arrays import constant_array
from limnery.functions.text import slug
from limnery.operators.joins import lookup
from limnery.operators.ordering import with_sorted_position
from limnery.runtime.session import MEGABYTE, estimate_task_count

PROMPT_PARTS = ("subject", "style", "setting")

_CELLS_PER_CHUNK = 10_000
_LIST_BYTES_PER_TASK = 8 * MEGABYTE


def build_matrix_cells(
    entries: DataFrame, num_steps: int, guidance: float
) -> DataFrame:
    """Build a grid of subjects (rows) by settings (columns), using the workspace's first style."""
    cells = _enumerate_combinations(entries, varied=("subject", "setting")).withColumns(
        {
            "row_idx": F.col("subject_no").cast("int"),
            "col_idx": F.col("setting_no").cast("int"),
        }
    )
    style_tag = names.format_style_tag("style")
    return cells.select(
        "workspace_id",
        "row_idx",
        "col_idx",
        "prompt",
        *_setting_columns(num_steps, guidance),
        F.format_string(
            names.MATRIX_FILE_FORMAT, "row_idx", "col_idx", style_tag
        ).alias("file_name"),
        F.format_string(names.MATRIX_PLOT_FORMAT, style_tag).alias("sheet_name"),
        *_axis_captions(F.col("subject"), F.col("setting")),
        F.lit(names.FINAL_MODEL).alias("checkpoint_name"),
        F.lit(names.IMAGES_FOLDER).alias("folder"),
    )


def build_combination_cells(
    entries: DataFrame, columns: int, num_steps: int, guidance: float
) -> DataFrame:
    """Build a cell per subject, style and setting combination, ``columns`` per row, with setting varying fastest."""
    prompts = _enumerate_combinations(entries, varied=PROMPT_PARTS)
    return _layout_row_major(
        prompts,
        columns,
        names.COMBINATION_FILE_FORMAT,
        names.COMBINATION_PLOT_FILE,
        num_steps,
        guidance,
    )


def build_prompt_list_cells(
    prompts: DataFrame, columns: int, num_steps: int, guidance: float
) -> DataFrame:
    """Build a cell per full prompt, in list order, ``columns`` per row."""
    return _layout_row_major(
        _with_cell_index(prompts),
        columns,
        names.PROMPT_LIST_FILE_FORMAT,
        names.PROMPT_LIST_PLOT_FILE,
        num_steps,
        guidance,
    )


def build_evolution_cells(
    prompts: DataFrame, checkpoint_steps: Sequence[int], num_steps: int, guidance: float
) -> DataFrame:
    """Build a grid of checkpoints (rows) by the workspace's full prompts (columns)."""
    cells = _with_cell_index(prompts).select(
        "*",
        F.col("cell").alias("col_idx"),
        _explode_axis(checkpoint_steps, "long").alias("row_idx", "checkpoint_step"),
    )
    checkpoint = names.checkpoint_name("checkpoint_step")
    return cells.select(
        "entry_id",
        "checkpoint_step",
        "workspace_id",
        checkpoint.alias("checkpoint_name"),
        "row_idx",
        "col_idx",
        "prompt",
        *_setting_columns(num_steps, guidance),
        *_axis_captions(F.format_string("step %d", "checkpoint_step"), F.col("prompt")),
        F.format_string("entry_%d_%s.png", "entry_id", checkpoint).alias("file_name"),
        F.lit(names.EVOLUTION_PLOT_FILE).alias("sheet_name"),
        F.lit(names.EVOLUTION_FOLDER).alias("folder"),
    )


def build_parameter_cells(
    prompts: DataFrame,
    checkpoint_step: int,
    step_counts: Sequence[int],
    guidance_scales: Sequence[float],
) -> DataFrame:
    """Build one sheet per prompt, in its ``folder_name``, of step counts (rows) by guidance scales (columns).

    ``sheet_path`` is derived from the prompt's slug and may not be unique. ``sheet_name`` and
    ``file_name`` also include the entry id, so sheets never overwrite each other.
    """
    cells = (
        prompts.withColumn("slug", slug("prompt"))
        .select("*", _explode_axis(step_counts, "int").alias("row_idx", "num_steps"))
        .select(
            "*", _explode_axis(guidance_scales, "double").alias("col_idx", "guidance")
        )
    )
    return cells.select(
        "entry_id",
        "row_idx",
        "col_idx",
        "workspace_id",
        "prompt",
        "num_steps",
        "guidance",
        F.format_string("%s/%s.png", "folder_name", "slug").alias("sheet_path"),
        *_axis_captions(steps_caption(), F.format_string("g=%s", "guidance")),
        F.format_string("entry_%d_%s.png", "entry_id", "slug").alias("sheet_name"),
        F.format_string(
            "tile_%d_steps%d_g%s.png", "entry_id", "num_steps", "guidance"
        ).alias("file_name"),
        F.concat_ws("/", F.lit(names.GRIDS_FOLDER), "folder_name").alias("folder"),
        F.lit(names.CHECKPOINT_FORMAT % checkpoint_step).alias("checkpoint_name"),
    )


def steps_caption() -> Column:
    """Return the row caption for a parameter grid."""
    return F.format_string("steps=%d", "num_steps")


def _explode_axis(values: Sequence[float], element_type: str) -> Column:
    return F.posexplode(constant_array(dict.fromkeys(values), element_type))


def _setting_columns(num_steps: int, guidance: float) -> list[Column]:
    return [
        F.lit(num_steps).alias("num_steps"),
        F.lit(float(guidance)).alias("guidance"),
    ]


def _axis_captions(row_label: Column, col_title: Column) -> list[Column]:
    """Return ``row_label``, set only in the first column, and ``col_title``, set only in the first row."""
    return [
        F.when(F.col("col_idx") == 0, row_label).alias("row_label"),
        F.when(F.col("row_idx") == 0, col_title).alias("col_title"),
    ]


def _with_cell_index(prompts: DataFrame) -> DataFrame:
    """Add each prompt's zero-based ``cell`` index within its workspace and the workspace's number of ``cells``."""
    ranked = with_sorted_position(prompts, "workspace_id", "entry_id")
    workspace_ranges = ranked.groupBy("workspace_id").agg(
        F.min("position").alias("first"), F.count("*").alias("cells")
    )
    return lookup(ranked, workspace_ranges, ["workspace_id"]).withColumn(
        "cell", F.col("position") - F.col("first")
    )


def _enumerate_combinations(entries: DataFrame, varied: Sequence[str]) -> DataFrame:
    """Enumerate the Cartesian product of the ``varied`` prompt parts, fixing other parts at their first phrase."""
    part_entries = entries.filter(
        F.col("kind").isin(*PROMPT_PARTS) & F.col("phrase").isNotNull()
    )
    phrases = with_sorted_position(part_entries, "workspace_id", "kind", "entry_id")

    # After sorting, each list occupies a contiguous range of positions, defined by its start and length.
    range_aggs = []
    for part in PROMPT_PARTS:
        position = F.when(F.col("kind") == part, F.col("position"))
        length = F.count(position) if part in varied else F.lit(1)
        range_aggs += [
            F.min(position).alias(f"{part}_start"),
            length.alias(f"{part}_length"),
        ]
    list_ranges = phrases.groupBy("workspace_id").agg(*range_aggs).dropna()
    lengths = [F.col(f"{part}_length") for part in PROMPT_PARTS]
    cells = cell_indices = _explode_cells(
        list_ranges.withColumn("cells", functools.reduce(operator.mul, lengths))
    )

    quotient = F.col("cell")
    for part, length in zip(reversed(PROMPT_PARTS), reversed(lengths)):
        index_cols = {
            f"{part}_no": quotient % length,
            "position": F.col(f"{part}_start") + quotient % length,
        }
        phrase_lookup = phrases.select("position", F.col("phrase").alias(part))
        cells = lookup(
            cells.withColumns(index_cols),
            phrase_lookup,
            ["position"],
            counted=cell_indices.withColumns(index_cols),
        )
        quotient = F.call_function("div", quotient, length.cast("long"))
    return cells.withColumn("prompt", F.concat_ws(" ", *PROMPT_PARTS))


def _explode_cells(workspaces: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cell`` in ``[0, cells)``, repartitioning by chunk to avoid skew."""
    last_cell = F.col("cells") - 1
    chunks = workspaces.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_cell, F.lit(_CELLS_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        estimate_task_count(workspaces, _LIST_BYTES_PER_TASK), "workspace_id", "chunk"
    )
    return repartitioned.withColumn(
        "cell",
        F.explode(
            F.sequence(
                "chunk", F.least(F.col("chunk") + _CELLS_PER_CHUNK - 1, last_cell)
            )
        ),
    )


def _layout_row_major(
    prompts: DataFrame,
    columns: int,
    file_format: str,
    sheet_name: str,
    num_steps: int,
    guidance: float,
) -> DataFrame:
    """Lay out prompts in row-major order, padding the last row with blank cells."""
    require_positive(columns=columns)
    cell, num_cells = F.col("cell"), F.col("cells")
    padding = F.when(
        cell == num_cells - 1, F.pmod(-num_cells, F.lit(columns))
    ).otherwise(0)
    render_cols = {
        "prompt": F.col("prompt"),
        "num_steps": F.lit(num_steps),
        "guidance": F.lit(float(guidance)),
        "file_name": F.format_string(file_format, cell),
        "checkpoint_name": F.lit(names.FINAL_MODEL),
    }
    return prompts.withColumn(
        "cell", F.explode(F.sequence(cell, cell + padding))
    ).select(
        "workspace_id",
        "cell",
        F.expr(f"cell DIV {columns}").alias("row_idx"),
        (cell % columns).cast("int").alias("col_idx"),
        *(
            F.when(cell < num_cells, value).alias(name)
            for name, value in render_cols.items()
        ),
        F.lit(sheet_name).alias("sheet_name"),
        F.lit(names.IMAGES_FOLDER).alias("folder"),
    )
