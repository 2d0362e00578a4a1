"""Naming conventions for checkpoints, run folders and rendered images in a workspace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workspace folders.
MODEL_FOLDER = "model"
IMAGES_FOLDER = "images"
GRIDS_FOLDER = "prompt_grids"
EVOLUTION_FOLDER = "evolution"

# Name formats. Numbers may be zero-padded but are never truncated.
CHECKPOINT_FORMAT = "unet_step_%06d"
FINAL_MODEL = "final"
RUN_FOLDER_FORMAT = "prompt_grids_%d_%d"
MATRIX_FILE_FORMAT = "matrix_subj%d_sett%d_%s.png"
MATRIX_PLOT_FORMAT = "prompt_matrix_%s_plot.png"
COMBINATION_FILE_FORMAT = "all_combo_%03d.png"
COMBINATION_PLOT_FILE = "all_combinations_plot.png"
PROMPT_LIST_FILE_FORMAT = "specific_%03d.png"
PROMPT_LIST_PLOT_FILE = "specific_prompts_plot.png"
EVOLUTION_PLOT_FILE = "evolution.png"

# Patterns for checkpoint and run folder names. Numbers are limited to 18 digits so they fit in a BIGINT.
_CHECKPOINT_PATTERN = r"\Aunet_step_([0-9]{6,18})\z"
_RUN_FOLDER_PATTERN = r"\Aprompt_grids_(0|[1-9][0-9]{0,17})_([0-9]{1,18})\z"

_STYLE_TAG_LENGTH = 15

# File systems commonly allow 255 bytes per name.
_MAX_NAME_LENGTH = 200


def checkpoint_name(step: Column | str) -> Column:
    """Return the name of the checkpoint saved after ``step``."""
    return F.format_string(CHECKPOINT_FORMAT, step)


def parse_checkpoint_step(name: Column | str) -> Column:
    """Parse the step from a checkpoint name, or return null if the name does not match."""
    return _extract_number(name, _CHECKPOINT_PATTERN, 1)


def format_run_folder_name(step: Column | str, run_number: Column | str) -> Column:
    """Return the folder name of a grid run, given its checkpoint step and run number."""
    return F.format_string(RUN_FOLDER_FORMAT, step, run_number)


def parse_run_folder_step(name: Column | str) -> Column:
    """Parse the checkpoint step from a run folder name, or return null if the name does not match."""
    return _extract_number(name, _RUN_FOLDER_PATTERN, 1)


def parse_run_number(name: Column | str) -> Column:
    """Parse the run number from a run folder name, or return null if the name does not match."""
    return _extract_number(name, _RUN_FOLDER_PATTERN, 2)


def format_style_tag(style: Column | str) -> Column:
    """Abbreviate a style for use in prompt matrix file names."""
    return F.translate(F.substring(style, 1, _STYLE_TAG_LENGTH), " ", "_")


def sanitize_png_name(name: Column | str) -> Column:
    """Make a ``.png`` name derived from user text safe for any file system. Distinct names stay distinct."""
    escaped = F.url_encode(name)
    truncated = F.concat(
        F.left(escaped, F.lit(_MAX_NAME_LENGTH)), F.md5(name), F.lit(".png")
    )
    return F.when(F.length(escaped) > _MAX_NAME_LENGTH, truncated).otherwise(escaped)


def _extract_number(name: Column | str, pattern: str, group: int) -> Column:
    return F.regexp_extract(name, pattern, group).try_cast("long")
