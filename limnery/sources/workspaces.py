"""Readers for workspace prompt lists and folder listings. A workspace is one user's output root."""

from collections.abc import Mapping, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.functions.names import GRIDS_FOLDER, MODEL_FOLDER
from limnery.runtime.files import resolve_filesystem
from limnery.runtime.tasks import map_rows, spread
from limnery.sources.tables import SCHEMAS, DataDir, read_table


def read_prompts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the non-null entries of kind ``prompt`` as ``entry_id``, ``workspace_id`` and ``prompt``."""
    entries_df = read_table(spark, data_dir, "prompt_entries")
    prompts_df = entries_df.filter(
        (F.col("kind") == "prompt") & F.col("phrase").isNotNull()
    )
    return prompts_df.select(
        "entry_id", "workspace_id", F.col("phrase").alias("prompt")
    )


def read_listing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the folder listing, adding null-named rows so that workspaces with only prompt lists are included."""
    prompt_workspaces_df = read_table(spark, data_dir, "prompt_entries").select(
        "workspace_id"
    )
    return read_table(spark, data_dir, "folder_entries").unionByName(
        prompt_workspaces_df, allowMissingColumns=True
    )


def create_prompt_entries(
    spark: SparkSession,
    phrases_by_kind: Mapping[str, Sequence[str]],
    workspace_id: int = 0,
) -> DataFrame:
    """Create an ad hoc ``prompt_entries`` table from phrases keyed by kind (prompt, subject, style, setting)."""
    entries = [
        (workspace_id, kind, phrase)
        for kind, phrases in phrases_by_kind.items()
        for phrase in phrases
    ]
    return spark.createDataFrame(
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
        SCHEMAS["prompt_entries"],
    )


def list_folders(workspaces_df: DataFrame) -> DataFrame:
    """Build a ``folder_entries`` table by listing the model and grid folders under each workspace ``root`` in parallel."""

    def list_entries(location: str) -> dict:
        file_system, path = resolve_filesystem(location)
        file_infos = file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        return {"names": [entry.base_name for entry in file_infos]}

    folder = F.explode(F.array(F.lit(MODEL_FOLDER), F.lit(GRIDS_FOLDER)))
    folders_df = workspaces_df.withColumn("folder", folder).withColumn(
        "location", F.concat_ws("/", "root", "folder")
    )
    listing_df = map_rows(
        spread(folders_df, "location"),
        ["location"],
        "names ARRAY<STRING>",
        list_entries,
    )
    return listing_df.select(
        "workspace_id", "folder", F.explode("names").alias("entry_name")
    )
