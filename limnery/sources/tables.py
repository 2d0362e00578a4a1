"""Declared schemas and readers for the tables in a project directory.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from limnery.errors import InputError, SchemaMismatchError
from limnery.functions.status import filter_valid_rows
from limnery.runtime import storage
from limnery.runtime.session import MEGABYTE, task_slots
from limnery.runtime.store import StoredTable

SCHEMAS = {
    "caption_records": (
        "caption_id BIGINT, image_id BIGINT, image BINARY, "
        "sentences STRUCT<raw: STRING, tokens: ARRAY<STRING>, token_ids: ARRAY<BIGINT>>, split STRING"
    ),
    "caption_lists": (
        "caption_id BIGINT, image_id BIGINT, image BINARY, sentences_raw ARRAY<STRING>, split STRING"
    ),
    "caption_vectors": "caption_id BIGINT, embedding ARRAY<FLOAT>",
    "cluster_rows": "image_id BIGINT, caption STRING, cluster_id BIGINT",
    "cluster_exports": "file_name STRING, body STRING",
    "cluster_labels": "cluster_id BIGINT, label STRING",
    "cluster_centers": "cluster_id BIGINT, center ARRAY<DOUBLE>",
    "image_latents": "image_id BIGINT, latent_mean ARRAY<FLOAT>, latent_logvar ARRAY<FLOAT>",
    "denoiser_outputs": (
        "output_id BIGINT, run_id BIGINT, step BIGINT, caption_id BIGINT, timestep INT, "
        "noise ARRAY<FLOAT>, prediction ARRAY<FLOAT>, logged_at TIMESTAMP"
    ),
    "prompt_entries": "entry_id BIGINT, workspace_id BIGINT, kind STRING, phrase STRING",
    "folder_entries": "workspace_id BIGINT, folder STRING, entry_name STRING",
    "render_results": (
        "render_id BIGINT, entry_id BIGINT, checkpoint_step BIGINT, num_steps INT, guidance DOUBLE, "
        "finished_at TIMESTAMP, image BINARY"
    ),
}

_STREAM_BYTES_PER_SLOT = 1024 * MEGABYTE


@dataclass(frozen=True)
class Project:
    """A project directory with per-table source overrides.

    An override is a DataFrame, a Parquet path or a table stored by an earlier job. For example,
    ``Project(folder, {"cluster_centers": f"{fit_output}/centers"})`` makes every job use a newly fitted model.
    """

    folder: str
    tables: Mapping[str, str | DataFrame]

    def __str__(self) -> str:
        return str(self.folder)


DataDir = str | Project


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    source = _get_table_override(data_dir, name)
    if source is None:
        return spark.read.schema(SCHEMAS[name]).parquet(_get_table_path(data_dir, name))
    df = _read_with_stored_schema(spark, source)
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := [column for column in schema.names if column not in df.columns]:
        raise SchemaMismatchError(
            f"the table given for {name} lacks {', '.join(missing)}"
        )
    return (filter_valid_rows(df) if "status" in df.columns else df).to(schema)


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise to a byte limit scaled to the cluster size.
    """
    # By default Spark ignores new files more than a week older than the latest one, which would skip backfills.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", task_slots(spark) * _STREAM_BYTES_PER_SLOT
        )
    path = _get_table_override(data_dir, name) or _get_table_path(data_dir, name)
    if isinstance(path, DataFrame) or StoredTable(spark, path).exists():
        raise InputError(
            f"a stream follows a folder that only grows, so {name} cannot be a DataFrame or stored table"
        )
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def validate_declared_columns(
    spark: SparkSession, data_dir: DataDir, name: str
) -> None:
    """Validate a table's first file against the declared schema, so missing columns are not silently read as null."""
    stored_types = get_stored_schema(spark, data_dir, name, every_file=False)
    for field in StructType.fromDDL(SCHEMAS[name]) if stored_types else []:
        expected = field.dataType.simpleString()
        actual = stored_types.get(field.name, "missing")
        if actual != expected:
            raise SchemaMismatchError(
                f"{name} has another layout: column {field.name} should be {expected} but is {actual}"
            )


def get_stored_schema(
    spark: SparkSession, data_dir: DataDir, name: str, every_file: bool
) -> dict[str, str]:
    """Return column types from the first Parquet footer, or merged from all footers; empty if there are no files."""
    path = _get_table_override(data_dir, name) or _get_table_path(data_dir, name)
    if isinstance(path, DataFrame):
        return {}
    try:
        return dict(spark.read.parquet(path, mergeSchema=every_file).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return {}
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatchError(
                f"the files of {name} disagree on the type of a column"
            ) from error
        raise


def _get_table_path(data_dir: DataDir, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _get_table_override(data_dir: DataDir, name: str) -> str | DataFrame | None:
    return data_dir.tables.get(name) if isinstance(data_dir, Project) else None


def _read_with_stored_schema(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    stored_table = StoredTable(spark, source)
    return stored_table.read() if stored_table.exists() else spark.read.parquet(source)
