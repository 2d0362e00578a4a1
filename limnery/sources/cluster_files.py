"""Read and write cluster files, the CSV exchange format for clusterings: image id, caption and cluster id."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnery.functions import csv_records
from limnery.functions.status import BAD_RECORD, OK, status_from_check
from limnery.runtime import storage
from limnery.runtime.store import OutputFolder, commit_writer
from limnery.sources.tables import SCHEMAS

# Accepted id column names in priority order, and the placeholder value for a column missing from a file.
ID_COLUMNS = ("imgid", "image_id")
MISSING_ID_PLACEHOLDER = "N/A"

_TARGET_FIELDS = ("image_ref", "caption", "cluster_id")

# CSV dialect: header row, quotes escaped by doubling, LF line endings, and no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit the file size, because most readers cannot split CSV files with multiline records.
_RECORDS_PER_FILE = 1_000_000


def write_cluster_csv(df: DataFrame, folder: OutputFolder) -> str:
    """Replace the contents of ``clusters_csv`` with fully quoted CSV files and return its path.

    External tools read this folder, so the files are written to a staging folder and moved into place
    together. Any previous export is archived under ``_earlier``.
    """
    run_id = uuid.uuid4().hex[:12]
    staging_path = folder.path(f"_drafts/{run_id}")
    target_path = folder.path("clusters_csv")
    writer = commit_writer(df.select("image_id", "caption", "cluster_id"))
    writer.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(staging_path)
    if storage.exists(folder.spark, target_path):
        storage.move(
            folder.spark, target_path, folder.path(f"_earlier/{run_id}/clusters_csv")
        )
    storage.move(folder.spark, staging_path, target_path)
    return target_path


def read_cluster_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_cluster_csv`` with its declared schema. Empty captions become null."""
    reader = spark.read.schema(SCHEMAS["cluster_rows"])
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(folder)


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse records from cluster files of any origin, using each file's own header.

    A valid record has closed quotes, as many fields as the header and a ``cluster_id`` of up to 18
    digits. It gets ``image_ref``, ``caption`` and ``cluster_id``; an invalid one keeps its raw ``record`` text.
    """
    is_valid = F.col("status") == OK

    def get_text_field(name: str) -> Column:
        return F.when(
            is_valid,
            F.when(F.col(f"{name}_at") >= 0, F.col(name)).otherwise(
                MISSING_ID_PLACEHOLDER
            ),
        ).alias(name)

    records_df = _explode_records(files_df).filter(F.col("record_no") > 0)
    return records_df.select(
        "file_name",
        get_text_field("image_ref"),
        get_text_field("caption"),
        F.when(is_valid, F.col("cluster_id").try_cast("long")).alias("cluster_id"),
        F.when(~is_valid, F.col("record")).alias("record"),
        "id_column",
        "status",
    )


def build_file_report(files_df: DataFrame) -> DataFrame:
    """Return each file's load status, id column, and counts of valid and invalid records."""
    is_data = F.col("record_no") > 0
    is_valid = F.col("status") == OK
    return (
        _explode_records(files_df)
        .groupBy("file_name", "file_status", "id_column")
        .agg(
            F.count_if(is_data & is_valid).alias("good_records"),
            F.count_if(is_data & ~is_valid).alias("bad_records"),
        )
        .withColumnRenamed("file_status", "status")
    )


def _with_header_info(files_df: DataFrame) -> DataFrame:
    """Add header metadata for each file: status, id column, field count (``width``) and target field positions."""
    header = F.col("header")
    header_names = F.transform(
        csv_records.fields(csv_records.extract_first_record("body")),
        csv_records.unquoted,
    )
    id_column = F.coalesce(
        *(F.when(F.array_contains(header, name), name) for name in ID_COLUMNS)
    )
    status = F.when(header.isNull(), "unreadable").when(
        F.array_contains(header, "cluster_id"), OK
    )
    field_mapping = zip(_TARGET_FIELDS, (id_column, "caption", "cluster_id"))
    return files_df.withColumn("header", header_names).select(
        "file_name",
        "body",
        status.otherwise("no_cluster_column").alias("file_status"),
        id_column.alias("id_column"),
        F.size(header).alias("width"),
        *(
            (F.array_position(header, source) - 1).cast("int").alias(f"{name}_at")
            for name, source in field_mapping
        ),
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode files into records with target fields and status. The header is record 0; empty files give a null row."""
    indexed_records = F.posexplode_outer(csv_records.records("body")).alias(
        "record_no", "record"
    )
    target_columns = {
        name: csv_records.unquoted(F.get("fields", f"{name}_at"))
        for name in _TARGET_FIELDS
    }
    is_valid = (
        (F.size("fields") == F.col("width"))
        & csv_records.is_complete_record("record", "fields")
        & F.col("cluster_id").rlike(r"\A[0-9]{1,18}\z")
    )
    return (
        _with_header_info(files_df)
        .select("*", indexed_records)
        .withColumn("fields", csv_records.fields("record"))
        .withColumns(target_columns)
        .withColumn("status", status_from_check(is_valid, BAD_RECORD))
    )
