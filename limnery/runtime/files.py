"""Read and write individual files in shared storage from Spark tasks."""

import hashlib
import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.runtime import storage
from limnery.runtime.store import OutputFolder
from limnery.runtime.tasks import BatchFunction, map_batches

_FILES_PER_BATCH = 256


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Spark-style location, which is not percent-encoded."""
    scheme, separator, rest = location.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), rest or location.removeprefix("file:")
    authority, _, path = rest.partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def read_bytes(location: str) -> bytes:
    """Read the entire contents of a file."""
    return _read_file(*resolve_filesystem(location))


def write_files(df: DataFrame, folder: OutputFolder, content_col: str) -> DataFrame:
    """Write each row's ``content_col`` to its unique ``path`` under ``files`` in the output folder.

    Writes and returns the ``manifest``, in which that column is replaced by the ``file_bytes`` and
    ``sha256`` of the written file. Each file is written to a temporary path and then moved, so ``files``
    never contains a partial file. An existing file with different content is replaced only if its checksum
    matches the previous manifest, and is backed up under ``_earlier``. Any other conflicting file fails the job.
    """
    location = storage.qualify_path(df.sparkSession, folder.root)

    def make_writer() -> BatchFunction:
        file_system, output_dir = resolve_filesystem(location)

        def write_batch(
            paths: pa.Array, contents: pa.Array, previous_checksums: pa.Array
        ) -> list[list]:
            target_paths = [
                _join_under_root(f"{output_dir}/files", path)
                for path in paths.to_pylist()
            ]
            for parent in {
                f"{output_dir}/_drafts",
                *map(posixpath.dirname, target_paths),
            }:
                file_system.create_dir(parent)
            files = zip(
                target_paths, contents.to_pylist(), previous_checksums.to_pylist()
            )
            written = [
                _ensure_file_content(file_system, output_dir, *file) for file in files
            ]
            return [
                [len(data) for data in written],
                [hashlib.sha256(data).hexdigest() for data in written],
            ]

        return write_batch

    manifest = folder.table("manifest")
    if manifest.exists():
        previous_df = manifest.read().select("path", F.col("sha256").alias("_listed"))
        df = df.join(previous_df, "path", "left").select(*df.columns, "_listed")
    else:
        df = df.withColumn("_listed", F.lit(None).cast("string"))
    input_df = df.withColumn("_target", F.col("path"))
    input_cols = ["_target", content_col, "_listed"]
    return manifest.replace(
        map_batches(
            input_df,
            input_cols,
            "file_bytes BIGINT, sha256 STRING",
            make_writer,
            _FILES_PER_BATCH,
        )
    )


def _ensure_file_content(
    file_system: fs.FileSystem,
    output_dir: str,
    target_path: str,
    content: bytes,
    previous_checksum: str | None,
) -> bytes:
    """Ensure that ``target_path`` contains ``content``, and return the bytes read back from it."""
    if file_system.get_file_info(target_path).is_file:
        existing_content = _read_file(file_system, target_path)
        if existing_content == content:
            return existing_content
        if hashlib.sha256(existing_content).hexdigest() != previous_checksum:
            raise FileExistsError(f"{target_path} already exists with other content")
        file_system.create_dir(f"{output_dir}/_earlier/{previous_checksum}")
        file_system.move(
            target_path,
            f"{output_dir}/_earlier/{previous_checksum}/{posixpath.basename(target_path)}",
        )
    temp_path = f"{output_dir}/_drafts/{uuid.uuid4().hex}"  # Two attempts of the same task may run concurrently.
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, target_path)
    return _read_file(file_system, target_path)


def _join_under_root(root: str, path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path inside the output folder")
    return f"{root}/{path}"


def _read_file(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return file.read()
