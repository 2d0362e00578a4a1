"""Read CSV files as rows of ``file_name`` and ``body``, splitting large files into chunks.

Records may span lines, so Spark's CSV reader would assign each whole file to a single task. This module
uses the text source to split files at line boundaries instead. For each span of lines, it computes the
ending quote state for both possible starting states. Chaining these transitions locates the record
boundaries, and the file's header is prepended to each chunk so it can be parsed as a standalone file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnery.functions import csv_records
from limnery.runtime import storage
from limnery.runtime.session import MEGABYTE, estimate_task_count
from limnery.runtime.store import stage
from limnery.runtime.tasks import hash_repartition
from limnery.sources.listings import list_source_files, decode_file_uri

_LINES_PER_SPAN = 10_000
_BYTES_PER_TASK = 64 * MEGABYTE
_LARGE_BODY_BYTES = MEGABYTE
_RECORDS_PER_CHUNK = 2_000


def read_csv_files(
    spark: SparkSession, path: str, lines_per_span: int = _LINES_PER_SPAN
) -> DataFrame:
    """Read UTF-8 CSV files from a file path, folder or glob pattern. Files with no records have a null body.

    Records are never split, regardless of length. An unclosed quote extends its record to the end of the file.
    """
    storage.require_path_exists(spark, path, "CSV input")
    lines_df = spark.read.text(path, lineSep="\n")
    chunks_df = stage(
        _reassemble_records(_group_lines_into_spans(lines_df, lines_per_span)).filter(
            ~csv_records.is_blank("body")
        )
    )
    first_records_df = chunks_df.select(
        "file_name", "piece", csv_records.extract_first_record("body").alias("header")
    )
    header = F.min_by("header", "piece").alias("header")
    headers_df = first_records_df.groupBy("file_name").agg(
        F.min("piece").alias("first"), header
    )
    body = F.when(F.col("piece") == F.col("first"), F.col("body")).otherwise(
        F.concat("header", F.lit("\r\n"), "body")
    )
    # Stage both sides of the join so Spark can distribute the chunks of one huge file across many tasks.
    files_df = stage(list_source_files(lines_df).join(headers_df, "file_name", "left"))
    return (
        files_df.join(chunks_df, "file_name")
        .select("file_name", body.alias("body"))
        .union(
            files_df.filter(F.col("first").isNull()).select("file_name", F.lit(None))
        )
    )


def split_large_bodies(
    files_df: DataFrame,
    threshold_bytes: int = _LARGE_BODY_BYTES,
    records_per_chunk: int = _RECORDS_PER_CHUNK,
) -> DataFrame:
    """Split large CSV bodies already loaded in a DataFrame into chunks that can be processed in parallel."""
    is_large = F.nvl(F.octet_length("body"), F.lit(0)) > threshold_bytes
    split_df = files_df.filter(is_large).select(
        "file_name", csv_records.pieces("body", records_per_chunk).alias("pieces")
    )
    chunks_df = split_df.select(
        "file_name",
        F.col("pieces")[0].alias("header"),
        F.posexplode_outer(F.slice("pieces", 2, F.size("pieces"))).alias(
            "number", "run"
        ),
    )
    repartitioned_df = hash_repartition(
        chunks_df, estimate_task_count(files_df, _BYTES_PER_TASK), "file_name", "number"
    )
    return files_df.filter(~is_large).unionByName(
        repartitioned_df.select(
            "file_name", F.concat_ws("", "header", "run").alias("body")
        )
    )


def _group_lines_into_spans(lines_df: DataFrame, size: int) -> DataFrame:
    """Concatenate up to ``size`` consecutive lines into ``text``, with ``span`` as the sort key within the file.

    ``opens`` flags a span that ends inside quotes when it starts outside them, and ``stays_open`` one that
    ends inside quotes when it starts inside them. For a span that starts inside quotes, the first ``closing``
    characters complete an earlier record; null means the whole span belongs to that record.
    """
    numbered_df = lines_df.select(
        decode_file_uri(F.col("_metadata.file_path")).alias("file_name"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("number"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    span = F.struct(
        "file_block_start", F.expr(f"number DIV {size}").alias("part")
    ).alias("span")
    span_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "line")))["line"], ""
    )
    spans_df = numbered_df.groupBy("file_name", "file_size", span).agg(
        F.make_valid_utf8(span_text).alias("text"),
        F.sum(F.octet_length("line")).alias("bytes"),
    )
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    quote_state_columns = {
        "opens": csv_records.ends_inside_quotes(F.col("text")).cast("int"),
        "stays_open": csv_records.ends_inside_quotes(quote_prefixed_text).cast("int"),
        "closing": F.nullif(
            F.length(csv_records.extract_first_line(quote_prefixed_text)) - 1, F.lit(-1)
        ),
    }
    return stage(spans_df.withColumns(quote_state_columns))


def _reassemble_records(spans_df: DataFrame) -> DataFrame:
    """Return one chunk per ``piece``, whose ``body`` holds the complete records that begin in that span.

    The window functions process only one small metadata row per span. A span that ends in the same quote
    state from either starting state resets the state; any other span preserves or toggles it.
    """
    file_window = Window.partitionBy("file_name")
    span_window = file_window.orderBy("span")
    resets_state = F.col("opens") == F.col("stays_open")
    toggle_count = F.sum(F.when(resets_state, 0).otherwise(F.col("opens"))).over(
        span_window
    )
    reset_offset = F.last(
        F.when(resets_state, F.col("opens") + F.col("flips")), ignorenulls=True
    ).over(span_window)
    starts_in_quotes = (
        F.lag((F.nvl("settled", F.lit(0)) + F.col("flips")) % 2, 1, 0).over(span_window)
        == 1
    )
    last_start_span = F.last(
        F.when(F.col("owed").isNotNull(), F.col("span")), ignorenulls=True
    )
    # Detect an extra final newline: one was appended to every line, and the text source skips a 3-byte BOM.
    has_extra_newline = (F.sum("bytes").over(file_window) - F.col("file_size")).isin(
        1, 1 - 3
    )
    states_df = (
        spans_df.drop("text")
        .withColumn("flips", toggle_count)
        .withColumn("settled", reset_offset)
        .withColumn("owed", F.when(starts_in_quotes, F.col("closing")).otherwise(0))
        .withColumn(
            "owed_to",
            last_start_span.over(
                span_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "excess",
            (has_extra_newline & F.lead("span").over(span_window).isNull()).cast("int"),
        )
    )
    texts_df = spans_df.select("file_name", "span", "text").join(
        states_df, ["file_name", "span"]
    )
    text = F.left("text", F.length("text") - F.col("excess"))
    continuation_length = F.nvl("owed", F.length("text"))
    segments = (
        ("owed_to", F.left(text, continuation_length)),
        ("span", F.substr(text, continuation_length + 1)),
    )
    exploded_parts = F.inline(
        F.array(
            *(
                F.struct(F.col(key).alias("piece"), part.alias("part"))
                for key, part in segments
            )
        )
    )
    parts_df = texts_df.select("file_name", "span", exploded_parts).filter(
        F.col("part") != ""
    )
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("span", "part")))["part"], ""
    )
    return parts_df.groupBy("file_name", "piece").agg(body.alias("body"))
