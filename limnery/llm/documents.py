"""Shared utilities for text operators: size-bounded batching, document ids and word span removal."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from limnery.llm.words import TokenizedTexts, is_run_start
from limnery.runtime.session import MEGABYTE

BatchAnnotator = Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]]

# Intermediate arrays use roughly 20 times the memory of the input text.
SLICE_BYTES = MEGABYTE


def clean_text(col_name: str = "text") -> Column:
    """Return the column aliased as ``text``, with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name)), F.lit("")).alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // size
        )
        boundaries = [*np.flatnonzero(is_run_start(slice_ids)).tolist(), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def annotate_documents(
    docs: DataFrame,
    output_schema: str,
    annotator_factory: Callable[[], BatchAnnotator],
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in the DDL string ``output_schema``, without a shuffle.

    ``annotator_factory`` is called once per task. The annotator it returns receives batches containing
    ``text`` and ``extra_cols``, and returns one array per output column. Other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_schema(schema))

    def annotate_batches(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = None
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, inputs), slice_bytes
        ):
            annotator = annotator or annotator_factory()
            columns = [
                pa.array(column, field.type)
                for column, field in zip(annotator(batch), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    annotations = F.arrow_udf(annotate_batches, schema).asNondeterministic()(
        F.struct(clean_text(), *extra_cols)
    )
    temp_col = unique_column_name(docs, "found")
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        docs.withColumn(temp_col, annotations).withColumns(output_cols).drop(temp_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``, dropping rows with a null id."""
    return docs.select(F.col("doc_id").cast("long"), clean_text()).where(
        F.col("doc_id").isNotNull()
    )


def text_fingerprint() -> Column:
    """Return a hash of ``text`` for breaking ties between rows with the same id. The lowest hash is kept."""
    return F.xxhash64("text")


def deduplicate_by_id(texts: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, partitioned by that id. Duplicates are partially removed before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(text_fingerprint())
    )
    return texts.withColumn("copy", row_number).where(F.col("copy") == 1).drop("copy")


def remove_word_spans(
    text: bytes, words: TokenizedTexts, text_idx: int, spans: Iterable[tuple[int, int]]
) -> bytes:
    """Remove sorted, disjoint [start, end) word spans from ``text``, the text at ``text_idx`` in ``words``."""
    first_word = words.first[text_idx]
    byte_offset = words.borders[text_idx]
    chunks, cursor = [], 0
    for start, end in spans:
        chunks.append(text[cursor : words.starts[first_word + start] - byte_offset])
        cursor = words.ends[first_word + end - 1] - byte_offset
    return b"".join([*chunks, text[cursor:]])
