"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

1. Each task recompresses its texts, which assigns every window of words an anchor symbol whose id
   is consistent across the corpus. Only the anchors are shuffled, about one per four windows.
2. A window with a unique anchor cannot be a duplicate. The remaining candidates are compared by
   128-bit fingerprints of all their words, and every occurrence after the first is flagged.
3. The flagged windows are joined back to their documents, and the words they cover are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import InputError
from limnery.functions.batches import flatten_lists
from limnery.llm import recompression
from limnery.llm.census import Records, later_copies, find_duplicate_records
from limnery.llm.documents import (
    annotate_documents,
    select_texts_with_id,
    deduplicate_by_id,
    remove_word_spans,
)
from limnery.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    combine_hashes,
    build_list_column,
    offsets,
    owners,
    concat_ranges,
    is_run_start,
    window_hashes,
)
from limnery.runtime.store import drop_staged, stage

_ANCHOR_SCHEMA = "key LONG, doc_id LONG, start INT, windows SHORT"
_WINDOW_SCHEMA = "key LONG, check LONG, doc_id LONG, start INT"
_FINGERPRINT_COLUMNS = ("key", "check")
_OUTPUT_SCHEMA = "n_words LONG, n_removed LONG, removed_spans ARRAY<STRUCT<start: LONG, end: LONG>>, kept_text STRING"

# Approximate bytes of prose per anchor, per word of window width. Used to estimate the anchor count.
_BYTES_PER_ANCHOR_AND_WORD = 1.1


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word of ``text`` covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller start offset in the same text. Words are
    split on ASCII whitespace and compared without normalisation, and all windows are evaluated against
    the original input. The result has one row per ``doc_id`` with ``n_words``, ``n_removed``,
    ``removed_spans`` (in word offsets) and ``kept_text``, which preserves all other bytes.

    Null text is treated as empty. Rows with a null id cannot be ordered and are dropped. Rows are
    deduplicated by id, keeping the text with the smallest hash if they differ.
    """
    if not 1 <= min_words <= recompression.MAX_WIDTH:
        raise InputError(
            f"min_words must be between 1 and {recompression.MAX_WIDTH}, got {min_words}"
        )
    valid_docs = select_texts_with_id(docs)
    text_bytes = valid_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_anchors = text_bytes / (_BYTES_PER_ANCHOR_AND_WORD * min_words)
    output_columns = ["doc_id", "start", "windows"]
    duplicate_anchors = find_duplicate_records(
        valid_docs,
        partial(_build_anchor_records, min_words),
        _ANCHOR_SCHEMA,
        estimated_anchors,
        output_columns,
    )
    list_aggs = F.collect_list("start").alias("starts"), F.collect_list(
        "windows"
    ).alias("counts")
    candidates = stage(
        _group_by_document(duplicate_anchors).agg(
            *list_aggs, F.sum("windows").alias("windows")
        )
    )

    texts = deduplicate_by_id(valid_docs)
    candidate_texts = stage(texts.join(candidates.drop("windows"), "doc_id"))
    duplicate_windows = find_duplicate_records(
        candidate_texts,
        partial(_build_fingerprint_records, min_words),
        _WINDOW_SCHEMA,
        candidates.agg(F.sum("windows")).first()[0] or 0,
        ["doc_id", "start"],
        keep=partial(later_copies, keys=_FINGERPRINT_COLUMNS),
        keys=_FINGERPRINT_COLUMNS,
    )
    duplicate_starts = stage(
        _group_by_document(duplicate_windows).agg(
            F.sort_array(F.collect_list("start")).alias("starts")
        )
    )
    drop_staged(candidates, candidate_texts)

    result = annotate_documents(
        texts.join(duplicate_starts, "doc_id", "left"),
        _OUTPUT_SCHEMA,
        lambda: partial(_remove_duplicate_spans, min_words),
        "starts",
    )
    return result.withColumn("kept_text", F.coalesce("kept_text", "text")).drop(
        "text", "starts"
    )


def _group_by_document(records: DataFrame):
    """Group by ``doc_id``, skipping map-side aggregation because each bucket holds few records per document."""
    return records.repartition("doc_id").groupBy("doc_id")


def _build_anchor_records(width: int, part: pa.RecordBatch) -> Records:
    doc_ids = part["doc_id"].to_numpy()
    is_duplicate = ~is_run_start(doc_ids, part["text"].to_numpy(zero_copy_only=False))
    words = TokenizedTexts(part["text"], NON_SPACE)
    window_counts = np.where(is_duplicate, 0, np.maximum(words.counts - width + 1, 0))
    window_starts = concat_ranges(words.first[:-1], window_counts)
    group_starts, keys = recompression.group_windows_by_anchor(
        words.hashes(), window_starts, width
    )
    text_index = owners(window_counts)[group_starts]
    return {
        "key": keys.view(np.int64),
        "doc_id": doc_ids[text_index],
        "start": (window_starts[group_starts] - words.first[text_index]).astype(
            np.int32
        ),
        "windows": np.diff(group_starts, append=len(window_starts)).astype(np.int16),
    }


def _build_fingerprint_records(width: int, part: pa.RecordBatch) -> Records:
    words = TokenizedTexts(part["text"], NON_SPACE)
    group_starts, groups_per_text = flatten_lists(part["starts"])
    window_counts, _ = flatten_lists(part["counts"])
    text_index = np.repeat(owners(groups_per_text), window_counts)
    local_starts = concat_ranges(group_starts, window_counts)

    # Other rows with the same id may have contributed duplicate windows, or windows out of range for this text.
    is_candidate = np.zeros(len(words), bool)
    is_candidate[
        (words.first[text_index] + local_starts)[
            local_starts + width <= words.counts[text_index]
        ]
    ] = True
    window_starts = np.flatnonzero(is_candidate)
    text_index = words.owners()[window_starts]
    hashes = words.hashes()
    return {
        "key": window_hashes(hashes, width)[window_starts].view(np.int64),
        "check": window_hashes(combine_hashes(hashes, 1), width)[window_starts].view(
            np.int64
        ),
        "doc_id": part["doc_id"].to_numpy()[text_index],
        "start": (window_starts - words.first[text_index]).astype(np.int32),
    }


def _remove_duplicate_spans(width: int, part: pa.RecordBatch) -> list:
    words = TokenizedTexts(part["text"], NON_SPACE)
    window_starts, window_counts = flatten_lists(part["starts"])
    window_starts = window_starts.astype(np.int64)
    text_index = owners(window_counts)
    is_span_start = is_run_start(text_index) | (
        np.diff(window_starts, prepend=0) > width
    )
    text_index = text_index[is_span_start]
    span_starts = window_starts[is_span_start]
    span_ends = window_starts[np.roll(is_span_start, -1)] + width

    spans_per_text = np.bincount(text_index, minlength=len(part))
    span_offsets = offsets(spans_per_text)
    kept_texts = [None] * len(part)
    for row in np.flatnonzero(spans_per_text).tolist():
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        kept_texts[row] = remove_word_spans(
            part["text"][row].as_py().encode(),
            words,
            row,
            zip(span_starts[row_spans], span_ends[row_spans]),
        )
    spans = build_list_column(
        spans_per_text,
        pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"]),
    )
    return [
        words.counts,
        np.bincount(text_index, span_ends - span_starts, len(part)).astype(np.int64),
        spans,
        kept_texts,
    ]
