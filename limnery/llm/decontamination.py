"""Benchmark decontamination: detect and remove benchmark passages from training texts.

The normalised items are compiled into a generalised suffix automaton, which is broadcast. Each text is
matched in the task that reads it, so the corpus is not shuffled. A benchmark too large for one automaton
is split into shards; each additional shard costs one corpus scan, and only its hits are materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.functions.batches import merge_spans
from limnery.llm.documents import (
    annotate_documents,
    clean_text,
    unique_column_name,
    remove_word_spans,
)
from limnery.llm.suffix_automaton import SuffixAutomaton
from limnery.llm.words import ALPHANUMERIC, TokenizedTexts, is_run_start
from limnery.operators.joins import lookup
from limnery.runtime.session import MEGABYTE
from limnery.runtime.store import stage

_SPANS_TYPE = "ARRAY<STRUCT<start: LONG, end: LONG>>"
_HITS_TYPE = f"STRUCT<spans: {_SPANS_TYPE}, item_ids: ARRAY<STRING>, longest: LONG>"
_OUTPUT_SCHEMA = f"n_words LONG, n_hit LONG, longest_match LONG, item_ids ARRAY<STRING>, hit_spans {_SPANS_TYPE}, kept_text STRING"


@dataclass
class _BenchmarkHits:
    """Benchmark matches found in one text. Spans are word offsets."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest: int = 0


class _BenchmarkShard:
    """The suffix automaton and vocabulary for a subset of the benchmark items."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        sequences = [
            token_ids.tolist()
            for token_ids in np.split(encoded.indices.to_numpy(), words.first[1:-1])
        ]
        window_sizes = [
            min(min_words, len(tokens), math.ceil(min_coverage * len(tokens)))
            for tokens in sequences
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._narrowest = min(filter(None, window_sizes), default=1)
        self._automaton = SuffixAutomaton(sequences, window_sizes)

    def hits(self, words: TokenizedTexts) -> dict[int, _BenchmarkHits]:
        """Return the hits keyed by text index, omitting texts with no hits."""
        hits_by_text: dict[int, _BenchmarkHits] = {}
        matched_windows: set[tuple[int, int]] = set()
        for text_idx, offset, tokens in self._known_stretches(words):
            for start, end, window, length in self._automaton.occurrences(tokens):
                hits = hits_by_text.get(text_idx) or hits_by_text.setdefault(
                    text_idx, _BenchmarkHits()
                )
                hits.spans.append((offset + start, offset + end))
                hits.longest = max(hits.longest, length)
                matched_windows.add((text_idx, window))
        for text_idx, window in matched_windows:
            hits_by_text[text_idx].item_ids |= {
                self._item_ids[item_idx]
                for item_idx in self._automaton.sequences_of[window]
            } - {None}
        return hits_by_text

    def _known_stretches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, token ids) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so no match can span one.
        """
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        text_indices = words.owners()
        starts = np.flatnonzero(is_run_start(text_indices, tokens >= 0))
        lengths = np.diff(starts, append=len(tokens))
        can_match = (tokens[starts] >= 0) & (lengths >= self._narrowest)
        for start, length in zip(
            starts[can_match].tolist(), lengths[can_match].tolist()
        ):
            text_idx = int(text_indices[start])
            yield text_idx, start - int(words.first[text_idx]), tokens[
                start : start + length
            ].tolist()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    page_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Flag and remove the spans of ``text`` that match an item in ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match qualifies
    if it is at least ``min_words`` long or covers ``min_coverage`` of its item. Adds the columns
    ``n_words``, ``n_hit``, ``longest_match`` (among qualifying matches), ``item_ids`` (sorted strings),
    ``hit_spans`` (word offsets) and ``kept_text`` (the text with those spans removed).

    A null text has no words and stays null. Items without words match nothing; an item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark leaves all texts unchanged. Each
    automaton holds about ``page_bytes`` of items and uses on the order of 100 times that in memory.
    """
    require_positive(
        min_words=min_words, min_coverage=min_coverage, page_bytes=page_bytes
    )
    items = benchmark.select(F.col("item_id").cast("string"), clean_text()).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / page_bytes
    )

    def broadcast_shard(shard_idx: int) -> Broadcast:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_idx
        ).toArrow()
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkShard(shard_items, min_words, min_coverage)
        )

    prior_hits_col = unique_column_name(docs, "earlier")
    digest_col = unique_column_name(docs, "digest")
    if num_shards == 1:
        df = docs.withColumn(prior_hits_col, F.lit(None).cast(f"ARRAY<{_HITS_TYPE}>"))
    else:
        shard_hits = _materialize_shard_hits(docs, broadcast_shard(1))
        for shard_idx in range(2, num_shards):
            shard_hits = shard_hits.union(
                _materialize_shard_hits(docs, broadcast_shard(shard_idx))
            )
        hits_by_digest = shard_hits.groupBy(F.col("digest").alias(digest_col)).agg(
            F.collect_list("hits").alias(prior_hits_col)
        )
        df = lookup(
            docs.withColumn(digest_col, F.md5(clean_text())),
            hits_by_digest,
            [digest_col],
        ).drop(digest_col)

    final_shard = broadcast_shard(0)
    annotated = annotate_documents(
        df,
        _OUTPUT_SCHEMA,
        lambda: lambda batch: _decontaminate_batch(batch, final_shard.value),
        F.col(prior_hits_col).alias("earlier"),
    )
    return annotated.withColumn("kept_text", F.coalesce("kept_text", "text")).drop(
        prior_hits_col
    )


def _materialize_shard_hits(docs: DataFrame, shard: Broadcast) -> DataFrame:
    """Materialize one shard's hits, one row per distinct matching text, and destroy the broadcast."""

    def find_hits(batch: pa.RecordBatch) -> list:
        hits_by_text = shard.value.hits(
            TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
        )
        rows = {
            text_idx: (merge_spans(hits.spans), sorted(hits.item_ids), hits.longest)
            for text_idx, hits in hits_by_text.items()
        }
        return [[rows.get(text_idx) for text_idx in range(len(batch))]]

    matched = annotate_documents(
        docs.select(clean_text()), f"hits {_HITS_TYPE}", lambda: find_hits
    ).filter(F.col("hits").isNotNull())
    staged = stage(matched.select(F.md5("text").alias("digest"), "hits").distinct())
    shard.destroy()
    return staged


def _decontaminate_batch(batch: pa.RecordBatch, shard: _BenchmarkShard) -> list:
    words = TokenizedTexts(batch["text"], ALPHANUMERIC, lower=True)
    hits_by_text = shard.hits(words)
    for text_idx, prior_hits in enumerate(batch["earlier"].to_pylist()):
        for shard_hits in prior_hits or []:
            hits = hits_by_text.setdefault(text_idx, _BenchmarkHits())
            hits.spans += [(span["start"], span["end"]) for span in shard_hits["spans"]]
            hits.item_ids.update(shard_hits["item_ids"])
            hits.longest = max(hits.longest, shard_hits["longest"])

    rows = [(0, 0, [], [], None)] * len(batch)
    for text_idx, hits in hits_by_text.items():
        spans = merge_spans(hits.spans)
        kept_text = remove_word_spans(
            batch["text"][text_idx].as_py().encode(), words, text_idx, spans
        )
        rows[text_idx] = (
            sum(end - start for start, end in spans),
            hits.longest,
            sorted(hits.item_ids),
            spans,
            kept_text,
        )
    return [words.counts, *map(list, zip(*rows))]
