"""Exact near-duplicate document clustering, using a pigeonhole similarity join on word shingles.

1. Count segment occurrences across all documents (see ``segments``). A document with enough unique
   segments can allocate all its probe units to them at no cost, so it has no match and is pruned.
2. Build an inverted index of the segments and their one-deletion neighbours, using one remaining
   document per distinct shingle set.
3. Allocate each document's probe units to the shortest posting lists, which avoids boilerplate.
4. Verify each document exactly against the documents in those lists. Long lists, which come from large
   near-duplicate clusters, are not expanded into all pairs (see ``crowds``), but no match between two
   clusters is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnery.errors import InputError, require_positive
from limnery.llm.census import PLAIN, Records, find_duplicate_records
from limnery.llm.components import connected_components
from limnery.llm.crowds import (
    POSTING_LIST_KEY,
    SHORT_LIST_THRESHOLD,
    SkewedPostingLists,
    deduplicate_pairs,
)
from limnery.llm.documents import (
    annotate_documents,
    select_texts_with_id,
    deduplicate_by_id,
    slice_batches,
    text_fingerprint,
)
from limnery.llm.segments import SizeBands, Segments, ShingleSets, are_similar
from limnery.llm.words import build_list_column
from limnery.operators.joins import lookup
from limnery.runtime.store import drop_staged, stage

_PROFILE_SCHEMA = "n_shingles LONG, digest LONG, check LONG, filled LONG, home_margin LONG, guest_margin LONG"
_SEGMENT_SCHEMA = "key LONG, doc_id LONG, is_home BYTE"
_POSTING_SCHEMA = (
    "key LONG, doc_id LONG, size INT, spare INT, segment INT, is_whole BYTE"
)
_POSTING_COLUMNS = ["key", "doc_id", "size", "spare", "segment", "is_whole"]
_SHINGLE_SET_KEY = ["digest", "check"]

# Sentinel ``spare`` value for postings in a guest band, where a set is indexed but does not probe.
_GUEST_MARKER = -1


@dataclass(frozen=True)
class _SignatureScheme:
    """Batch-level signature generation and verification for a given shingle width and threshold."""

    width: int
    bands: SizeBands

    def profile(self, batch: pa.RecordBatch) -> list:
        """Compute the ``_PROFILE_SCHEMA`` columns for each text.

        A margin is the number of segments a set can share in a band while still guaranteed to have no match there.
        """
        shingle_sets = ShingleSets(batch["text"], self.width)
        segments = Segments(shingle_sets, self.bands)
        filled_per_band = np.bincount(
            segments.visit_of[segments.is_filled], minlength=len(segments.text)
        )
        margins = np.zeros((2, len(batch)), np.int64)
        margins[1 - segments.is_home, segments.text] = filled_per_band - segments.units
        filled_per_text = np.bincount(
            segments.text, filled_per_band, len(batch)
        ).astype(np.int64)
        return [
            shingle_sets.sizes,
            shingle_sets.digest(0),
            shingle_sets.digest(1),
            filled_per_text,
            *margins,
        ]

    def filled_segments(self, batch: pa.RecordBatch) -> Records:
        segments = Segments(ShingleSets(batch["text"], self.width), self.bands)
        doc_band_idx = segments.visit_of[segments.is_filled]
        doc_ids = batch["doc_id"].to_numpy()[segments.text]
        return {
            "key": segments.keys()[segments.is_filled],
            "doc_id": doc_ids[doc_band_idx],
            "is_home": segments.is_home.view(np.int8)[doc_band_idx],
        }

    def postings(self, batch: pa.RecordBatch) -> Records:
        """Build the postings for each segment and its one-deletion neighbours.

        ``spare`` is the number of probe units (two per segment) a set can skip when probing for smaller sets.
        """
        shingle_sets = ShingleSets(batch["text"], self.width)
        segments = Segments(shingle_sets, self.bands)
        sizes = shingle_sets.sizes[segments.text]
        spare_units = np.where(
            segments.is_home,
            2 * segments.counts - self.bands.units(sizes, sizes),
            _GUEST_MARKER,
        )
        segment_idx = np.concatenate(
            [np.arange(len(segments.number)), segments.segment_of]
        )
        doc_band_idx = segments.visit_of[segment_idx]
        return {
            "key": np.concatenate([segments.keys(), segments.deletion_keys()]),
            "doc_id": batch["doc_id"].to_numpy()[segments.text][doc_band_idx],
            "size": sizes.astype(np.int32)[doc_band_idx],
            "spare": spare_units.astype(np.int32)[doc_band_idx],
            "segment": segments.number.astype(np.int32)[segment_idx],
            "is_whole": (np.arange(len(segment_idx)) < len(segments.number)).view(
                np.int8
            ),
        }

    def shingles(self, batch: pa.RecordBatch) -> list:
        shingle_sets = ShingleSets(batch["text"], self.width)
        return [
            build_list_column(shingle_sets.sizes, shingle_sets.hashes.view(np.int64))
        ]

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            is_similar = are_similar(
                batch["text"], batch["other_text"], self.width, self.bands.percent
            )
            yield batch.select(["doc_id", "other_id"]).filter(is_similar)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``copy_of``.

    A document's shingle set is the distinct ``shingle_words``-word n-grams of its full ``text``, split on
    ASCII whitespace with A-Z lowercased; a shorter text yields one shingle. Two documents match when
    their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in
    the connected component, and ``copy_of`` is the smallest id with an identical shingle set.

    A null text or one without words has an empty set and matches nothing. Rows with a null id are
    dropped. Rows that share an id are one document; if their texts differ, the lowest-hash text is used.
    """
    require_positive(shingle_words=shingle_words)
    if not 1 <= min_percent <= 100:
        raise InputError(f"min_percent must be between 1 and 100, got {min_percent}")
    scheme = _SignatureScheme(shingle_words, SizeBands(min_percent))
    texts = select_texts_with_id(docs)
    profiles = _build_profiles(texts, scheme)
    candidate_texts = _select_candidate_texts(texts, profiles, scheme)
    entries = _build_inverted_index(candidate_texts, scheme)
    probes = _select_cheapest_probes(entries)
    components = _cluster_matches(probes, entries, candidate_texts, scheme)
    drop_staged(candidate_texts, entries, probes)
    roots = components.toDF("copy_of", "root")
    labelled = lookup(
        profiles.select("doc_id", "n_shingles", "copy_of"), roots, ["copy_of"]
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "copy_of").alias("component_id"),
        "copy_of",
    )


def _build_profiles(texts: DataFrame, scheme: _SignatureScheme) -> DataFrame:
    """Compute per-document statistics and ``copy_of``, the smallest id with the same shingle set."""
    annotated = annotate_documents(texts, _PROFILE_SCHEMA, lambda: scheme.profile)
    profile_aggs = [
        F.min_by(name, text_fingerprint()).alias(name)
        for name in annotated.columns
        if name not in texts.columns
    ]
    profiles = stage(annotated.groupBy("doc_id").agg(*profile_aggs))
    grouped_by_set = profiles.filter(F.col("n_shingles") > 0).groupBy(*_SHINGLE_SET_KEY)
    duplicate_sets = stage(
        grouped_by_set.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        ).filter(F.col("copies") > 1)
    )
    with_canonical_id = lookup(
        profiles, duplicate_sets.drop("copies"), _SHINGLE_SET_KEY
    ).withColumn("copy_of", F.coalesce("first", "doc_id"))
    with_canonical_id = stage(with_canonical_id.drop("first", *_SHINGLE_SET_KEY))
    drop_staged(profiles, duplicate_sets)
    return with_canonical_id


def _select_candidate_texts(
    texts: DataFrame, profiles: DataFrame, scheme: _SignatureScheme
) -> DataFrame:
    """Select the texts, one per distinct shingle set, that share too many segments to rule out a match."""
    expected_records = profiles.agg(F.sum("filled")).first()[0] or 0
    shared_segments = find_duplicate_records(
        texts,
        scheme.filled_segments,
        _SEGMENT_SCHEMA,
        expected_records,
        ["doc_id", "is_home"],
    )
    shared_counts = shared_segments.groupBy("doc_id").agg(
        F.sum("is_home").alias("home"), F.sum(1 - F.col("is_home")).alias("guest")
    )
    canonical_docs = (
        profiles.filter(F.col("doc_id") == F.col("copy_of"))
        .join(shared_counts, "doc_id", "left")
        .fillna(0)
    )
    exceeds_margin = (F.col("home") > F.col("home_margin")) | (
        F.col("guest") > F.col("guest_margin")
    )
    candidate_ids = stage(
        canonical_docs.filter(exceeds_margin).select("doc_id", "n_shingles")
    )
    candidate_texts = stage(deduplicate_by_id(texts.join(candidate_ids, "doc_id")))
    drop_staged(candidate_ids)
    return candidate_texts


def _build_inverted_index(
    candidate_texts: DataFrame, scheme: _SignatureScheme
) -> DataFrame:
    """Return the postings that can match another posting, with per-key ``wholes`` and ``deletions`` counts."""
    expected_records = 3 * (candidate_texts.agg(F.sum("n_shingles")).first()[0] or 0)
    shared_postings = find_duplicate_records(
        candidate_texts,
        scheme.postings,
        _POSTING_SCHEMA,
        expected_records,
        _POSTING_COLUMNS,
        _is_matchable,
    )
    postings = stage(shared_postings)
    is_whole = F.col("is_whole")
    list_lengths = postings.groupBy("key").agg(
        F.sum(is_whole).alias("wholes"), F.sum(1 - is_whole).alias("deletions")
    )
    entries = stage(
        lookup(postings, list_lengths.filter(F.col("wholes") > 0), ["key"], "inner")
    )
    drop_staged(postings)
    return entries


def _is_matchable(postings: Records) -> np.ndarray:
    """Return a mask that excludes keys shared only by plain deletion postings.

    Two deletions with the same key come from segments that differ by two shingles, which is not evidence of a match.
    """
    is_informative = (postings["is_whole"] == 1) | (postings["role"] != PLAIN)
    return np.isin(postings["key"], postings["key"][is_informative])


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Select the posting lists, keyed by ``key`` and ``is_whole``, that each document must probe.

    A segment's first unit probes for identical segments. Its second probes for deletions equal to the
    segment, and for segments equal to one of its own deletions. A unit's cost is the total length of its
    lists and those of the preceding unit. The most expensive units are skipped; segments without
    entries cost nothing.
    """
    is_whole = F.col("is_whole") == 1
    probes = entries.filter(F.col("spare") != _GUEST_MARKER).withColumn(
        "unit", F.explode(F.sequence(F.when(is_whole, 1).otherwise(2), F.lit(2)))
    )
    targets_deletions = is_whole & (F.col("unit") == 2)
    list_length = F.when(targets_deletions, F.col("deletions")).otherwise(
        F.col("wholes")
    )
    num_other_entries = list_length - (F.col("unit") == 1).cast("int")
    probes = probes.withColumns(
        {
            "length": list_length,
            "others": num_other_entries,
            "is_whole": (~targets_deletions).cast("byte"),
        }
    )

    cost = F.sum("others").over(Window.partitionBy("doc_id", "segment").orderBy("unit"))
    cost_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("cost"), "segment", F.desc("unit")
    )
    ranked = (
        probes.repartition("doc_id")
        .withColumn("cost", cost)
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
    )
    selected = ranked.filter((F.col("rank") > F.col("spare")) & (F.col("others") > 0))
    return stage(selected.select("key", "is_whole", "length", "doc_id", "size"))


def _cluster_matches(
    probes: DataFrame, entries: DataFrame, texts: DataFrame, scheme: _SignatureScheme
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of verified matches between probes and index entries."""
    list_length = F.when(F.col("is_whole") == 1, F.col("wholes")).otherwise(
        F.col("deletions")
    )
    entries = entries.withColumn("length", list_length).select(probes.columns)
    is_short = F.col("length") <= SHORT_LIST_THRESHOLD
    min_percent = scheme.bands.percent
    short_entries = (
        entries.filter(is_short)
        .withColumnsRenamed({"doc_id": "other_id", "size": "other_size"})
        .drop("length")
    )
    sizes = F.col("size").cast("long"), F.col("other_size")
    short_list_pairs = (
        probes.filter(is_short)
        .join(short_entries, POSTING_LIST_KEY)
        .filter(100 * F.least(*sizes) >= min_percent * F.greatest(*sizes))
    )
    if probes.filter(~is_short).isEmpty():
        return connected_components(
            _verified(deduplicate_pairs(short_list_pairs), texts, scheme)
        )

    def add_shingles(ids: DataFrame) -> DataFrame:
        return annotate_documents(
            texts.join(ids, "doc_id"), "shingles ARRAY<LONG>", lambda: scheme.shingles
        )

    skewed_lists = SkewedPostingLists(
        probes.filter(~is_short), entries.filter(~is_short), add_shingles, min_percent
    )
    components = connected_components(
        _verified(
            deduplicate_pairs(short_list_pairs, skewed_lists.central_pairs()),
            texts,
            scheme,
        )
    )
    new_edges = _verified(skewed_lists.open_pairs(components), texts, scheme)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, scheme: _SignatureScheme
) -> DataFrame:
    if pairs.isEmpty():
        return pairs
    texts = texts.select("doc_id", "text")
    text_pairs = lookup(
        lookup(pairs, texts, ["doc_id"]),
        texts.toDF("other_id", "other_text"),
        ["other_id"],
    )
    return stage(text_pairs.mapInArrow(scheme.links, "doc_id LONG, other_id LONG"))
