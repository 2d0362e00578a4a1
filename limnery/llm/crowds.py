"""Candidate pair generation for the long posting lists of a similarity join, avoiding all-pairs expansion.

A long posting list holds many variants of the same text. Most variants that match anything match the
list's most central document, so those pairs are verified first. Documents already in the same
connected component need no further comparison.

The remaining, heavily edited variants are pruned with an upper bound: the overlap of two documents is
at most the smaller of their frequent-shingle counts plus the number of rare shingles they share.
Pairs that share a rare shingle are few and are enumerated directly. All other pairs can only match on
frequent shingles, so a document with too few of those is removed from the long lists entirely.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.operators.joins import lookup, salted_join
from limnery.runtime.store import drop_staged, stage

# The key columns of a posting list, and the maximum length of a short list.
POSTING_LIST_KEY = ["key", "is_whole"]
SHORT_LIST_THRESHOLD = 8

# Maximum document frequency of a rare shingle.
_RARE_SHINGLE_THRESHOLD = 16


class SkewedPostingLists:
    """Generates candidate pairs from the long posting lists referenced by ``probes``.

    ``probes`` and ``entries`` have the posting list key columns, ``doc_id`` and ``size``.
    ``add_shingles`` adds each document's distinct ``shingles`` to a DataFrame of ids.
    ``min_percent`` is the Jaccard similarity threshold.
    """

    def __init__(
        self,
        probes: DataFrame,
        entries: DataFrame,
        add_shingles: Callable[[DataFrame], DataFrame],
        min_percent: int,
    ):
        self._percent = min_percent
        probed_keys = stage(probes.select(*POSTING_LIST_KEY).distinct())
        entries = entries.join(probed_keys, POSTING_LIST_KEY)
        tagged_dfs = probes.withColumn("probes", F.lit(True)), entries.withColumn(
            "probes", F.lit(False)
        )
        postings = stage(
            DataFrame.unionByName(*tagged_dfs).select(
                *POSTING_LIST_KEY, "doc_id", "probes"
            )
        )

        shingle_sets = add_shingles(postings.select("doc_id").distinct())
        doc_shingles = stage(
            shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        )
        frequencies = stage(
            doc_shingles.groupBy("shingle")
            .agg(F.count("*").alias("docs"))
            .filter(F.col("docs") > 1)
        )
        with_freq = stage(
            lookup(doc_shingles, frequencies, ["shingle"]).fillna(1, "docs")
        )
        doc_freq = F.col("docs")
        count_aggs = F.count("*").alias("size"), F.count_if(
            doc_freq > _RARE_SHINGLE_THRESHOLD
        ).alias("frequent")
        self._documents = stage(
            with_freq.groupBy("doc_id").agg(
                *count_aggs, F.avg(doc_freq).alias("centrality")
            )
        )
        self._rare = with_freq.filter(doc_freq.between(2, _RARE_SHINGLE_THRESHOLD))

        members = stage(postings.join(self._documents, "doc_id"))
        center = F.max(F.when(~F.col("probes"), F.struct("centrality", "doc_id")))[
            "doc_id"
        ]
        list_stats = stage(
            members.groupBy(*POSTING_LIST_KEY).agg(
                center.alias("center"), F.min("size").alias("least_size")
            )
        )
        can_match = self._suffices(F.col("frequent"), "size", "least_size")
        self._members = stage(
            lookup(members, list_stats, POSTING_LIST_KEY)
            .filter(can_match)
            .drop("centrality", "least_size")
        )
        drop_staged(
            probed_keys, postings, doc_shingles, frequencies, members, list_stats
        )

    def central_pairs(self) -> DataFrame:
        """Pair each probe with the most central document in its posting list."""
        return self._members.filter("probes").withColumnRenamed("center", "other_id")

    def open_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose documents are in different ``components`` (``node``, ``root``)."""
        roots = components.toDF("doc_id", "root")
        members, documents = (
            stage(
                df.join(roots, "doc_id", "left").withColumn(
                    "root", F.coalesce("root", "doc_id")
                )
            )
            for df in (self._members, self._documents)
        )
        pairs = deduplicate_pairs(
            self._through_frequent_shingles(members),
            self._through_rare_shingles(documents),
        )
        drop_staged(members, documents)
        return pairs

    def _through_frequent_shingles(self, members: DataFrame) -> DataFrame:
        """Return the pairs that could match on frequent shingles alone.

        Probes are joined to per-component aggregates first, so a probe's own component is never expanded.
        """
        others = _alias_as_other(members.filter(~F.col("probes")), *POSTING_LIST_KEY)
        bound_aggs = F.max("other_frequent").alias("most_frequent"), F.min(
            "other_size"
        ).alias("least_size")
        component_stats = stage(
            others.groupBy(*POSTING_LIST_KEY, "other_root").agg(*bound_aggs)
        )
        can_match = self._suffices(
            F.least("frequent", "most_frequent"), "size", "least_size"
        )
        probe_components = salted_join(
            members.filter("probes"), component_stats, POSTING_LIST_KEY, "inner"
        ).filter(_in_different_components() & can_match)

        # Variants share many posting lists. Collect each side's lists into one row so a pair is emitted only once.
        list_hashes = F.collect_list(F.xxhash64(*POSTING_LIST_KEY))
        probe_side = stage(
            probe_components.groupBy("doc_id", "size", "frequent", "other_root").agg(
                list_hashes.alias("lists")
            )
        )
        index_side = stage(
            others.groupBy(
                "other_id", "other_size", "other_frequent", "other_root"
            ).agg(list_hashes.alias("its"))
        )
        candidates = salted_join(
            index_side, probe_side, ["other_root"], "inner"
        ).filter(F.arrays_overlap("lists", "its"))
        return candidates.filter(
            self._suffices(F.least("frequent", "other_frequent"), "size", "other_size")
        )

    def _through_rare_shingles(self, documents: DataFrame) -> DataFrame:
        """Return the pairs that share a rare shingle and could match.

        Rare shingles that occur in exactly the same documents are aggregated before pairs are generated.
        """
        ids_by_shingle = self._rare.groupBy("shingle").agg(
            F.sort_array(F.collect_list("doc_id")).alias("ids")
        )
        pairs = (
            ids_by_shingle.groupBy("ids").count().withColumn("doc_id", F.explode("ids"))
        )
        pairs = pairs.withColumn(
            "other_id",
            F.explode(F.filter("ids", lambda other_id: other_id < F.col("doc_id"))),
        )
        rare_overlap = pairs.groupBy("doc_id", "other_id").agg(
            F.sum("count").alias("rare")
        )
        candidates = rare_overlap.join(documents, "doc_id").join(
            _alias_as_other(documents), "other_id"
        )
        max_overlap = F.least("frequent", "other_frequent") + F.col("rare")
        return candidates.filter(
            _in_different_components()
            & self._suffices(max_overlap, "size", "other_size")
        )

    def _suffices(self, overlap: Column, size: str, other_size: str) -> Column:
        """Return whether sets of the given sizes meet the Jaccard threshold when they share ``overlap`` shingles."""
        return (100 + self._percent) * overlap >= self._percent * (
            F.col(size) + F.col(other_size)
        )


def deduplicate_pairs(*candidate_dfs: DataFrame) -> DataFrame:
    """Return the distinct unordered (``doc_id``, ``other_id``) pairs, excluding self-pairs."""
    id_cols = "doc_id", "other_id"
    pairs = reduce(
        DataFrame.union,
        (
            df.select(F.greatest(*id_cols), F.least(*id_cols)).toDF(*id_cols)
            for df in candidate_dfs
        ),
    )
    return stage(pairs.filter(F.col("doc_id") != F.col("other_id")).distinct())


def _alias_as_other(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    aliased_cols = (
        F.col(name).alias(f"other_{name}") for name in ("root", "size", "frequent")
    )
    return df.select(
        *passthrough_cols, F.col("doc_id").alias("other_id"), *aliased_cols
    )


def _in_different_components() -> Column:
    return F.col("root") != F.col("other_root")
