"""Pack document pieces into training sequences with best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, pieces, and attention cost, which is the sum of the squared
piece lengths when attention is masked at document boundaries. Pieces are placed longest first, each in
the sequence that fits it in all three dimensions and has the smallest weighted norm of remaining capacity.

Packing uses only the piece lengths. They are ranked globally and assigned to groups round-robin, so that
every group has the same length distribution and packs about as tightly as the whole table would.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import InputError, require_positive
from limnery.llm.documents import unique_column_name
from limnery.operators.ordering import with_sorted_position
from limnery.runtime.session import MAX_TASKS
from limnery.runtime.store import stage


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights of unused piece and attention capacity relative to unused tokens.

    ``max_pieces`` defaults to ``max_tokens``. ``attention_share`` is the attention budget as a fraction
    of the cost of one full-length piece. A piece that exceeds this budget gets its own sequence.
    """

    max_tokens: int = 1024
    max_pieces: int | None = None
    attention_share: float = 1.0
    piece_weight: float = 1e-4
    attention_weight: float = 1e-6

    def limits(self) -> tuple[int, int, int]:
        """Return the limits on tokens, pieces and attention cost."""
        max_attention = math.floor(self.attention_share * self.max_tokens**2)
        return (
            self.max_tokens,
            self.max_tokens if self.max_pieces is None else self.max_pieces,
            max_attention,
        )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in order and return the sequence index and offset of each. Ties go to the earlier sequence."""
    limits = np.array(capacity.limits(), np.float64)
    weights = (
        np.array([1.0, capacity.piece_weight, capacity.attention_weight]) / limits**2
    )
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_idx, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        required = np.array([[length], [1], [min(length * length, limits[2])]])
        candidates = np.flatnonzero(
            (remaining[:, :n_sequences] >= required).all(axis=0)
        )
        best = (
            candidates[
                np.argmin(weights @ np.square(remaining[:, candidates] - required))
            ]
            if len(candidates)
            else n_sequences
        )
        n_sequences = max(n_sequences, best + 1)
        sequence_idx[i], offsets[i] = best, limits[0] - remaining[0, best]
        remaining[:, best] -= required[:, 0]
    return sequence_idx, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_size: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    The pieces in a sequence are contiguous from offset 0. Every row, including duplicates, is assigned
    exactly once. A length that is null, below 1 or above the token limit raises ``InputError``. Pieces
    are packed in groups of at most ``group_size``. The result does not depend on input partitioning.
    """
    max_tokens, max_pieces, max_attention = capacity.limits()
    require_positive(
        max_tokens=max_tokens,
        max_pieces=max_pieces,
        attention_share=max_attention,
        group_size=group_size,
    )
    row_id_col = unique_column_name(pieces, "row")
    staged = stage(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length = F.col("length")
    count_exprs = (
        F.count("*"),
        F.count_if(length.between(1, max_tokens)),
        F.count_if(length == max_tokens),
    )
    n_total, n_valid, n_full_length = staged.agg(*count_exprs).first()
    if n_valid < n_total:
        raise InputError(
            f"{n_total - n_valid} pieces are not 1 to {max_tokens} tokens long"
        )
    n_groups = max(1, math.ceil((n_total - n_full_length) / group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        sequence_idx, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        first_positions = group["position"].take(
            np.unique(sequence_idx, return_index=True)[1]
        )
        return pa.table(
            {
                row_id_col: group[row_id_col],
                "sequence_id": first_positions.take(sequence_idx),
                "offset": offsets,
            }
        )

    # A sequence's id is the rank of its first piece. Full-length pieces fill a sequence, so they skip the search.
    ranked = with_sorted_position(
        staged.select(row_id_col, "length", "doc_id", "piece"),
        length.desc(),
        "doc_id",
        "piece",
        row_id_col,
    )
    full_pieces = ranked.filter(length == max_tokens).select(
        row_id_col, "position", F.lit(0)
    )
    short_pieces = ranked.filter(length < max_tokens).withColumn(
        "group", (F.col("position") % n_groups).cast("int")
    )
    grouped = short_pieces.repartitionById(
        min(n_groups, MAX_TASKS), F.col("group")
    ).groupBy("group")
    assignments = grouped.applyInArrow(
        pack_group, f"{row_id_col} LONG, sequence_id LONG, offset LONG"
    ).union(full_pieces)
    return staged.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    piece_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids.alias("token_ids"), *piece_cols)
    )
