"""Exact-size sampling and top-N selection, globally and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnery.errors import require_positive
from limnery.functions.draws import random_uniform
from limnery.operators.ordering import with_shuffled_position, with_sorted_position

_PRESELECTION_SPLITS = 1_024

# Row limit for using Spark's built-in top-N, whose final stage runs in a single task.
_MAX_TOP_N_ROWS = 10_000


def seeded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the first ``size`` rows in seeded random order, with ``position``.

    A smaller sample is a prefix of any larger one, and the same seed gives the same sample in every job.
    """
    require_positive(size=size)
    return with_shuffled_position(df, key, seed, size)


def top_n_rows(df: DataFrame, size: int, *order_by: str) -> DataFrame:
    """Return the first ``size`` rows by ``order_by``, which must have no ties. Large results stay distributed."""
    if size <= _MAX_TOP_N_ROWS:
        return df.orderBy(*order_by).limit(size)
    return (
        with_sorted_position(df, *order_by)
        .filter(F.col("position") < size)
        .drop("position")
    )


def first_n_by_key(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest unique ``key``, with ``position``.

    The cutoff is computed from the key column alone. Predicate pushdown then lets the scan skip
    nearly all of a table that is roughly sorted by key.
    """
    require_positive(size=size)
    max_key = top_n_rows(df.select(key), size, key).agg(F.max(key)).first()[0]
    return with_sorted_position(df.filter(F.col(key) <= F.lit(max_key)), key)


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``size`` rows of each group by ``order_by``, with a 1-based rank in ``rank_col``.

    Up to its window group limit threshold, Spark keeps only each task's top rows per group before the
    shuffle. Above it, groups are salted and pre-filtered, so a hot key is never processed by a single task.
    """
    require_positive(size=size)

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked_df = candidates_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col(rank_col) <= size)

    if size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df, group_col, F.pmod(F.xxhash64(*df.columns), F.lit(_PRESELECTION_SPLITS))
        )
    return keep_top_n(df, group_col)


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement, keeping all rows of smaller groups.

    Adds a 1-based ``sample_rank`` and ``group_size``. No key is required, and duplicate rows count individually.

    Conceptually, each row gets an exponential arrival time and the earliest are selected. Duplicates are
    collapsed to a count: the time to their next arrival is an exponential variate divided by the
    number of duplicates remaining, so only their first ``size`` arrivals are generated.
    """
    require_positive(size=size)
    columns = df.columns
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))

    def next_arrival_time(elapsed: Column, num_arrived: Column) -> Column:
        return elapsed - F.log(random_uniform(seed, row_hash, num_arrived)) / (
            F.col("_copies") - num_arrived
        )

    duplicate_index = F.explode(
        F.sequence(F.lit(0), F.least("_copies", F.lit(size)) - 1)
    )
    arrivals_df = counts_df.withColumn("_copy", duplicate_index).select(
        *columns,
        F.aggregate(F.sequence(F.lit(0), "_copy"), F.lit(0.0), next_arrival_time).alias(
            "_arrival"
        ),
    )
    sampled_df = top_per_group(
        arrivals_df, group_col, ["_arrival", *columns], size, "sample_rank"
    )
    group_sizes = counts_df.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("_copies").alias("group_size")
    )
    return sampled_df.join(
        group_sizes, F.col(group_col).eqNullSafe(F.col("_group"))
    ).drop("_arrival", "_group")
