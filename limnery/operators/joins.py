"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.runtime.session import fits_broadcast

_ROWS_PER_SALT = 50_000
_MAX_SALTS = 8_192
_MAX_HOT_KEYS = 10_000
_STREAM_SALTS = 32


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``keys``. ``how`` is left or inner.

    The lookup table is broadcast if it fits within the session's broadcast threshold. Otherwise a
    shuffle join is used, with the hot keys of ``df`` salted. See ``salted_join`` for ``counted``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, counted=counted)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_split: int = _ROWS_PER_SALT,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the rows of each hot key and replicating its lookup row per salt.

    Hot keys are tracked by hash, so the hot key list has a bounded size. Other keys are joined
    unsalted, and a hash collision only gives two keys the same number of salts. Streams cannot be
    counted in advance, so all of their keys get a small fixed number of salts.

    Counting keys evaluates ``df`` an extra time. If that is expensive, as in chained lookups, pass a
    cheaper DataFrame with the same keys as ``counted``. It only affects salting, never the result.
    """
    if df.isStreaming:
        return _join_with_salt(
            *(
                side.withColumn("_splits", F.lit(_STREAM_SALTS))
                for side in (df, lookup_df)
            ),
            keys,
            how,
        )
    key_hash = F.xxhash64(*keys).alias("_key")
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_split), F.lit(_MAX_SALTS)
    ).alias("_splits")
    hot_key_counts = (
        (df if counted is None else counted)
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") > rows_per_split)
    )
    hot_keys_table = (
        hot_key_counts.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select("_key", num_salts)
        .toArrow()
    )
    if not hot_keys_table.num_rows:
        return df.join(lookup_df, list(keys), how)
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys_table))
    sides = (
        side.select("*", key_hash).join(hot_keys_df, "_key", "left").drop("_key")
        for side in (df, lookup_df)
    )
    return _join_with_salt(*(side.fillna(1, "_splits") for side in sides), keys, how)


def _join_with_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` plus a salt. Both sides must have ``_splits``, the number of salts for each row's key."""
    # Hash the partition id too, so identical rows in different partitions can get different salts.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_splits"))
    salted_df = df.withColumn("_salt", salt).drop("_splits")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))
    ).drop("_splits")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
