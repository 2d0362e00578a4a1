"""Separate unique rows from potential duplicates to minimize the number of wide rows shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.runtime.store import stage

# Caps the broadcast at about 75 MB, regardless of table size.
_MAX_RANGES = 1_000_000


def split_unique_and_duplicates(
    df: DataFrame, keys: Sequence[str], max_ranges: int = _MAX_RANGES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with guaranteed unique ``keys`` and potential duplicates, shuffling only the keys.

    Null keys are treated like any other value. ``df`` is evaluated once for its keys and again for
    each output, so it must be deterministic.

    The set of duplicate keys grows with the table, so it is not broadcast. Instead, the keys are hashed
    into ``max_ranges`` buckets and each bucket's min and max hash are broadcast. When many keys share a
    bucket, its range also matches unique rows; these false positives are returned with the duplicates.
    """
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(max_ranges))
    duplicate_keys_df = stage(
        df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    hash_ranges_df = F.broadcast(
        duplicate_keys_df.groupBy(bucket.alias("_bucket")).agg(
            F.min(key_hash).alias("_from"), F.max(key_hash).alias("_to")
        )
    )
    in_range = (bucket == F.col("_bucket")) & key_hash.between(
        F.col("_from"), F.col("_to")
    )
    return df.join(hash_ranges_df, in_range, "left_anti"), df.join(
        hash_ranges_df, in_range, "left_semi"
    )
