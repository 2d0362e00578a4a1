"""Values and helpers for the ``status`` column of validated rows: ``ok`` or a rejection reason.

Jobs partition their output by this column, which separates valid and quarantined rows in a single pass
and a single commit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
MISSING_CAPTION = "missing_caption"
MISSING_IMAGE = "missing_image"
BAD_IMAGE = "bad_image"
BAD_VECTOR = "bad_vector"
NO_CENTER = "no_center"
BAD_LATENT = "bad_latent"
BAD_RECORD = "bad_record"


def status_from_check(is_valid: Column, failure_reason: str) -> Column:
    """Return ``ok`` where ``is_valid`` is true, and ``failure_reason`` otherwise."""
    return F.when(is_valid, OK).otherwise(failure_reason)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``status`` column."""
    return validated_df.filter(F.col("status") == OK).drop("status")


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with ``status`` renamed to ``reason``."""
    return validated_df.filter(F.col("status") != OK).withColumnRenamed(
        "status", "reason"
    )
