"""Mean squared error of logged denoiser outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnery.functions.arrays import is_finite_pair, squared_distance


def with_squared_error(outputs: DataFrame) -> DataFrame:
    """Replace ``noise`` and ``prediction`` with ``squared_error`` and ``elements``, both null for invalid rows.

    Apply this before any shuffle, so that two scalars are shuffled instead of two tensors.
    """
    is_valid = is_finite_pair("noise", "prediction")
    error_cols = {
        "squared_error": F.when(is_valid, squared_distance("prediction", "noise")),
        "elements": F.when(is_valid, F.size("noise")),
    }
    return outputs.withColumns(error_cols).drop("noise", "prediction")


def compute_valid_errors(outputs: DataFrame) -> DataFrame:
    """Apply ``with_squared_error`` to valid outputs only. Does not deduplicate, so it also works on streams."""
    return with_squared_error(outputs.filter(is_finite_pair("noise", "prediction")))


def example_count() -> Column:
    """Return an aggregate expression that counts the valid outputs in a group."""
    return F.count("elements").alias("examples")


def mean_squared_error() -> Column:
    """Return an aggregate expression for the MSE, weighted by array length. Null if there are no valid outputs."""
    return (F.sum("squared_error") / F.sum("elements")).alias("mse")
