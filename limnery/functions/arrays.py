"""Column expressions for numeric arrays."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(array: Column | str) -> Column:
    """Check that a float array is non-empty and contains no null, NaN or infinity. Never returns null.

    ``array_contains`` is false only if the array contains neither the value nor a null. Unlike
    ``forall``, these functions support whole-stage codegen.
    """
    has_no_missing = ~F.array_contains(array, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_max(array) < math.inf) & (F.array_min(array) > -math.inf)
    return F.coalesce(has_no_missing & is_bounded, F.lit(False))


def is_valid_vector(array: Column | str, dims: int) -> Column:
    """Check that an array contains exactly ``dims`` numbers, all finite. Never returns null."""
    return (F.size(array) == dims) & all_finite(array)


def is_finite_pair(left: Column | str, right: Column | str) -> Column:
    """Check that two arrays are of equal length, non-empty and finite. Never returns null."""
    return (F.size(left) == F.size(right)) & all_finite(left) & all_finite(right)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two equal-length arrays in double precision."""
    differences = F.zip_with(left, right, lambda a, b: a.cast("double") - b)
    return F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def aggregate_elementwise(agg_template: str, length: int) -> Column:
    """Build an array by applying a SQL aggregate template, such as ``avg(embedding[{}])``, at each index.

    This avoids exploding rows, and every index is partially aggregated before the shuffle.
    """
    return F.expr(f"array({', '.join(map(agg_template.format, range(length)))})")
