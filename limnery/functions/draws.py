"""Deterministic random draws derived from a seed and a row key.

Results do not depend on partitioning, input order or task attempts, so task retries and reruns
reproduce them exactly. Each seed part is a Column or a plain value that is treated as a literal.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SeedPart = Column | int | str

# Constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_SPLITMIX_FINAL_SHIFT = 31


def shuffle_key(*parts: SeedPart) -> Column:
    """Return the sort key for the shared shuffle order: the hex MD5 of the colon-joined parts."""
    return F.md5(F.concat_ws(":", *(F.lit(part).cast("string") for part in parts)))


def shuffle_key_to_fraction(key: Column) -> Column:
    """Map a ``shuffle_key`` to its relative position in the shuffle order, in [0, 1)."""
    return F.conv(F.substring(key, 1, 13), 16, 10).cast("long") / float(16**13)


def random_stream_seed(*parts: SeedPart) -> Column:
    """Hash the parts into a 64-bit seed from which any number of further draws can be derived."""
    return F.xxhash64(*map(F.lit, parts))


def random_uniform(*parts: SeedPart) -> Column:
    """Draw a uniform value from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_stream_seed(*parts), 12) + 0.5) / float(2**52)


def random_int(bound: int, *parts: SeedPart) -> Column:
    """Draw a uniform integer from 0 to ``bound - 1``, inclusive."""
    return F.floor(random_uniform(*parts) * bound).cast("int")


def random_bool(*parts: SeedPart) -> Column:
    """Draw a boolean that is true with probability 0.5."""
    return random_uniform(*parts) < 0.5


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map each 64-bit integer to 64 pseudorandom bits. Runs on executors."""
    bits = values.astype(np.uint64) * np.uint64(_SPLITMIX_INCREMENT)
    for shift, multiplier in _SPLITMIX_MIXERS:
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return bits ^ bits >> _SPLITMIX_FINAL_SHIFT


def standard_normals(seeds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the first ``lengths[i]`` standard normal values for each ``random_stream_seed``, concatenated.

    Runs on executors. Each value (Box-Muller transform) depends only on its seed and its index in the stream.
    Tensors need thousands of values per row, which NumPy generates many times faster than an array expression.
    """
    offsets = np.cumsum(lengths) - lengths
    counters = np.repeat(seeds - offsets, lengths) + np.arange(lengths.sum())
    uniforms = (splitmix64(counters).view(np.uint32).astype(np.float32) + 0.5) / 2**32
    return np.sqrt(-2 * np.log(uniforms[0::2])) * np.cos(math.tau * uniforms[1::2])
