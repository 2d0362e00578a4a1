"""Executor-side conversions between Arrow batches and NumPy arrays."""

import io
import itertools
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# Magic prefix of a delta-encoded tensor. It cannot collide with the start of a zstd frame.
_DELTA_MAGIC = b"DIFF"


def iter_chunks(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    """Split an iterable into lists of ``size`` items; the last may be shorter."""
    iterator = iter(items)
    while chunk := list(itertools.islice(iterator, size)):
        yield chunk


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) spans into a sorted list of disjoint spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """View a non-empty column of equal-length lists as a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def flatten_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list (0 for a null list)."""
    return list_array.flatten().to_numpy(), list_array.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def unflatten_lists(list_array: pa.Array, values: np.ndarray) -> pa.Array:
    """Invert ``flatten_lists``: regroup ``values`` into float lists with the lengths and nulls of ``list_array``."""
    offsets = np.r_[0, np.cumsum(list_array.value_lengths().fill_null(0))].astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.astype(np.float32, copy=False), mask=list_array.is_null()
    )


def pack_tensor(tensor: np.ndarray) -> bytes:
    """Serialize a tensor losslessly for a binary column, as a zstd-compressed ``.npy`` file.

    Neighboring pixels are correlated, so uint8 tensors of shape (channels, height, width) are delta-encoded
    along both spatial axes and stored channels-last whenever that compresses better.
    """
    tensor = np.ascontiguousarray(tensor)
    packed = _compress_tensor(tensor)
    if tensor.dtype != np.uint8 or tensor.ndim != 3:
        return packed
    for axis in (1, 2):
        tensor = np.diff(tensor, axis=axis, prepend=np.uint8(0))
    return min(
        packed, _DELTA_MAGIC + _compress_tensor(np.stack(tensor, axis=-1)), key=len
    )


def unpack_tensor(packed: bytes) -> np.ndarray:
    """Deserialize a tensor written by ``pack_tensor``."""
    with pa.CompressedInputStream(
        pa.BufferReader(packed.removeprefix(_DELTA_MAGIC)), "zstd"
    ) as stream:
        tensor = np.load(io.BytesIO(stream.read()))
    if not packed.startswith(_DELTA_MAGIC):
        return tensor
    return (
        np.ascontiguousarray(tensor.transpose(2, 0, 1))
        .cumsum(1, np.uint8)
        .cumsum(2, np.uint8)
    )


def _compress_tensor(tensor: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, tensor)
    return pa.compress(buffer.getbuffer(), "zstd", asbytes=True)
