"""PNG decoding and encoding with zlib and NumPy."""

import struct
import zlib
from typing import NamedTuple

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG color types: mode name, samples per pixel, allowed bit depths.
_COLOR_TYPES = {
    0: ("L", 1, (1, 2, 4, 8, 16)),
    2: ("RGB", 3, (8, 16)),
    3: ("P", 1, (1, 2, 4, 8)),
    4: ("LA", 2, (8, 16)),
    6: ("RGBA", 4, (8, 16)),
}

# Passes of each interlace method: first row, first column, row step, column step.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}

# Validate in blocks of this size, so a decompression bomb is not held in memory until its pixels are decoded.
_PIECE_BYTES = 1 << 24

_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_ROWS_PER_BAND = 1024


class PngImage(NamedTuple):
    """A validated PNG file. ``data`` holds its scanlines, left compressed if they exceed ``_PIECE_BYTES``."""

    width: int
    height: int
    mode: str
    samples: int
    depth: int
    palette: bytes
    passes: list[tuple[range, range, int]]
    data: bytes
    inflated: bool


def parse_png(data: bytes | None) -> PngImage | None:
    """Parse and validate a PNG file. Return None unless it is complete and decodable."""
    chunks = _read_chunks(data or b"")
    if chunks is None or len(chunks.get(b"IHDR", b"")) != 13:
        return None
    width, height, depth, color_type, *methods, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    mode, samples, allowed_depths = _COLOR_TYPES.get(color_type, ("", 0, ()))
    palette = bytes(chunks.get(b"PLTE", b""))
    is_supported = (
        depth in allowed_depths and interlace in _INTERLACE_PASSES and not any(methods)
    )
    if not is_supported or not width * height or (mode == "P" and not palette):
        return None
    grids = [
        (range(y, height, dy), range(x, width, dx))
        for y, x, dy, dx in _INTERLACE_PASSES[interlace]
    ]
    passes = [
        (*grid, 1 + (len(grid[1]) * samples * depth + 7) // 8)
        for grid in grids
        if all(grid)
    ]
    validated = _validate_scanlines(chunks.get(b"IDAT", b""), passes)
    return validated and PngImage(
        width, height, mode, samples, depth, palette, passes, *validated
    )


def to_rgb(png: PngImage) -> np.ndarray:
    """Decode to a (height, width, 3) uint8 array, expanding grayscale and palette values and dropping alpha."""
    pixels = np.empty((png.height, png.width, png.samples), np.uint8)
    raw = np.frombuffer(
        png.data if png.inflated else zlib.decompress(png.data), np.uint8
    )
    for rows, columns, line_bytes in png.passes:
        scanlines, raw = np.split(raw, [len(rows) * line_bytes])
        unfiltered = _unfilter(
            scanlines.reshape(len(rows), -1), max(1, png.samples * png.depth // 8)
        )
        samples = _unpack_samples(unfiltered, png.depth)[
            :, : len(columns) * png.samples
        ]
        target = pixels[rows.start :: rows.step, columns.start :: columns.step]
        target[:] = samples.reshape(target.shape)
    if png.mode == "P":
        return np.frombuffer(png.palette.ljust(768, b"\0"), np.uint8, 768).reshape(
            256, 3
        )[pixels[..., 0]]
    if png.mode in ("L", "LA"):
        return np.repeat(
            pixels[..., :1] * np.uint8(255 // (2 ** min(png.depth, 8) - 1)), 3, axis=2
        )
    return pixels[..., :3]


def encode(rgb: np.ndarray) -> bytes:
    """Encode a (height, width, 3) uint8 array as an RGB PNG file."""
    height, width, _ = rgb.shape
    scanlines = np.zeros((height, 1 + width * 3), np.uint8)
    scanlines[:, 1:] = rgb.reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + zlib.compress(scanlines.tobytes(), 3),
        b"IEND",
    ]
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _read_chunks(data: bytes) -> dict[bytes, bytearray] | None:
    """Return chunk payloads by type, or None if the signature or IEND chunk is missing or a CRC check fails."""
    chunks: dict[bytes, bytearray] = {}
    start = len(_SIGNATURE) if data.startswith(_SIGNATURE) else len(data)
    while start + 12 <= len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, start)
        end = start + 8 + length
        if data[end : end + 4] != struct.pack(">I", zlib.crc32(data[start + 4 : end])):
            return None
        if chunk_type == b"IEND":
            return chunks
        chunks.setdefault(chunk_type, bytearray()).extend(data[start + 8 : end])
        start = end + 4
    return None


def _validate_scanlines(
    data: bytes, passes: list[tuple[range, range, int]]
) -> tuple[bytes, bool] | None:
    """Return (data, inflated), or None if the data is corrupt, has the wrong length or has an invalid filter type."""
    is_small = (
        sum(len(rows) * line_bytes for rows, _, line_bytes in passes) <= _PIECE_BYTES
    )
    decompressor = zlib.decompressobj()
    remaining = data
    blocks = []
    try:
        for rows, _, line_bytes in passes:
            for start in range(0, len(rows) * line_bytes, _PIECE_BYTES):
                block_size = min(_PIECE_BYTES, len(rows) * line_bytes - start)
                block, remaining = (
                    decompressor.decompress(remaining, block_size),
                    decompressor.unconsumed_tail,
                )
                if (
                    len(block) < block_size
                    or max(block[-start % line_bytes :: line_bytes], default=0) > _PAETH
                ):
                    return None
                blocks += [block] * is_small
        if decompressor.decompress(remaining, 1) or not decompressor.eof:
            return None
    except zlib.error:
        return None
    return b"".join(blocks) if is_small else data, is_small


def _unfilter(scanlines: np.ndarray, step: int) -> np.ndarray:
    """Reverse the filter given by the first byte of each scanline. ``step`` is the pixel stride in bytes."""
    filters = np.concatenate([[0], scanlines[:, 0]])
    pixels = np.zeros((len(filters), (scanlines.shape[1] - 1) // step, step), np.uint8)
    pixels[1:] = scanlines[:, 1:].reshape(len(scanlines), -1, step)
    pixels[filters == _SUB] = pixels[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    band_end = 0
    for y in np.flatnonzero(filters > _SUB).tolist():
        if y > band_end and filters[y] == _UP:
            pixels[y] += pixels[y - 1]
        elif y > band_end:
            band_end = y + np.flatnonzero(filters[y : y + _ROWS_PER_BAND] > _UP)[-1]
            _unfilter_band(pixels[y - 1 : band_end + 1], filters[y - 1 : band_end + 1])
    return pixels[1:].reshape(len(scanlines), -1)


def _unfilter_band(pixels: np.ndarray, filters: np.ndarray) -> None:
    """Reverse the Up, Average and Paeth filters in place. The first row must already be unfiltered.

    A pixel depends on its left, upper and upper-left neighbors, so each anti-diagonal can be vectorized.
    Each row is shifted one position further than the row above, which makes the anti-diagonals contiguous.
    """
    height, width, step = pixels.shape
    skewed = np.zeros((height + width, height, step), np.int16)
    diag_stride, row_stride, byte_stride = skewed.strides
    unskewed = np.lib.stride_tricks.as_strided(
        skewed[1:], pixels.shape, (diag_stride + row_stride, diag_stride, byte_stride)
    )
    unskewed[:] = pixels
    diagonals, filters = skewed.reshape(len(skewed), -1), filters.repeat(step)
    predictors = [
        (predict, filters == code)
        for code, predict in _PREDICTORS.items()
        if code in filters[step:]
    ]
    for i in range(2, len(diagonals)):
        start = max(1, i - width) * step
        end = min(height, i) * step
        current = diagonals[i, start:end]
        previous = diagonals[i - 1]
        above = slice(start - step, end - step)
        for predict, mask in predictors:
            current += (
                predict(previous[start:end], previous[above], diagonals[i - 2, above])
                * mask[start:end]
            )
        current &= 255
    pixels[:] = unskewed


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, corner: np.ndarray
) -> np.ndarray:
    dy, dx = up - corner, left - corner
    dist_left, dist_up = np.abs(dy), np.abs(dx)
    return corner + np.where(dist_left <= dist_up, dx, dy) * (
        np.minimum(dist_left, dist_up) <= np.abs(dy + dx)
    )


_PREDICTORS = {
    _UP: lambda left, up, corner: up,
    _AVERAGE: lambda left, up, corner: (left + up) >> 1,
    _PAETH: _paeth_predictor,
}


def _unpack_samples(rows: np.ndarray, depth: int) -> np.ndarray:
    if depth >= 8:
        return rows[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
    return (rows[..., None] >> shifts & (2**depth - 1)).reshape(len(rows), -1)
