"""Synthetic PNG files and unoptimized reference implementations of the image transforms."""

import struct
import zlib

import numpy as np

COLOR_TYPES = {"L": 0, "RGB": 2, "P": 3, "LA": 4, "RGBA": 6}
SAMPLES_PER_PIXEL = {"L": 1, "RGB": 3, "P": 1, "LA": 2, "RGBA": 4}

# Adam7 interlacing pass number for each pixel in an 8x8 block.
_ADAM7_PATTERN = np.array(
    [
        [1, 6, 4, 6, 2, 6, 4, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [5, 6, 5, 6, 5, 6, 5, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [3, 6, 4, 6, 3, 6, 4, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [5, 6, 5, 6, 5, 6, 5, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
    ]
)


def chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    samples, mode="RGB", bit_depth=8, filters=(0,), palette=None, interlaced=False
) -> bytes:
    """Encode a (height, width, channels) array as PNG, cycling through ``filters`` per scanline."""
    height, width, _ = samples.shape
    subimages = [samples]
    if interlaced:
        passes = _ADAM7_PATTERN[np.arange(height)[:, None] % 8, np.arange(width) % 8]
        masks = [passes == pass_number for pass_number in range(1, 8)]
        subimages = [
            samples[mask.any(axis=1)][:, mask.any(axis=0)]
            for mask in masks
            if mask.any()
        ]
    data = zlib.compress(
        b"".join(
            _encode_scanlines(subimage, bit_depth, filters) for subimage in subimages
        )
    )
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, COLOR_TYPES[mode], 0, 0, interlaced
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header),
            (
                b""
                if palette is None
                else chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            chunk(b"IDAT", data[:7]) + chunk(b"IDAT", data[7:]) + chunk(b"IEND", b""),
        ]
    )


def make_gradient_image(width: int, height: int, seed: int) -> np.ndarray:
    """Generate an RGB image with a left-to-right brightness gradient and random noise."""
    noise = np.random.default_rng(seed).integers(0, 90, (height, width, 3))
    return (np.linspace(0, 160, width)[None, :, None] + noise).astype(np.uint8)


def resize_crop_normalize(rgb: np.ndarray, size: int) -> np.ndarray:
    """Resize the full image, center-crop it and normalize it to [-1, 1] in channels-first layout."""
    height, width, _ = rgb.shape
    new_height, new_width = (
        size * side // min(height, width) for side in (height, width)
    )
    resized = _resample(
        _resample(rgb.astype(float), new_height).swapaxes(0, 1), new_width
    ).swapaxes(0, 1)
    top = round((new_height - size) / 2)
    left = round((new_width - size) / 2)
    return (
        resized[top : top + size, left : left + size].clip(0, 255).transpose(2, 0, 1)
        / 127.5
        - 1
    )


def _resample(values: np.ndarray, length: int) -> np.ndarray:
    scale = len(values) / length
    rows = []
    for index in range(length):
        x = np.abs(np.arange(len(values)) + 0.5 - (index + 0.5) * scale) / max(scale, 1)
        neighbors, x = values[x < 2], x[x < 2]
        weights = np.where(
            x <= 1, 1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
        )
        rows.append(np.tensordot(weights / weights.sum(), neighbors, 1))
    return np.array(rows)


def _encode_scanlines(samples: np.ndarray, bit_depth: int, filters) -> bytes:
    bytes_per_pixel = max(1, samples.shape[2] * bit_depth // 8)
    scanlines, previous_row = b"", None
    for row_index, row in enumerate(samples):
        bits = "".join(f"{value:0{bit_depth}b}" for value in row.ravel())
        raw_row = [
            int(bits[start : start + 8].ljust(8, "0"), 2)
            for start in range(0, len(bits), 8)
        ]
        previous_row = previous_row or [0] * len(raw_row)
        filter_type = filters[row_index % len(filters)]
        neighbors = zip(
            [0] * bytes_per_pixel + raw_row,
            previous_row,
            [0] * bytes_per_pixel + previous_row,
        )
        scanlines += bytes(
            [
                filter_type,
                *(
                    (value - _predict_filter_byte(filter_type, *adjacent)) % 256
                    for value, adjacent in zip(raw_row, neighbors)
                ),
            ]
        )
        previous_row = raw_row
    return scanlines


def _predict_filter_byte(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]
