"""Tests for the PNG codec and pixel transforms. All images and corruptions are synthetic."""

import io
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limnery.functions import png
from limnery.functions.batches import pack_tensor, unpack_tensor
from limnery.sources.picture_files import read_picture_files
from tests.support import plain
from tests.support.pictures import (
    SAMPLES_PER_PIXEL,
    chunk,
    encode_png,
    make_gradient_image,
    resize_crop_normalize,
)

FORMATS = [("L", depth) for depth in (1, 2, 4, 8, 16)] + [
    ("P", depth) for depth in (1, 2, 4, 8)
]
FORMATS += [(mode, depth) for mode in ("LA", "RGB", "RGBA") for depth in (8, 16)]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.sampled_from(FORMATS),
    st.integers(1, 12),
    st.integers(1, 12),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
    st.booleans(),
)
def test_decodes_all_formats_and_filters(
    pixel_format, width, height, filters, interlaced
):
    (mode, depth), rng = pixel_format, np.random.default_rng(width * height)
    samples = rng.integers(0, 2**depth, (height, width, SAMPLES_PER_PIXEL[mode]))
    palette = rng.integers(0, 256, (256, 3))
    parsed = png.parse_png(
        encode_png(
            samples, mode, depth, filters, palette if mode == "P" else None, interlaced
        )
    )
    values = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    expected = (
        palette[samples[..., 0]]
        if mode == "P"
        else values[..., [0, 1, 2] if "RGB" in mode else [0, 0, 0]]
    )
    assert (parsed.width, parsed.height, parsed.mode) == (width, height, mode)
    assert np.array_equal(png.to_rgb(parsed), expected)


def test_large_images_are_validated_incrementally_and_unfiltered_in_bands(monkeypatch):
    monkeypatch.setattr(png, "_PIECE_BYTES", 50)
    monkeypatch.setattr(png, "_ROWS_PER_BAND", 4)
    parsed = png.parse_png(
        encode_png(
            make_gradient_image(21, 30, 1),
            filters=[4, 2, 3, 1, 4, 0, 4],
            interlaced=True,
        )
    )
    assert not parsed.inflated and np.array_equal(
        png.to_rgb(parsed), make_gradient_image(21, 30, 1)
    )


def test_parses_valid_400_megapixel_image():
    header = struct.pack(">IIBBBBB", 20_000, 20_000, 1, 0, 0, 0, 0)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", zlib.compress(bytes(20_000 * 2_501), 1)),
        (b"IEND", b""),
    ]
    assert (
        png.parse_png(
            b"\x89PNG\r\n\x1a\n" + b"".join(chunk(*part) for part in chunks)
        ).width
        == 20_000
    )


def test_rejects_file_truncated_or_corrupted_at_any_offset():
    valid_png = encode_png(make_gradient_image(5, 4, 0), filters=range(5))
    for offset in range(len(valid_png)):
        assert png.parse_png(valid_png[:offset]) is None
        assert (
            png.parse_png(
                valid_png[:offset]
                + bytes([valid_png[offset] ^ 1])
                + valid_png[offset + 1 :]
            )
            is None
        )
    assert png.parse_png(None) is None
    assert png.parse_png(valid_png + b"trailing bytes") is not None


@pytest.mark.parametrize(
    "header, lines",
    [
        ((2, 1, 8, 0), b"\0a"),
        ((1, 1, 8, 0), b"\0ab"),
        ((1, 1, 8, 0), b"\5a"),
        ((0, 1, 8, 0), b"\0"),
        ((1, 1, 8, 3), b"\0a"),
        ((1, 1, 4, 2), b"\0ab"),
        ((1, 1, 8, 5), b"\0a"),
        ((2**31, 2**31, 8, 0), b"\0a"),
    ],
    ids=[
        "short",
        "long",
        "filter",
        "no width",
        "no palette",
        "depth",
        "color type",
        "bomb",
    ],
)
def test_rejects_malformed_content_with_valid_checksums(header, lines):
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", *header, 0, 0, 0)),
        (b"IDAT", zlib.compress(lines)),
        (b"IEND", b""),
    ]
    assert (
        png.parse_png(b"\x89PNG\r\n\x1a\n" + b"".join(chunk(*part) for part in chunks))
        is None
    )


def test_decoder_and_encoder_match_spark_image_source(spark, data_dir, tmp_path):
    images = {
        row["image"]
        for row in plain.read_caption_rows(data_dir).values()
        if row["image"]
    }
    # Skip grayscale with alpha because Java applies a gamma curve to it. Also cover our own encoder's output.
    files = [
        image
        for image in images
        if (parsed := png.parse_png(image)) and parsed.mode != "LA"
    ]
    files += [
        png.encode(make_gradient_image(9, 5, 0)),
        encode_png(make_gradient_image(11, 9, 0), filters=range(5), interlaced=True),
        b"no picture",
    ]
    for i, content in enumerate(files):
        (tmp_path / f"{i}").write_bytes(content)
    decoded = read_picture_files(spark, str(tmp_path)).collect()
    assert len(decoded) == len(files)
    for origin, image in decoded:
        assert np.array_equal(
            plain.decode_rgb(image),
            plain.decode_rgb(files[int(origin.rsplit("/")[-1])]),
        )


@pytest.mark.parametrize("dtype", [np.uint8, np.float16])
def test_tensor_round_trip_preserves_shape_dtype_and_values(dtype):
    tensor = make_gradient_image(5, 4, 0).astype(dtype).transpose(2, 0, 1)
    np.testing.assert_array_equal(
        unpack_tensor(pack_tensor(tensor)), tensor, strict=True
    )
