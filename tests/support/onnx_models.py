"""Minimal ONNX test models, written directly in protobuf wire format to avoid depending on the onnx package."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7

WORDS = ["[UNK]", "[START]", "[END]", "a", "red", "kite", "boat"]
WORD_STATES = np.random.default_rng(0).standard_normal((len(WORDS), 6), np.float32)


def write_text_model(model_dir: Path) -> str:
    """Write a tokenizer and a model that looks up each token's hidden state in ``WORD_STATES``."""
    tokenizer = Tokenizer(
        models.WordLevel({word: index for index, word in enumerate(WORDS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[START] $A [END]", special_tokens=[("[START]", 1), ("[END]", 2)]
    )
    embedding_table = _encode_message(
        *((1, size) for size in WORD_STATES.shape),
        (2, _FLOAT),
        (8, "table"),
        (9, WORD_STATES.tobytes())
    )
    _write(
        model_dir,
        [(1, "table"), (1, "input_ids"), (4, "Gather")],
        (5, embedding_table),
        (11, _encode_value_info("input_ids", _INT64)),
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def write_image_model(model_dir: Path) -> str:
    """Write a model that concatenates its input with itself, so means and log variances both equal the pixels."""
    channel_axis = _encode_message((1, "axis"), (3, 1), (20, 2))
    _write(
        model_dir,
        [(1, "pixels"), (1, "pixels"), (4, "Concat"), (5, channel_axis)],
        (11, _encode_value_info("pixels", _FLOAT)),
    )
    return str(model_dir)


def _write(model_dir: Path, node_fields: list[tuple], *graph_fields: tuple) -> None:
    graph = _encode_message(
        (1, _encode_message(*node_fields, (2, "result"))),
        (2, "model"),
        *graph_fields,
        (12, _encode_value_info("result", _FLOAT))
    )
    model_dir.mkdir(parents=True)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
