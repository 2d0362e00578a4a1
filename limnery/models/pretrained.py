"""Loaders for pretrained models in shared storage.

A model directory contains the ONNX export ``model.onnx`` and, for text models, ``tokenizer.json``.
A static text model, whose token embeddings are context-independent, may provide ``token_vectors.npy``
instead of the export: an embedding matrix with one row per token id. The ``onnxruntime`` and
``tokenizers`` packages are required only on executors, and only when one of these loaders runs.
"""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from limnery.defaults import ENCODER_BATCH_SIZE, TOKEN_LENGTH
from limnery.functions.batches import to_list_array
from limnery.models import ImageEncoder, SentenceEncoder, TokenEncoder, Tokenizer
from limnery.runtime import storage
from limnery.runtime.files import read_bytes
from limnery.runtime.tasks import map_batches

ONNX_MODEL_FILE = "model.onnx"
TOKEN_VECTORS_FILE = "token_vectors.npy"


def resolve_sentence_encoder(
    spark: SparkSession, models_dir: str, model_name: str
) -> SentenceEncoder:
    """Return a loader for the encoder in ``<models_dir>/<model_name>``. An unknown name fails fast on the driver."""
    model_dir = storage.qualify_path(spark, f"{models_dir}/{model_name}")
    if storage.exists(spark, f"{model_dir}/{TOKEN_VECTORS_FILE}"):
        return make_sentence_encoder(
            model_dir, tokens=make_static_token_encoder(model_dir)
        )
    storage.require_path_exists(
        spark, f"{model_dir}/{ONNX_MODEL_FILE}", f"sentence encoder {model_name!r}"
    )
    return make_sentence_encoder(model_dir)


def make_sentence_encoder(
    model_dir: str, window_size: int = 256, tokens: TokenEncoder | None = None
) -> SentenceEncoder:
    """Return a loader for an encoder that mean-pools a text model's hidden states and L2-normalizes them.

    Texts longer than ``window_size`` tokens are encoded in multiple windows rather than truncated. Hidden
    states come from the ``tokens`` encoder if given, otherwise from the ONNX model in ``model_dir``.
    """

    def load():
        tokenizer = _load_tokenizer(model_dir)
        encode_tokens = (tokens or make_token_encoder(model_dir))()
        tokenizer.enable_truncation(window_size)

        def sum_hidden_states(sequences: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(sequence) for sequence in sequences])
            mask = np.arange(max(1, lengths.max())) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(sequences)
            return (encode_tokens(ids, mask) * mask[..., None]).sum(axis=1)

        def encode(texts: list[str]) -> np.ndarray:
            windows_by_text = [
                [encoding, *encoding.overflowing]
                for encoding in tokenizer.encode_batch(texts)
            ]
            sequences = [
                window.ids for windows in windows_by_text for window in windows
            ]
            batch_starts = range(0, len(sequences), len(texts))
            sums = np.concatenate(
                [
                    sum_hidden_states(sequences[start : start + len(texts)])
                    for start in batch_starts
                ]
            )
            vectors = np.add.reduceat(
                sums,
                np.cumsum([0] + [len(windows) for windows in windows_by_text[:-1]]),
            )
            return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)

        return encode

    return load


def make_token_encoder(model_dir: str) -> TokenEncoder:
    """Return a loader for an ONNX text model whose first output is its last hidden state."""

    def load():
        model = _load_model(model_dir)
        input_names = [model_input.name for model_input in model.get_inputs()]

        def encode(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": input_ids,
                "attention_mask": attention_mask,
                "token_type_ids": 0 * input_ids,
            }
            return model.run(
                None, {name: inputs[name].astype(np.int64) for name in input_names}
            )[0]

        return encode

    return load


def make_static_token_encoder(model_dir: str) -> TokenEncoder:
    """Return a loader for a text model that looks up each token in a static embedding matrix."""

    def load():
        embeddings = np.load(
            io.BytesIO(read_bytes(f"{model_dir}/{TOKEN_VECTORS_FILE}")),
            allow_pickle=False,
        )
        return lambda input_ids, _attention_mask: embeddings[input_ids].astype(
            np.float32, copy=False
        )

    return load


def make_image_encoder(model_dir: str) -> ImageEncoder:
    """Return a loader for a VAE encoder whose output concatenates means and log variances on the channel axis."""

    def load():
        model = _load_model(model_dir)

        def encode(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            means, log_variances = np.split(
                model.run(None, {model.get_inputs()[0].name: images})[0], 2, axis=1
            )
            return means, log_variances

        return encode

    return load


def make_subword_tokenizer(
    model_dir: str, max_length: int = TOKEN_LENGTH, padding_id: int | None = None
) -> Tokenizer:
    """Return a text model's own subword tokenizer as a drop-in replacement for the word tokenizer.

    ``padding_id`` defaults to the id of the end-of-sequence token.
    """

    def load():
        tokenizer = _load_tokenizer(model_dir)
        tokenizer.enable_truncation(max_length)
        pad_id = tokenizer.encode("").ids[-1] if padding_id is None else padding_id
        tokenizer.enable_padding(length=max_length, pad_id=pad_id)

        def encode(captions: pa.Array) -> list[pa.Array]:
            encodings = tokenizer.encode_batch(captions.to_pylist())
            ids = [encoding.ids for encoding in encodings]
            masks = [encoding.attention_mask for encoding in encodings]
            return [
                to_list_array(np.array(values, np.int32)) for values in (ids, masks)
            ]

        return encode

    def tokenize(captions_df: DataFrame) -> DataFrame:
        return map_batches(
            captions_df,
            ["caption"],
            "input_ids ARRAY<INT>, attention_mask ARRAY<INT>",
            load,
            ENCODER_BATCH_SIZE,
        )

    return tokenize


def _load_model(model_dir: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # Spark already runs one task per core.
    providers = [
        name
        for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
        if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(
        read_bytes(f"{model_dir}/{ONNX_MODEL_FILE}"), options, providers
    )


def _load_tokenizer(model_dir: str):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(
        read_bytes(f"{model_dir}/tokenizer.json")
    )
    tokenizer.no_padding()
    return tokenizer
