"""Lightweight, deterministic stub models with the real models' shapes, for runs without pretrained weights."""

import functools
import hashlib
import re

import numpy as np

from limnery.defaults import HIDDEN_STATE_DIMS, VECTOR_DIMS
from limnery.functions import png
from limnery.functions.text import WORD_PATTERN
from limnery.models import ImageEncoder, Renderer, SentenceEncoder, TokenEncoder

_WORD_CACHE_SIZE = 1 << 16
_PATCH_SIZE = 8


def word_hash_encoder(dims: int = VECTOR_DIMS) -> SentenceEncoder:
    """Encode texts by signed feature hashing: each word adds 1 or -1 to one bucket, and the sum is L2-normalized."""

    def load():
        find_words = re.compile(WORD_PATTERN).findall

        @functools.lru_cache(_WORD_CACHE_SIZE)
        def get_counter_index(word: str) -> int:
            """Return the word's counter index. Each bucket has one positive and one negative counter."""
            digest = hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()
            return 2 * (int(digest[:8], 16) % dims) + int(digest[15], 16) % 2

        def encode(texts: list[str]) -> np.ndarray:
            indices = [
                2 * dims * row + get_counter_index(word)
                for row, text in enumerate(texts)
                for word in find_words(text.lower())
            ]
            counts = np.bincount(
                np.array(indices, np.intp), minlength=2 * dims * len(texts)
            )
            sums = (counts[0::2] - counts[1::2]).reshape(len(texts), dims)
            return sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)

        return encode

    return load


def token_hash_encoder(dims: int = HIDDEN_STATE_DIMS) -> TokenEncoder:
    """Encode each token as 1 in its id's bucket plus 0.5 in its position's bucket. Padding encodes to zeros."""

    def encode(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        hidden_states = np.zeros((*input_ids.shape, dims), np.float16)
        rows, positions = np.nonzero(attention_mask)
        hidden_states[rows, positions, input_ids[rows, positions] % dims] = 1
        hidden_states[rows, positions, positions % dims] += 0.5
        return hidden_states

    return lambda: encode


def patch_image_encoder() -> ImageEncoder:
    """Encode each 8x8 patch as its red, green, blue and gray means and the log variances of those means."""

    def encode(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid_size = images.shape[-1] // _PATCH_SIZE
        crop_size = grid_size * _PATCH_SIZE
        patch_rows = images[..., :crop_size, :crop_size].reshape(
            len(images), 3, grid_size, _PATCH_SIZE, crop_size
        )
        pooling_matrix = (
            np.repeat(np.eye(grid_size, dtype=np.float32), _PATCH_SIZE, axis=0)
            / _PATCH_SIZE**2
        )
        means = patch_rows.sum(axis=3) @ pooling_matrix
        mean_squares = (
            np.einsum("...yx,...yx->...x", patch_rows, patch_rows) @ pooling_matrix
        )
        variances = (mean_squares - np.square(means)).clip(1e-4) / _PATCH_SIZE**2
        means, variances = (
            np.hstack([rgb, rgb.mean(axis=1, keepdims=True)])
            for rgb in (means, variances)
        )
        return means, np.log(variances)

    return lambda: encode


def swatch_renderer(image_size: int = 16) -> Renderer:
    """Render a 4x4 color grid derived from a hash of the checkpoint name, prompt and sampler settings."""

    def load(_workspace_id: int, checkpoint_name: str):
        cell_idx = np.arange(image_size) * 4 // image_size

        def render(prompt: str, num_steps: int, guidance: float) -> bytes:
            digest = hashlib.sha384(
                f"{checkpoint_name}|{num_steps}|{guidance}|{prompt}".encode()
            ).digest()
            return png.encode(
                np.frombuffer(digest, np.uint8).reshape(4, 4, 3)[cell_idx][:, cell_idx]
            )

        return render

    return load
