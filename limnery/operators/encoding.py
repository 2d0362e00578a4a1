"""Batch inference with frozen encoders over captions, token ids and images."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from limnery.errors import require_positive
from limnery.functions import pixels, png
from limnery.functions.batches import iter_chunks, pack_tensor, to_list_array, to_matrix
from limnery.models import ImageEncoder, SentenceEncoder, TokenEncoder
from limnery.operators.pictures import transformed
from limnery.runtime.tasks import map_batches


def embed(captions: DataFrame, encoder: SentenceEncoder, batch_size: int) -> DataFrame:
    """Add the ``embedding`` of each non-null ``caption``. Supports batch and streaming DataFrames."""
    require_positive(batch_size=batch_size)

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for texts in iter_chunks(
            (text for batch in batches for text in batch.to_pylist()), batch_size
        ):
            model = model or encoder()
            vectors = np.asarray(model(texts), np.float32)
            if vectors.ndim != 2 or len(vectors) != len(texts):
                raise ValueError(
                    f"the encoder gave shape {vectors.shape} for {len(texts)} texts"
                )
            yield to_list_array(vectors)

    return captions.withColumn(
        "embedding", F.arrow_udf(embed_batches, ArrayType(FloatType()))("caption")
    )


def encode_tokens(
    sequences: DataFrame, encoder: TokenEncoder, batch_size: int
) -> DataFrame:
    """Encode ``input_ids`` and ``attention_mask`` into half-precision ``states``, packed as a tensor.

    ``tokens``, ``dims`` and ``mean_norm`` (of the unpadded states) summarize the tensor, so a run
    can be validated without unpacking it.
    """

    def load_batch_fn():
        model = encoder()

        def encode_batch(input_ids: pa.Array, attention_mask: pa.Array) -> list:
            mask = to_matrix(attention_mask)
            states = np.asarray(model(to_matrix(input_ids), mask), np.float16)
            token_counts = mask.sum(axis=1)
            norms = np.zeros(mask.shape)
            norms[mask > 0] = np.linalg.norm(
                states[mask > 0].astype(np.float32), axis=1
            )
            return [
                map(pack_tensor, states),
                token_counts,
                [states.shape[2]] * len(mask),
                norms.sum(axis=1) / token_counts.clip(1),
            ]

        return encode_batch

    output_schema = "states BINARY, tokens INT, dims INT, mean_norm DOUBLE"
    return map_batches(
        sequences,
        ["input_ids", "attention_mask"],
        output_schema,
        load_batch_fn,
        batch_size,
    )


def encode_images(
    images_df: DataFrame,
    transforms: Sequence[pixels.Transform],
    encoder: ImageEncoder,
    batch_size: int,
) -> DataFrame:
    """Encode each decodable ``image`` into ``latent_mean`` and ``latent_logvar``, flattened channel-first.

    Decoding, transforming and encoding run in the same task, so the large pixel tensors are never stored.
    ``elements``, ``latent_std`` (of the mean's elements) and ``mean_logvar`` summarize each latent.
    """

    def load_batch_fn():
        encode = load_image_encoder(transforms, encoder)

        def encode_batch(images: pa.Array) -> list:
            means, log_variances = encode(images)
            summary = (
                [means.shape[1]] * len(means),
                means.std(axis=1),
                log_variances.mean(axis=1),
            )
            return [to_list_array(means), to_list_array(log_variances), *summary]

        return encode_batch

    output_schema = "latent_mean ARRAY<FLOAT>, latent_logvar ARRAY<FLOAT>, elements INT, latent_std FLOAT, mean_logvar FLOAT"
    return map_batches(images_df, ["image"], output_schema, load_batch_fn, batch_size)


def load_image_encoder(
    transforms: Sequence[pixels.Transform], encoder: ImageEncoder
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Load an image encoder inside a task and return a function from PNG bytes to flattened means and log variances."""
    model = encoder()

    def encode(images: pa.Array) -> list[np.ndarray]:
        tensors = np.stack(
            [
                transformed(png.parse_png(data), transforms)
                for data in images.to_pylist()
            ]
        )
        return [
            np.asarray(output, np.float32).reshape(len(tensors), -1)
            for output in model(pixels.to_unit_range(tensors))
        ]

    return encode
