"""Model interfaces used by jobs, and stub implementations that need no weights.

A job takes a *loader*: a function that is called once inside a task and returns the model as a
callable. Weights are therefore loaded on the executors and never serialized with the job.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

# Not a loader: it takes rows with a unique caption_id and a caption, and adds input_ids and attention_mask.
Tokenizer = Callable[[DataFrame], DataFrame]

# texts -> one embedding per text
SentenceEncoder = Callable[[], Callable[[list[str]], np.ndarray]]

# (input ids, attention masks), each batch x length -> batch x length x dims
TokenEncoder = Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# batch x 3 x size x size, values in [-1, 1] -> (means, log variances), each batch x 4 x size/8 x size/8
ImageEncoder = Callable[[], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]

# The loader takes (workspace id, checkpoint name); the model maps (prompt, sampler steps, guidance) -> PNG bytes
Renderer = Callable[[int, str], Callable[[str, int, float], bytes]]
