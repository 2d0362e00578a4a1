"""Span-level language identification.

Each word is scored per language from its letter trigrams, and languages that do not use the word's
script are excluded. Viterbi decoding then finds the best label sequence with a fixed penalty for each
language switch, so a loanword does not start a new span but a quoted paragraph does.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.errors import InputError
from limnery.llm.documents import annotate_documents, clean_text, slice_batches
from limnery.llm.words import build_list_column, offsets, owners, is_run_start
from limnery.runtime.session import MEGABYTE

UNDETERMINED = "und"

# The main Unicode blocks of each script, as (first, last) code points. All other letters map to _OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_NUM_SCRIPTS = 2 + len(SCRIPT_RANGES)
_MAX_LETTER_CODE_POINT = 0x3FFFF

_TRIGRAM_BITS = 17
_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS

# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.01
# Smoothing weight: this much of the mean over all languages is added to each language's trigram frequencies.
_BACKGROUND_SHARE = 0.02
# The trigrams of a word overlap, so each letter is counted three times.
_OVERLAP = 3
_EXCLUDED_SCORE = -1e4

# Bounds memory use: Viterbi stores one score per word and language, and decodes all texts in a slice at once.
_SLICE_BYTES_TIMES_LANGUAGES = 16 * MEGABYTE

_OUTPUT_SCHEMA = "lang_pred STRING, score DOUBLE, n_letters LONG, spans ARRAY<STRUCT<start: LONG, end: LONG, lang: STRING>>"


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script and to lowercase form."""

    scripts: np.ndarray
    lower: np.ndarray

    @staticmethod
    def build() -> "Alphabet":
        """Build the lookup tables from ``SCRIPT_RANGES`` and Python's Unicode database."""
        characters = list(map(chr, range(_MAX_LETTER_CODE_POINT + 1)))
        scripts = np.full(len(characters), _OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in blocks:
                scripts[first : last + 1] = script_id
        scripts[
            [unicodedata.category(character)[0] != "L" for character in characters]
        ] = _NO_LETTER
        lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        return Alphabet(scripts, lower * (scripts != _NO_LETTER))


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed trigrams per language, and the candidate languages for each script.

    ``languages`` is sorted by amount of training text, descending.
    """

    languages: list[str]
    trigram_scores: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet


class _LetterFeatures:
    """The words (runs of same-script letters) in a batch of texts, and the hashed trigram centred on each letter."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        code_points = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = 1 + offsets(pc.utf8_length(texts).to_numpy() + 1)
        scripts = alphabet.scripts.take(code_points, mode="clip")
        lower = alphabet.lower.take(code_points, mode="clip")
        run_starts = np.flatnonzero(is_run_start(scripts))
        word_runs = np.flatnonzero(scripts[run_starts] != _NO_LETTER)
        starts = run_starts[word_runs]
        self.lengths = run_starts[word_runs + 1] - starts
        self.scripts = scripts[starts]
        self.counts = np.diff(np.searchsorted(starts, text_offsets))
        self.starts = starts - np.repeat(text_offsets[:-1], self.counts)
        hashes = (lower[:-2] * np.uint32(0x85EBCA6B) + lower[1:-1]) * np.uint32(
            0xC2B2AE35
        ) + lower[2:]
        self.trigrams = (
            hashes[scripts[1:-1] != _NO_LETTER] * np.uint32(0x9E3779B1)
        ) >> np.uint32(32 - _TRIGRAM_BITS)


def fit_language_model(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model by counting trigrams and scripts per language over all (``text``, ``lang``) rows.

    Rows with a null language or no letters are ignored. The model is broadcast and takes half a
    megabyte per language, so more than ``max_languages`` languages raise ``InputError``.
    """
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        clean_text(), F.col("lang").cast("string")
    )
    languages = [
        row.lang
        for row in labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    ]
    if len(languages) > max_languages:
        raise InputError(f"the examples name more than {max_languages} languages")
    alphabet = Alphabet.build()
    broadcast_alphabet = examples.sparkSession.sparkContext.broadcast(alphabet)
    n_features = _TRIGRAM_BUCKETS + _NUM_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(len(languages) * n_features, np.int64)
        for batch in slice_batches(batches):
            features = _LetterFeatures(batch["text"], broadcast_alphabet.value)
            row_offsets = np.repeat(
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * n_features,
                features.counts,
            )
            np.add.at(
                cell_counts,
                np.repeat(row_offsets, features.lengths) + features.trigrams,
                1,
            )
            np.add.at(
                cell_counts,
                row_offsets + _TRIGRAM_BUCKETS + features.scripts,
                features.lengths,
            )
        nonzero_cells = np.flatnonzero(cell_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "times": cell_counts[nonzero_cells]}
        )

    totals = (
        labelled.mapInArrow(count_features, "cell LONG, times LONG")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    letter_counts = counts[:, _TRIGRAM_BUCKETS:].sum(axis=1)
    order = np.argsort(-letter_counts, kind="stable")[: np.count_nonzero(letter_counts)]
    frequencies = counts[order] / letter_counts[order, None]
    background = (
        frequencies[:, :_TRIGRAM_BUCKETS].sum(axis=0) / max(len(order), 1)
        + 0.01 / _TRIGRAM_BUCKETS
    )
    scores = (
        np.log(frequencies[:, :_TRIGRAM_BUCKETS] + _BACKGROUND_SHARE * background)
        / _OVERLAP
    )
    written_in = frequencies[:, _TRIGRAM_BUCKETS:].T >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        [languages[i] for i in order], scores.astype(np.float32), written_in, alphabet
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_letters`` and ``spans`` to each row, computed from its full ``text``.

    ``spans`` are the single-language ranges, as code point offsets. ``lang_pred`` is the language
    with the most letters; ties go to the one with more training text. ``score`` is that language's
    fraction of the letters times its posterior probability on those letters.

    Letters in a script that no language uses count towards no language, so a text with only such
    letters gets the most common language with score 0. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with score 0 and no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 8)
    return annotate_documents(
        docs,
        _OUTPUT_SCHEMA,
        lambda: lambda batch: _predict_batch(
            batch, broadcast_model.value, switch_penalty
        ),
        slice_bytes=slice_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences and return the best state for each row of ``scores``.

    The sequences are concatenated, with lengths given by ``counts``. Rows are reordered by time step,
    longest sequence first, so that each step operates on a contiguous slice.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    length_rank = np.argsort(np.argsort(-counts, kind="stable"))
    step = np.arange(len(scores)) - np.repeat(offsets(counts)[:-1], counts)
    step_starts = offsets(np.bincount(step))
    time_major_idx = step_starts[step] + np.repeat(length_rank, counts)
    bounds = step_starts.tolist()

    # Forward pass: ``trellis`` ends up with the best path score into each state, relative to the best state's.
    trellis = np.empty_like(scores)
    trellis[time_major_idx] = scores
    prev_scores = np.zeros_like(trellis[: bounds[1]])
    for start, end in zip(bounds, bounds[1:]):
        step_scores = trellis[start:end]
        step_scores += prev_scores[: end - start]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -penalty)

    # Backtrack: stay in the same state unless it trails the best state by more than the switch penalty.
    path = trellis.argmax(axis=1)
    states = np.arange(scores.shape[1], dtype=np.int16)
    backpointers = np.where(trellis >= -penalty, states, path.astype(np.int16)[:, None])
    rows = np.arange(len(scores))
    for prev_start, start, end in reversed(list(zip(bounds, bounds[1:], bounds[2:]))):
        active = slice(prev_start, prev_start + end - start)
        path[active] = backpointers[rows[active], path[start:end]]
    return path[time_major_idx]


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel, penalty: float) -> list:
    features = _LetterFeatures(batch["text"], model.alphabet)
    n_texts = len(batch)
    n_languages = len(model.languages)
    text_idx = owners(features.counts)
    n_letters = np.bincount(text_idx, features.lengths, n_texts).astype(np.int64)
    if not n_languages or not len(text_idx):
        return [[UNDETERMINED] * n_texts, np.zeros(n_texts), n_letters, [[]] * n_texts]

    word_starts = offsets(features.lengths)[:-1]
    scores = np.stack(
        [
            np.add.reduceat(row.take(features.trigrams), word_starts)
            for row in model.trigram_scores
        ],
        1,
    )
    is_known_script = model.written_in.any(axis=1)[features.scripts]
    scores = np.where(
        model.written_in[features.scripts],
        scores,
        scores.min(axis=1, keepdims=True) + _EXCLUDED_SCORE,
    )
    path = viterbi_decode(scores, features.counts, penalty)

    letters_per_lang = np.bincount(
        text_idx * n_languages + path,
        features.lengths * is_known_script,
        n_texts * n_languages,
    ).reshape(n_texts, n_languages)
    top_lang = letters_per_lang.argmax(axis=1)
    in_top_lang = is_known_script & (path == top_lang[text_idx])
    log_likelihoods = np.stack(
        [np.bincount(text_idx, column * in_top_lang, n_texts) for column in scores.T], 1
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    score = (
        letters_per_lang.max(axis=1)
        / np.maximum(n_letters, 1)
        * likelihoods[np.arange(n_texts), top_lang]
        / likelihoods.sum(axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    first_words = np.flatnonzero(is_run_start(text_idx, path))
    last_words = np.append(first_words[1:], len(path)) - 1
    fields = [
        features.starts[first_words],
        features.starts[last_words] + features.lengths[last_words],
        labels.take(path[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    predicted = labels.take(np.where(n_letters > 0, top_lang, n_languages))
    return [
        predicted,
        score,
        n_letters,
        build_list_column(np.bincount(text_idx[first_words], minlength=n_texts), spans),
    ]
