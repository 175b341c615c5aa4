"""Vectorized word splitting and word shape feature extraction over batches of bytes.

A word shape is the word's sequence of character classes with consecutive repeats collapsed:
``Ann.Lee7@mail.org`` becomes ``Aa.Aa9@a.a``. It is independent of language and spelling.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerprep.llm.batches import flatten_bytes, sizes_to_offsets, run_starts

FEATURE_BITS = 18

# Character classes, numbered from 1. Any other ASCII character is a word separator, and all
# non-ASCII characters are treated as lowercase.
_CHAR_CLASSES = (
    "\n",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    "+",
    "([",
    ")]",
    *".-_@:/%",
)
_GAP, _LINE_END, _LOWER, _UPPER, _DIGIT, _PLUS, _OPEN, _CLOSE = range(8)
_SHAPE_RUNS = 16
_MAX_DIGITS = 24
_MAX_LENGTH = 48


def _build_char_class_table() -> np.ndarray:
    table = np.where(np.arange(256) < 128, _GAP, _LOWER).astype(np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES, 1):
        table[list(characters.encode())] = class_id
    return table


_CHAR_CLASS_BY_BYTE = _build_char_class_table()


@dataclass(frozen=True)
class WordFeatures:
    """Word spans and features for a batch of newline-terminated texts concatenated in ``data``.

    ``starts`` and ``ends`` are the words' byte offsets. ``features`` has one row of hashed features
    per template, and ``line_lengths`` holds the word count of each line that contains words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    features: np.ndarray

    def locate(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each word span's text index and start and end code point offsets in that text."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_idx = (
            np.searchsorted(self.text_offsets, self.starts[first_words], side="right")
            - 1
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                self.text_offsets[text_idx],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return text_idx, starts - text_starts, ends - text_starts


def extract_word_features(texts: pa.Array) -> WordFeatures:
    """Split non-null texts into words and extract their shape features.

    A word spans the first to the last alphanumeric character between two separators. Numbers also
    include a leading plus sign or enclosing brackets.
    """
    data, text_offsets = flatten_bytes(pc.binary_join_element_wise(texts, "\n", ""))
    byte_classes = _CHAR_CLASS_BY_BYTE.take(data)
    run_offsets = np.append(run_starts(byte_classes), len(data))
    run_classes = byte_classes.take(run_offsets[:-1])

    alnum_runs = np.flatnonzero((run_classes >= _LOWER) & (run_classes <= _DIGIT))
    word_start_idx = run_starts(
        np.cumsum(run_classes <= _LINE_END, dtype=np.int32)[alnum_runs]
    )
    first_runs = alnum_runs[word_start_idx]
    last_runs = alnum_runs[np.roll(word_start_idx, -1) - 1]
    prefix_classes = np.where(
        run_classes[first_runs] == _DIGIT, run_classes[first_runs - 1], _GAP
    )
    is_bracketed = (prefix_classes == _OPEN) & (run_classes[first_runs + 1] == _CLOSE)
    last_runs = last_runs + (is_bracketed & (first_runs == last_runs))
    first_runs = first_runs - (is_bracketed | (prefix_classes == _PLUS))

    starts = run_offsets[first_runs]
    ends = run_offsets[last_runs + 1]
    digit_cumsum = sizes_to_offsets(np.diff(run_offsets) * (run_classes == _DIGIT))
    line_starts = run_starts(
        np.cumsum(run_classes == _LINE_END, dtype=np.int32)[first_runs]
    )
    features = _build_features(
        *_encode_shapes(run_classes, first_runs, last_runs),
        digit_counts=np.minimum(
            digit_cumsum[last_runs + 1] - digit_cumsum[first_runs], _MAX_DIGITS
        ),
        lengths=np.minimum(ends - starts, _MAX_LENGTH) // 4,
        line_starts=line_starts,
    )
    line_lengths = np.diff(line_starts, append=len(starts))
    return WordFeatures(data, text_offsets, starts, ends, line_lengths, features)


def _encode_shapes(
    run_classes: np.ndarray, first_runs: np.ndarray, last_runs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's shape, packed as four bits per run, and its character class bitmask."""
    shapes = run_classes[first_runs].astype(np.int64)
    masks = 1 << shapes
    active = np.flatnonzero(last_runs > first_runs)
    for step in range(1, _SHAPE_RUNS):
        next_classes = run_classes[first_runs[active] + step].astype(np.int64)
        shapes[active] = shapes[active] << 4 | next_classes
        masks[active] |= 1 << next_classes
        active = active[last_runs[active] > first_runs[active] + step]
    return shapes, masks


def _build_features(
    shapes: np.ndarray,
    masks: np.ndarray,
    digit_counts: np.ndarray,
    lengths: np.ndarray,
    line_starts: np.ndarray,
) -> np.ndarray:
    shapes_with_digits = shapes * 31 + digit_counts
    prev_shapes = np.roll(shapes_with_digits, 1)
    next_shapes = np.roll(shapes_with_digits, -1)
    prev_shapes[line_starts] = next_shapes[line_starts - 1] = 0
    mask_features = masks << 5 | digit_counts, masks << 5 | lengths
    templates = shapes, shapes_with_digits, *mask_features, prev_shapes, next_shapes
    features = np.empty((len(templates), len(shapes)), np.int32)
    for i, values in enumerate(templates):
        salted = (values * 7 + i).view(np.uint64)
        features[i] = salted * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            64 - FEATURE_BITS
        )
    return features
