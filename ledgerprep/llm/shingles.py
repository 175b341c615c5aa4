"""Build sets of word shingles (n-grams) from texts.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle
width yields a single shingle of all its words, and a text without words yields none.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerprep.llm.batches import sizes_to_offsets, concat_ranges, mix64


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted integers, stored in a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class TokenizedTexts:
    """Non-null texts, split into words."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(split.flatten()).to_numpy() > 0
        encoded = split.flatten().filter(is_word).dictionary_encode()
        self._distinct = encoded.dictionary
        self._numbers = encoded.indices.to_numpy()
        self._counts = np.diff(sizes_to_offsets(is_word)[split.offsets.to_numpy()])

    def hashed_shingles(self, width: int) -> ShingleSets:
        """Return shingles as 64-bit hashes that are consistent across tasks."""
        vocabulary = self._distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return self._sets(
            hashes[self._numbers], width, lambda prefix, word: mix64(prefix) + word
        )

    def exact_shingles(self, width: int) -> ShingleSets:
        """Return shingles as small collision-free ids, comparable only within this batch."""

        def encode_pairs(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
            pairs = prefixes.astype(np.int64) << 32 | words
            return pa.array(pairs).dictionary_encode().indices.to_numpy()

        return self._sets(self._numbers + 1, width, encode_pairs)

    def _sets(self, words: np.ndarray, width: int, combine: Callable) -> ShingleSets:
        """Build shingles word by word. Texts are zero-padded so that short ones fill a shingle."""
        starts = sizes_to_offsets(self._counts + width - 1)
        padded = np.zeros(starts[-1], words.dtype)
        padded[concat_ranges(starts[:-1], self._counts)] = words
        shingles = padded
        for step in range(1, width):
            shingles = combine(shingles[:-1], padded[step:])
        counts = np.maximum(self._counts - width + 1, self._counts > 0)
        shingles = shingles[concat_ranges(starts[:-1], counts)]
        offsets = sizes_to_offsets(counts)

        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return ShingleSets(shingles[is_new], sizes_to_offsets(is_new)[offsets])
