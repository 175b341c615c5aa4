"""Text encoding with a ``tokenizers`` file and a per-task cache of encoded words.

BPE never merges across pre-tokens, so a text can be split at any guaranteed pre-token boundary and
encoded word by word. Here, a word is the span between two such boundaries, including its leading
whitespace. Each boundary depends only on the two adjacent characters.
"""

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerprep.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets
from ledgerprep.llm.corpus import ASCII_SPACE

# Larger slices benefit more from word deduplication.
SLICE_BYTES = 2**21

# Approximate memory usage at which a task's cache is cleared.
_CACHE_BYTES = 2**26
_ENTRY_BYTES = 128
# End of the Latin, Greek and Cyrillic range, whose letters are normalized independently.
_SIMPLE_LETTERS_END = 0x530
_MAX_SPACE_CODE_POINT = 0x3000
# Synthetic text covering edge cases where word splitting could change the token ids.
_PROBE_TEXT = "It's 12.50,  said Zoë.\n\n\tÉté, İz  é Σας 語 'll... <|endoftext|> end "
# After a letter, these always start a new pre-token. Common special tokens have no such sequence.
_CLOSING_MARKS = ',.;:!?#$%&*)"'


def _build_suffix_lookup(predicate: Callable[[str], bool], stop: int) -> np.ndarray:
    """Build a two-byte suffix lookup for characters below ``stop`` that match ``predicate``."""
    table = np.zeros((256, 256), bool)
    for *prefix, last in (
        chr(code).encode() for code in range(stop) if predicate(chr(code))
    ):
        table[prefix[-1] if prefix else slice(None), last] = True
    return table


_IS_SPACE = np.array([chr(b) in ASCII_SPACE for b in range(256)])
_MAY_START_WORD = np.array([chr(b) in ASCII_SPACE + _CLOSING_MARKS for b in range(256)])
# Two bytes uniquely identify a letter in this range. Longer characters may be misclassified as
# whitespace, which only skips a split.
_ENDS_IN_LETTER = _build_suffix_lookup(
    lambda char: char.lower().isalpha(), _SIMPLE_LETTERS_END
)
_MAY_END_IN_SPACE = _build_suffix_lookup(str.isspace, _MAX_SPACE_CODE_POINT + 1)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split non-null texts losslessly and return the words and each text's word offsets.

    A word starts at the beginning of a whitespace run if its first character is ASCII, or at
    closing punctuation that follows a letter.
    """
    data, offsets = flatten_bytes(texts)
    pos = np.flatnonzero(_MAY_START_WORD.take(data))
    suffix = data.take(pos - 2, mode="clip").astype(np.int32) << 8 | data.take(
        pos - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos] = np.where(
        _IS_SPACE.take(data[pos]),
        ~_MAY_END_IN_SPACE.take(suffix),
        _ENDS_IN_LETTER.take(suffix),
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).view(pa.string())
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


class WordEncoder:
    """Fast, cached equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0
        letters = filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END)))
        letters = self._spellings(letters)
        spaces = self._spellings(ASCII_SPACE)
        self._spelling = str.maketrans(letters | spaces)
        self._is_plain = re.compile(
            f"(?:{'|'.join(spaces)})?[{''.join(letters)}]+"
        ).fullmatch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and each text's offsets."""
        words, offsets = split_words(texts)
        data, word_offsets = flatten_bytes(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return data.view(np.uint32), word_offsets[offsets] // 4

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's character and token offsets, and each text's word offsets."""
        words, offsets = split_words(texts)
        chars = pc.utf8_length(words.dictionary).to_numpy()
        tokens = np.diff(flatten_bytes(self._encode_distinct(words.dictionary))[1]) // 4
        indices = words.indices.to_numpy()
        return (
            np.column_stack(
                [sizes_to_offsets(chars[indices]), sizes_to_offsets(tokens[indices])]
            ),
            offsets,
        )

    def check(self) -> None:
        """Raise ``ValueError`` if splitting the probe texts into words changes their token ids."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE_TEXT, *(f"a  {token}  b{token}c" for token in added_tokens)]
        expected = (
            self._tokenizer.encode(probe, add_special_tokens=False) for probe in probes
        )
        if self.encode(pa.array(probes))[0].tolist() != [
            i for enc in expected for i in enc.ids
        ]:
            raise ValueError("this tokenizer does not encode word by word")

    def _spellings(self, characters) -> dict[str, str]:
        """Map characters that share a pre-token with a following letter to their model input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for char in characters:
            text = normalizer.normalize_str(char + "a") if normalizer else char + "a"
            pre_tokens = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            if len(pre_tokens) == 1:
                char_map[char] = pre_tokens[0][0][:-1]
        return char_map

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed bytes, encoding only on a cache miss."""
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        get_cached = self._cache.get
        words = words.to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: str) -> bytes:
        if self._is_plain(word):
            # Plain words can skip normalization and pre-tokenization, which cost more than merging.
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = self._cache[word] = array("I", ids).tobytes()
        self._cached_bytes += _ENTRY_BYTES + len(word) + len(packed)
        return packed


def broadcast_encoder(
    spark: SparkSession, path: str
) -> tuple[Callable[[], WordEncoder], int]:
    """Return a getter for a lazily created per-task encoder, and the vocabulary size.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    WordEncoder(tokenizer).check()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    encoder_cache = []

    def get_encoder() -> WordEncoder:
        if not encoder_cache:
            encoder_cache.append(WordEncoder(broadcast_tokenizer.value))
        return encoder_cache[0]

    return get_encoder, tokenizer.get_vocab_size()
