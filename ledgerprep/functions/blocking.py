"""Blocking keys for similarity joins: similar strings are guaranteed to share a join key.

Two strings with similarity ``t`` have at most ``(1 - t)`` times their combined length in unmatched
characters, their mismatch budget. This gives three key types, none of which has false negatives.

Projections
    Deleting every occurrence of the unmatched characters makes the strings equal. Each character
    has a fixed bit vector, and projection ``v`` keeps those whose vector has an odd overlap
    with ``v``. Any ``r`` vectors of ``r + 1`` bits have an even overlap with some nonzero ``v``,
    so one projection deletes them all (Pagh, "Locality-sensitive hashing without false
    negatives", 2016). Larger budgets are split across partitions of the alphabet. A projection
    samples the whole string, so a common prefix alone does not cause a collision.

Rare letters
    Low thresholds fall back to prefix filtering: two strings with ``m`` matching characters share
    one that is not among the ``m - 1`` most frequent of either. The key combines that character
    with the length band of the shorter string. The scheme is asymmetric, so each string has
    ``keys`` for the left side of a join and ``partner_keys`` for the right.

Long texts
    With a large budget, even unrelated strings share characters and short substrings, and would
    collide on hundreds of keys. They all get ``LONG_TEXT_KEY`` instead, and
    :func:`find_candidate_pairs` filters them one pair of blocks at a time.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerprep.functions.columns import ColumnOrName, as_column

LONG_TEXT_KEY = 0

_MIN_PROJECTION_THRESHOLD = 0.8
_MAX_PROJECTION_BUDGET = 17
_MAX_RARE_LETTER_LENGTH = 64
_VECTOR_BITS = 6
# Code points are reduced modulo this alphabet size.
_ALPHABET = 256
# Characters by descending frequency in ledger text. The order only affects performance.
_COMMON_LETTERS = " eatnroislcdupmg_hbfyvk-,w.123jxzq"
# Growth factor between consecutive length bands.
_BAND_FACTOR = 1.1
# Keys are polynomial hashes with this base, which wrap around at 64 bits.
_HASH_BASE = 0x5851F42D4C957F2D
# Floating-point tolerance, so that scores exactly at the threshold are not dropped.
_EPSILON = 1e-9


def _has_odd_overlap(vectors: np.ndarray, projections: np.ndarray) -> np.ndarray:
    is_odd = np.array([bits.bit_count() % 2 == 1 for bits in range(2**_VECTOR_BITS)])
    return is_odd[vectors[:, None] & projections]


def _build_letter_codes(num_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each character an alphabet partition and a bit vector.

    A projection that keeps few common characters makes unrelated strings collide, so common
    characters are assigned greedily to favor the projections with the least coverage so far.
    """
    rng = np.random.RandomState(num_parts)
    part_by_char = rng.randint(num_parts, size=_ALPHABET)
    vector_by_char = rng.randint(2**_VECTOR_BITS, size=_ALPHABET)
    vectors = np.arange(2**_VECTOR_BITS)
    keep_mask = _has_odd_overlap(vectors, vectors[1:])
    # Small budgets use only the first projections, so those get higher weights.
    weights = np.tile(vectors[1:] ** -0.5, (num_parts, 1))
    for rank, code_point in enumerate(map(ord, _COMMON_LETTERS)):
        part, vector = divmod((weights @ keep_mask.T).round(9).argmax(), len(vectors))
        part_by_char[code_point], vector_by_char[code_point] = part, vector
        weights[part, keep_mask[vector]] *= (rank + 8) / (len(_COMMON_LETTERS) + 8)
    return part_by_char, vector_by_char


_LETTER_CODES = {
    num_parts: _build_letter_codes(num_parts)
    for num_parts in range(1, _MAX_PROJECTION_BUDGET // _VECTOR_BITS + 2)
}


def _projection_keys(
    code_points: np.ndarray, num_parts: int, budget: int
) -> np.ndarray:
    """Return one key per string and projection.

    For a fixed ``num_parts``, a larger budget produces a superset of the keys.
    """
    part_by_char, vector_by_char = _LETTER_CODES[num_parts]
    part, projection = (
        axis.ravel() for axis in np.mgrid[:num_parts, 1 : 2 << (budget // num_parts)]
    )
    keep_mask = (part_by_char[:, None] == part) & _has_odd_overlap(
        vector_by_char, projection
    )

    keys = np.tile(
        (num_parts << 16 | part << 8 | projection).astype(np.int64),
        (len(code_points), 1),
    )
    for chars in code_points.T:
        keys = np.where(
            keep_mask[chars % _ALPHABET], keys * _HASH_BASE + chars[:, None], keys
        )
    return keys


def _rare_letter_keys(text: str, threshold: float) -> list[int]:
    """Return prefix-filter keys: positive as a pair's shorter string, negative as its longer."""
    if not text:
        return [1, -1]

    def rarity(occurrence: tuple[str, int]) -> tuple[int, str]:
        char, nth = occurrence
        return nth * (_COMMON_LETTERS.find(char) % (len(_COMMON_LETTERS) + 1) + 4), char

    occurrences = (
        (c, nth) for c, count in Counter(text).items() for nth in range(1, count + 1)
    )
    tokens_by_rarity = [
        nth << 21 | ord(c) for c, nth in sorted(occurrences, key=rarity, reverse=True)
    ]

    def get_prefix_keys(shorter_length: int) -> set[int]:
        min_matches = math.ceil(threshold * (len(text) + shorter_length) / 2 - _EPSILON)
        return {
            token << 8 | _length_band(shorter_length)
            for token in tokens_by_rarity[: len(text) - min_matches + 1]
        }

    min_length = max(math.ceil(len(text) * threshold / (2 - threshold) - _EPSILON), 1)
    min_length_by_band = {
        _length_band(n): n for n in range(len(text), min_length - 1, -1)
    }
    partner_lengths = [
        n for n in min_length_by_band.values() if n <= _MAX_RARE_LETTER_LENGTH
    ]
    keys_as_longer = (
        -key for length in partner_lengths for key in get_prefix_keys(length)
    )
    keys_as_shorter = (
        [LONG_TEXT_KEY]
        if len(text) > _MAX_RARE_LETTER_LENGTH
        else get_prefix_keys(len(text))
    )
    return [*keys_as_shorter, *keys_as_longer]


def _length_band(length: int) -> int:
    return int(math.log(length, _BAND_FACTOR))


def _compute_blocking_keys(code_points: np.ndarray, threshold: float) -> np.ndarray:
    """Compute projection and long-text keys for equal-length strings (rows of code points)."""
    # The budget depends on the shorter string, which can be either side of the pair.
    length = code_points.shape[1]
    budget_per_char = 2 * (1 - threshold) / threshold
    min_partner_length = math.ceil(length / (1 + budget_per_char) - _EPSILON)
    min_budget, max_budget = (
        int(n * budget_per_char + _EPSILON) for n in (min_partner_length, length)
    )
    budgets = range(min_budget, min(max_budget, _MAX_PROJECTION_BUDGET) + 1)
    max_budget_by_parts = {budget // _VECTOR_BITS + 1: budget for budget in budgets}
    keys = [
        _projection_keys(code_points, *hash_family)
        for hash_family in max_budget_by_parts.items()
    ]
    if max_budget > _MAX_PROJECTION_BUDGET:
        keys.append(np.full((len(code_points), 1), LONG_TEXT_KEY))
    return np.hstack(keys)


def _compute_sketches(code_points: np.ndarray) -> np.ndarray:
    """Compute bit sketches whose Hamming distance is a lower bound on unmatched characters.

    Each character occurrence flips one bit, determined by the character and its occurrence index.
    """
    sorted_chars = np.sort(code_points)
    positions = np.arange(code_points.shape[1])
    run_starts = np.maximum.accumulate(
        positions * (np.diff(sorted_chars, prepend=-1) != 0), axis=1
    )
    return np.bitwise_xor.reduce(
        1 << (sorted_chars + 27 * (positions - run_starts)) % 63, axis=1
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def profile_texts(texts: Sequence[str], threshold: float) -> list[dict]:
    """Return the ``keys``, ``partner_keys``, ``length`` and ``sketch`` of each string."""
    texts_by_length, profiles = defaultdict(list), {}
    for text in texts:
        texts_by_length[len(text)].append(text)
    for length, group in texts_by_length.items():
        code_points = _code_points("".join(group)).reshape(len(group), length)
        if threshold < _MIN_PROJECTION_THRESHOLD:
            keys = [np.array(_rare_letter_keys(text, threshold)) for text in group]
            partner_keys = [-text_keys for text_keys in keys]
        else:
            keys = partner_keys = _compute_blocking_keys(code_points, threshold)
        for text, *fields in zip(
            group, keys, partner_keys, _compute_sketches(code_points).tolist()
        ):
            profiles[text] = dict(
                zip(("keys", "partner_keys", "sketch"), fields), length=length
            )
    return [profiles[text] for text in texts]


def blocking_profile(column: ColumnOrName, threshold: float) -> Column:
    """Apply :func:`profile_texts` to a non-null string column after lowercasing and stripping."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")

    def profile_batch(texts: pa.Array) -> pa.Array:
        profiles = profile_texts(
            [text.lower().strip() for text in texts.to_pylist()], threshold
        )
        keys_type = pa.list_(pa.int64())
        int_type = pa.int64()
        fields = {
            "keys": keys_type,
            "partner_keys": keys_type,
            "length": int_type,
            "sketch": int_type,
        }
        return pa.array(profiles, pa.struct(fields))

    profile_schema = (
        "keys array<bigint>, partner_keys array<bigint>, length bigint, sketch bigint"
    )
    return F.arrow_udf(profile_batch, profile_schema)(as_column(column))


def may_reach_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Return false if two profiles' ``length`` and ``sketch`` rule out a score of ``threshold``."""
    min_unmatched = F.greatest(
        F.abs(left["length"] - right["length"]),
        F.bit_count(left["sketch"].bitwiseXOR(right["sketch"])),
    )
    return (
        min_unmatched <= (left["length"] + right["length"]) * (1 - threshold) + _EPSILON
    )


def _build_lcs_counter(texts: Sequence[str]) -> Callable[[str], np.ndarray]:
    """Build a function that computes longest common subsequence (LCS) lengths against ``texts``.

    The strings are packed into one integer, one bit per character, with a guard bit after each to
    absorb the carry (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    code_points = np.concatenate([np.append(_code_points(text), -1) for text in texts])
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])

    def to_bitmask(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    valid_mask = to_bitmask(code_points >= 0)
    get_char_mask = cache(lambda char: to_bitmask(code_points == ord(char)))

    def compute_lcs_lengths(text: str) -> np.ndarray:
        unmatched = valid_mask
        for char in text:
            matches = unmatched & get_char_mask(char)
            unmatched = ((unmatched + matches) | (unmatched ^ matches)) & valid_mask
        matched_bytes = (unmatched ^ valid_mask).to_bytes(
            len(code_points) // 8 + 1, "little"
        )
        bits = np.unpackbits(np.frombuffer(matched_bytes, np.uint8), bitorder="little")
        return np.add.reduceat(bits, offsets, dtype=np.int64)

    return compute_lcs_lengths


def find_candidate_pairs(
    left_texts: Sequence[str],
    right_texts: Sequence[str],
    threshold: float,
    floor: float,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that pass :func:`may_reach_threshold` and could score at least ``floor``.

    Matched characters appear in the same order in both strings, so the LCS length is an upper
    bound on their count, regardless of the order in which the pair is scored.
    """
    if not left_texts or not right_texts:
        return

    def compute_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        sketches = np.array(
            [_compute_sketches(_code_points(text)[None]) for text in texts]
        )
        bits = np.unpackbits(sketches.view(np.uint8), axis=1).astype(np.float32)
        return np.array([len(text) for text in texts]), bits

    (left_lengths, left_bits), (right_lengths, right_bits) = compute_features(
        left_texts
    ), compute_features(right_texts)
    total_lengths = left_lengths[:, None] + right_lengths
    hamming_distances = left_bits @ (1 - right_bits.T) + (1 - left_bits) @ right_bits.T
    min_unmatched = np.maximum(
        abs(left_lengths[:, None] - right_lengths), hamming_distances
    )
    within_budget = min_unmatched <= total_lengths * (1 - threshold) + _EPSILON

    compute_lcs_lengths = _build_lcs_counter(right_texts)
    for i in np.flatnonzero(within_budget.any(axis=1)):
        may_reach_floor = (
            2 * compute_lcs_lengths(left_texts[i])
            >= floor * total_lengths[i] - _EPSILON
        )
        yield from ((i, j) for j in np.flatnonzero(within_budget[i] & may_reach_floor))
