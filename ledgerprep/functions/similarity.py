"""Ratcliff/Obershelp string similarity, for which Spark has no built-in function."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerprep.functions.columns import ColumnOrName, as_column


def _longest_common_substring(left: str, right: str) -> str:
    """Return the longest common substring, breaking ties by earliest position in ``left``."""
    longest, start, end = "", 0, 1
    while end <= len(left):
        if left[start:end] in right:
            longest = left[start:end]
        else:
            start += 1
        end += 1
    return longest


def ratio(left: str, right: str, floor: float = 0.0) -> float | None:
    """Return ``2 * matched characters / total length``, or None if that is below ``floor``.

    Matches the longest common substring, then repeats on the segments to either side of it.
    Exits early once too few characters remain to reach ``floor``.
    """
    total_length = len(left) + len(right)
    if total_length == 0:
        return 1.0
    max_matches = min(len(left), len(right))
    stack = [(left, right)]
    while 2 * max_matches / total_length >= floor:
        if not stack:
            return 2 * max_matches / total_length
        left_segment, right_segment = stack.pop()
        max_matches -= min(len(left_segment), len(right_segment))
        if common := _longest_common_substring(left_segment, right_segment):
            max_matches += len(common)
            for segment_pair in zip(
                left_segment.split(common, 1), right_segment.split(common, 1)
            ):
                if all(segment_pair):
                    max_matches += min(map(len, segment_pair))
                    stack.append(segment_pair)
    return None


def similarity(left: ColumnOrName, right: ColumnOrName, floor: float = 0.0) -> Column:
    """Compute :func:`ratio` (0 to 1) for two string columns after lowercasing and stripping.

    The score is asymmetric: ``tide`` against ``diet`` is 0.25 and the reverse is 0.5. Return null
    if either input is null or the score is below ``floor``.
    """

    def score_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = list(zip(left_texts.to_pylist(), right_texts.to_pylist()))
        scores = {
            (a, b): ratio(a.lower().strip(), b.lower().strip(), floor)
            for a, b in set(pairs)
            if a is not None and b is not None
        }
        return pa.array(map(scores.get, pairs), pa.float64())

    return F.arrow_udf(score_batch, DoubleType())(as_column(left), as_column(right))
