"""Finding similar texts in large tables without comparing every text with every other.

Texts meet in an equi-join on blocking keys, a bit sketch weeds out most chance meetings in the
JVM, and only the rest is scored. No key separates long texts, so those are compared in tiles of a
fixed size, which only the plausible pairs leave. No step loses a pair that reaches the threshold.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.blocking import (
    LONG_TEXT_KEY,
    blocking_profile,
    may_reach_threshold,
    find_candidate_pairs,
)
from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.similarity import similarity
from ledgerprep.operators.components import connected_components
from ledgerprep.operators.skew import (
    repartition_across_cores,
    partition_count_for,
    tiled_join,
)
from ledgerprep.sources.workspace import materialise_observed

# A tile pairs two blocks of long texts, each of about this many characters.
_BLOCK_CHARACTERS = 50_000
_TILES_PER_TASK = 16
# One task scores the candidates of about this many texts.
_TEXTS_PER_TASK = 2_500


class _ProfiledTexts(NamedTuple):
    """Texts with their profile, and apart the long ones with the number of blocks they fill."""

    texts: DataFrame
    rows: int
    long_texts: DataFrame
    blocks: int


def _profile_texts(texts: DataFrame, threshold: float) -> _ProfiledTexts:
    is_long = F.array_contains("profile.keys", LONG_TEXT_KEY)
    stored, seen = materialise_observed(
        repartition_across_cores(texts)
        .toDF("text")
        .withColumn("profile", blocking_profile("text", threshold)),
        rows=F.count("*"),
        blocks=F.ceil(
            F.sum(F.when(is_long, F.col("profile.length"))) / _BLOCK_CHARACTERS
        ),
    )
    return _ProfiledTexts(
        stored, seen["rows"], stored.filter(is_long), seen["blocks"] or 0
    )


def _with_blocking_keys(profiled: DataFrame, name: str, keys: str) -> DataFrame:
    outline = F.struct("profile.length", "profile.sketch").alias(f"{name}_outline")
    key = F.explode(F.array_distinct(f"profile.{keys}")).alias("key")
    keyed = profiled.select(F.col("text").alias(name), outline, key)
    return keyed.filter(F.col("key") != LONG_TEXT_KEY)


def _long_text_pairs(
    left: _ProfiledTexts, right: _ProfiledTexts, threshold: float, floor: float
) -> DataFrame:
    """The :func:`plausible_pairs` of long texts. A text travels once per tile, not per partner."""

    def dealt(
        side: _ProfiledTexts, own: str, other: str, other_blocks: int
    ) -> DataFrame:
        return side.long_texts.select(
            F.col("text").alias(own),
            F.pmod(F.xxhash64("text"), F.lit(side.blocks)).alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(
                f"{other}_block"
            ),
        )

    def compare(tile: pa.Table) -> pa.Table:
        firsts, seconds = (
            tile[name].drop_null().to_pylist() for name in ("first", "second")
        )
        plain = (
            [text.lower().strip() for text in texts] for texts in (firsts, seconds)
        )
        places = find_candidate_pairs(*plain, threshold, floor)
        pairs = [{"first": firsts[a], "second": seconds[b]} for a, b in places]
        return pa.Table.from_pylist(
            pairs, pa.schema({"first": pa.string(), "second": pa.string()})
        )

    blocks = "first_block", "second_block"
    tiles = dealt(left, "first", "second", right.blocks).unionByName(
        dealt(right, "second", "first", left.blocks), allowMissingColumns=True
    )
    if left is right:
        tiles = tiles.filter("first_block <= second_block")
    pairs = (
        tiles.repartition(
            partition_count_for(tiles, left.blocks * right.blocks, _TILES_PER_TASK),
            *blocks,
        )
        .groupBy(*blocks)
        .applyInArrow(compare, "first string, second string")
    )
    both_ways = "stack(2, first, second, second, first) AS (first, second)"
    return pairs.selectExpr(both_ways) if left is right else pairs


def candidate_pairs(
    firsts: DataFrame, seconds: DataFrame, threshold: float, floor: float | None = None
) -> DataFrame:
    """Pairs ``first``, ``second`` that include all that reach ``threshold`` in either order.

    Each input is one column of distinct, non-null texts. The lower the threshold, the more texts
    meet: the keys are sharp from about 0.85, and tell little below 0.7. A lower ``floor`` also
    keeps the weaker pairs of long texts that the search comes across. This runs jobs.
    """
    left = _profile_texts(firsts, threshold)
    right = left if seconds is firsts else _profile_texts(seconds, threshold)
    met = tiled_join(
        _with_blocking_keys(left.texts, "first", "keys"),
        _with_blocking_keys(right.texts, "second", "partner_keys"),
        "key",
    )
    plausible = met.filter(
        may_reach_threshold(F.col("first_outline"), F.col("second_outline"), threshold)
    )
    pairs = plausible.select("first", "second")
    if left.blocks and right.blocks:
        least = threshold if floor is None else min(floor, threshold)
        pairs = pairs.union(_long_text_pairs(left, right, threshold, least))
    tasks = partition_count_for(pairs, left.rows + right.rows, _TEXTS_PER_TASK)
    return pairs.repartition(tasks, "first", "second").distinct()


def score_pairs(
    pairs: DataFrame, first: str, second: str, floor: float = 0.0
) -> DataFrame:
    """Add the ``score`` of two text columns, and keep the rows in which it reaches ``floor``."""
    scored = with_columns_evaluated_once(
        pairs, {"score": similarity(first, second, floor)}
    )
    return scored.filter(F.col("score").isNotNull())


def similar_pairs(firsts: DataFrame, seconds: DataFrame, threshold: float) -> DataFrame:
    """Every ``first`` and ``second`` whose ``score``, in that order, reaches ``threshold``."""
    return score_pairs(
        candidate_pairs(firsts, seconds, threshold), "first", "second", threshold
    )


def similarity_clusters(texts: DataFrame, threshold: float) -> DataFrame:
    """The :func:`connected_components` of texts that are similar, the smaller one scored first."""
    pairs = candidate_pairs(texts, texts, threshold).filter("first < second")
    links = score_pairs(pairs, "first", "second", threshold)
    return connected_components(links.select("first", "second"))
