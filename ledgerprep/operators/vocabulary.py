"""Match cleaned header labels against a vocabulary of known spellings.

A label equal to a lower-cased canonical name maps to that name, with score 1. Any other label
maps to the name of the highest-scoring candidate, with ties going to the earliest.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.similarity import ratio
from ledgerprep.operators.similarity_join import similar_pairs
from ledgerprep.operators.skew import lookup_join, repartition_across_cores
from ledgerprep.schema import HEADER_ALIASES

DEFAULT_THRESHOLD = 0.7

# A vocabulary table up to this size is collected into the UDF closure. A larger one is joined.
MAX_SHIPPED_CANDIDATES = 2_000

# A match needs a score above zero, regardless of the threshold.
_LOWEST_THRESHOLD = 1e-9


class Candidate(NamedTuple):
    """One spelling of a canonical name."""

    canonical_name: str
    spelling: str


BUILT_IN_VOCABULARY = tuple(
    Candidate(name, spelling)
    for name, aliases in HEADER_ALIASES.items()
    for spelling in (*aliases, name)
)

# Candidates in order of precedence, or a table of alias_no, canonical_name and candidate.
Vocabulary = Sequence[Candidate] | DataFrame


def with_best_match(
    df: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the ``canonical_name`` and ``score`` for each row's ``label``, or nulls if unmatched.

    Scoring is slow, so deduplicate the input first.
    """
    if isinstance(vocabulary, DataFrame):
        ordered = vocabulary.orderBy("alias_no").select("canonical_name", "candidate")
        rows = ordered.limit(MAX_SHIPPED_CANDIDATES + 1).collect()
        if len(rows) > MAX_SHIPPED_CANDIDATES:
            labels = df.select("label").dropna().distinct()
            return lookup_join(
                df, _best_match_by_join(labels, vocabulary, threshold), ["label"]
            )
        vocabulary = [Candidate(*row) for row in rows]
    match_label = make_label_matcher(vocabulary, threshold)

    @F.arrow_udf("canonical_name string, score double")
    def best_match(labels: pa.Array) -> pa.Array:
        fields = {"canonical_name": pa.string(), "score": pa.float64()}
        return pa.array(map(cache(match_label), labels.to_pylist()), pa.struct(fields))

    matched = with_columns_evaluated_once(
        repartition_across_cores(df), {"best": best_match("label")}
    )
    return matched.select(*df.columns, "best.*")


def make_label_matcher(
    vocabulary: Sequence[Candidate], threshold: float
) -> Callable[[str | None], tuple[str | None, float | None]]:
    """Return a function that maps a label to its canonical name and score, or ``(None, None)``."""
    exact_names = {name.lower(): name for name, _ in reversed(vocabulary)}
    spellings = [(name, spelling.lower().strip()) for name, spelling in vocabulary]

    def match_label(label: str | None) -> tuple[str | None, float | None]:
        if label is None:
            return None, None
        if label in exact_names:
            return exact_names[label], 1.0
        text = label.lower().strip()
        best_name = None
        best_score = None
        for name, spelling in spellings:
            score = ratio(
                text, spelling, floor=best_score or max(threshold, _LOWEST_THRESHOLD)
            )
            if score not in (None, best_score):
                best_name, best_score = name, score
        return best_name, best_score

    return match_label


def _best_match_by_join(
    labels: DataFrame, vocabulary: DataFrame, threshold: float
) -> DataFrame:
    def deduplicate_aliases(key: Column, key_name: str) -> DataFrame:
        return vocabulary.groupBy(key.alias(key_name)).agg(
            F.min("alias_no").alias("alias_no"),
            F.min_by("canonical_name", "alias_no").alias("canonical_name"),
        )

    spellings = deduplicate_aliases(F.col("candidate"), "second")
    clamped_threshold = min(max(threshold, _LOWEST_THRESHOLD), 1.0)
    fuzzy_matches = (
        similar_pairs(labels, spellings.select("second"), clamped_threshold)
        .filter(F.col("score") >= threshold)
        .join(spellings, "second")
        .selectExpr(
            "first AS label", "alias_no", "canonical_name", "score", "false AS is_exact"
        )
    )
    exact_matches = labels.join(
        deduplicate_aliases(F.lower("canonical_name"), "label"), "label"
    ).withColumns({"score": F.lit(1.0), "is_exact": F.lit(True)})
    ranking_key = F.struct("is_exact", "score", F.bitwise_not("alias_no"))
    return (
        fuzzy_matches.unionByName(exact_matches)
        .groupBy("label")
        .agg(F.max_by(F.struct("canonical_name", "score"), ranking_key).alias("best"))
        .select("label", "best.*")
    )
