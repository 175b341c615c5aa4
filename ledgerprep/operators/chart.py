"""Validation and matching of journal account numbers and names against the chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.text import normalize_text, is_filled, normalize_code
from ledgerprep.operators.keyed_table import KEY
from ledgerprep.operators.similarity_join import (
    candidate_pairs,
    score_pairs,
    similarity_clusters,
)
from ledgerprep.operators.skew import lookup_join, repartition_across_cores, tiled_join
from ledgerprep.schema import ACCOUNT, ACCOUNT_NAME, ENTRY
from ledgerprep.sources.workspace import materialise


def find_unknown_account_postings(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find posted accounts missing from the chart and suggest a match ignoring case and spaces."""
    posted = (
        lines.filter(is_filled(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(ENTRY).alias("journal_count"),
        )
    )
    normalized_accounts = accounts.groupBy(
        normalize_code(KEY).alias("tidy_number")
    ).agg(F.min(KEY).alias("likely_account"))
    return (
        posted.join(accounts, F.col(ACCOUNT) == F.col(KEY), "left_anti")
        .join(
            normalized_accounts, normalize_code(ACCOUNT) == F.col("tidy_number"), "left"
        )
        .drop("tidy_number")
    )


def score_account_names(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score the similarity of each posted account name to that account's chart description."""
    names = (
        lines.select(ACCOUNT, ACCOUNT_NAME)
        .filter(F.col(ACCOUNT_NAME).isNotNull())
        .distinct()
    )
    descriptions = accounts.filter(F.col("description").isNotNull())
    pairs = repartition_across_cores(
        names.join(descriptions, F.col(ACCOUNT) == F.col(KEY))
    )
    return score_pairs(pairs, ACCOUNT_NAME, "description").select(
        ACCOUNT, ACCOUNT_NAME, "score"
    )


def _normalized_descriptions(accounts: DataFrame) -> DataFrame:
    descriptions = accounts.filter(is_filled("description"))
    return descriptions.select(KEY, normalize_text("description").alias("text"))


def recover_account_numbers(
    lines: DataFrame,
    accounts: DataFrame,
    min_score: float = 0.7,
    full_recall_score: float = 0.9,
) -> DataFrame:
    """Suggest an account for each line that has an account name but no number.

    The best match is always found if it scores at least ``full_recall_score``. Weaker matches, down
    to ``min_score``, are found on a best-effort basis. Lowering ``full_recall_score`` generates
    more candidates, which is expensive on a large chart.
    """
    missing_account = lines.filter(
        ~is_filled(ACCOUNT) & is_filled(ACCOUNT_NAME)
    ).select("line_id", normalize_text(ACCOUNT_NAME).alias("text"))
    chart = (
        _normalized_descriptions(accounts).groupBy("text").agg(F.min(KEY).alias(KEY))
    )
    # Most names match the chart exactly and can skip fuzzy matching.
    exact_lookup = materialise(lookup_join(missing_account, chart, ["text"]))
    unmatched_names = exact_lookup.filter(F.col(KEY).isNull()).select("text").distinct()

    pairs = candidate_pairs(
        unmatched_names, chart.select("text"), full_recall_score, min_score
    )
    best_matches = (
        score_pairs(pairs, "first", "second", min_score)
        .join(chart.withColumnRenamed("text", "second"), "second")
        .groupBy(F.col("first").alias("text"))
        .agg(
            F.min_by(KEY, F.struct(-F.col("score"), KEY)).alias("nearest"),
            F.max("score").alias("score"),
        )
    )
    return lookup_join(exact_lookup, best_matches, ["text"]).select(
        "line_id",
        F.coalesce(KEY, "nearest").alias("suggested_account"),
        F.when(F.col(KEY).isNotNull(), 1.0).otherwise(F.col("score")).alias("score"),
    )


def find_similar_account_pairs(
    accounts: DataFrame, threshold: float = 0.95
) -> DataFrame:
    """Return all account pairs with description similarity >= ``threshold``, smaller number first.

    Distinct descriptions are matched first and then joined back to accounts. A description shared
    by many accounts produces all their pairs, so a tiled join spreads the skew across tasks.
    """
    descriptions = _normalized_descriptions(accounts)
    text_counts = descriptions.groupBy("text").agg(F.count("*").alias("accounts"))
    distinct_texts = text_counts.select("text")
    candidates = candidate_pairs(distinct_texts, distinct_texts, threshold)
    exact_pairs = text_counts.filter("accounts > 1").select("text", "text", F.lit(1.0))
    fuzzy_pairs = score_pairs(
        candidates.filter("first != second"), "first", "second", threshold
    )
    left = materialise(
        fuzzy_pairs.union(exact_pairs).join(
            descriptions.toDF("account_a", "first"), "first"
        )
    )
    return (
        tiled_join(
            left.drop("first"), descriptions.toDF("account_b", "second"), "second"
        )
        .filter("account_a < account_b")
        .select("account_a", "account_b", "score")
    )


def group_duplicate_accounts(accounts: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Cluster accounts linked transitively by near-duplicate descriptions.

    Each cluster is identified by its smallest account number. Unlike a list of pairs, the result
    has one row per account, regardless of how many share a description.
    """
    descriptions = _normalized_descriptions(accounts)
    clusters = similarity_clusters(descriptions.select("text").distinct(), threshold)
    members = lookup_join(
        descriptions, clusters.toDF("text", "family"), ["text"]
    ).select(KEY, F.coalesce("family", "text").alias("family"))
    groups = members.groupBy("family").agg(
        F.min(KEY).alias("group_account"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups.filter("group_size > 1"), ["family"], "inner"
    ).drop("family")
