"""Extend the header vocabulary with the spelling variants found in source extracts."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.text import is_filled
from ledgerprep.operators.headers import with_labels
from ledgerprep.operators.similarity_join import similar_pairs, similarity_clusters
from ledgerprep.operators.skew import lookup_join
from ledgerprep.operators.vocabulary import (
    BUILT_IN_VOCABULARY,
    DEFAULT_THRESHOLD,
    Vocabulary,
    with_best_match,
)
from ledgerprep.sources.workspace import materialise, materialise_observed


def _distinct_labels(headers: DataFrame) -> DataFrame:
    distinct_headers = with_labels(headers.select("header_text").distinct())
    return distinct_headers.filter(is_filled("label")).select("label").distinct()


def label_clusters(headers: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Cluster labels into the connected components of their string similarity graph.

    Each cluster is identified by its minimum label. A label with no similar labels forms a
    singleton cluster.
    """
    labels = materialise(_distinct_labels(headers))
    members = similarity_clusters(labels, threshold).withColumnRenamed("node", "label")
    clusters = members.groupBy("component").agg(
        F.min("label").alias("smallest"), F.count("*").alias("size")
    )
    return labels.join(
        lookup_join(members, clusters, ["component"]), "label", "left"
    ).select(
        "label",
        F.coalesce("smallest", "label").alias("cluster_label"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def expand_aliases(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Propagate canonical names to labels from their most similar matched label until convergence.

    ``round_no`` is a label's number of hops from the vocabulary: 0 for a direct match, and null if
    it is unreachable. The search is breadth-first: each round compares the unmatched labels only
    with those matched in the previous round, and keeps only each label's best match. No pair is
    scored twice or stored, and labels matched in the same round are never compared.
    """
    is_matched = F.col("canonical_name").isNotNull()
    closest_name = F.min_by("canonical_name", F.struct(-F.col("score"), "second"))
    match_results = with_best_match(
        _distinct_labels(headers), vocabulary, threshold
    ).drop("score")
    round_results = []
    for round_no in count():
        labels, metrics = materialise_observed(
            match_results, named=F.count_if(is_matched), rows=F.count("*")
        )
        frontier = labels.filter(is_matched)
        unmatched = labels.filter(~is_matched).select("label")
        round_results.append(frontier.withColumn("round_no", F.lit(round_no)))
        if metrics["named"] in (0, metrics["rows"]):
            return reduce(DataFrame.union, round_results).unionByName(
                unmatched, allowMissingColumns=True
            )
        pairs = similar_pairs(unmatched, frontier.select("label"), threshold)
        candidates = lookup_join(
            pairs, frontier.withColumnRenamed("label", "second"), ["second"]
        )
        best_matches = candidates.groupBy(F.col("first").alias("label")).agg(
            closest_name.alias("canonical_name")
        )
        match_results = unmatched.join(best_matches, "label", "left")
