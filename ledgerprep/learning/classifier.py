"""A decision list classifier (Yarowsky, 1994), trained with aggregations and applied with joins.

Each row has a set of typed features, such as the words of its description. Every feature seen in
training becomes a rule predicting its most frequent label, and the most reliable matching rule
determines a row's prediction. The model is a table, so label and vocabulary sizes are unbounded,
and prediction takes at most two lookups per feature regardless of the number of labels.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.skew import lookup_join, materialise_lookup_table
from ledgerprep.sources.workspace import materialise, materialise_observed

# Added to every row, so rows with no other feature fall back to the most frequent label overall.
_FALLBACK_FEATURE = "any:"
# Maximum number of rules for frequent features to broadcast to every task.
_MAX_COMMON_RULES = 200_000


class Predictions(NamedTuple):
    """Predicted rows and holdout accuracy, which is None if no rows were held out."""

    rows: DataFrame
    held_out_accuracy: float | None


def clues(**features_by_kind: Column) -> Column:
    """Build an array of ``kind:value`` features from one string or string array column per kind.

    Prefixing via concat and split supports code generation, whereas ``transform`` does not.
    """
    prefixed = (
        F.concat_ws(f"\0{kind}:", F.lit(""), values)
        for kind, values in features_by_kind.items()
    )
    return F.split(F.concat(F.lit(_FALLBACK_FEATURE), *prefixed), "\0")


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Return the most frequent ``label``, ``reliability`` and ``support`` per feature (``clue``).

    Rows in the same ``batch`` are not independent, so they count once per feature and label. A rare
    feature's reliability depends on the consistency of other features of its kind: its precision is
    smoothed as under a Dirichlet prior, fitted to the label agreement of rows sharing a feature.
    """
    observations = training_df.select(
        F.explode("clues").alias("clue"), "label", "batch"
    ).distinct()
    n = F.col("count")
    feature_stats = materialise(
        observations.groupBy("clue", "label")
        .count()
        .groupBy("clue", F.substring_index("clue", ":", 1).alias("kind"))
        .agg(
            F.min_by("label", F.struct(-n, "label")).alias("label"),
            F.max(n).alias("hits"),
            F.sum(n).alias("support"),
            F.try_divide(F.sum(n * (n - 1.0)), F.sum(n) * (F.sum(n) - 1.0)).alias(
                "agreement"
            ),
        )
    )
    consistency = (F.sum(F.coalesce("agreement", F.lit(0))) + 0.5) / (
        F.count("agreement") + 1
    )
    kind_priors = feature_stats.groupBy("kind").agg(
        (1 / consistency - 1).alias("doubt")
    )
    reliability = F.col("hits") / (F.col("support") + F.col("doubt"))
    return feature_stats.join(materialise_lookup_table(kind_priors), "kind").select(
        "clue", "label", reliability.alias("reliability"), "support"
    )


def _select_best_rules(
    inference_df: DataFrame, rules: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each row's ``keys`` and the most reliable ``rule`` matching its features, if any.

    Most of a row's features are common. These are resolved with a map-side join, so only the rare
    features are shuffled.
    """
    sortable_rule = F.struct(-F.col("reliability"), -F.col("support"), "label").alias(
        "rule"
    )
    is_common = F.col("support") * _MAX_COMMON_RULES > (
        rules.agg(F.sum("support")).first()[0] or 0
    )
    common_rules = materialise_lookup_table(
        rules.filter(is_common).select("clue", sortable_rule)
    )
    rare_rules = rules.filter(~is_common).select("clue", sortable_rule)

    def explode_features(df: DataFrame) -> DataFrame:
        return df.select(*keys, F.explode("clues").alias("clue"))

    best_rule = F.min("rule").alias("rule")
    unmatched = F.collect_list(F.when(F.col("rule").isNull(), F.col("clue"))).alias(
        "clues"
    )
    common_matches = materialise(
        lookup_join(explode_features(inference_df), common_rules, ["clue"])
        .groupBy(*keys)
        .agg(best_rule, unmatched)
    )
    rare_matches = lookup_join(
        explode_features(common_matches), rare_rules, ["clue"], "inner"
    ).drop("clue")
    return (
        common_matches.drop("clues")
        .unionByName(rare_matches)
        .groupBy(*keys)
        .agg(best_rule)
    )


def train_and_predict(
    examples: DataFrame, key: str, prediction_col: str
) -> Predictions:
    """Train on ``clues`` and ``label``, then predict labels for held-out and unlabelled rows.

    Labelled rows with ``hold_out`` set are excluded from training. The result has the columns
    ``key``, ``held_out`` and ``prediction_col``, which is null only if the training set is empty.
    """
    is_training = F.col("label").isNotNull() & ~F.col("hold_out")
    inference_df = examples.filter(~is_training).select(
        key, F.col("label").alias("truth"), "clues"
    )
    rules = learn_rules(examples.filter(is_training))
    predictions = _select_best_rules(inference_df, rules, [key, "truth"]).select(
        key, "truth", F.col("rule.label").alias(prediction_col)
    )
    is_correct = (F.col(prediction_col) == F.col("truth")).cast("int")
    materialised_df, metrics = materialise_observed(
        predictions, accuracy=F.avg(is_correct)
    )
    result_df = materialised_df.select(
        key, F.col("truth").isNotNull().alias("held_out"), prediction_col
    )
    return Predictions(result_df, metrics["accuracy"])
