"""Map extract headers to the journal's canonical columns and report on the mapping.

The input has one row per column of an extract: ``sample_id``, ``extract_id``, ``column_no`` and
``header_text``. Headers are deduplicated before scoring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.text import normalize_header
from ledgerprep.operators.ordered import OrderedGroups, previous
from ledgerprep.operators.skew import lookup_join
from ledgerprep.operators.vocabulary import (
    BUILT_IN_VOCABULARY,
    DEFAULT_THRESHOLD,
    Candidate,
    Vocabulary,
    make_label_matcher,
    with_best_match,
)
from ledgerprep.schema import (
    CANONICAL_NAMES,
    LINEAGE_COLUMNS,
    REQUIRED_CELLS,
    field_name,
)
from ledgerprep.sources.workspace import materialise


def with_labels(headers: DataFrame) -> DataFrame:
    """Add the normalized header text as ``label``."""
    return with_columns_evaluated_once(
        headers, {"label": normalize_header("header_text")}
    )


def match_headers(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the ``canonical_name`` and ``score`` of each header; both are null without a match."""
    distinct_headers = with_labels(headers.select("header_text").distinct())
    matches = with_best_match(distinct_headers, vocabulary, threshold).drop("label")
    return lookup_join(headers, matches, ["header_text"])


def match_priority() -> Column:
    """Return a sort key for columns matching the same name: highest score first, then leftmost."""
    return F.struct(-F.col("score"), "column_no", "sample_id")


def missing_required() -> Column:
    """Return an aggregate listing the required names missing from a group's ``canonical_name``."""
    required_names = (CANONICAL_NAMES[column] for column in REQUIRED_CELLS)
    missing = (
        F.when(F.count_if(F.col("canonical_name") == name) == 0, name)
        for name in required_names
    )
    return F.array_compact(F.array(*missing))


def conform_headers(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Assign each column a ``final_name`` that is case-insensitively unique within its extract.

    Each canonical name goes to its best-matching column, which is ``renamed``. An ``outscored`` or
    ``unmatched`` column keeps its header, with its ``sample_id`` appended if the header is empty
    or already in use.
    """
    matched = materialise(
        match_headers(headers, vocabulary, threshold).select(
            "sample_id",
            "extract_id",
            "column_no",
            "header_text",
            "canonical_name",
            "score",
        )
    )

    def count_suffix_underscores(column: str) -> Column:
        return F.length(F.regexp_extract(column, r"(?<!_)(_++)-?\d++\z", 1))

    # An appended id is preceded by more underscores than any existing numeric suffix in the
    # extract, so it cannot cause a new collision. The window sees one row per canonical name.
    max_underscores = F.greatest(
        *map(count_suffix_underscores, ("header_text", "canonical_name"))
    )
    best_matches = (
        matched.groupBy("extract_id", "canonical_name")
        .agg(
            F.min_by("sample_id", match_priority()).alias("winner"),
            F.max(F.coalesce(max_underscores, F.lit(0))).alias("underscores"),
        )
        .withColumn(
            "underscores",
            F.max("underscores").over(Window.partitionBy("extract_id")) + 1,
        )
    )
    outcome = (
        F.when(F.col("canonical_name").isNull(), "unmatched")
        .when(F.col("sample_id") == F.col("winner"), "renamed")
        .otherwise("outscored")
    )
    is_renamed = F.col("outcome") == "renamed"
    preferred_name = F.coalesce("canonical_name", "header_text")
    with_outcome = (
        lookup_join(matched, best_matches, ["extract_id", "canonical_name"])
        .withColumn("outcome", outcome)
        .withColumn("canonical_name", F.when(is_renamed, F.col("canonical_name")))
        .withColumn("folded", F.lower(preferred_name))
    )
    name_owners = with_outcome.groupBy("extract_id", "folded").agg(
        F.min_by("sample_id", F.struct(~is_renamed, "column_no", "sample_id")).alias(
            "keeper"
        )
    )
    keeps_name = (F.col("sample_id") == F.col("keeper")) & (preferred_name != "")
    suffixed_name = F.concat_ws(
        "", preferred_name, F.repeat(F.lit("_"), "underscores"), "sample_id"
    )
    return lookup_join(with_outcome, name_owners, ["extract_id", "folded"]).select(
        "sample_id",
        "extract_id",
        "outcome",
        "canonical_name",
        F.when(keeps_name, preferred_name).otherwise(suffixed_name).alias("final_name"),
    )


def conform_columns(
    df: DataFrame,
    vocabulary: Sequence[Candidate] = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rename the best-matching columns of ``df`` to their canonical names. No data is read.

    Lineage columns are left unchanged. Any other column that collides with an assigned name gets
    its index appended.
    """
    normalized = F.transform(F.lit(df.columns), lambda name: normalize_header(name))
    (labels,) = df.sparkSession.range(1, numPartitions=1).select(normalized).first()
    best_scores, best_indices = {}, {}
    for index, (name, score) in enumerate(
        map(make_label_matcher(vocabulary, threshold), labels)
    ):
        if (
            name
            and score > best_scores.get(name, 0)
            and df.columns[index] not in LINEAGE_COLUMNS
        ):
            best_scores[name], best_indices[name] = score, index

    reserved = {
        variant.lower() for name in best_indices for variant in (name, field_name(name))
    }
    new_names = [
        f"{c}_{index}" if c.lower() in reserved else c
        for index, c in enumerate(df.columns)
    ]
    for name, index in best_indices.items():
        new_names[index] = name
    return df.toDF(*new_names)


def check_extract_columns(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report each extract's missing required columns and whether it is ``loadable``."""
    return (
        match_headers(headers, vocabulary, threshold)
        .groupBy("extract_id")
        .agg(
            F.count("*").alias("column_count"),
            F.count_distinct("canonical_name").alias("matched_names"),
            missing_required().alias("missing_required"),
        )
        .withColumn("loadable", F.array_size("missing_required") == 0)
    )


def unmatched_labels(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return unmatched labels with usage counts and nearest name, as candidates for new aliases."""
    labelled = with_labels(headers.filter(F.col("header_text").isNotNull()))
    label_counts = labelled.groupBy("label").agg(
        F.count("*").alias("sample_count"),
        F.count_distinct("extract_id").alias("extract_count"),
    )
    with_nearest = (
        with_best_match(label_counts, vocabulary, threshold=0)
        .withColumnsRenamed(
            {"canonical_name": "nearest_name", "score": "nearest_score"}
        )
        .fillna(0.0, ["nearest_score"])
    )
    return with_nearest.filter(
        F.col("nearest_name").isNull() | (F.col("nearest_score") < threshold)
    )


def threshold_sweep(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold_percents: Sequence[int] = range(50, 101, 5),
) -> DataFrame:
    """Evaluate matches against each header's ``confirmed_name`` over a range of thresholds.

    The best candidate does not depend on the threshold, so labels are scored only once.
    """
    confirmed = headers.filter(F.col("confirmed_name").isNotNull())
    score_counts = (
        match_headers(confirmed, vocabulary, min(threshold_percents) / 100)
        .groupBy(
            "score",
            (F.col("canonical_name") == F.col("confirmed_name")).alias("agrees"),
            (F.col("confirmed_name") == "none").alias("is_foreign"),
        )
        .agg(F.count("*").alias("headers"))
    )
    # A zero-count row keeps every threshold in the output even if no header is confirmed.
    zero_count_row = headers.sparkSession.range(1).toDF("headers")
    is_matched = F.coalesce(
        F.col("score") >= F.col("threshold_percent") / 100, F.lit(False)
    )
    metric_conditions = {
        "right_matches": is_matched & F.col("agrees"),
        "wrong_matches": is_matched & ~F.col("agrees"),
        "right_rejections": ~is_matched & F.col("is_foreign"),
        "missed": ~is_matched & ~F.col("is_foreign"),
    }
    return (
        score_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("threshold_percent", F.explode(F.lit(list(threshold_percents))))
        .groupBy("threshold_percent")
        .agg(
            *(
                F.sum(F.when(condition, F.col("headers")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )


def header_drift(headers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Report schema drift: labels ``added`` or ``removed`` since the feed's previous extract."""
    # Each collected set is bounded by the distinct labels of a single header row.
    label_sets = headers.groupBy("extract_id").agg(
        F.sort_array(F.collect_set(normalize_header("header_text"))).alias("labels")
    )
    feed_extracts = label_sets.join(
        extracts.filter(F.col("feed").isNotNull()), "extract_id"
    )
    feed_groups = OrderedGroups(["feed"], ["received_at", "extract_id"])
    with_previous = feed_groups.scan(
        feed_groups.split(
            feed_extracts.select("extract_id", "feed", "received_at", "labels")
        ),
        previous_extract_id=previous(F.col("extract_id")),
        previous_labels=previous(F.col("labels")),
    )
    return with_previous.filter("labels != previous_labels").select(
        "extract_id",
        "feed",
        "previous_extract_id",
        F.array_except("labels", "previous_labels").alias("added"),
        F.array_except("previous_labels", "labels").alias("removed"),
    )
