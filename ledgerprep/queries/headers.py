"""Queries that match headers to canonical columns and maintain header aliases."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.functions.text import normalize_header
from ledgerprep.operators import headers, label_families
from ledgerprep.plans.header_mapping import update_header_mapping
from ledgerprep.queries.sql import filled, as_label
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import new_work_path


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "header_samples")


def _load_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "header_aliases")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each header to the label used for matching."""
    return _load_samples(spark, data_dir).select(
        "sample_id", normalize_header("header_text").alias("label")
    )


CLEAN_LABELS_SQL = (
    f"SELECT sample_id, {as_label('header_text')} AS label FROM header_samples"
)


def match_header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each header to a canonical column using the built-in aliases."""
    matched = headers.match_headers(_load_samples(spark, data_dir))
    return matched.select("sample_id", "canonical_name", "score")


def match_site_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each header to a canonical column using the site-specific alias table."""
    matched = headers.match_headers(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )
    return matched.select("sample_id", "canonical_name", "score")


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each column of each extract a canonical name or, failing that, a fallback name."""
    return headers.conform_headers(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )


def check_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each extract's header for missing required columns before loading."""
    return headers.check_extract_columns(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )


def unmatched_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched headers as candidates for new aliases."""
    return headers.unmatched_labels(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate matches against confirmed names at thresholds from 0.5 to 1, for threshold tuning."""
    return headers.threshold_sweep(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes between consecutive extracts from the same feed."""
    return headers.header_drift(
        _load_samples(spark, data_dir), load_table(spark, data_dir, "extracts")
    )


HEADER_DRIFT_SQL = f"""
WITH sets AS (
    SELECT extract_id, list_sort(list_distinct(list({as_label("header_text")}))) AS labels
    FROM header_samples GROUP BY extract_id
), compared AS (
    SELECT *, lag(extract_id) OVER sender AS previous_extract_id, lag(labels) OVER sender AS earlier
    FROM sets JOIN extracts USING (extract_id) WHERE feed IS NOT NULL
    WINDOW sender AS (PARTITION BY feed ORDER BY received_at, extract_id)
)
SELECT extract_id, feed, previous_extract_id,
    list_filter(labels, lambda l: NOT list_contains(earlier, l)) AS added,
    list_filter(earlier, lambda l: NOT list_contains(labels, l)) AS removed
FROM compared WHERE labels <> earlier
"""


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels with similar spellings so that each cluster is mapped only once."""
    return label_families.label_clusters(_load_samples(spark, data_dir))


def alias_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to canonical names, using every matched label as an additional alias."""
    return label_families.expand_aliases(
        _load_samples(spark, data_dir), _load_aliases(spark, data_dir)
    )


def header_mapping_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the confirmed mapping per feed and label, and return each header's mapped name."""
    extracts = load_table(spark, data_dir, "extracts")
    output_dir = new_work_path(spark, "mapping")
    return update_header_mapping(
        _load_samples(spark, data_dir), extracts, output_dir
    ).rows


HEADER_MAPPING_UPKEEP_SQL = f"""
WITH requests AS (
    SELECT *, {as_label("header_text")} AS label
    FROM header_samples LEFT JOIN extracts USING (extract_id)
), served AS (
    SELECT *, feed IS NOT NULL AND {filled("label")} AS is_valid,
        nullif(lag(confirmed_name IGNORE NULLS) OVER (
            PARTITION BY feed, label ORDER BY received_at, sample_id), 'none') AS stored
    FROM requests
)
SELECT sample_id, feed, label,
    CASE WHEN NOT is_valid THEN 'invalid'
        WHEN confirmed_name <> 'none' THEN if(stored IS NULL, 'created', 'updated')
        WHEN stored IS NULL THEN 'not_found'
        WHEN confirmed_name IS NULL THEN 'found' ELSE 'deleted' END AS status,
    if(is_valid, nullif(coalesce(confirmed_name, stored), 'none'), NULL) AS mapped_name
FROM served
"""
