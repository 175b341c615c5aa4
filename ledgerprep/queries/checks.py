"""Data quality checks for nulls, duplicate or missing lines, and extracts or journals to quarantine."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import checks
from ledgerprep.operators.repair import repair_missing
from ledgerprep.plans.audit import quarantine
from ledgerprep.queries.sql import (
    ALL_LINES,
    CELL_LIST,
    FINDING_COUNTS,
    HAS_CONTENT,
    NON_EMPTY_LINES,
    as_iso_date,
    union_per_cell,
)
from ledgerprep.schema import (
    AMOUNT,
    CELLS,
    CRITICAL_CELLS,
    CURRENCY,
    ENTRY,
    FISCAL_YEAR,
    PREPARER,
    SOURCE,
    UNIT,
)
from ledgerprep.sources.tables import load_repartitioned, load_table, table_path
from ledgerprep.sources.workspace import new_work_path


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the critical columns and check that the fiscal year column exists."""
    # Infer the schema from the files, since an explicit schema would hide a missing column.
    return checks.check_required(
        spark.read.parquet(table_path(data_dir, "journal_lines"))
    )


_NULL_VALUES = (
    "SELECT 'null_value', '{name}', count(*) - count({cell}) FROM journal_lines"
)
CHECK_REQUIRED_SQL = f"""
SELECT *, violations > 0 AS failed FROM (
    SELECT 'absent_column' AS rule, 'Fiscal Year' AS column_name, 1 - count(*) AS violations
    FROM (DESCRIBE journal_lines) described WHERE described.column_name = 'fiscal_year'
    UNION ALL {union_per_cell(_NULL_VALUES, CRITICAL_CELLS)}
)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining in each journal column after repair."""
    lines = load_table(spark, data_dir, "journal_lines").selectExpr(*CELLS)
    return checks.null_profile(repair_missing(lines))


_REMAINING_NULLS = "SELECT '{name}' AS column_name, count(*) - count({cell}) AS null_count FROM repaired"
_NEVER_NULL = (AMOUNT, CURRENCY, SOURCE, PREPARER)
NULL_PROFILE_SQL = f"""
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(posting_period, {as_iso_date("effective_date")}::VARCHAR) AS posting_period,
        {as_iso_date("entry_date")} AS entry_date)
    FROM journal_lines
)
SELECT * FROM ({union_per_cell(_REMAINING_NULLS, tuple(c for c in CELLS if c not in _NEVER_NULL))})
WHERE null_count > 0
"""


def extract_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality findings per extract to decide which files to return to the sender."""
    return checks.build_extract_scorecard(
        load_table(spark, data_dir, "journal_lines"),
        load_table(spark, data_dir, "extracts"),
    )


EXTRACT_SCORECARD_SQL = f"""
WITH counts AS (
    SELECT extract_id, {FINDING_COUNTS},
        count(DISTINCT functional_currency_code) FILTER ({HAS_CONTENT}) AS currency_count
    FROM journal_lines GROUP BY extract_id
), unbalanced AS (
    SELECT extract_id, count(*) AS n
    FROM (SELECT extract_id FROM {ALL_LINES}
          GROUP BY extract_id, journal_entry_number HAVING sum(amount) <> 0)
    GROUP BY extract_id
)
SELECT extract_id, feed, counts.* EXCLUDE (extract_id), coalesce(n, 0) AS unbalanced_journals,
    n IS NULL AND null_entry_numbers + null_units + null_accounts + null_effective_dates = 0
        AS passed
FROM counts LEFT JOIN unbalanced USING (extract_id) LEFT JOIN extracts USING (extract_id)
"""


def quarantine_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all lines of invalid journals and return them with their failure reasons."""
    lines = load_repartitioned(spark, data_dir, "journal_lines")
    quarantined_lines = quarantine(
        lines, new_work_path(spark, "quarantine_journals")
    ).rows
    return quarantined_lines.select("line_id", ENTRY, "reasons")


QUARANTINE_JOURNALS_SQL = f"""
WITH own AS (
    SELECT *, list_filter([
        if(journal_entry_number IS NULL, 'null_entry_number', NULL),
        if(business_unit IS NULL, 'null_unit', NULL),
        if(gl_account_number IS NULL, 'null_account', NULL),
        if(effective_date IS NULL, 'null_effective_date', NULL)
    ], lambda reason: reason IS NOT NULL) AS faults
    FROM {NON_EMPTY_LINES}
)
SELECT line_id, journal_entry_number,
    faults || if(len(faults) = 0 AND max(len(faults)) OVER journal > 0, ['other_line'], [])
        || if(sum(amount) OVER journal <> 0, ['unbalanced'], []) AS reasons
FROM own WINDOW journal AS (PARTITION BY journal_entry_number) QUALIFY len(reasons) > 0
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate journal lines, which distort totals."""
    return checks.find_duplicate_lines(load_table(spark, data_dir, "journal_lines"))


DUPLICATE_LINES_SQL = f"""
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, journal_entry_number,
    count(*) AS copies, count(DISTINCT extract_id) AS extract_count
FROM journal_lines WHERE {HAS_CONTENT} GROUP BY {CELL_LIST} HAVING copies > 1
"""


def resent_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracts that mostly duplicate an earlier one and flag those complete enough to replace it."""
    return checks.find_resent_extracts(load_table(spark, data_dir, "journal_lines"))


RESENT_EXTRACTS_SQL = f"""
WITH deliveries AS (
    SELECT extract_id, [{CELL_LIST}] AS content, count(*) AS n
    FROM journal_lines WHERE {HAS_CONTENT} GROUP BY ALL
), sized AS (
    SELECT *, (sum(n) OVER (PARTITION BY extract_id))::BIGINT AS line_count,
        extract_id = min(extract_id) OVER (PARTITION BY content) AS is_first
    FROM deliveries
)
SELECT later.extract_id, earlier.extract_id AS repeats_extract_id, later.line_count,
    sum(later.n)::BIGINT AS repeated_lines,
    sum(least(later.n, earlier.n)) / earlier.line_count AS covered_share,
    covered_share >= 0.9 AS replaces
FROM sized later JOIN sized earlier USING (content) WHERE earlier.is_first AND NOT later.is_first
GROUP BY later.extract_id, earlier.extract_id, later.line_count, earlier.line_count
HAVING 2 * repeated_lines >= later.line_count
QUALIFY row_number() OVER (PARTITION BY later.extract_id ORDER BY earlier.extract_id) = 1
"""


def journal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journals with conflicting year, unit, source, currency or preparer values within an extract."""
    return checks.find_journal_conflicts(load_table(spark, data_dir, "journal_lines"))


_CONFLICTS = """
SELECT extract_id, journal_entry_number, '{name}' AS column_name,
    min(upper(trim({cell}, ' '))) AS smallest_value, max(upper(trim({cell}, ' '))) AS largest_value
FROM journal_lines WHERE trim(journal_entry_number, ' ') <> '' AND trim({cell}, ' ') <> ''
GROUP BY ALL HAVING smallest_value <> largest_value
"""
JOURNAL_CONFLICTS_SQL = union_per_cell(
    _CONFLICTS, (FISCAL_YEAR, UNIT, SOURCE, CURRENCY, PREPARER)
)


def line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journals with line number gaps, duplicate line numbers or unnumbered lines."""
    return checks.find_line_number_gaps(load_table(spark, data_dir, "journal_lines"))


LINE_NUMBER_GAPS_SQL = r"""
WITH numbered AS (
    SELECT journal_entry_number, nullif(try_cast(
        regexp_extract(trim(je_line_number, ' '), '^(\d{1,18})(\.0)?$', 1) AS BIGINT), 0) AS n
    FROM journal_lines WHERE journal_entry_number IS NOT NULL
), placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY journal_entry_number ORDER BY n NULLS LAST) AS place
    FROM numbered
)
SELECT journal_entry_number, count(*) - count(n) AS unnumbered_lines,
    count(n) - count(DISTINCT n) AS repeated_numbers,
    coalesce(max(n), 0) - count(DISTINCT n) AS missing_numbers,
    min(place) FILTER (place < n) AS first_missing
FROM placed GROUP BY 1 HAVING unnumbered_lines + repeated_numbers + missing_numbers > 0
"""


def unknown_origin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and journals missing a source or preparer, rolled up by feed and business unit."""
    return checks.unknown_origin_summary(
        load_table(spark, data_dir, "journal_lines"),
        load_table(spark, data_dir, "extracts"),
    )


UNKNOWN_ORIGIN_SUMMARY_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(je_source, 'Unknown') = 'Unknown' AS no_source,
        coalesce(preparer_id, 'Unknown') = 'Unknown' AS no_preparer
    FROM journal_lines LEFT JOIN extracts USING (extract_id) WHERE {HAS_CONTENT}
)
SELECT CASE grouping(feed, business_unit) WHEN 0 THEN 'unit' WHEN 1 THEN 'feed' ELSE 'all' END
        AS group_level,
    feed, business_unit, count(*) AS line_count,
    count(*) FILTER (no_source) AS unknown_sources,
    count(*) FILTER (no_preparer) AS unknown_preparers,
    count(DISTINCT journal_entry_number) FILTER (no_source OR no_preparer) AS flagged_journals
FROM marked GROUP BY ROLLUP (feed, business_unit)
"""
