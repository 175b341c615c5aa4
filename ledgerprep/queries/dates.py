"""Queries that extract dates from free text, report parse failures and fill missing dates."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import date_quality
from ledgerprep.operators.dates import extract_dates
from ledgerprep.queries.sql import NON_EMPTY_LINES, filled, with_dates
from ledgerprep.schema import NOTE
from ledgerprep.sources.tables import load_repartitioned, load_table


def parse_dates_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a date in any format from each line's free-text note and flag partial dates."""
    notes = load_table(spark, data_dir, "journal_lines").select("line_id", NOTE)
    return extract_dates(notes, NOTE)


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date strings that would parse to null, with line and extract counts."""
    return date_quality.date_parse_failures(
        load_repartitioned(spark, data_dir, "journal_lines")
    )


DATE_PARSE_FAILURES_SQL = f"""
WITH cells AS (
    SELECT line_id, extract_id, unnest(['Period', 'Effective Date', 'Entry Date']) AS column_name,
        unnest([posting_period, effective_date, entry_date]) AS raw_value,
        unnest([period_day, effective_day, entry_day]) AS parsed
    FROM {with_dates("journal_lines")}
)
SELECT column_name, raw_value, count(*) AS line_count,
    count(DISTINCT extract_id) AS extract_count, min(line_id) AS first_line_id
FROM cells WHERE parsed IS NULL AND {filled("raw_value")} GROUP BY ALL
"""


def period_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose posting period differs from the month of their effective date."""
    return date_quality.period_mismatches(
        load_repartitioned(spark, data_dir, "journal_lines")
    )


PERIOD_MISMATCHES_SQL = f"""
SELECT line_id, date_trunc('month', period_day)::DATE AS period_month,
    date_trunc('month', effective_day)::DATE AS effective_month,
    date_diff('month', effective_month, period_month)::INTEGER AS months_apart
FROM {with_dates("journal_lines")} WHERE period_month <> effective_month
"""


def fill_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid effective dates from the journal, then the period, then a sentinel date."""
    return date_quality.fill_effective_dates(
        load_repartitioned(spark, data_dir, "journal_lines")
    )


FILL_EFFECTIVE_DATES_SQL = f"""
WITH dated AS (
    SELECT *, min(effective_day) FILTER (journal_entry_number IS NOT NULL)
        OVER (PARTITION BY extract_id, journal_entry_number) AS journal_day
    FROM {with_dates(NON_EMPTY_LINES)}
)
SELECT line_id, coalesce(journal_day, period_day, DATE '1900-01-01') AS filled_date,
    CASE WHEN journal_day IS NOT NULL THEN 'journal'
        WHEN period_day IS NOT NULL THEN 'period' ELSE 'dummy' END AS basis
FROM dated WHERE effective_day IS NULL
"""


def derive_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing fiscal years from the file name, falling back to the effective date."""
    return date_quality.derive_fiscal_years(
        load_table(spark, data_dir, "journal_lines"),
        load_table(spark, data_dir, "extracts"),
        load_table(spark, data_dir, "business_units"),
    )


DERIVE_FISCAL_YEAR_SQL = rf"""
WITH years AS (
    SELECT line_id, try_cast(regexp_extract(file_name, '(?i)fy(\d{{4}})', 1) AS INTEGER) AS named,
        year(effective_day) + if(fiscal_start_month BETWEEN 2 AND 12
            AND month(effective_day) >= fiscal_start_month, 1, 0) AS dated
    FROM {with_dates(NON_EMPTY_LINES)}
    LEFT JOIN extracts USING (extract_id) LEFT JOIN business_units USING (business_unit)
    WHERE NOT {filled("fiscal_year")}
)
SELECT line_id, coalesce(named, dated)::INTEGER AS derived_year,
    CASE WHEN named IS NOT NULL THEN 'file_name'
        WHEN dated IS NOT NULL THEN 'effective_date' ELSE 'none' END AS basis
FROM years
"""


def resolve_day_month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous effective dates using the day/month order inferred for their feed."""
    return date_quality.resolve_day_month_order(
        load_table(spark, data_dir, "journal_lines"),
        load_table(spark, data_dir, "extracts"),
    )


RESOLVE_DAY_MONTH_ORDER_SQL = r"""
WITH split AS (
    SELECT line_id, feed, if(feed IS NULL, extract_id, NULL) AS lone_extract,
        regexp_extract_all(effective_date, '\d+') AS parts,
        try_cast(parts[1] AS INTEGER) AS a, try_cast(parts[2] AS INTEGER) AS b,
        nullif(try_cast(parts[3] AS INTEGER), 0) AS y,
        try(make_date(y, a, b)) AS month_first_date, try(make_date(y, b, a)) AS day_first_date
    FROM journal_lines LEFT JOIN extracts USING (extract_id)
    WHERE trim(effective_date, ' ') SIMILAR TO '\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}'
), voted AS (
    SELECT *, count_if(a > 12) OVER sender > count_if(b > 12) OVER sender AS day_first
    FROM split WHERE coalesce(month_first_date, day_first_date) IS NOT NULL
    WINDOW sender AS (PARTITION BY feed, lone_extract)
)
SELECT line_id, day_first, month_first_date,
    if(day_first, day_first_date, month_first_date) AS resolved_date
FROM voted WHERE a <= 12 AND b <= 12 AND a <> b
"""
