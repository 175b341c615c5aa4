"""Queries over raw CSV extracts, each parsed using its own header row."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import raw_extracts
from ledgerprep.plans.extracts import normalise_extracts
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import new_work_path

_SPLIT_LINES = r"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')) AS fields
    FROM csv_lines WHERE regexp_matches(line_text, '[^[:space:]]')
), headed AS (
    SELECT *, first(fields) OVER file AS header, first(line_text) OVER file AS header_line,
        row_number() OVER file > 1 AS is_data
    FROM split WINDOW file AS (PARTITION BY extract_id ORDER BY line_no)
)
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the raw extracts into column names and nullable string values."""
    return raw_extracts.scan_extracts(load_table(spark, data_dir, "csv_lines"))


CSV_SCAN_SQL = f"""
WITH {_SPLIT_LINES}
SELECT extract_id, line_no,
    list_transform(header, lambda name, i: CASE
        WHEN name IS NULL THEN '_c' || (i - 1)
        WHEN len(list_filter(header, lambda h: lower(h) = lower(name))) > 1 THEN name || (i - 1)
        ELSE name END) AS column_names,
    list_resize(fields, len(header)) AS cells
FROM headed WHERE is_data
"""


def csv_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw extract that parsing would skip, pad, truncate or mistake for data."""
    return raw_extracts.shape_report(load_table(spark, data_dir, "csv_lines"))


CSV_SHAPE_REPORT_SQL = f"""
WITH {_SPLIT_LINES}
SELECT extract_id, coalesce(max(len(header)), 0)::INTEGER AS header_width,
    count(*) FILTER (is_data) AS data_rows, count(*) FILTER (fields IS NULL) AS blank_lines,
    count(*) FILTER (len(fields) < len(header)) AS short_rows,
    count(*) FILTER (len(fields) > len(header)) AS long_rows,
    count(*) FILTER (is_data AND headed.line_text = header_line) AS repeated_headers
FROM csv_lines LEFT JOIN headed USING (extract_id, line_no) GROUP BY extract_id
"""


def normalise_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and clean each raw extract, then combine the results into one typed journal table."""
    lines = load_table(spark, data_dir, "csv_lines")
    aliases = load_table(spark, data_dir, "header_aliases")
    return normalise_extracts(
        lines, new_work_path(spark, "normalise_raw_extracts"), aliases
    ).rows


def check_column_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the date and numeric columns of the raw extracts for values that cleaning would discard."""
    lines = load_table(spark, data_dir, "csv_lines")
    return raw_extracts.check_column_contents(
        lines, load_table(spark, data_dir, "header_aliases")
    )
