"""Queries for empty-row handling, number formatting and JSON export."""

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerprep.operators import empty_rows
from ledgerprep.operators.formatting import format_numbers
from ledgerprep.plans.results import finalise_job
from ledgerprep.queries.sql import CELL_LIST, HAS_CONTENT, filled
from ledgerprep.schema import CELLS, REQUIRED_CELLS
from ledgerprep.sources.outputs import to_json_records, write_table
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import materialise, new_work_path

_HAS_REQUIRED = " AND ".join(map(filled, REQUIRED_CELLS))


def _load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "journal_lines").selectExpr("line_id", *CELLS)


def _handle_and_report(lines: DataFrame, mode: str) -> DataFrame:
    output_dir = new_work_path(lines.sparkSession, f"empty_rows_{mode}")
    counts = Observation()
    observed = lines.observe(
        counts, *empty_rows.row_count_aggregates(lines, mode, REQUIRED_CELLS)
    )
    result = empty_rows.handle_empty_rows(observed, mode, REQUIRED_CELLS)
    return finalise_job(
        write_table(result, f"{output_dir}/rows"), output_dir, counts.get
    ).rows


def flag_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all journal rows with empty ones flagged, and write counts to ``counts.json``."""
    return _handle_and_report(_load_journal(spark, data_dir), "flag")


FLAG_EMPTY_ROWS_SQL = f"""
SELECT line_id, {CELL_LIST}, NOT {HAS_CONTENT} AS is_empty_row FROM journal_lines
"""


def require_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop journal rows missing a required value, and write counts to ``counts.json``."""
    return _handle_and_report(_load_journal(spark, data_dir), "strict")


REQUIRE_VALUES_SQL = (
    f"SELECT line_id, {CELL_LIST} FROM journal_lines WHERE {_HAS_REQUIRED}"
)


def empty_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each empty-row mode would keep or flag, to compare the modes."""
    settings = {
        "auto": ("auto", ()),
        "flag": ("flag", ()),
        "strict": ("strict", REQUIRED_CELLS),
        "strict_no_columns": ("strict", ("cost_centre",)),
        "unknown": ("unknown", ()),
    }
    return empty_rows.empty_row_counts(_load_journal(spark, data_dir), settings)


EMPTY_ROW_COUNTS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n, count(*) FILTER ({HAS_CONTENT}) AS with_content,
        count(*) FILTER ({_HAS_REQUIRED}) AS complete
    FROM journal_lines
)
SELECT unnest(['auto', 'flag', 'strict', 'strict_no_columns', 'unknown']) AS setting, n AS rows_in,
    unnest([with_content, n, complete, n, n]) AS rows_out,
    unnest([0, n - with_content, 0, 0, 0]) AS rows_flagged
FROM counts
"""


def format_figures_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format report figures as human-readable strings, e.g. ``1,234.57`` and ``00042``."""
    figures = load_table(spark, data_dir, "report_figures")
    return format_numbers(figures, ["amount"], ["item_count"], padding=5)


FORMAT_FIGURES_GROUPED_SQL = """
SELECT figure_id, if(isnan(amount), 'NaN', format('{:,.2f}', amount)) AS amount,
    printf('%05d', item_count) AS item_count
FROM report_figures
"""


def format_figures_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format report figures as machine-readable strings, e.g. ``1234.57`` and ``42``."""
    figures = load_table(spark, data_dir, "report_figures")
    return format_numbers(figures, ["amount"], ["item_count"], separators=False)


FORMAT_FIGURES_PLAIN_SQL = """
SELECT figure_id,
    if(isnan(amount), 'NaN', if(signbit(amount), '-', '')
        || round(try_cast(abs(amount)::VARCHAR AS DECIMAL(38, 22)), 2)) AS amount,
    item_count::VARCHAR AS item_count
FROM report_figures
"""


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journal lines as JSON objects with nulls preserved, and write them as JSON Lines."""
    records = materialise(
        to_json_records(_load_journal(spark, data_dir), keep=["line_id"])
    )
    records.select("record").write.text(new_work_path(spark, "json_records"))
    return records
