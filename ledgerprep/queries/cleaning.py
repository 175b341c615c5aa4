"""Queries that run each cleaning step in isolation on the journal table to show its effect."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import currencies, empty_rows, repair
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.formatting import format_numbers
from ledgerprep.operators.profiles import first_rows
from ledgerprep.queries.sql import (
    CELL_LIST,
    HAS_CONTENT,
    as_double,
    format_with_commas,
    format_zero_padded,
    repair_expressions,
    with_dates,
)
from ledgerprep.schema import (
    AMOUNT,
    CELLS,
    CURRENCY,
    DATE_CELLS,
    EFFECTIVE_DATE,
    ENTRY_DATE,
    LINE_NUMBER,
    PERIOD,
    PREPARER,
    SOURCE,
    UNIT,
)
from ledgerprep.sources.tables import load_table


def _load_journal_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_table(spark, data_dir, "journal_lines").selectExpr("line_id", *columns)


def _repaired_sql(*columns: str) -> str:
    repair_exprs = repair_expressions("journal_lines")
    select_list = ", ".join(
        f"{repair_exprs.get(column, column)} AS {column}" for column in columns
    )
    return f"SELECT line_id, {select_list} FROM journal_lines"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five journal lines unchanged."""
    return first_rows(_load_journal_columns(spark, data_dir, *CELLS))


PREVIEW_SQL = f"SELECT line_id, {CELL_LIST} FROM journal_lines ORDER BY line_id LIMIT 5"


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows in which every journal column is blank."""
    return empty_rows.drop_empty_rows(_load_journal_columns(spark, data_dir, *CELLS))


DROP_EMPTY_ROWS_SQL = (
    f"SELECT line_id, {CELL_LIST} FROM journal_lines WHERE {HAS_CONTENT}"
)


def journal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posting period, effective date and entry date from mixed formats."""
    return parse_journal_dates(_load_journal_columns(spark, data_dir, *DATE_CELLS))


JOURNAL_DATES_SQL = f"""
SELECT line_id, period_day AS posting_period, effective_day AS effective_date,
    entry_day AS entry_date
FROM {with_dates("journal_lines")}
"""


def derive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null posting periods from ISO-formatted effective dates."""
    return repair.derive_period(
        _load_journal_columns(spark, data_dir, PERIOD, EFFECTIVE_DATE)
    )


DERIVE_PERIOD_SQL = _repaired_sql(PERIOD, EFFECTIVE_DATE)


def cast_entry_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast entry dates without running date parsing first, so non-ISO values become null."""
    return repair.cast_entry_date(_load_journal_columns(spark, data_dir, ENTRY_DATE))


CAST_ENTRY_DATE_SQL = _repaired_sql(ENTRY_DATE)


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast amounts to double, replacing null and malformed values with zero."""
    return repair.coerce_amount(_load_journal_columns(spark, data_dir, AMOUNT))


COERCE_AMOUNT_SQL = _repaired_sql(AMOUNT)


def fill_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null currency codes with the journal's code if it has exactly one, otherwise a placeholder."""
    return currencies.fill_currency(
        _load_journal_columns(spark, data_dir, UNIT, CURRENCY)
    )


FILL_CURRENCY_SQL = _repaired_sql(UNIT, CURRENCY)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark null sources and preparers as unknown."""
    return repair.fill_unknown(_load_journal_columns(spark, data_dir, SOURCE, PREPARER))


FILL_UNKNOWN_SQL = _repaired_sql(SOURCE, PREPARER)


def repair_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all repair rules to the journal table."""
    return repair.repair_missing(_load_journal_columns(spark, data_dir, *CELLS))


REPAIR_MISSING_SQL = _repaired_sql(*CELLS)


def format_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format amounts with comma separators and two decimals, and zero-pad line numbers to five digits."""
    lines = _load_journal_columns(spark, data_dir, AMOUNT, LINE_NUMBER)
    return format_numbers(lines, [AMOUNT], [LINE_NUMBER], padding=5)


FORMAT_NUMERIC_SQL = f"""
SELECT line_id, {format_with_commas(as_double(AMOUNT))} AS functional_amount,
    {format_zero_padded(LINE_NUMBER)} AS je_line_number
FROM journal_lines
"""
