"""Parse string columns that contain dates in mixed formats."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import as_column, with_columns_evaluated_once
from ledgerprep.functions.dates import (
    DEFAULT_DATE,
    LAYOUTS,
    NO_LAYOUT_MATCH,
    PERIOD_LAYOUTS,
    extract_complete_date,
    date_from_parts,
    extract_date_parts,
    parse_fuzzy_date,
)
from ledgerprep.schema import DATE_CELLS, PERIOD


def parse_dates(
    df: DataFrame,
    columns: Iterable[str] | Mapping[str, str],
    fuzzy: bool = True,
    default: date = DEFAULT_DATE,
) -> DataFrame:
    """Parse columns in place, or into new ones if ``columns`` maps each source to a target.

    Unparseable text and invalid dates become null. In the period column, a valid ``yyyyMM`` is
    parsed as that month. Missing date parts are taken from ``default``.

    Values that match no known format fall back to dateutil. Only those values are sent to
    Python; disable ``fuzzy`` to run entirely in the JVM.
    """
    targets = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    unparsed_columns = {
        target: f"_leftover_{index}" for index, target in enumerate(targets.values())
    }
    # One step per column keeps each generated method small enough for the JIT compiler.
    for source, target in targets.items():
        parts = extract_date_parts(
            source, PERIOD_LAYOUTS if source == PERIOD else LAYOUTS
        )
        new_columns = {target: date_from_parts("_parts", default)}
        if fuzzy:
            new_columns[unparsed_columns[target]] = F.when(
                F.col("_parts") == NO_LAYOUT_MATCH, as_column(source)
            )
        df = (
            with_columns_evaluated_once(df, {"_parts": parts})
            .withColumns(new_columns)
            .drop("_parts")
        )
    if not (fuzzy and targets):
        return df
    fallback_exprs = {
        target: F.coalesce(
            as_column(target), parse_fuzzy_date(unparsed_column, default)
        )
        for target, unparsed_column in unparsed_columns.items()
    }
    return df.withColumns(fallback_exprs).drop(*unparsed_columns.values())


def parse_journal_dates(
    df: DataFrame, fuzzy: bool = True, default: date = DEFAULT_DATE
) -> DataFrame:
    """Parse the period, effective date and entry date columns, where present."""
    return parse_dates(
        df, [column for column in DATE_CELLS if column in df.columns], fuzzy, default
    )


def extract_dates(
    df: DataFrame, column: str, default: date = DEFAULT_DATE
) -> DataFrame:
    """Extract a date from the free text in ``column``, adding ``found_date`` and ``is_partial``.

    A complete date is extracted even if the text contains other numbers. Otherwise the whole text
    is parsed as a date, which is partial if its year, month or day came from ``default``. Both
    columns are null if no date is found.
    """
    complete_date = F.col("_complete")
    candidates = with_columns_evaluated_once(
        df, {"_complete": extract_complete_date(column)}
    ).withColumns(
        {
            "found_date": F.coalesce(complete_date, as_column(column)),
            "_again": F.when(complete_date.isNull(), as_column(column)),
        }
    )
    # A date is partial if reparsing with a different default changes it. The century is ignored
    # because it can change even for a complete date.
    alternate_default = date(
        default.year + 4, default.month % 12 + 1, default.day % 28 + 1
    )
    parsed = parse_dates(candidates, ["found_date"], default=default)
    parsed = parse_dates(parsed, ["_again"], default=alternate_default)
    original, reparsed = (
        F.date_format(name, "yyMMdd") for name in ("found_date", "_again")
    )
    is_partial = F.when(
        original.isNotNull(), complete_date.isNull() & ~original.eqNullSafe(reparsed)
    )
    return parsed.withColumn("is_partial", is_partial).drop("_complete", "_again")
