"""Detect unparseable, inconsistent or ambiguous dates, and impute missing ones.

Dates are parsed by :func:`ledgerprep.operators.dates.parse_dates`, which documents ``fuzzy``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.text import is_filled
from ledgerprep.operators.dates import parse_dates
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.operators.skew import lookup_join, with_group_aggregates
from ledgerprep.schema import (
    CANONICAL_NAMES,
    DATE_CELLS,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    PERIOD,
    UNIT,
)

PLACEHOLDER_DATE = date(1900, 1, 1)


def date_parse_failures(lines: DataFrame, fuzzy: bool = True) -> DataFrame:
    """Return each date column's unparseable non-blank values, with line and extract counts."""
    parsed = parse_dates(
        lines, {column: f"parsed_{column}" for column in DATE_CELLS}, fuzzy
    )
    failures = [
        F.when(F.col(f"parsed_{column}").isNull(), F.col(column)).alias(
            CANONICAL_NAMES[column]
        )
        for column in DATE_CELLS
    ]
    return (
        parsed.select("line_id", "extract_id", *failures)
        .unpivot(["line_id", "extract_id"], None, "column_name", "raw_value")
        .filter(is_filled("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("extract_id").alias("extract_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def period_mismatches(lines: DataFrame, fuzzy: bool = True) -> DataFrame:
    """Return the lines whose period and effective date fall in different months.

    ``months_apart`` is negative if the period is earlier.
    """
    with_both_dates = lines.filter(
        F.col(PERIOD).isNotNull() & F.col(EFFECTIVE_DATE).isNotNull()
    )
    months = with_columns_evaluated_once(
        parse_dates(with_both_dates, [PERIOD, EFFECTIVE_DATE], fuzzy),
        {
            "period_month": F.trunc(PERIOD, "month"),
            "effective_month": F.trunc(EFFECTIVE_DATE, "month"),
        },
    )
    months_apart = F.months_between("period_month", "effective_month").cast("int")
    return months.filter("period_month != effective_month").select(
        "line_id", "period_month", "effective_month", months_apart.alias("months_apart")
    )


def fill_effective_dates(
    lines: DataFrame, placeholder: date = PLACEHOLDER_DATE, fuzzy: bool = True
) -> DataFrame:
    """Return an imputed date and its ``basis`` for each line without a valid effective date.

    Uses the earliest date of the same journal entry in the same extract, falling back to the
    line's period and then to ``placeholder``.
    """
    parsed = parse_dates(drop_empty_rows(lines), [EFFECTIVE_DATE], fuzzy)
    is_undated = F.col(EFFECTIVE_DATE).isNull()
    with_journal_date = with_group_aggregates(
        parsed.filter(F.col(ENTRY).isNotNull()),
        ["extract_id", ENTRY],
        {"journal_date": F.min(EFFECTIVE_DATE), "has_undated": F.bool_or(is_undated)},
        row_id="line_id",
        having=F.col("has_undated"),
        onto=parse_dates(parsed.filter(is_undated), [PERIOD], fuzzy),
    )
    basis = (
        F.when(F.col("journal_date").isNotNull(), "journal")
        .when(F.col(PERIOD).isNotNull(), "period")
        .otherwise("dummy")
    )
    filled_date = F.coalesce("journal_date", PERIOD, F.lit(placeholder))
    return with_journal_date.select(
        "line_id", filled_date.alias("filled_date"), basis.alias("basis")
    )


def with_derived_year(
    parsed_lines: DataFrame, extracts: DataFrame, units: DataFrame
) -> DataFrame:
    """Add ``derived_year`` and its ``basis`` to lines whose effective date is already parsed.

    Uses ``FY`` followed by four digits in the file name, falling back to the effective date in the
    unit's fiscal calendar. A fiscal year is identified by the calendar year in which it ends.
    """
    file_year = F.regexp_extract("file_name", r"[Ff][Yy](\d{4})", 1)
    file_years = extracts.filter(file_year != "").select(
        "extract_id", file_year.cast("int").alias("file_year")
    )
    non_calendar_units = units.filter(F.col("fiscal_start_month").between(2, 12))
    joined = parsed_lines.join(file_years, "extract_id", "left").join(
        non_calendar_units, UNIT, "left"
    )
    ends_next_year = F.month(EFFECTIVE_DATE) >= F.col("fiscal_start_month")
    year = F.coalesce(
        "file_year", F.year(EFFECTIVE_DATE) + F.when(ends_next_year, 1).otherwise(0)
    )
    basis = (
        F.when(F.col("file_year").isNotNull(), "file_name")
        .when(F.col(EFFECTIVE_DATE).isNotNull(), "effective_date")
        .otherwise("none")
    )
    return joined.select(
        *parsed_lines.columns, year.alias("derived_year"), basis.alias("basis")
    )


def derive_fiscal_years(
    lines: DataFrame, extracts: DataFrame, units: DataFrame, fuzzy: bool = True
) -> DataFrame:
    """Apply :func:`with_derived_year` to the lines whose fiscal year is blank."""
    missing_year = drop_empty_rows(lines.filter(~is_filled(FISCAL_YEAR)))
    derived = with_derived_year(
        parse_dates(missing_year, [EFFECTIVE_DATE], fuzzy), extracts, units
    )
    return derived.select("line_id", "derived_year", "basis")


def _try_make_date(month: str, day: str) -> Column:
    return F.concat_ws("-", "year", month, day).try_cast("date")


def _extract_numeric_dates(lines: DataFrame) -> DataFrame:
    """Select lines dated ``a/b/yyyy`` or ``a.b.yyyy`` and split the date into its three parts."""
    text = F.trim(EFFECTIVE_DATE)
    numeric = lines.filter(text.rlike(r"^\d\d?([/.])\d\d?\1(?!0000)\d{4}\z"))
    parts = F.col("parts")
    return with_columns_evaluated_once(
        numeric, {"parts": F.split(F.translate(text, ".", "/"), "/")}
    ).select(
        "line_id",
        "extract_id",
        parts[0].cast("int").alias("a"),
        parts[1].cast("int").alias("b"),
        parts[2].alias("year"),
    )


def resolve_day_month_order(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return the month-first and resolved values of each ambiguous effective date.

    Each feed's day/month order is inferred by majority vote over its unambiguous dates (those with
    a day above 12). An extract without a known feed is resolved from its own dates only.
    """
    dates = _extract_numeric_dates(lines)
    a, b = F.col("a"), F.col("b")
    day_first_vote = (
        F.when((a > 12) & _try_make_date(month="b", day="a").isNotNull(), 1)
        .when((b > 12) & _try_make_date(month="a", day="b").isNotNull(), -1)
        .otherwise(0)
    )
    extract_votes = (
        dates.groupBy("extract_id")
        .agg(F.sum(day_first_vote).alias("extract_lead"))
        .join(extracts.select("extract_id", "feed"), "extract_id", "left")
    )
    feed_votes = extract_votes.groupBy("feed").agg(
        F.sum("extract_lead").alias("feed_lead")
    )
    vote_margin = F.when(F.col("feed").isNull(), F.col("extract_lead")).otherwise(
        F.col("feed_lead")
    )
    date_orders = lookup_join(extract_votes, feed_votes, ["feed"]).select(
        "extract_id", (vote_margin > 0).alias("day_first")
    )

    ambiguous = dates.filter(a.between(1, 12) & b.between(1, 12) & (a != b))
    month_first = _try_make_date(month="a", day="b")
    resolved = F.when(F.col("day_first"), _try_make_date(month="b", day="a")).otherwise(
        month_first
    )
    return lookup_join(ambiguous, date_orders, ["extract_id"]).select(
        "line_id",
        "day_first",
        month_first.alias("month_first_date"),
        resolved.alias("resolved_date"),
    )
