"""Remediate data quality findings using context from other lines, extracts and business units.

A rule that aggregates over other lines recomputes its input unless it is given a separate
``source`` to aggregate, as in :func:`ledgerprep.operators.skew.with_group_aggregates`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.numbers import to_money_lenient
from ledgerprep.functions.text import all_non_blank, is_filled
from ledgerprep.operators.currencies import (
    fill_currency_from_units,
    single_currency_agg,
)
from ledgerprep.operators.date_quality import with_derived_year
from ledgerprep.operators.skew import subtotals, with_group_aggregates
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CURRENCY,
    CURRENCY_MARKER,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    LINE_KEY,
    LINE_NUMBER,
    PERIOD,
    UNIT,
)


def with_successors(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add ``superseded_by``: the id of the latest export of the same line, if that is another row.

    A line with a blank entry or line number has an incomplete key, so it is never superseded.
    """
    latest_line_id = F.max_by("line_id", F.struct("exported_at", "line_id"))
    with_latest_id = with_group_aggregates(
        lines,
        LINE_KEY,
        {"superseded_by": F.when(F.count("*") > 1, latest_line_id)},
        row_id="line_id",
        having=F.col("superseded_by").isNotNull() & all_non_blank([ENTRY, LINE_NUMBER]),
        source=source,
    )
    return with_latest_id.withColumn(
        "superseded_by", F.nullif("superseded_by", "line_id")
    )


def journal_subtotals(lines: DataFrame) -> DataFrame:
    """Pre-aggregate recovered amounts as a ``source`` for the balance, currency and calendar rules.

    None of the three changes a column that another aggregates, so they can share it in any order.
    """
    totals = {AMOUNT: F.sum(AMOUNT), "amount_zeroed": F.bool_or("amount_zeroed")}
    return subtotals(
        lines, ["extract_id", ENTRY, EFFECTIVE_DATE, CURRENCY], totals, "line_id"
    )


def fill_calendar(
    dated: DataFrame,
    extracts: DataFrame,
    units: DataFrame,
    dummy: date,
    source: DataFrame | None = None,
) -> DataFrame:
    """Fill the effective date, period and fiscal year of parsed lines; add ``has_dummy_date``.

    A missing date comes from the line's journal in the same extract, falling back to its period.
    Period and year may be derived from such a date, but never from the ``dummy`` placeholder.
    """
    is_date_missing = F.col(EFFECTIVE_DATE).isNull()
    with_dates = with_group_aggregates(
        dated,
        ["extract_id", ENTRY],
        {"_journal_date": F.when(F.bool_or(is_date_missing), F.min(EFFECTIVE_DATE))},
        row_id="line_id",
        having=F.col("_journal_date").isNotNull() & F.col(ENTRY).isNotNull(),
        source=source,
    ).withColumn(EFFECTIVE_DATE, F.coalesce(EFFECTIVE_DATE, "_journal_date", PERIOD))
    derived_year = F.col("derived_year").cast("string")
    fill_exprs = {
        FISCAL_YEAR: F.when(is_filled(FISCAL_YEAR), F.col(FISCAL_YEAR)).otherwise(
            derived_year
        ),
        PERIOD: F.coalesce(PERIOD, F.trunc(EFFECTIVE_DATE, "month")),
        EFFECTIVE_DATE: F.coalesce(EFFECTIVE_DATE, F.lit(dummy)),
        "has_dummy_date": is_date_missing,
    }
    with_years = with_derived_year(with_dates, extracts, units)
    return with_years.withColumns(fill_exprs).select(*dated.columns, "has_dummy_date")


def fill_currency_from_context(
    lines: DataFrame, units: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Fill a null currency with its extract's single currency, else its unit's, else the marker."""
    with_currency = with_group_aggregates(
        lines,
        ["extract_id"],
        {"_only_code": F.when(F.bool_or(F.isnull(CURRENCY)), single_currency_agg())},
        row_id="line_id",
        having=F.col("_only_code").isNotNull(),
        source=source,
    ).withColumn(CURRENCY, F.coalesce(CURRENCY, "_only_code"))
    return fill_currency_from_units(with_currency, units).select(*lines.columns)


def recover_amounts(lines: DataFrame) -> DataFrame:
    """Parse exact amounts, including accounting notation. ``amount_zeroed`` flags failures."""
    parsed = lines.withColumn(AMOUNT, to_money_lenient(AMOUNT))
    return parsed.withColumns(
        {AMOUNT: F.coalesce(AMOUNT, F.lit(0)), "amount_zeroed": F.col(AMOUNT).isNull()}
    )


def with_balance_check(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add ``balanced``: the line's journal has a number, sums to zero and has no zeroed amount."""
    is_unbalanced = (F.sum(AMOUNT) != 0) | F.bool_or("amount_zeroed")
    flagged = with_group_aggregates(
        lines,
        [ENTRY],
        {"_off": is_unbalanced},
        "line_id",
        having=F.col("_off"),
        source=source,
    )
    return flagged.withColumn("balanced", F.isnull("_off") & ~F.isnull(ENTRY)).drop(
        "_off"
    )


def open_issues() -> Column:
    """Return an array of a remediated line's unresolved issues, which is often empty."""
    issues = {
        "dummy_date": F.col("has_dummy_date"),
        "currency_marker": F.col(CURRENCY) == CURRENCY_MARKER,
        "null_unit": F.isnull(UNIT),
        "null_account": F.isnull(ACCOUNT),
        "not_balanced": ~F.col("balanced"),
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in issues.items()))
    )
