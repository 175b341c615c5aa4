"""Rules that repair missing values, and an audit log of their changes.

Only null counts as missing. Every rule is idempotent, preserves all rows, and is a no-op if a
required column is absent.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerprep.functions.dates import parse_iso_date
from ledgerprep.functions.numbers import (
    parse_accounting_notation,
    is_number,
    to_double,
    strip_float_suffix,
)
from ledgerprep.functions.text import is_filled
from ledgerprep.operators.currencies import fill_currency
from ledgerprep.schema import (
    AMOUNT,
    CANONICAL_NAMES,
    CURRENCY,
    EFFECTIVE_DATE,
    ENTRY_DATE,
    PERIOD,
    PREPARER,
    SOURCE,
    UNKNOWN,
)


def _is_date(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def _parse_amount(text: Column, float_suffix: bool = True) -> Column:
    parsed = to_double(text)
    return (
        F.coalesce(parsed, to_double(strip_float_suffix(text)))
        if float_suffix
        else parsed
    )


def derive_period(df: DataFrame) -> DataFrame:
    """Fill a null period with the month of an ISO effective date.

    A string column gets ``yyyyMM``, and a date column gets the first day of the month.
    """
    if not {PERIOD, EFFECTIVE_DATE} <= set(df.columns):
        return df
    day = (
        F.col(EFFECTIVE_DATE)
        if _is_date(df, EFFECTIVE_DATE)
        else parse_iso_date(EFFECTIVE_DATE)
    )
    month = (
        F.trunc(day, "month") if _is_date(df, PERIOD) else F.date_format(day, "yyyyMM")
    )
    return df.withColumn(PERIOD, F.coalesce(PERIOD, month))


def cast_entry_date(df: DataFrame) -> DataFrame:
    """Cast the entry date to a date. Strings that are not ISO dates become null."""
    if ENTRY_DATE not in df.columns or _is_date(df, ENTRY_DATE):
        return df
    return df.withColumn(ENTRY_DATE, parse_iso_date(ENTRY_DATE))


def coerce_amount(df: DataFrame, float_suffix: bool = True) -> DataFrame:
    """Cast the amount to a double. Nulls and malformed strings, even ``1,234.50``, become zero.

    With ``float_suffix``, ``12d`` and ``1.5f`` parse as numbers, matching a plain cast.
    """
    if AMOUNT not in df.columns:
        return df
    return df.withColumn(
        AMOUNT, F.coalesce(_parse_amount(F.col(AMOUNT), float_suffix), F.lit(0.0))
    )


def fill_unknown(
    df: DataFrame, columns: Iterable[str] = (SOURCE, PREPARER), value: str = UNKNOWN
) -> DataFrame:
    """Mark a null source or preparer as unknown."""
    return df.fillna(value, [column for column in columns if column in df.columns])


def repair_missing(
    df: DataFrame, only_currency: Column | None = None, float_suffix: bool = True
) -> DataFrame:
    """Apply all repair rules, passing options to :func:`fill_currency` and :func:`coerce_amount`."""
    return (
        fill_currency(df, only_currency)
        .transform(derive_period)
        .transform(cast_entry_date)
        .transform(coerce_amount, float_suffix)
        .transform(fill_unknown)
    )


def repair_log(lines: DataFrame) -> DataFrame:
    """Return the old and new value of each cell that :func:`repair_missing` fills or discards.

    Type-only changes are not logged.
    """
    actions = {
        PERIOD: "derived",
        AMOUNT: "zeroed",
        ENTRY_DATE: "discarded",
        CURRENCY: "filled",
        SOURCE: "filled",
        PREPARER: "filled",
    }
    columns = [column for column in actions if column in lines.columns]

    def build_log_entry(column: str) -> Column:
        old, new = F.col(f"old_{column}"), F.col(column)
        parsed_old = _parse_amount(old) if column == AMOUNT else old
        is_changed = parsed_old.isNull() != new.isNull()
        entry = F.struct(
            F.lit(CANONICAL_NAMES[column]).alias("column_name"),
            F.lit(actions[column]).alias("repair_action"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(is_changed, entry)

    return (
        repair_missing(
            lines.withColumns({f"old_{column}": F.col(column) for column in columns})
        )
        .select(
            "line_id", F.explode(F.array(*map(build_log_entry, columns))).alias("entry")
        )
        .filter(F.col("entry").isNotNull())
        .select("line_id", "entry.*")
    )


def zeroed_amounts(lines: DataFrame) -> DataFrame:
    """Return amounts that repair would silently zero, parsed as accounting notation if possible."""
    return lines.filter(is_filled(AMOUNT) & ~is_number(AMOUNT)).select(
        "line_id",
        F.col(AMOUNT).alias("raw_amount"),
        parse_accounting_notation(AMOUNT).alias("recovered_amount"),
    )
