"""Format numeric columns consistently as strings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegralType, NumericType

from ledgerprep.functions.numbers import (
    format_float,
    format_integer,
    to_double,
    to_integer,
)


def format_numbers(
    df: DataFrame,
    float_columns: Iterable[str] = (),
    integer_columns: Iterable[str] = (),
    decimals: int = 2,
    separators: bool = True,
    padding: int = 0,
) -> DataFrame:
    """Replace the listed columns with formatted strings. Columns missing from ``df`` are skipped.

    Strings are parsed as numbers first, and non-numeric values become null. Integer columns are
    parsed only if ``padding`` is positive; otherwise they keep their original form, e.g. ``42.0``.
    """
    types = {field.name: field.dataType for field in df.schema}

    def format_float_column(name: str) -> Column:
        value = name if isinstance(types[name], NumericType) else to_double(name)
        return format_float(value, decimals, separators)

    formatted = {
        name: format_float_column(name) for name in float_columns if name in types
    }

    def format_integer_column(name: str) -> Column:
        value = formatted.get(name, name)
        is_integral = isinstance(types[name], IntegralType) and name not in formatted
        return format_integer(
            value if is_integral or padding <= 0 else to_integer(value), padding
        )

    formatted |= {
        name: format_integer_column(name) for name in integer_columns if name in types
    }
    return df.withColumns(formatted) if formatted else df
