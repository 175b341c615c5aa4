"""Parse and format amounts and line numbers.

Every cast is guarded by a regex. This rejects Java-specific literals such as ``0x1p3`` and avoids
the cost of Spark throwing an exception for each malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgerprep.functions.columns import ColumnOrName, as_column, as_text

# Amounts are summed as decimals, so that 0.1 + 0.2 - 0.3 is zero regardless of row order.
MONEY = DecimalType(28, 6)

_DECIMAL = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_PLAIN_NUMBER = rf"^\s*+[+-]?{_DECIMAL}\s*+\z"
_FINITE_NUMBER = rf"^\s*+[+-]?{_DECIMAL}(?:{_EXPONENT})?\s*+\z"
_ANY_NUMBER = (
    rf"^\s*+(?:[+-]?(?:{_DECIMAL}(?:{_EXPONENT})?|(?i:inf(?:inity)?))|(?i:nan))\s*+\z"
)

_UNSIGNED_AMOUNT = r"\$?(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?"
_DEBIT_NOTATION = rf"(?i)^{_UNSIGNED_AMOUNT}(?: DR)?\z"
_CREDIT_NOTATION = rf"(?i)^(?:\({_UNSIGNED_AMOUNT}\)|-{_UNSIGNED_AMOUNT}|{_UNSIGNED_AMOUNT}(?:-| CR))\z"


def is_number(column: ColumnOrName) -> Column:
    """Check for decimal or scientific notation, NaN or Infinity. Return false for null."""
    return F.coalesce(as_text(column).rlike(_ANY_NUMBER), F.lit(False))


def strip_float_suffix(column: ColumnOrName) -> Column:
    """Strip the ``d`` or ``f`` suffix that some programs append to numbers, as in ``12d``."""
    return F.regexp_replace(as_text(column), r"[dDfF](?<=[\d.].)\s*+\z", "")


def to_double(column: ColumnOrName) -> Column:
    """Parse a double, ignoring surrounding ASCII whitespace. Return null if malformed."""
    text = as_text(column)
    return F.when(text.rlike(_ANY_NUMBER), text.try_cast("double"))


def to_money(column: ColumnOrName) -> Column:
    """Parse an amount as ``MONEY``, rounded half up to six decimal places.

    Return null for malformed input and for unrepresentable values: NaN, infinities and magnitudes
    of 1e22 or more.
    """
    text = as_text(column)
    magnitude = F.abs(text.try_cast("double"))
    # Short-circuit extreme exponents by magnitude, as rescaling them exactly could take minutes.
    bounded_text = F.when(magnitude < 1e-7, "0").when(magnitude < 1e23, text)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(_FINITE_NUMBER), bounded_text)
        .try_cast(MONEY)
    )


def money_or_zero(column: ColumnOrName) -> Column:
    """Parse an exact amount for summing balances, treating missing or invalid values as zero."""
    return F.coalesce(to_money(column), F.lit(0))


def to_integer(column: ColumnOrName) -> Column:
    """Parse a 64-bit integer, truncating toward zero. Return null if malformed or out of range.

    Truncation is done on the digit string, since casting through double or decimal is not exact.
    """
    text = as_text(column)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, r"^\s*([+-]?)(\d*)\.?(\d*)[eE]?(\S*)", group)
        for group in (1, 2, 3, 4)
    )
    decimal_pos = F.length(integer_part) + F.coalesce(
        F.nullif(exponent, F.lit("")).cast("double"), F.lit(0)
    )
    # Appending 20 zeros overflows any nonzero value, so longer padding is never needed.
    width = F.greatest(F.lit(0), F.least(decimal_pos, F.length(text) + 20)).cast("int")
    digits = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(integer_part, fraction), width, "0")
    )
    return (
        F.when(text.rlike(r"^\d++\z"), text)
        .when(text.rlike(_FINITE_NUMBER), digits)
        .try_cast("bigint")
    )


def parse_accounting_notation(
    column: ColumnOrName, data_type: DataType | str = "double"
) -> Column:
    """Parse amounts like ``$1,234.50``, ``(5.00)``, ``5.00-`` or ``5.00 CR``; null otherwise."""
    text = F.trim(as_column(column))
    magnitude = F.regexp_replace(text, r"[^\d.]", "").try_cast(data_type)
    return F.when(text.rlike(_DEBIT_NOTATION), magnitude).when(
        text.rlike(_CREDIT_NOTATION), 0 - magnitude
    )


def to_money_lenient(column: ColumnOrName) -> Column:
    """Parse an exact amount from a plain number or accounting notation; null otherwise."""
    return F.coalesce(to_money(column), parse_accounting_notation(column, MONEY))


def format_float(
    column: ColumnOrName, decimals: int = 2, separators: bool = True
) -> Column:
    """Format a number with fixed decimal places, regardless of locale. Nulls are preserved.

    With thousands separators the exact binary value is rounded half to even, so 2.675 gives
    ``2.67``. Without them its shortest decimal form is rounded half up, which gives ``2.68``.
    """
    if decimals < 0:
        raise ValueError(f"decimals must not be negative, got {decimals}")
    value = as_column(column)
    if separators:
        return F.format_number(value, decimals)
    return F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", value.cast("double"))
    )


def format_integer(column: ColumnOrName, padding: int = 0) -> Column:
    """Format an integer as a string, zero-padded to a width that includes the sign.

    Longer values are never truncated, and nulls are preserved.
    """
    value = as_column(column)
    if padding <= 0:
        return value.cast("string")
    return F.when(value.isNotNull(), F.format_string(f"%0{padding}d", value))
