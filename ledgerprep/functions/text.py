"""Blank-value checks, string normalization and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerprep.functions.columns import ColumnOrName, as_column, quoted

# Whitespace as defined by Python's ``str.strip``, for use inside a regex character class.
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_OUTER_SPACE = rf"^[{_SPACE}]++|(?<![{_SPACE}])[{_SPACE}]++\z"


def _non_blank_predicates(columns: Iterable[str]) -> list[str]:
    return [
        f"({name} IS NOT NULL AND trim(string({name})) != '')"
        for name in map(quoted, columns)
    ]


def any_non_blank(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is non-blank. The result is never null.

    Blank means null, empty or only spaces (U+0020). Tabs and non-breaking spaces are not blank.
    """
    return F.expr(" OR ".join(_non_blank_predicates(columns)) or "false")


def all_non_blank(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-blank. The result is never null."""
    return F.expr(" AND ".join(_non_blank_predicates(columns)) or "true")


def is_filled(column: str) -> Column:
    """Return true if the column is non-blank. The result is never null."""
    return any_non_blank([column])


def normalize_code(column: ColumnOrName) -> Column:
    """Trim and uppercase a unit, account, source or currency code."""
    return F.upper(F.trim(as_column(column)))


def normalize_text(column: ColumnOrName) -> Column:
    """Lowercase and strip surrounding whitespace, as is done for similarity scoring."""
    return F.regexp_replace(F.lower(as_column(column)), _OUTER_SPACE, "")


def normalize_header(column: ColumnOrName) -> Column:
    """Normalize a header to lowercase letters, numbers, underscores and single spaces.

    Punctuation is removed after stripping, so ``B.U.`` becomes ``bu`` and ``Period #`` keeps a
    trailing space.
    """
    cleaned = F.regexp_replace(
        normalize_text(column), rf"[^\p{{L}}\p{{N}}_{_SPACE}]+", ""
    )
    return F.regexp_replace(cleaned, f"[{_SPACE}]+", " ")


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the given string columns with SHA-256, distinguishing nulls from empty strings.

    Comparing rows by this 32-byte digest keeps long descriptions out of shuffles and streaming
    state.
    """
    return F.expr(
        f"unhex(sha2(to_json(array({', '.join(map(quoted, columns))})), 256))"
    )
