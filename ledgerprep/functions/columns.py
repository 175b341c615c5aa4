"""Helpers for naming and evaluating columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.schema import canonical_name, field_name

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Headers may contain spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def as_text(column: ColumnOrName) -> Column:
    """Cast a column of any type to string."""
    return as_column(column).cast("string")


def _rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename each column unless the new name already exists (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    return df.toDF(
        *(c if rename(c).lower() in existing_names else rename(c) for c in df.columns)
    )


def with_field_names(df: DataFrame) -> DataFrame:
    """Rename canonical headers such as ``Entry Date`` to the field names used by operators."""
    return _rename_columns(df, field_name)


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Rename fields such as ``entry_date`` to the canonical headers used in files."""
    return _rename_columns(df, canonical_name)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns whose expensive expressions run once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline generator output, so the values are emitted through a single-row generator. Filters
    on the other columns are still pushed down to the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
