"""Drop, flag and count rows that are empty or missing required values.

A value is blank if it is null, empty or only spaces. Lineage columns do not count as data columns.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.text import all_non_blank, any_non_blank
from ledgerprep.schema import LINEAGE_COLUMNS, REQUIRED_CELLS

EMPTY_FLAG = "is_empty_row"

_HAS_CONTENT_COL = "_has_content"


def has_content(df: DataFrame) -> Column:
    """Return a predicate that is true if at least one data column is non-blank."""
    return any_non_blank(
        c for c in df.columns if c not in (*LINEAGE_COLUMNS, EMPTY_FLAG)
    )


def _has_required_values(df: DataFrame, required: Iterable[str]) -> Column:
    return all_non_blank(column for column in required if column in df.columns)


def _with_content_flag(df: DataFrame) -> DataFrame:
    """Add :func:`has_content` as a column, so filters need not reference every data column.

    Catalyst propagates a filter's constraints for every combination of its aliased or computed
    columns, so referencing them directly would double the planning time with each column.
    """
    return with_columns_evaluated_once(df, {_HAS_CONTENT_COL: has_content(df)})


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows in which every data column is blank."""
    return _with_content_flag(df).filter(_HAS_CONTENT_COL).drop(_HAS_CONTENT_COL)


def flag_empty_rows(df: DataFrame) -> DataFrame:
    """Keep every row and add ``is_empty_row``, which is never null."""
    return (
        _with_content_flag(df)
        .withColumn(EMPTY_FLAG, ~F.col(_HAS_CONTENT_COL))
        .drop(_HAS_CONTENT_COL)
    )


def require_values(
    df: DataFrame, required: Iterable[str] = REQUIRED_CELLS
) -> DataFrame:
    """Drop the rows with a blank required value. Columns missing from ``df`` are ignored."""
    return df.filter(_has_required_values(df, required))


def handle_empty_rows(
    df: DataFrame, mode: str = "auto", required: Iterable[str] = ()
) -> DataFrame:
    """Drop empty rows (``auto``), flag them (``flag``) or enforce ``required`` (``strict``).

    Any other mode returns ``df`` unchanged.
    """
    match mode:
        case "auto":
            return drop_empty_rows(df)
        case "flag":
            return flag_empty_rows(df)
        case "strict":
            return require_values(df, required)
        case _:
            return df


def row_count_aggregates(
    df: DataFrame, mode: str = "auto", required: Iterable[str] = ()
) -> list[Column]:
    """Return the ``rows_in``, ``rows_out`` and ``rows_flagged`` aggregates for ``mode``."""
    is_retained = {
        "auto": has_content(df),
        "strict": _has_required_values(df, required),
    }.get(mode, F.lit(True))
    is_flagged = ~has_content(df) if mode == "flag" else F.lit(False)
    return [
        F.count("*").alias("rows_in"),
        F.count_if(is_retained).alias("rows_out"),
        F.count_if(is_flagged).alias("rows_flagged"),
    ]


def empty_row_counts(
    df: DataFrame, settings: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Compute :func:`row_count_aggregates` per named ``(mode, required)`` setting in one pass."""
    count_structs = (
        F.struct(
            F.lit(name).alias("setting"), *row_count_aggregates(df, mode, required)
        )
        for name, (mode, required) in settings.items()
    )
    return df.agg(F.array(*count_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
