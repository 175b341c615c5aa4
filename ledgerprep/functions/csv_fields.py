"""Split CSV lines whose field count is unknown at planning time.

``from_csv`` requires one schema for all rows, but each extract has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerprep.functions.columns import ColumnOrName, as_column

# Within quotes, a backslash escapes the next character.
_QUOTED = r'(?:[^"\\]++|\\.)*+'
# Matches one field and its trailing comma. The opening quote is skipped only if a closing quote
# ends the field, so a single group captures the content of both quoted and unquoted fields.
_FIELD = rf'(?s)\G(?:"(?={_QUOTED}",))?+((?<="){_QUOTED}|[^,]*+)"?,'


def split_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, removing enclosing quotes but leaving the content unchanged."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_at(fields: str, position: str) -> Column:
    """Return one unescaped field from :func:`split_raw_fields`, or null if empty or missing.

    Both arguments are SQL expressions, and ``position`` is zero-based.
    """
    return F.expr(rf"""nullif(replace(get({fields}, {position}), r'\"', '"'), '')""")


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a line. A trailing comma adds an empty field."""
    return F.array_size(split_raw_fields(line))


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unescaped fields. Empty fields become null; spaces are preserved."""
    escaped_quote, quote = F.lit('\\"'), F.lit('"')
    return F.transform(
        split_raw_fields(line),
        lambda f: F.when(f != "", F.replace(f, escaped_quote, quote)),
    )


def fit_to_width(fields: Column, width: Column) -> Column:
    """Truncate or null-pad the fields to match the header width."""
    return F.slice(
        F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width)), 1, width
    )


def make_safe_column_names(fields: Column, lowercase_fields: Column) -> Column:
    """Disambiguate headers like Spark's CSV reader: ``a,A,`` becomes ``a0``, ``A1``, ``_c2``."""

    def make_safe_name(field: Column, position: Column) -> Column:
        other_fields = F.array_remove(lowercase_fields, lowercase_fields[position])
        is_duplicate = F.array_size(other_fields) < F.array_size(fields) - 1
        indexed_name = F.concat(F.coalesce(field, F.lit("_c")), position.cast("string"))
        return F.when(field.isNull() | is_duplicate, indexed_name).otherwise(field)

    return F.transform(fields, make_safe_name)
