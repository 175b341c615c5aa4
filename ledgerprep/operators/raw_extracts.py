"""Reading many CSV extracts at once, each by its own header.

The input has one row per line of a file: ``extract_id``, ``line_no`` and ``line_text``. Headers
are found by aggregation and joined back, so the lines of a large file stay spread over tasks.
What is joined back is materialised first: if it proves small, the lines are not shuffled at all.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.csv_fields import (
    field_at,
    field_count,
    fit_to_width,
    split_raw_fields,
    split_fields,
    make_safe_column_names,
)
from ledgerprep.functions.dates import DEFAULT_DATE
from ledgerprep.functions.numbers import to_double, to_integer
from ledgerprep.functions.text import is_filled
from ledgerprep.operators.currencies import single_currency_agg
from ledgerprep.operators.dates import parse_dates, parse_journal_dates
from ledgerprep.operators.headers import match_headers, missing_required, match_priority
from ledgerprep.operators.repair import coerce_amount, derive_period, fill_unknown
from ledgerprep.operators.skew import lookup_join, materialise_lookup_table
from ledgerprep.operators.vocabulary import (
    BUILT_IN_VOCABULARY,
    DEFAULT_THRESHOLD,
    Vocabulary,
)
from ledgerprep.schema import (
    AMOUNT,
    CANONICAL_NAMES,
    CELLS,
    CURRENCY,
    CURRENCY_MARKER,
    DATE_CELLS,
    LINE_NUMBER,
    PERIOD,
    PREPARER,
    SOURCE,
    UNIT,
)
from ledgerprep.sources.workspace import materialise


def _has_text() -> Column:
    return F.col("line_text").rlike(r"\S")


def _is_data_line() -> Column:
    return _has_text() & (F.col("line_no") > F.col("header_line_no"))


def has_column(cell: str) -> Column:
    """True where the ``positions`` of an extract's layout include a journal cell."""
    return F.map_contains_key("positions", CANONICAL_NAMES[cell])


def find_headers(lines: DataFrame) -> DataFrame:
    """Each extract's first line that is not blank, or null, and its number of ``data_rows``."""
    text_line_no = F.when(_has_text(), F.col("line_no"))
    return lines.groupBy("extract_id").agg(
        F.min(text_line_no).alias("header_line_no"),
        F.min_by("line_text", text_line_no).alias("header_line"),
        F.greatest(F.count(text_line_no) - 1, F.lit(0)).alias("data_rows"),
    )


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lookup_join(lines, headers, ["extract_id"], "inner").filter(_is_data_line())


def scan_extracts(lines: DataFrame) -> DataFrame:
    """Each data line as untyped ``cells``, beside the ``column_names`` of its extract."""
    fields = {
        "fields": split_fields("header_line"),
        "lowered": split_raw_fields(F.lower("header_line")),
    }
    headers = with_columns_evaluated_once(find_headers(lines), fields).select(
        "extract_id",
        "header_line_no",
        make_safe_column_names(F.col("fields"), F.col("lowered")).alias("column_names"),
    )
    cells = fit_to_width(split_fields("line_text"), F.array_size("column_names"))
    return _data_lines(lines, materialise(headers)).select(
        "extract_id", "line_no", "column_names", cells.alias("cells")
    )


def shape_report(lines: DataFrame) -> DataFrame:
    """Per extract, the lines that reading silently skips, pads, cuts or mistakes for data."""
    headers = find_headers(lines).withColumn(
        "header_width", F.coalesce(field_count("header_line"), F.lit(0))
    )
    width = F.col("width")
    header_width = F.col("header_width")
    is_repeat = width.isNotNull() & (F.col("line_text") == F.col("header_line"))
    return (
        lookup_join(lines, materialise(headers), ["extract_id"])
        .withColumn("width", F.when(_is_data_line(), field_count("line_text")))
        .groupBy("extract_id", "header_width")
        .agg(
            F.count("width").alias("data_rows"),
            F.count_if(~_has_text()).alias("blank_lines"),
            F.count_if(width < header_width).alias("short_rows"),
            F.count_if(width > header_width).alias("long_rows"),
            F.count_if(is_repeat).alias("repeated_headers"),
        )
    )


def build_extract_layouts(
    headers: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """One row per extract that says how to read it, given the result of :func:`find_headers`.

    ``positions`` maps each canonical name to the field that wins it, counted from 0.
    ``unused_headers`` are the other fields, and ``missing_required`` the names not found.
    """
    header = ["extract_id", "header_line_no", "header_width", "data_rows"]
    fields = (
        headers.withColumn("header_width", field_count("header_line"))
        .select(
            *header,
            F.posexplode_outer(split_fields("header_line")).alias(
                "column_no", "header_text"
            ),
        )
        .withColumn("sample_id", F.col("column_no"))
    )
    # The lists below hold the fields of a single header line.
    claims = F.sort_array(
        F.collect_list(F.struct(match_priority(), "column_no", "header_text"))
    )
    per_name = (
        match_headers(fields, vocabulary, threshold)
        .groupBy(*header, "canonical_name")
        .agg(claims.alias("claims"))
    )
    is_named = F.col("canonical_name").isNotNull()
    winner = F.when(
        is_named, F.struct("canonical_name", F.col("claims")[0]["column_no"])
    )
    texts = F.col("claims.header_text")
    losers = F.when(is_named, F.slice(texts, 2, F.array_size(texts))).otherwise(texts)
    return per_name.groupBy(*header).agg(
        F.map_from_entries(F.collect_list(winner)).alias("positions"),
        F.sort_array(F.array_compact(F.flatten(F.collect_list(losers)))).alias(
            "unused_headers"
        ),
        missing_required().alias("missing_required"),
    )


def conform_rows(
    lines: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Each data line with content as the journal's text cells, null where the extract lacks one.

    Content is looked for in all fields of a line, matched or not. ``keep`` names columns of the
    layouts to hand on.
    """
    names = F.lit(list(CANONICAL_NAMES.values()))
    slots = F.transform(names, lambda name: F.try_element_at("positions", name)).alias(
        "slots"
    )
    guide = layouts.select("extract_id", "header_line_no", "header_width", slots, *keep)
    fields = F.slice(split_raw_fields("line_text"), 1, F.col("header_width"))
    cells = (field_at("fields", f"get(slots, {slot})") for slot in range(len(CELLS)))
    return (
        with_columns_evaluated_once(_data_lines(lines, guide), {"fields": fields})
        .filter("trim(concat_ws('', fields)) != ''")
        .select("extract_id", "line_no", *cells, *keep)
        .toDF("extract_id", "line_no", *CELLS, *keep)
    )


def clean_extracts(
    lines: DataFrame,
    layouts: DataFrame,
    fuzzy: bool = True,
    default_date: date = DEFAULT_DATE,
) -> DataFrame:
    """Conform, parse and repair the lines of each extract as if it were loaded alone.

    A column that an extract lacks stays null, and its currency is decided by its own rows. The
    lines are split once and stored, and that decision reads only their codes. This runs jobs.
    """
    repaired_cells = (PERIOD, AMOUNT, CURRENCY, SOURCE, PREPARER)
    facts = {f"has_{cell}": has_column(cell) for cell in (*repaired_cells, UNIT)}
    rows = materialise(
        conform_rows(lines, layouts.withColumns(facts), keep=list(facts))
    )
    only_code = single_currency_agg().alias("only_code")
    codes = materialise_lookup_table(rows.groupBy("extract_id").agg(only_code).dropna())
    marker = F.when(F.col(f"has_{UNIT}"), CURRENCY_MARKER)
    return (
        parse_journal_dates(
            lookup_join(rows, codes, ["extract_id"]), fuzzy, default_date
        )
        .withColumn(CURRENCY, F.coalesce(CURRENCY, "only_code", marker))
        .transform(derive_period)
        .transform(coerce_amount, float_suffix=False)
        .transform(fill_unknown)
        .withColumns(
            {cell: F.when(F.col(f"has_{cell}"), F.col(cell)) for cell in repaired_cells}
        )
        .select("extract_id", "line_no", *CELLS)
    )


def check_column_contents(
    lines: DataFrame,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
    fuzzy: bool = True,
    default_date: date = DEFAULT_DATE,
) -> DataFrame:
    """Per extract and date or number column, how many filled cells cleaning cannot read.

    A column that would lose most of them is ``suspect``: its header has matched the wrong name, or
    the sender's notation is unknown. Columns count from 1. This runs jobs.
    """
    headers = materialise(find_headers(lines))
    layouts = materialise(build_extract_layouts(headers, vocabulary, threshold))
    dates = {cell: f"read_{cell}" for cell in DATE_CELLS}
    values = {**dates, AMOUNT: to_double(AMOUNT), LINE_NUMBER: to_integer(LINE_NUMBER)}
    readings = (
        F.struct(
            F.lit(CANONICAL_NAMES[cell]).alias("canonical_name"),
            is_filled(cell).alias("is_filled"),
            F.when(is_filled(cell) & F.isnull(value), F.col("line_no")).alias(
                "lost_line"
            ),
        )
        for cell, value in values.items()
    )
    counts = (
        parse_dates(conform_rows(lines, layouts), dates, fuzzy, default_date)
        .select("extract_id", F.inline(F.array(*readings)))
        .groupBy("extract_id", "canonical_name")
        .agg(
            F.count_if("is_filled").alias("filled_count"),
            F.count("lost_line").alias("lost_count"),
            F.min("lost_line").alias("first_lost_line"),
        )
    )
    columns = (
        layouts.select(
            "extract_id", F.explode("positions").alias("canonical_name", "position")
        )
        .filter(
            F.col("canonical_name").isin([CANONICAL_NAMES[cell] for cell in values])
        )
        .join(headers, "extract_id")
        .select(
            "extract_id",
            "canonical_name",
            (F.col("position") + 1).alias("column_no"),
            F.get(split_fields("header_line"), "position").alias("header_text"),
        )
    )
    return (
        columns.join(counts, ["extract_id", "canonical_name"], "left")
        .fillna(0, ["filled_count", "lost_count"])
        .withColumn("suspect", 2 * F.col("lost_count") > F.col("filled_count"))
    )
