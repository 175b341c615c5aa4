"""Parse dates from strings.

The known layouts are compiled into one regex, which extracts the year, month and day in a single
pass without leaving the JVM. :func:`parse_fuzzy_date` is the fallback for other layouts.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerprep.functions.columns import ColumnOrName, as_column, as_text, quoted

# Fills in missing date parts, so that results do not depend on the run date.
# Two-digit years resolve to the 100-year window centered on it.
DEFAULT_DATE = date(2000, 1, 1)

# Sentinel returned by :func:`extract_date_parts` when no layout matches.
NO_LAYOUT_MATCH = "--"

_NUMERIC_MONTHS = ("{year}[-/]{month}", "{month}[-/]{year}")
# The first matching layout is used, so month-first takes precedence over day-first.
LAYOUTS = (
    "{year}[-/.]{month}[-/.]{day}",
    "{year}{month_padded}{day_padded}",
    "{month_to_12}[-/.]{day}[-/.]{year_or_short}",
    "{day}[-/.]{month}[-/.]{year_or_short}",
    "{year}{month_padded}{day_padded}{compact_clock}",
    *_NUMERIC_MONTHS,
    "{day}{ordinal}{gap}{month_name}{gap}{year_or_short}",
    "{month_name}{gap}{day}{ordinal}{gap}{year_or_short}",
    "{month_name}{gap}{year}",
    "{month_name}{gap}{day_to_31}",
    "{day_to_31}{ordinal}{gap}{month_name}",
    "{day_to_31}",
)
PERIOD_LAYOUTS = tuple(
    dict.fromkeys(["{year}{month_valid}", *_NUMERIC_MONTHS, *LAYOUTS])
)

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_MONTH_WORD = (
    r"(?<!\p{L})(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?!\p{L})"
)
_WEEKDAY_WORD = r"(?<!\p{L})(?:mon|tue|wed|thu|fri|sat|sun)(?:\p{L}{0,3}day)?(?!\p{L})"

_COMPACT_CLOCK = r"(?:[01]\d|2[0-3])[0-5]\d(?:[0-5]\d(?:\.\d++)?)?"

# A placeholder whose name starts with year, month or day captures that part in one group.
_PLACEHOLDERS = {
    "year": r"(\d{4})",
    "year_or_short": r"(?<!\d)(\d{4}|\d\d)",
    "year_recent": r"(?<!\d)((?:19|20)\d\d)",
    "month": r"(\d\d?)",
    "month_padded": r"(\d\d)",
    "month_valid": r"(0[1-9]|1[0-2])",
    "month_to_12": r"(1[0-2]|0?\d)",
    "month_name": rf"(?={_MONTH_WORD})([a-z]{{3}})[a-z]*+",
    "day": r"(\d\d?)",
    "day_padded": r"(\d\d)",
    "day_to_31": r"(3[01]|[0-2]?\d)",
    "compact_clock": _COMPACT_CLOCK,
    "ordinal": r"(?:st|nd|rd|th)?",
    "gap": r"[-/.,\s\h]*+",
}

_WORDS = rf"(?:(?=\D)(?!{_MONTH_WORD}).)*+"
_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d++)?)?"
_SHORT_CLOCK = (
    r"\d\d?(?= ?[ap]\.?m\b)|(?<=\dT)\d\d(?:\d\d(?:\d\d(?:[.,]\d++)?)?)?"
    rf"|(?<=\d{{8}}[ _]|[-/.]\d{{1,4}}[ _]){_COMPACT_CLOCK}"
)
_ZONE = (
    r"(?<=(?:utc|gmt) ?[+-])\d\d?(?::?\d\d)?|(?<=\+|[ \d]-)(?:0\d|1[0-4]):?[034][05]"
    r"|(?<=\d ?\+)(?:0\d|1[0-4])"
)
_TIME = rf"(?:{_CLOCK}|{_SHORT_CLOCK}|{_ZONE}){_WORDS}(?:(?<=[+-])\d\d?(?::?\d\d)?{_WORDS})?"

# Full year/month/day layouts that are distinctive enough to extract from text with other numbers.
# Four-digit years are tried first, so "net 30 May 15, 2024" is not parsed as 2015.
_COMPLETE_LAYOUTS = (
    (
        "{year_recent}[-/.]{month_to_12}[-/.]{day_to_31}",
        "{year_recent}{month_valid}{day_padded}",
        "{day_to_31}[-/.]{day_to_31}[-/.]{year_recent}",
        "{day_to_31}{ordinal}{gap}{month_name}{gap}{year_recent}",
        "{month_name}{gap}{day_to_31}{ordinal}{gap}{year_recent}",
    ),
    (
        "{day_to_31}(?<mark>[-/.]){day_to_31}\\k<mark>{year_or_short}",
        "{day_to_31}[-/]{month_name}[-/]{year_or_short}",
    ),
)

_NUMERIC_PARTS = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_ISO_DATE = r"(?s)^\s*+(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*+)?)?)?\s*+\z"
_DATE_HINT_PATTERN = rf"(?i)\d|{_MONTH_WORD}|{_WEEKDAY_WORD}"
_SERIAL_OR_IDENTIFIER = r"^\D*+(?:\d{5}|\d{15,}+)\D*+\z"


def _build_ymd_replacement(layouts: str) -> str:
    """Build the regex replacement that rewrites a match of ``layouts`` as ``year-month-day``.

    Only the matching layout's capture groups are set; the others expand to empty strings.
    """
    captured_parts = re.findall(r"\{(year|month|day)", layouts)
    return "-".join(
        "".join(
            f"${group}"
            for group, name in enumerate(captured_parts, start=1)
            if name == part
        )
        for part in ("year", "month", "day")
    )


def extract_date_parts(
    column: ColumnOrName, layouts: Sequence[str] = LAYOUTS
) -> Column:
    """Extract the raw date parts as a ``year-month-day`` string, leaving missing parts empty.

    Surrounding words, a time and a time zone are ignored: ``as of Mar 2024`` gives ``2024-Mar-``.
    """
    text = as_text(column)
    combined_layouts = "|".join(layouts)
    date_pattern = rf"(?<!\d)(?:{combined_layouts.format(**_PLACEHOLDERS)})(?!:?\d)"
    full_pattern = (
        rf"(?is)^(?:{_WORDS}(?:{_TIME})??{date_pattern}{_WORDS}(?:{_TIME})??\z|.*+)"
    )

    def extract_exact_match(layout: str) -> Column:
        pattern = rf"^{layout.format(**_PLACEHOLDERS)}(?:[T ]{_CLOCK})?\z"
        return F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, _build_ymd_replacement(layout)),
        )

    # Fast path: most values are just a date in one of the first layouts, so try small regexes first.
    return F.coalesce(
        F.when(text.rlike(_NUMERIC_PARTS), text),
        *map(extract_exact_match, layouts[:4]),
        F.regexp_replace(text, full_pattern, _build_ymd_replacement(combined_layouts)),
    )


def extract_complete_date(column: ColumnOrName) -> Column:
    """Extract the first substring with a year, month and day from arbitrary text; null if none."""

    def extract_first_match(layouts: Sequence[str]) -> Column:
        date_pattern = "|".join(layouts).format(**_PLACEHOLDERS)
        pattern = rf"(?i)(?<!\d[/.]?)(?:{date_pattern})(?![/.:]?\d)"
        return F.regexp_substr(as_text(column), F.lit(pattern))

    return F.coalesce(*map(extract_first_match, _COMPLETE_LAYOUTS))


def date_from_parts(parts_column: str, default: date = DEFAULT_DATE) -> Column:
    """Convert :func:`extract_date_parts` output to a date; null if unmatched or invalid."""
    text = quoted(parts_column)
    min_year = default.year - 50
    year = f"substring_index({text}, '-', 1)"
    day = f"substring_index({text}, '-', -1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    normalized_parts = F.expr(f"""
        CASE length({year}) WHEN 0 THEN '{default.year:04d}'
            WHEN 2 THEN string({min_year} + pmod(int({year}) - {min_year}, 100))
            ELSE if({text} LIKE '0000%', NULL, {year}) END
        || '-' ||
        CASE length({month}) WHEN 3 THEN string(find_in_set(lower({month}), '{_MONTHS}'))
            WHEN 0 THEN '{default.month}' ELSE {month} END
        || '-' || if({text} LIKE '%-', '1', {day})
    """)
    raw_parts = as_column(parts_column)
    iso = F.when(raw_parts.rlike(_NUMERIC_PARTS), raw_parts).when(
        raw_parts != NO_LAYOUT_MATCH, normalized_parts
    )
    parsed_date = iso.try_cast("date")
    if default.day == 1:
        return parsed_date
    with_default_day = F.least(
        F.date_add(parsed_date, default.day - 1), F.last_day(parsed_date)
    )
    return F.when(raw_parts.endswith("-"), with_default_day).otherwise(parsed_date)


def parse_fuzzy_date(column: ColumnOrName, default: date = DEFAULT_DATE) -> Column:
    """Parse a date with dateutil, skipping unknown words. Return null if parsing fails.

    Runs in a Python UDF, once per distinct value in a batch. Values that cannot contain a date,
    including spreadsheet serial numbers, are not sent to the UDF.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        from dateutil import parser

        class FixedCentury(parser.parserinfo):
            def convertyear(self, year, century_specified=False):
                if century_specified or year >= 100:
                    return year
                min_year = default.year - 50
                return min_year + (year - min_year) % 100

        date_parser = parser.parser(FixedCentury())
        default_datetime = datetime(default.year, default.month, default.day)

        def parse(text: str) -> date | None:
            try:
                return date_parser.parse(
                    text, default=default_datetime, fuzzy=True, ignoretz=True
                ).date()
            except (ValueError, ArithmeticError, TypeError):
                return None

        encoded = texts.dictionary_encode()
        dates = pa.array(map(parse, encoded.dictionary.to_pylist()), pa.date32())
        return dates.take(encoded.indices)

    text = as_text(column)
    may_contain_date = text.rlike(_DATE_HINT_PATTERN) & ~text.rlike(
        _SERIAL_OR_IDENTIFIER
    )
    return F.arrow_udf(parse_batch, DateType())(F.when(may_contain_date, text))


def parse_iso_date(column: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` as a date, ignoring any time; null if invalid."""
    text = as_text(column)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
