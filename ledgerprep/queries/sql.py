"""DuckDB SQL fragments for the core journal rules, shared by the ``*_SQL`` statements."""

from ledgerprep.schema import CANONICAL_NAMES, CELLS

CELL_LIST = ", ".join(CELLS)

_FINITE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NOT_FINITE = r"(?i)[+-]?inf(inity)?|nan"
_MONTHS = "january february march april may june july august september october november december"


def cells_with_overrides(**overrides: str) -> str:
    """Build the ordered select list of the 18 journal columns, applying expression overrides."""
    return ", ".join(f"{overrides.get(column, column)} AS {column}" for column in CELLS)


def union_per_cell(template: str, columns: tuple[str, ...] = CELLS) -> str:
    """Render ``template`` with each column's ``{cell}`` and ``{name}``, and union the results."""
    return " UNION ALL ".join(
        template.format(cell=c, name=CANONICAL_NAMES[c]) for c in columns
    )


def filled(text: str) -> str:
    """Build a predicate that is true unless ``text`` is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') <> '')"


def _stripped(text: str) -> str:
    return f"regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def as_double(text: str) -> str:
    """Build SQL that parses ``text`` as a double, or null if invalid."""
    number = _stripped(text)
    return f"if({number} SIMILAR TO '{_FINITE}|{_NOT_FINITE}', try_cast({number} AS DOUBLE), NULL)"


def as_suffixed_double(text: str) -> str:
    """Build SQL that parses a double with an optional d or f suffix, or null if invalid."""
    return as_double(rf"regexp_replace({text}, '([0-9.])[dDfF][[:space:]]*$', '\1')")


def as_money(text: str) -> str:
    """Build SQL that parses ``text`` as an amount with six decimal places, or null if invalid."""
    magnitude = f"abs({as_double(text)})"
    return f"""CASE WHEN {magnitude} < 1e-7 THEN 0
        WHEN {magnitude} < 1e23 THEN try_cast({_stripped(text)} AS DECIMAL(28, 6)) END"""


def as_accounting(text: str, number_type: str) -> str:
    """Build SQL that parses ``text`` as accounting notation, or null if invalid."""
    pattern = r"\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?"
    normalised = f"upper(trim({text}, ' '))"
    return rf"""try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS {number_type}) * CASE
        WHEN {normalised} SIMILAR TO '{pattern}( DR)?' THEN 1
        WHEN {normalised} SIMILAR TO '\({pattern}\)|-{pattern}|{pattern}(-| CR)' THEN -1 END"""


def as_iso_date(text: str) -> str:
    """Build SQL that parses a yyyy, yyyy-M or yyyy-M-d string as a date, or null if invalid."""
    pattern = r"(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?$"
    year, month, day = (
        f"try_cast(regexp_extract({_stripped(text)}, '{pattern}', {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    return (
        f"try(make_date(nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)))"
    )


def format_with_commas(number: str) -> str:
    """Build SQL that formats a double with thousands separators and two decimal places."""
    return f"if(isnan({number}), 'NaN', format('{{:,.2f}}', {number}))"


def format_zero_padded(text: str) -> str:
    """Build SQL that truncates a numeric string to an integer and zero-pads it to width five."""
    decimal = f"try_cast({_stripped(text)} AS DECIMAL(38, 18))"
    return f"if(abs({as_double(text)}) < 1e19, printf('%05d', try(trunc({decimal})::BIGINT)), NULL)"


HAS_CONTENT = "(" + " OR ".join(map(filled, CELLS)) + ")"

# Subqueries for all lines and for non-empty lines, with the amount used in balance totals.
ALL_LINES = f"(SELECT *, coalesce({as_money('functional_amount')}, 0) AS amount FROM journal_lines)"
NON_EMPTY_LINES = f"(SELECT * FROM {ALL_LINES} WHERE {HAS_CONTENT})"

FINDING_COUNTS = f"""
    count(*) AS rows_in, count(*) FILTER (NOT {HAS_CONTENT}) AS empty_rows,
    count(*) FILTER (journal_entry_number IS NULL AND {HAS_CONTENT}) AS null_entry_numbers,
    count(*) FILTER (business_unit IS NULL AND {HAS_CONTENT}) AS null_units,
    count(*) FILTER (gl_account_number IS NULL AND {HAS_CONTENT}) AS null_accounts,
    count(*) FILTER (effective_date IS NULL AND {HAS_CONTENT}) AS null_effective_dates
"""

# Replays the request log sequentially per account. ``served`` holds the state after each request,
# and ``changes`` holds the opening accounts and the requests that modified state.
REPLAYED_REQUESTS_CTE = """
log AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY requested_at, request_id)
        AS turn
    FROM (SELECT DISTINCT * FROM account_requests)
), served AS (
    SELECT account_number, 0::BIGINT AS turn, NULL::BIGINT AS request_id,
        NULL::TIMESTAMP AS requested_at, if(is_opening, 'created', NULL) AS status,
        is_opening AS present, description
    FROM (
        SELECT account_number, bool_or(is_opening) AS is_opening, max(description) AS description
        FROM (SELECT *, true AS is_opening FROM gl_accounts
              UNION ALL BY NAME SELECT account_number, false AS is_opening FROM log)
        GROUP BY account_number)
    UNION ALL
    SELECT r.account_number, r.turn, r.request_id, r.requested_at,
        CASE r.verb
            WHEN 'GET' THEN if(s.present, 'found', 'not_found')
            WHEN 'POST' THEN if(r.account_number IS NULL OR r.description IS NULL, 'invalid',
                                if(s.present, 'conflict', 'created'))
            WHEN 'PUT' THEN if(s.present, if(r.description IS NULL, 'invalid', 'updated'),
                               'not_found')
            WHEN 'DELETE' THEN if(s.present, 'deleted', 'not_found')
            ELSE 'not_allowed' END AS answer,
        answer = 'created' OR (s.present AND answer <> 'deleted'),
        if(answer IN ('created', 'updated'), r.description, s.description)
    FROM served s
    JOIN log r ON r.account_number IS NOT DISTINCT FROM s.account_number AND r.turn = s.turn + 1
), changes AS (
    SELECT * FROM served WHERE status IN ('created', 'updated', 'deleted')
)
"""


def with_dates(relation: str) -> str:
    """Build a subquery that adds the parsed ``period_day``, ``effective_day`` and ``entry_day``."""
    return rf"""(
    WITH source AS MATERIALIZED (SELECT * FROM {relation}),
    texts AS (
        SELECT DISTINCT unnest([posting_period, effective_date, entry_date]) AS raw FROM source
    ), tokens AS (
        SELECT raw, string_split('{_MONTHS}', ' ') AS months,
            list_transform(months, lambda m: m[:3]) AS short_months,
            list_filter(
                regexp_extract_all(
                    regexp_replace(lower(raw), '\d\d?:\d\d(:[\d.]+)?([+-]\d\d:?\d\d)?', ''),
                    '\d+|[a-z]+'),
                lambda w: w < 'a' OR w IN months OR w IN short_months) AS t,
            array_to_string(t, ' ') AS shape
        FROM texts
    ), parts AS (
        SELECT *, CASE
            WHEN shape SIMILAR TO '\d{{4}} \d\d? \d\d?' THEN t
            WHEN shape SIMILAR TO '\d{{8}}' THEN [shape[:4], shape[5:6], shape[7:]]
            WHEN shape SIMILAR TO '(0?\d|1[0-2]|[a-z]+) \d\d? (\d\d|\d{{4}})'
                THEN [t[3], t[1], t[2]]
            WHEN shape SIMILAR TO '\d\d? (\d\d?|[a-z]+) (\d\d|\d{{4}})' THEN [t[3], t[2], t[1]]
            WHEN shape SIMILAR TO '\d{{4}} \d\d?' THEN [t[1], t[2], '1']
            WHEN shape SIMILAR TO '(\d\d?|[a-z]+) \d{{4}}' THEN [t[2], t[1], '1']
            WHEN shape SIMILAR TO '[a-z]+ \d\d?' THEN ['2000', t[1], t[2]]
            WHEN shape SIMILAR TO '\d\d?' THEN ['2000', '1', t[1]]
        END AS ymd
        FROM tokens
    ), dates AS (
        SELECT raw,
            try(make_date(
                if(length(ymd[1]) = 2, 1950 + (ymd[1]::INT + 50) % 100, nullif(ymd[1]::INT, 0)),
                coalesce(list_position(short_months, ymd[2][:3]), try_cast(ymd[2] AS INT)),
                ymd[3]::INT)) AS as_date,
            if(shape SIMILAR TO '\d{{6}}', try_strptime(shape || '01', '%Y%m%d')::DATE, as_date)
                AS as_period
        FROM parts
    )
    SELECT source.*, p.as_period AS period_day, f.as_date AS effective_day, e.as_date AS entry_day
    FROM source
    LEFT JOIN dates p ON p.raw = posting_period
    LEFT JOIN dates f ON f.raw = effective_date
    LEFT JOIN dates e ON e.raw = entry_date
)"""


def cleaned_cells(**overrides: str) -> str:
    """Build the select list of the 18 parsed and repaired columns over :func:`with_dates`."""
    cleaned = {
        "posting_period": "coalesce(period_day, date_trunc('month', effective_day)::DATE)",
        "effective_date": "effective_day",
        "entry_date": "entry_day",
        "functional_amount": f"coalesce({as_double('functional_amount')}, 0)",
        "functional_currency_code": "coalesce(functional_currency_code, 'CHECK_BU_MAPPING')",
        "je_source": "coalesce(je_source, 'Unknown')",
        "preparer_id": "coalesce(preparer_id, 'Unknown')",
    }
    return cells_with_overrides(**cleaned | overrides)


def currency_fill(relation: str) -> str:
    """Build a subquery for the relation's currency code if unique, otherwise the placeholder."""
    return f"""(
        SELECT if(count(DISTINCT functional_currency_code) = 1, min(functional_currency_code),
                  'CHECK_BU_MAPPING')
        FROM {relation})"""


def repair_expressions(lines: str) -> dict[str, str]:
    """Map each repairable column to its SQL expression. Dates in ``lines`` must be strings."""
    month = f"strftime({as_iso_date('effective_date')}, '%Y%m')"
    return {
        "posting_period": f"coalesce(posting_period, {month})",
        "entry_date": as_iso_date("entry_date"),
        "functional_amount": f"coalesce({as_suffixed_double('functional_amount')}, 0)",
        "functional_currency_code": f"coalesce(functional_currency_code, {currency_fill(lines)})",
        "je_source": "coalesce(je_source, 'Unknown')",
        "preparer_id": "coalesce(preparer_id, 'Unknown')",
    }


def as_label(header: str) -> str:
    """Build SQL that normalises a header's case and whitespace and removes its punctuation."""
    whitespace = r"\t-\r\x1c-\x1f\x85\p{Z}"
    stripped = (
        f"regexp_replace(lower({header}), '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"
    )
    cleaned = rf"regexp_replace({stripped}, '[^\p{{L}}\p{{N}}_{whitespace}]', '', 'g')"
    return f"regexp_replace({cleaned}, '[{whitespace}]+', ' ', 'g')"
