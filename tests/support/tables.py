"""Small ledger tables for tests. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerprep.schema import CANONICAL_NAMES, CELLS, HEADER_ALIASES, REQUIRED_CELLS
from ledgerprep.sources.tables import TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

BLANKS = [None, None, "", " ", "   ", "\t", "\xa0"]
DATES = (
    "2024-03-15|2024-3-5|2024/03/15|20240415|03/04/2024|15/03/2024|13.04.2024|04/13/2024|4.5.2024"
    "|3/15/24|1-2-99|15-Mar-2024|1 SEPTEMBER 2023|march 15, 2024|2024-07|Jul 2024|10/2023"
    "|2024-03-15T23:30:00-08:00|2024-10-15 07:00:00| 2023-12-31 |as of 2023-01-08|31/02/2024"
    "|1/1/2024 (estimated)|2023-02-29|00/00/0000|13/13/2024|45366|TBD|0000-01-01| 05/06/2024 "
).split("|")
PERIODS = "2024-03|202403|201203|Mar 2024|04/2024|2024-03-01|P03|Mar-24|2024-13|closing".split(
    "|"
)
PLAIN_AMOUNTS = "1|-1|2|-2|0.1|0.2|-0.3|100.00|-99.99|-100|0".split("|")
EDGE_CASE_AMOUNTS = (
    "1e2|-1.0E+2|.5|5.| 2 |\t-2\n|+1|0.0000005|-0.0000004|0.125|2.675|-0.001|1e-400|0e99|1e22|NaN"
    "|1,234.50|(5.00)|(1,234.50)|5.00-|5.00 cr|5 DR|$5.00|-$5|5,00|12,34,567|n/a|12d|0x10|1_000|-"
).split("|")
LINE_NUMBERS = (
    "1|2|3|4|7|002|2.0|2.5|-2|2a|0| 3 |1e1|-0.5|999999999999999999|1e19".split("|")
)
TEXTS = [
    "rent",
    "Rent",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "Süd 已审核 😀",
    "#1",
]
ACCOUNTS = [
    "1010",
    "1010",
    "1010",
    "2000-a",
    "2000-A",
    " 2000-a",
    "3000",
    "4000",
    "5000",
    "",
]
DESCRIPTIONS = [
    "Trade Payables - Northern Harbour Works",
    "trade payables - northern harbour works ",
    "Trade Payables - Northern Harbor Works",
    "Trade Payables - Southern Harbour Works",
    "Trade Payables - Northern Harbour",
    "Operating Bank",
    "Operating Bnak",
    "İstanbul ΟΔΟΣ 😀",
    "tide",
    "diet",
]
EDGE_CASE_HEADERS = [
    None,
    "",
    " ",
    "???",
    "B.U.",
    "Period #",
    "﻿Source",
    "Año\xa0\tfiscal",
    "金額",
]
UNKNOWN_HEADERS = [
    "tax",
    "TAX",
    "tax_1",
    "tax_2",
    "_3",
    "checksum",
    "check sum",
    "very long " * 30,
]

# Shortly before New York's daylight saving time transition from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2024, 3, 10, 0, 30)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named ledger schema, filling missing columns with null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((c, _ARROW_TYPES[dtype]) for c, dtype in columns)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all ledger tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table as dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def make_dataframe(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the schema of the named ledger table."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_journal_rows(rows: list[dict]) -> list[dict]:
    """Add default metadata to journal rows: line IDs from 1, one extract ID and a timestamp."""
    return [
        {"line_id": line_id, "extract_id": 1, "exported_at": BASE_TIMESTAMP, **row}
        for line_id, row in enumerate(rows, start=1)
    ]


def journal(spark, rows: list[dict]):
    """Create a ``journal_lines`` DataFrame from each line's cell values."""
    return make_dataframe(spark, "journal_lines", make_journal_rows(rows))


def misspell(text: str, rng: random.Random, num_edits: int = 1) -> str:
    """Apply random character deletions, insertions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *"aeinrst_"]) + text[pos + rng.randrange(2) :]
        )
    return text


def _generate_cells(rng: random.Random) -> dict:
    def sample_value(values, blank_rate=0.12):
        return rng.choice(BLANKS if rng.random() < blank_rate else values)

    cells = {cell: sample_value(TEXTS) for cell in CELLS}
    return cells | {
        "fiscal_year": sample_value(["2024", "FY2024"], 0.3),
        "business_unit": sample_value(
            ["BU1", "BU1", "bu1 ", "BU2", "BU3", "BU4", "BU9"]
        ),
        "journal_entry_number": sample_value(
            ["HOT"] * 150 + [f"J{n}" for n in range(300)]
        ),
        "posting_period": sample_value(PERIODS, 0.4),
        "effective_date": sample_value(DATES),
        "je_source": sample_value(["AP", "ap ", "AR", "Unknown"]),
        "gl_account_number": sample_value([*ACCOUNTS, "9999", "2000-A "], 0.2),
        "gl_account_name": sample_value(
            [*DESCRIPTIONS, misspell(rng.choice(DESCRIPTIONS), rng, 2)]
        ),
        "functional_amount": sample_value(PLAIN_AMOUNTS * 20 + EDGE_CASE_AMOUNTS, 0.03),
        "functional_currency_code": sample_value(["USD", "USD", "usd", "EUR"], 0.3),
        "entry_date": sample_value(DATES),
        "je_line_number": sample_value(LINE_NUMBERS),
        "user_defined_field_1": sample_value([f"DOC{n}" for n in range(500)], 0.5),
    }


def _generate_journal_lines(rng: random.Random) -> list[dict]:
    lines = [_generate_cells(rng) for _ in range(1200)]
    lines += [{cell: rng.choice([None, "", "  "]) for cell in CELLS} for _ in range(20)]
    lines += rng.choices(lines, k=120)
    ids = rng.sample(range(-(10**12), 10**12), len(lines))
    rows = [
        {
            "line_id": line_id,
            "extract_id": rng.choice([1] * 100 + list(range(2, 200))),
            "exported_at": BASE_TIMESTAMP
            + timedelta(rng.randrange(2), minutes=30 * rng.randrange(7)),
            **cells,
        }
        for line_id, cells in zip(ids, lines)
    ]
    return [*rows, {"line_id": 0, "extract_id": 999, "exported_at": BASE_TIMESTAMP}]


def _generate_header(rng: random.Random) -> list[str | None]:
    names = rng.sample(list(HEADER_ALIASES), rng.randrange(1, 16))
    names += [CANONICAL_NAMES[cell] for cell in REQUIRED_CELLS if rng.random() < 0.8]
    variants = [
        rng.choice([name, name.upper(), *HEADER_ALIASES[name][:2]]) for name in names
    ]
    header = [misspell(text, rng, rng.choice([0, 0, 0, 1, 2, 5])) for text in variants]
    header += rng.choices(EDGE_CASE_HEADERS + UNKNOWN_HEADERS, k=rng.randrange(5))
    return rng.sample(header, len(header))


def _format_csv_line(fields: list[str | None], rng: random.Random) -> str:
    def format_field(field: str | None) -> str:
        text = (field or "").replace("\n", " ").replace("\\", "/")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields))


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    files = [["", " \t"], ["Period,Source"], ["a,A,", "1,2,3,4", ",,", "1"]]
    for _ in range(25):
        header = _generate_header(rng)
        # Use a low-cardinality value pool for some files so they contain a single currency.
        values = rng.choice(
            [[None, "USD"], [*BLANKS, *DATES, "-3e2 ", "NaN", 'a,"b"', "n/a"]]
        )
        body = [
            _format_csv_line(
                rng.choices(values, k=len(header) + rng.choice([0, 0, 0, -1, 2])), rng
            )
            for _ in range(rng.randrange(12))
        ]
        header_line = _format_csv_line(header, rng)
        body += rng.sample(
            ["", "  ", header_line, "End of page", " ,,", "," * 40 + "x"], 3
        )
        files.append(
            [""] * rng.randrange(2) + [header_line, *rng.sample(body, len(body))]
        )
    rows = [
        {"extract_id": extract_id, "line_no": 3 * index, "line_text": text}
        for extract_id, lines in enumerate(files)
        for index, text in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_header_samples(rng: random.Random) -> list[dict]:
    headers = [_generate_header(rng) for _ in range(15)] + [
        [None],
        ["tax", "TAX", None, "", "tax_1"],
    ]
    columns = [
        {
            "extract_id": extract_id,
            "column_no": index // 2 + 1,
            "header_text": text,
            "sample_values": rng.choice([None, [], [None], rng.sample(DATES, 3)]),
            "confirmed_name": rng.choice([None, "none", "Period", "Fiscal Year"]),
        }
        for extract_id, header in enumerate(headers + rng.choices(headers[:3], k=20))
        for index, text in enumerate(header)
    ]
    return [
        {"sample_id": n, **column}
        for n, column in enumerate(reversed(columns), start=-5)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": BASE_TIMESTAMP
            + timedelta(minutes=30 * rng.randrange(-10, 60)),
            "verb": rng.choice(
                ["GET", "POST", "PUT", "DELETE"] * 6 + ["PATCH", "post", None]
            ),
            "account_number": rng.choice([*ACCOUNTS, None, f"N{rng.randrange(12)}"]),
            "description": rng.choice([None, "", *[f"text {request_id}"] * 6]),
        }
        for request_id in rng.sample(range(-500, 5000), 600)
    ]
    return requests + rng.choices(requests, k=40)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with many nulls, blanks, duplicates, ties, sparse IDs and one hot key each."""
    rng = random.Random(seed)
    account_numbers = [
        "1010",
        "2000-a",
        "2000-A",
        "3000",
        *(f"N{n}" for n in range(6, 40)),
    ]
    alias_pairs = [
        (name, alias)
        for name, aliases in HEADER_ALIASES.items()
        for alias in aliases[:2]
    ]
    alias_pairs += [("Source", "period"), ("Period", " "), ("Entry Date", "Entry Date")]
    amounts = [
        None,
        float("nan"),
        0.125,
        2.675,
        -0.001,
        0.005,
        1e-9,
        999.995,
        -1234567.891,
        1e12,
    ]
    counts = [None, 0, 42, -42, 1234567, -(2**63), 2**63 - 1, -1234, 7, 99999]
    return {
        "journal_lines": _generate_journal_lines(rng),
        "csv_lines": _generate_csv_lines(rng),
        "header_samples": _generate_header_samples(rng),
        "account_requests": _generate_requests(rng),
        "extracts": [
            {
                "extract_id": extract_id,
                "feed": rng.choice(["A", "A", "a", "", None]),
                "file_name": rng.choice(
                    [None, "x.csv", "fy202 FY2023.csv", "a_fy20251.csv"]
                ),
                "received_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(5)),
            }
            for extract_id in range(1, 180)
        ],
        "header_aliases": [
            {"alias_no": alias_no, "canonical_name": name, "candidate": alias}
            for alias_no, (name, alias) in zip(rng.sample(range(99), 99), alias_pairs)
        ],
        "business_units": [
            {"business_unit": "BU1", "currency_code": "USD", "fiscal_start_month": 4},
            {"business_unit": "BU2", "currency_code": None, "fiscal_start_month": 1},
            {
                "business_unit": "BU3",
                "currency_code": "usd",
                "fiscal_start_month": None,
            },
            {"business_unit": "BU4", "currency_code": "", "fiscal_start_month": 0},
        ],
        "gl_accounts": [
            {"account_number": number, "description": rng.choice(DESCRIPTIONS + BLANKS)}
            for number in account_numbers
        ],
        "report_figures": [
            {"figure_id": figure_id, "amount": amount, "item_count": count}
            for figure_id, (amount, count) in enumerate(zip(amounts, counts))
        ],
    }
