from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from dateutil import parser

from ledgerprep.operators.dates import extract_dates, parse_dates, parse_journal_dates
from ledgerprep.plans import journal as jobs
from ledgerprep.queries import balances, cleaning, dates, extracts, streams
from ledgerprep.schema import AMOUNT, EFFECTIVE_DATE, NOTE, PERIOD
from tests.support.compare import assert_rows
from tests.support.tables import journal, make_journal_rows, read_rows, write_tables

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%-m/%-d",
    "%Y%m%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d.%m.%Y",
    "%-d-%-m-%Y",
    "%-m/%-d/%y",
    "%d.%m.%y",
    "%d-%b-%Y",
    "%d-%b-%y",
    "%-d %B %Y",
    "%B %-d, %Y",
    "%b %-dth %Y",
    "%Y-%m",
    "%m/%Y",
    "%B %Y",
    "%b-%d",
    "%-d %B",
    "P%d",
    "%Y-%m-%dT23:30:00-08:00",
    "%Y-%m-%dT00:10:00.250Z",
    "%Y%m%dT233000",
    "%m/%d/%Y 11:30 PM",
    "%A, %-d %B %Y 07:00:00 +0900",
    "at 10:30 on %Y-%m-%d",
    "booked on %-d %B %Y by clerk",
    "\t%m/%d/%Y (estimated) ",
]


def collect_parsed_dates(spark, texts, column="text", **options):
    df = spark.createDataFrame(pa.table({column: pa.array(texts, pa.string())}))
    return dict(parse_dates(df, {column: "day"}, **options).collect())


def parse_with_dateutil(text):
    try:
        return parser.parse(text, default=datetime(2000, 1, 1), fuzzy=True).date()
    except (ValueError, TypeError):
        return None


def test_native_parser_matches_dateutil_for_known_formats(spark):
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(400)]
    texts = sorted(
        {day.strftime(date_format) for day in days for date_format in DATE_FORMATS}
    )
    assert collect_parsed_dates(spark, texts, fuzzy=False) == {
        text: parse_with_dateutil(text) for text in texts
    }


@pytest.mark.parametrize("fuzzy", [False, True])
def test_invalid_dates_parse_to_null(spark, fuzzy):
    # Synthetic values that must parse to null without failing the job.
    texts = [
        None,
        "",
        " ",
        "\t",
        "TBD",
        "market",
        "2024-13",
        "2023-02-29",
        "00/00/0000",
    ]
    texts += [
        "32/01/24",
        "0000-01-01",
        "45366",
        "ref 00012",
        "202403",
        "9" * 20,
        "x" * 20_000,
    ]
    assert collect_parsed_dates(spark, texts, fuzzy=fuzzy) == dict.fromkeys(texts)


@pytest.mark.parametrize("fuzzy", [False, True])
def test_two_digit_year_pivot_is_independent_of_current_date(spark, fuzzy):
    expected = {
        "1/2/49": date(2049, 1, 2),
        "1/2/50": date(1950, 1, 2),
        "1/2/00": date(2000, 1, 2),
    }
    assert collect_parsed_dates(spark, list(expected), fuzzy=fuzzy) == expected


def test_six_digits_parse_as_year_month_only_in_period_column(spark):
    texts = ["201203", "202403"]
    assert collect_parsed_dates(spark, texts, PERIOD) == {
        "201203": date(2012, 3, 1),
        "202403": date(2024, 3, 1),
    }
    assert collect_parsed_dates(spark, texts, fuzzy=True) == {
        "201203": date(2003, 12, 20),
        "202403": None,
    }


def test_unknown_formats_require_fuzzy_parsing(spark):
    expected = {
        "2024 March 15": date(2024, 3, 15),
        "the 3rd of May in 60": date(1960, 5, 3),
        "call on Friday": date(2000, 1, 7),
    }
    assert collect_parsed_dates(spark, list(expected), fuzzy=False) == dict.fromkeys(
        expected
    )
    assert collect_parsed_dates(spark, list(expected)) == expected


def test_parses_date_at_end_of_long_string(spark):
    text = "carried forward 😀 " * 2000 + "15 March 2024"
    assert collect_parsed_dates(spark, [text], fuzzy=False) == {text: date(2024, 3, 15)}


def test_fills_missing_date_components_from_default(spark):
    expected = {
        "2023-02": date(2023, 2, 28),
        "Mar-24": date(2031, 3, 24),
        "P03": date(2031, 7, 3),
        "1/2/80": date(2080, 1, 2),
    }
    assert (
        collect_parsed_dates(
            spark, list(expected), fuzzy=False, default=date(2031, 7, 31)
        )
        == expected
    )


def test_parse_journal_dates_is_idempotent_and_skips_missing_columns(spark):
    lines = journal(spark, [{PERIOD: "202403", "effective_date": "15.03.2024"}, {}])
    parsed_df = parse_journal_dates(lines.drop("entry_date"))
    assert parsed_df.columns == lines.drop("entry_date").columns
    assert_rows(parse_journal_dates(parsed_df), parsed_df.collect())


DATETIME_STRINGS = [
    "2024-03-15 UTC+2",
    "20240315 103000",
    "20240315103000",
    "2024-03-15T10",
    "2024-03-15 -0500",
    "202403152359",
    "2024-03-15+02",
    "15.03.2024 2330 GMT-05:00",
    "20240315T233000.5+0900",
]


def test_native_parser_ignores_time_and_timezone(spark):
    assert collect_parsed_dates(spark, DATETIME_STRINGS, fuzzy=False) == dict.fromkeys(
        DATETIME_STRINGS, date(2024, 3, 15)
    )


def test_date_parsing_is_consistent_across_jobs(spark, tmp_path):
    texts = [*DATETIME_STRINGS, "2024 March 15"]
    day = date(2024, 3, 15)
    month = date(2024, 3, 1)
    csv_lines = ["Effective Date", *texts]
    lines = [{EFFECTIVE_DATE: text, PERIOD: "2024-04", AMOUNT: "1"} for text in texts]
    tables = {
        "journal_lines": make_journal_rows(lines),
        "csv_lines": [
            {"extract_id": 1, "line_no": n, "line_text": t}
            for n, t in enumerate(csv_lines)
        ],
        "header_aliases": [
            {"alias_no": 1, "canonical_name": csv_lines[0], "candidate": csv_lines[0]}
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    (tmp_path / "in.csv").write_text("\n".join(csv_lines))
    for result_df in (
        jobs.format_dates(spark, f"{data_dir}/in.csv", f"{data_dir}/dated").rows,
        jobs.normalise(spark, f"{data_dir}/in.csv", f"{data_dir}/normalised").rows,
        cleaning.journal_dates(spark, data_dir),
        extracts.normalise_raw_extracts(spark, data_dir),
        streams.stream_clean_lines(spark, data_dir),
    ):
        assert_rows(result_df.select(EFFECTIVE_DATE), [(day,)] * 10)
    assert_rows(
        balances.trial_balance(spark, data_dir).select("month_start"), [(month,)]
    )
    assert_rows(
        dates.period_mismatches(spark, data_dir).select("effective_month"),
        [(month,)] * 10,
    )
    assert_rows(
        dates.derive_fiscal_year(spark, data_dir).select("derived_year"), [(2024,)] * 10
    )
    assert dates.date_parse_failures(spark, data_dir).isEmpty()
    assert dates.fill_effective_dates(spark, data_dir).isEmpty()


def test_extract_dates_ignores_unrelated_numbers_and_flags_partial_dates(spark):
    expected = [
        ("net 30 from 9.9.23", date(2023, 9, 9), False),
        ("pay by 9/8/24 or add 2%", date(2024, 9, 8), False),
        ("Q1 accrual 15 March 2024", date(2024, 3, 15), False),
        ("net 30 May 15, 2024", date(2024, 5, 15), False),
        ("invoice 4711 of 2024-03-15, 2 reminders", date(2024, 3, 15), False),
        ("3 parts due 15-Mar-24.", date(2024, 3, 15), False),
        ("the 3rd of May in 1960", date(1960, 5, 3), False),
        ("due 8 January", date(2000, 1, 8), True),
        ("as of Mar 2024", date(2024, 3, 1), True),
        ("call on Friday", date(2000, 1, 7), True),
        ("net 30 from 30.2.23", None, None),
        ("ports 80 and 443 of 10.11.12.13", None, None),
        ("on hold", None, None),
        (None, None, None),
    ]
    notes = spark.createDataFrame([row[:1] for row in expected], "note string")
    assert_rows(extract_dates(notes, "note"), expected)


def test_free_text_date_extraction_matches_dateutil(spark, sample_dir):
    rows_by_id = {
        row.line_id: row
        for row in dates.parse_dates_free_text(spark, sample_dir).collect()
    }
    for line in read_rows(sample_dir, "journal_lines"):
        note, parsed_date = line[NOTE], rows_by_id[line["line_id"]].found_date
        date_tokens = [
            token
            for token in (note or "").split()
            if token.count(".") + token.count("/") == 2
        ]
        assert parsed_date == parse_with_dateutil(
            date_tokens[0] if date_tokens else note
        )
