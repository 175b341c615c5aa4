"""Tests on small synthetic ledgers with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from ledgerprep.plans.remediation import remediate
from ledgerprep.queries import (
    accounts,
    balances,
    chart,
    checks,
    dates,
    extracts,
    headers,
    repairs,
)
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CELLS,
    CURRENCY,
    CURRENCY_MARKER,
    DOCUMENT,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    LINE_NUMBER,
    PERIOD,
    PREPARER,
    SOURCE,
    UNIT,
)
from tests.support.compare import assert_rows
from tests.support.tables import BASE_TIMESTAMP, make_journal_rows, write_tables

EXTRACT_ID = "extract_id"


def table(columns, *rows):
    return [dict(zip(columns, row)) for row in rows]


EXTRACTS = table(
    (EXTRACT_ID, "feed", "file_name"),
    (1, "A", "a.csv"),
    (2, "A", "x_fy2021.csv"),
    (3, None),
)
BUSINESS_UNITS = table(
    (UNIT, "currency_code", "fiscal_start_month"),
    ("U1", "USD", 4),
    ("U2", None, 1),
    ("U3", "CHF"),
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's result for journal lines (IDs from 1) and other tables."""

    def assert_query_result(query, lines, expected, **tables):
        base_tables = {
            "journal_lines": make_journal_rows(lines),
            "extracts": EXTRACTS,
            "business_units": BUSINESS_UNITS,
        }
        assert_rows(
            query(spark, write_tables(tmp_path, base_tables | tables)), expected
        )

    return assert_query_result


def make_amount_rows(**journals):
    return [
        {ENTRY: entry, AMOUNT: text}
        for entry, texts in journals.items()
        for text in texts
    ]


def test_journal_totals(check):
    lines = make_amount_rows(A=["0.1", "0.2", "-0.3"], a=[" 5e-7\t", "(5)", None])
    lines += make_amount_rows(B=["1", "NaN"], C=["1e22"])
    expected = [
        ("A", 3, 0.0),
        ("a", 3, 1e-6),
        ("B", 2, None),
        ("C", 1, None),
        (None, 1, 0.0),
    ]
    check(balances.journal_totals, [*lines, {}], expected)


def test_unbalanced_by_ledger(check):
    lines = table(
        (UNIT, FISCAL_YEAR, CURRENCY, ENTRY, AMOUNT),
        ("U", "23", "USD", "J", "5"),
        ("U", "24", "USD", "J", "-5"),
        ("U", "24", "USD", "K", "2"),
        ("U", "24", "USD", "L", "0.01"),
        ("U", "24", None, "K", "-2"),
    )
    expected = [
        ("U", "23", "USD", "J", 1, 5.0, 1),
        ("U", "24", "USD", "J", 1, -5.0, 1),
        ("U", "24", "USD", "K", 1, 2.0, 3),
        ("U", "24", None, "K", 1, -2.0, 1),
    ]
    check(balances.unbalanced_by_ledger, lines, expected)


def test_unbalanced_journal_lines(check):
    lines = [*make_amount_rows(J=["5", "n/a", "-3"], K=["1", "-1"]), {}, {AMOUNT: "7"}]
    expected = [
        (1, "J", 5.0, 5.0, 2.0),
        (2, "J", 0.0, 5.0, 2.0),
        (3, "J", -3.0, 2.0, 2.0),
    ]
    check(
        balances.unbalanced_journal_lines, lines, [*expected, (7, None, 7.0, 7.0, 7.0)]
    )


def test_balances_after_recovery(check):
    pair = ["5.00", "(5.00)"]
    lines = make_amount_rows(
        A=pair, B=[*pair, "NaN"], C=[*pair, "900,00"], D=["1,000"], E=["1"]
    )
    expected = [
        ("A", 1, 0, 5.0, 0.0, True),
        ("B", 1, 1, 5.0, 0.0, False),
        ("C", 1, 1, 5.0, 0.0, False),
        ("D", 1, 0, 0.0, 1000.0, False),
    ]
    check(balances.balances_after_recovery, lines, expected)


def test_match_orphan_lines(check):
    lines = [
        *make_amount_rows(K=["5"], J=["2", "3"], L=["1", "-1"]),
        {EXTRACT_ID: 2, ENTRY: "M", AMOUNT: "9"},
    ]
    lines += table((ENTRY, AMOUNT), (" ", "-5"), (None, "-9"), ("", "0"), (None, None))
    expected = [(7, -5.0, 2, "J"), (8, -9.0, 0, None), (9, 0.0, 0, None)]
    check(balances.match_orphan_lines, lines, expected)


def test_trial_balance(check):
    postings = [
        ("2024-01-31", "10"),
        ("1/2/2024", "-4"),
        ("5 Mar 2024", "-1"),
        ("TBD", "100"),
    ]
    monthly_totals = [
        (date(2024, 1, 1), 10.0, 4.0, 6.0),
        (date(2024, 3, 1), 0.0, 1.0, 5.0),
        (None, 100.0, 0.0, None),
    ]
    lines = [
        {ACCOUNT: "10", EFFECTIVE_DATE: day, AMOUNT: amount} for day, amount in postings
    ]
    check(
        balances.trial_balance,
        [*lines, {}],
        [(None, "10", None, *totals) for totals in monthly_totals],
    )


def test_linked_journal_groups(check):
    lines = table(
        (ENTRY, DOCUMENT, AMOUNT),
        ("C", "d1", "5"),
        ("B", "d1", "-2"),
        ("B", "d2", "-2"),
        ("A", "d2", "0"),
        ("A", None, "-1"),
        ("alone", "D1", "1"),
        ("X", " ", "1"),
        ("Y", " ", "1"),
        (" ", "d1", "1"),
    )
    expected = [
        ("A", "A", 3, -1.0, 0.0),
        ("B", "A", 3, -4.0, 0.0),
        ("C", "A", 3, 5.0, 0.0),
    ]
    check(balances.linked_journal_groups, lines, expected)


def test_unknown_account_postings(check):
    lines = table(
        (ACCOUNT, ENTRY), ("1-A", "J"), ("1-a ", "J"), ("1-a ", "J"), ("9",), (" ", "J")
    )
    known_accounts = [{"account_number": number} for number in ("1-A", "1-a")]
    expected = [("1-a ", 2, 1, "1-A"), ("9", 1, 0, None)]
    check(chart.unknown_account_postings, lines, expected, gl_accounts=known_accounts)


def test_extract_scorecard(check):
    base_row = {ENTRY: "J", UNIT: "U", ACCOUNT: "1", EFFECTIVE_DATE: "TBD"}
    lines = [
        base_row | {AMOUNT: "1", CURRENCY: "USD"},
        base_row | {AMOUNT: "-1", CURRENCY: "usd"},
    ]
    lines += [{CURRENCY: " "}, base_row | {EXTRACT_ID: 9, AMOUNT: "1", UNIT: None}]
    expected = [
        (1, "A", 3, 1, 0, 0, 0, 0, 2, 0, True),
        (9, None, 1, 0, 0, 1, 0, 0, 0, 1, False),
    ]
    check(checks.extract_scorecard, lines, expected)


def test_duplicate_lines(check):
    lines = table(
        (EXTRACT_ID, ENTRY, AMOUNT),
        (1, "J"),
        (1, "J", ""),
        (2, "J"),
        (2, "J"),
        (1,),
        (1,),
    )
    check(checks.duplicate_lines, lines, [(1, 4, "J", 3, 2)])


def test_resent_extract_supersedes_original_only_with_sufficient_overlap(check):
    entries_by_extract = {
        1: range(1000),
        2: [0],
        3: range(50, 1010),
        4: [1, 1000, 2000, 2001],
    }
    lines = [
        {EXTRACT_ID: extract_id, ENTRY: f"J{n}"}
        for extract_id, numbers in entries_by_extract.items()
        for n in numbers
    ]
    check(
        checks.resent_extracts,
        lines,
        [(2, 1, 1, 1, 0.001, False), (3, 1, 960, 950, 0.95, True)],
    )


def test_journal_conflicts(check):
    lines = table(
        (EXTRACT_ID, ENTRY, UNIT, SOURCE),
        (1, "J", "U1", "ap "),
        (1, "J", "u2", "AP"),
        (1, "J", " ", None),
        (2, "J", "U3", "AR"),
    )
    check(checks.journal_conflicts, lines, [(1, "J", "Business Unit", "U1", "U2")])


def test_line_number_gaps(check):
    line_numbers = {
        "whole": ["002", " 1.0 "],
        "gaps": ["2", "5", "5"],
        "odd": ["1", "0", "2.5", None],
    }
    lines = [
        {ENTRY: entry, LINE_NUMBER: n}
        for entry, numbers in line_numbers.items()
        for n in numbers
    ]
    check(
        checks.line_number_gaps, lines, [("gaps", 0, 1, 3, 1), ("odd", 3, 0, 0, None)]
    )


def test_unknown_origin_summary(check):
    lines = table(
        (EXTRACT_ID, UNIT, ENTRY, SOURCE, PREPARER),
        (1, "U1", "J", None, "Unknown"),
        (2, None, "J", "AP", None),
        (9, "U1", "K", "", "me"),
        (1,),
    )
    expected = [
        ("unit", "A", "U1", 1, 1, 1, 1),
        ("unit", "A", None, 1, 0, 1, 1),
        ("unit", None, "U1", 1, 0, 0, 0),
        ("feed", "A", None, 2, 1, 2, 1),
        ("feed", None, None, 1, 0, 0, 0),
        ("all", None, None, 3, 1, 2, 1),
    ]
    check(checks.unknown_origin_summary, lines, expected)


def test_date_parse_failures(check):
    lines = table(
        (EXTRACT_ID, PERIOD, EFFECTIVE_DATE),
        (1, "202403", "202403"),
        (1, "TBD", " "),
        (2, "TBD", "\t"),
    )
    expected = [
        ("Effective Date", "202403", 1, 1, 1),
        ("Effective Date", "\t", 1, 1, 3),
    ]
    check(dates.date_parse_failures, lines, [*expected, ("Period", "TBD", 2, 2, 2)])


def test_period_mismatches(check):
    pairs = [
        ("202312", "2024-02-29"),
        ("Mar 2024", "31.03.2024"),
        ("2024-13", "2024-01-01"),
    ]
    expected = [(1, date(2023, 12, 1), date(2024, 2, 1), -2)]
    check(dates.period_mismatches, table((PERIOD, EFFECTIVE_DATE), *pairs), expected)


def test_fill_effective_dates(check):
    lines = table(
        (EXTRACT_ID, ENTRY, EFFECTIVE_DATE, PERIOD),
        (1, "J", "2024-03-09"),
        (1, "J", "3/2/2024"),
        (1, "J", "TBD", "2020-01"),
        (2, "J", None, "202405"),
        (2, "J"),
        (1, None, "2024-01-01"),
        (1, None, "45366"),
        (1,),
    )
    expected = [(3, date(2024, 3, 2), "journal"), (4, date(2024, 5, 1), "period")]
    dummy_date_rows = [(line_id, date(1900, 1, 1), "dummy") for line_id in (5, 7)]
    check(dates.fill_effective_dates, lines, expected + dummy_date_rows)


def test_derive_fiscal_year(check):
    lines = table(
        (EXTRACT_ID, UNIT, EFFECTIVE_DATE, FISCAL_YEAR),
        (2, "U1", "2024-04-01"),
        (1, "U1", "2024-04-01", " "),
        (1, "U1", "2024-03-31"),
        (9, "U2", "2024-04-01"),
        (1, "U1", "TBD"),
        (1, "U1", "2024-04-01", "FY1"),
    )
    derived_from_date = [
        (2, 2025, "effective_date"),
        (3, 2024, "effective_date"),
        (4, 2024, "effective_date"),
    ]
    check(
        dates.derive_fiscal_year,
        lines,
        [(1, 2021, "file_name"), *derived_from_date, (5, None, "none")],
    )


def test_resolve_day_month_order(check):
    raw_dates = [
        (1, "13/01/2024"),
        (2, " 3.4.2024"),
        (3, "3/4/2024"),
        (9, "13/01/2024"),
    ]
    march, april = date(2024, 3, 4), date(2024, 4, 3)
    lines = table(
        (EXTRACT_ID, EFFECTIVE_DATE), *raw_dates, (1, "5/5/2024"), (1, "02/30/2024")
    )
    check(
        dates.resolve_day_month_order,
        lines,
        [(2, True, march, april), (3, False, march, march)],
    )


def test_csv_shape_report(check):
    texts = ["", "a,b", '"1,2"', "1,2,", "a,b", " \t", ","]
    lines = table(
        (EXTRACT_ID, "line_no", "line_text"),
        *((1, *t) for t in enumerate(texts)),
        (2, 1, ""),
    )
    expected = [(1, 2, 4, 2, 1, 1, 1), (2, 0, 0, 1, 0, 0, 0)]
    check(extracts.csv_shape_report, [], expected, csv_lines=lines)


def test_header_drift(check):
    labels = {3: ["A", "b"], 2: ["B.", "a", "a", None], 1: ["d", "c", "a"], 4: ["z"]}
    samples = [
        {EXTRACT_ID: extract_id, "header_text": text}
        for extract_id, texts in labels.items()
        for text in texts
    ]
    extract_rows = [
        {
            EXTRACT_ID: n,
            "feed": "AB"[n == 4],
            "received_at": BASE_TIMESTAMP - timedelta(n),
        }
        for n in labels
    ]
    expected = [(1, "A", 2, ["c", "d"], ["b"])]
    check(
        headers.header_drift,
        [],
        expected,
        header_samples=samples,
        extracts=extract_rows,
    )


def test_distinct_currencies(check):
    lines = [{CURRENCY: code} for code in ("USD", "USD", "usd", "", None)]
    check(repairs.distinct_currencies, lines, [("USD", 2), ("usd", 1), ("", 1)])


def test_fill_currency_from_units(check):
    lines = table(
        (UNIT, CURRENCY), ("U1",), ("U1", "usd"), ("U2",), ("u1",), ("U2", "EUR"), ()
    )
    expected = [
        (1, "U1", "USD", "mapping", False),
        (2, "U1", "usd", "given", True),
        (3, "U2", CURRENCY_MARKER, "marker", False),
        (4, "u1", CURRENCY_MARKER, "marker", False),
        (5, "U2", "EUR", "given", False),
    ]
    check(repairs.fill_currency_from_units, lines, expected)


def test_infer_unit_currencies(check):
    codes_by_unit = {
        "U1": ["usd"],
        " u1": ["USD ", "EUR", " "],
        "U2": ["GBP"],
        "U3": ["USD", "EUR"],
    }
    lines = [
        {UNIT: unit, CURRENCY: code}
        for unit, codes in codes_by_unit.items()
        for code in codes
    ]
    expected = [("U1", "USD", 3, 2 / 3, "agrees"), ("U2", "GBP", 1, 1.0, "unmapped")]
    check(
        repairs.infer_unit_currencies,
        lines,
        [*expected, ("U3", "EUR", 2, 0.5, "differs")],
    )


def test_postings_to_deleted_accounts(check):
    timestamps = [BASE_TIMESTAMP + timedelta(n) for n in range(6)]
    requests = table(
        ("request_id", "requested_at", "verb", "account_number", "description"),
        (7, timestamps[1], "DELETE", "10"),
        (8, timestamps[2], "DELETE", "10"),
        (9, timestamps[3], "POST", "10", None),
        (10, timestamps[4], "POST", "10", ""),
        (11, timestamps[0], "DELETE", "20"),
    )
    lines = [
        {ACCOUNT: number, "exported_at": ts}
        for number in ("10", "20")
        for ts in timestamps
    ]
    check(
        accounts.postings_to_deleted_accounts,
        lines,
        [(line_id, "10", 7, timestamps[1]) for line_id in (2, 3, 4)],
        gl_accounts=[{"account_number": "10"}],
        account_requests=requests,
    )


def test_remediation(spark, tmp_path):
    lines = table(
        (
            EXTRACT_ID,
            ENTRY,
            LINE_NUMBER,
            AMOUNT,
            UNIT,
            ACCOUNT,
            EFFECTIVE_DATE,
            CURRENCY,
        ),
        (1, "J", "1", "999", "U1", "10", "2020-01-01", "EUR"),
        (1, "J", "1", "1,000.00", "U1", "10", "2024-04-09", "GBP"),
        (1, "J", "2", "(1000)", "U1", "10"),
        (3, "K", None, "n/a", "U3", "10"),
        (2, None, None, "0"),
        (1,),
    )
    tables = {
        "journal_lines": make_journal_rows(lines),
        "extracts": EXTRACTS,
        "business_units": BUSINESS_UNITS,
    }
    output_dir = f"{tmp_path}/out"
    dummy_date = date(1901, 2, 3)
    result = remediate(spark, write_tables(tmp_path, tables), output_dir, dummy_date)
    assert result.counts == {"rows_in": 6, "kept": 4, "superseded": 1, "empty": 1}
    assert set(CELLS) < set(result.rows.columns)
    selected_columns = (
        FISCAL_YEAR,
        PERIOD,
        EFFECTIVE_DATE,
        CURRENCY,
        AMOUNT,
        "amount_zeroed",
        "balanced",
    )
    assert_rows(
        result.rows.filter(f"{SOURCE} = 'Unknown'").select(
            "line_id", *selected_columns
        ),
        [
            (2, "2025", date(2024, 4, 1), date(2024, 4, 9), "GBP", 1000, False, True),
            (3, "2025", date(2024, 4, 1), date(2024, 4, 9), "GBP", -1000, False, True),
            (4, None, None, dummy_date, "CHF", 0, True, False),
            (5, "2021", None, dummy_date, CURRENCY_MARKER, 0, False, False),
        ],
    )
    superseded = spark.read.parquet(f"{output_dir}/superseded")
    assert_rows(superseded.select("line_id", "superseded_by"), [(1, 2)])
    all_issues = [
        "dummy_date",
        "currency_marker",
        "null_unit",
        "null_account",
        "not_balanced",
    ]
    assert_rows(
        spark.read.parquet(f"{output_dir}/to_investigate").select("line_id", "issues"),
        [(4, ["dummy_date", "not_balanced"]), (5, all_issues)],
    )
