from datetime import date

import pytest

from ledgerprep.functions.dates import parse_iso_date
from ledgerprep.operators import checks, currencies, empty_rows, repair
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.schema import (
    AMOUNT,
    CURRENCY,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    PERIOD,
    UNIT,
)
from ledgerprep.sources.tables import load_table
from tests.support.compare import assert_rows, evaluate_expression
from tests.support.tables import journal

ROWS = [
    (1, None, None),
    (2, "", "  "),
    (3, "\t", None),
    (4, "0", None),
    (5, "\xa0", "x"),
]


@pytest.mark.parametrize(
    ("mode", "required", "kept"),
    [
        ("auto", ["b"], [3, 4, 5]),
        ("flag", [], [1, 2, 3, 4, 5]),
        ("strict", ["b", "absent", "a.a"], [5]),
        ("strict", ["absent"], [1, 2, 3, 4, 5]),
        ("strict", [], [1, 2, 3, 4, 5]),
        ("other", ["b"], [1, 2, 3, 4, 5]),
    ],
)
def test_empty_row_handling_modes(spark, mode, required, kept):
    df = spark.createDataFrame(ROWS, ["line_id", "a.a", "b"])
    result_df = empty_rows.handle_empty_rows(df, mode, required)
    assert sorted(row.line_id for row in result_df.collect()) == kept
    counts = df.agg(*empty_rows.row_count_aggregates(df, mode, required))
    assert_rows(counts, [(5, len(kept), 2 if mode == "flag" else 0)])


def test_drop_empty_rows_removes_exactly_the_flagged_rows(spark, awkward_dir):
    lines = load_table(spark, awkward_dir, "journal_lines")
    flagged_twice = empty_rows.flag_empty_rows(empty_rows.flag_empty_rows(lines))
    unflagged = flagged_twice.filter("NOT is_empty_row").drop("is_empty_row")
    assert_rows(empty_rows.drop_empty_rows(lines), unflagged.collect())


def test_parse_iso_date(spark):
    cases = {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        "\t2024-03-05 \n": date(2024, 3, 5),
        "2024-3-5Tanything\nat all": date(2024, 3, 5),
    }
    cases |= dict.fromkeys(
        ["45366", "202403", "2024-02-30", "2024-03 x", "+2024", "03/05/2024"]
    )
    assert evaluate_expression(spark, parse_iso_date("value"), list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("codes", "has_unit", "filled"),
    [
        (["USD", "USD"], True, "USD"),
        (["USD"], False, "USD"),
        (["USD", "usd"], True, "CHECK_BU_MAPPING"),
        (["USD", ""], True, "CHECK_BU_MAPPING"),
        ([], True, "CHECK_BU_MAPPING"),
        (["USD", "EUR"], False, None),
    ],
)
def test_fills_null_currencies(spark, codes, has_unit, filled):
    lines = journal(spark, [{CURRENCY: code} for code in [None, *codes]])
    lines = lines if has_unit else lines.drop(UNIT)
    expected = [(code,) for code in [filled, *codes]]
    assert_rows(currencies.fill_currency(lines).select(CURRENCY), expected)
    assert_rows(currencies.fill_currency_per_extract(lines).select(CURRENCY), expected)


def test_derives_period_as_string_or_date(spark):
    lines = journal(
        spark, [{EFFECTIVE_DATE: "2024-03-15"}, {EFFECTIVE_DATE: "15/03/2024"}, {}]
    )
    assert_rows(
        repair.derive_period(lines).select(PERIOD), [("202403",), (None,), (None,)]
    )
    parsed_df = repair.derive_period(parse_journal_dates(lines))
    assert_rows(
        parsed_df.select(PERIOD), [(date(2024, 3, 1),), (date(2024, 3, 1),), (None,)]
    )


def test_repair_missing_is_idempotent(spark, awkward_dir):
    lines = load_table(spark, awkward_dir, "journal_lines")
    repaired_df = repair.repair_missing(lines)
    assert repaired_df.count() == lines.count()
    assert_rows(repair.repair_missing(repaired_df), repaired_df.collect())


def test_skips_rules_for_missing_columns(spark):
    lines = journal(spark, [{}]).select("line_id", PERIOD, ENTRY)
    assert_rows(repair.repair_missing(lines), [(1, None, None)])
    assert_rows(repair.repair_log(lines), [])
    assert_rows(
        checks.check_required(lines),
        [
            ("null_value", "Journal Entry Number", 1, True),
            ("absent_column", "Fiscal Year", 1, True),
        ],
    )


def test_null_fiscal_year_is_not_reported_as_missing_column(spark):
    lines = journal(spark, [{}]).select(FISCAL_YEAR, AMOUNT)
    assert_rows(
        checks.check_required(lines), [("absent_column", "Fiscal Year", 0, False)]
    )
