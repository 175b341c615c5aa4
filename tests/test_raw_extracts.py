from pathlib import Path

import pytest

from ledgerprep.functions.csv_fields import split_fields
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.raw_extracts import check_column_contents, scan_extracts
from ledgerprep.operators.repair import repair_missing
from ledgerprep.plans.extracts import normalise_extracts
from ledgerprep.queries import extracts
from ledgerprep.schema import CELLS, FIELD_NAMES
from ledgerprep.session import temporary_settings
from ledgerprep.sources.csv_files import read_csv, read_extract_files
from tests.support import brute_force as slow
from tests.support.compare import assert_rows, evaluate_expression
from tests.support.tables import make_dataframe


def csv_lines(spark, *files):
    rows = [
        {"extract_id": extract_id, "line_no": line_no, "line_text": text}
        for extract_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_dataframe(spark, "csv_lines", rows)


def test_splits_csv_fields(spark):
    long_field = 'a,\\"' * 10_000
    cases = {
        'a,"b,c",,"", ': ["a", "b,c", None, None, " "],
        '"say \\"hi\\"",': ['say "hi"', None],
        f'"{long_field}",x': [long_field.replace("\\", ""), "x"],
        '"open,x': ['"open', "x"],
        '"': ['"'],
    }
    assert evaluate_expression(spark, split_fields("value"), list(cases)) == list(
        cases.values()
    )


def test_scan_matches_csv_module(spark, data_dir):
    expected = [
        (extract_id, line_no, values)
        for extract_id, (_, rows) in slow.parse_csv_extracts(data_dir).items()
        for line_no, values in rows.items()
    ]
    assert_rows(extracts.csv_scan(spark, data_dir).drop("column_names"), expected)


def test_scan_matches_read_csv_for_single_file(spark, tmp_path: Path):
    (tmp_path / "one.csv").write_text(
        '\na,A,,b\n1,"x,\\"y\\"", ,\n\n,,\n1\n1,2,3,4,5\n'
    )
    scanned = (
        scan_extracts(read_extract_files(spark, str(tmp_path)))
        .orderBy("line_no")
        .collect()
    )
    expected_df = read_csv(spark, str(tmp_path))
    assert scanned[0].column_names == expected_df.columns == ["a0", "A1", "_c2", "b"]
    assert [row.cells for row in scanned] == [
        list(row) for row in expected_df.collect()
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path: Path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{n}\r\n" for n in range(1, 3001)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        lines_df = read_extract_files(spark, str(tmp_path)).select(
            "line_no", "line_text"
        )
        assert_rows(lines_df, [(n, str(n)) for n in range(1, 3001)] * 2)


@pytest.mark.usefixtures("as_if_large")
def test_batch_normalisation_matches_per_extract_cleaning(spark, awkward_dir):
    vocabulary = slow.load_site_vocabulary(awkward_dir)
    expected = []
    for extract_id, (header, rows) in slow.parse_csv_extracts(awkward_dir).items():
        positions = {
            FIELD_NAMES[name]: i
            for name, i in slow.select_best_headers(header, vocabulary).items()
        }
        non_empty_rows = [
            {"line_id": line_no, **{field: values[i] for field, i in positions.items()}}
            for line_no, values in rows.items()
            if not all(map(slow.is_blank, values))
        ]
        extract_df = make_dataframe(spark, "journal_lines", non_empty_rows).select(
            "line_id", *positions
        )
        for row in repair_missing(parse_journal_dates(extract_df)).collect():
            expected.append((extract_id, row.line_id, *map(row.asDict().get, CELLS)))
    assert_rows(extracts.normalise_raw_extracts(spark, awkward_dir), expected)


def test_normalise_preserves_all_non_empty_lines(spark, data_dir):
    expected = [
        (extract_id, line_no)
        for extract_id, (_, rows) in slow.parse_csv_extracts(data_dir).items()
        for line_no, values in rows.items()
        if not all(map(slow.is_blank, values))
    ]
    journal_df = extracts.normalise_raw_extracts(spark, data_dir)
    assert_rows(journal_df.select("extract_id", "line_no"), expected)


def test_reports_are_grouped_by_extract(spark, tmp_path):
    lines_df = csv_lines(
        spark,
        ["FY,je_no,amount,zzz,amt", "2024,J1,5,x,", "2024,J1,-4,x,", "2024,,0,x,"],
        ["BU,je_no,amount", ",J1,-1", "BU1,J2,1", "BU1,J2,-1"],
        ["amount", "7"],
    )
    reports = normalise_extracts(lines_df, str(tmp_path)).reports
    assert_rows(
        reports["headers"].select("extract_id", "unused_headers", "fiscal_year_absent"),
        [(1, ["amt", "zzz"], False), (2, [], True), (3, [], True)],
    )
    assert_rows(
        reports["null_fields"],
        [(1, "Journal Entry Number", 1), (2, "Business Unit", 1)],
    )
    assert_rows(reports["unbalanced_journals"], [(1, "J1", 1.0), (2, "J1", -1.0)])


def test_flags_columns_with_mostly_unparseable_values(spark):
    lines_df = csv_lines(
        spark,
        [
            "",
            "zzz,date,Amount",
            'x,20240315 103000,"1,5"',
            "x,TBD,(5)",
            "x, ,NaN",
            "x,2024 May 3",
        ],
        ["line_no,amt,amount"],
        ["line_no,pd", "1,202403", "line_no,pd", "1e30,2024-03"],
    )
    assert_rows(
        check_column_contents(lines_df),
        [
            (1, "Effective Date", 2, "date", 3, 1, 4, False),
            (1, "Functional Amount", 3, "Amount", 3, 2, 3, True),
            (2, "JE Line Number", 1, "line_no", 0, 0, None, False),
            (2, "Functional Amount", 2, "amt", 0, 0, None, False),
            (3, "JE Line Number", 1, "line_no", 3, 2, 3, True),
            (3, "Period", 2, "pd", 3, 1, 3, False),
        ],
    )


def test_column_check_non_blank_counts_match_csv_module(spark, data_dir):
    checked_cols = {
        "Period",
        "Effective Date",
        "Entry Date",
        "Functional Amount",
        "JE Line Number",
    }
    expected = [
        (
            extract_id,
            name,
            i + 1,
            header[i],
            sum(not slow.is_blank(row[i]) for row in rows.values()),
        )
        for extract_id, (header, rows) in slow.parse_csv_extracts(data_dir).items()
        for name, i in slow.select_best_headers(
            header, slow.load_site_vocabulary(data_dir)
        ).items()
        if name in checked_cols
    ]
    actual_df = extracts.check_column_contents(spark, data_dir)
    assert_rows(actual_df.select(actual_df.columns[:5]), expected)
