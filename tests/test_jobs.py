import gzip
import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from ledgerprep import cli
from ledgerprep.plans import audit, journal
from ledgerprep.queries.predictions import learn_account_group
from ledgerprep.queries.rows import flag_empty_rows, json_records, require_values
from ledgerprep.schema import ACCOUNT, CANONICAL_NAMES, ENTRY, field_name
from ledgerprep.session import temporary_settings
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import shared_root
from tests.support.compare import assert_rows
from tests.support.tables import make_journal_rows, read_rows, write_tables

HEADER = (
    "Journal Entry Number,Business Unit,Period,Effective Date,Functional Amount,"
    "Functional Currency Code,Source,JE Line Number,x.y"
)
BODY = """\
J1,BU1,,2024-03-15,1234.5,USD,AP,002, kept
J1,,Mar 2024,15/03/2024,-1234.5,,,2a,
,,  ,,,,,,
J2,BU1,,TBD,"1,000.00",USD,,3.9,
J2,BU1,,,5,,,,
"""


@pytest.fixture
def paths(tmp_path: Path):
    (tmp_path / "journal.csv").write_text(f"{HEADER}\n{BODY}")
    return str(tmp_path / "journal.csv"), str(tmp_path / "out")


def records(output_dir: str, name: str = "records") -> list[dict]:
    files = sorted(Path(output_dir, name).glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def column(output_dir: str, name: str) -> list:
    return [record[name] for record in records(output_dir)]


def test_preview_preserves_strings_and_nulls(spark, paths):
    journal.preview(spark, *paths, n=1)
    values = ["J1", "BU1", None, "2024-03-15", "1234.5", "USD", "AP", "002", " kept"]
    assert records(paths[1]) == [dict(zip(HEADER.split(","), values))]


def test_preview_preserves_file_order(spark, tmp_path: Path):
    (tmp_path / "a.csv").write_text("Source\na1\na2\n")
    (tmp_path / "b.csv").write_text(
        "Source\n" + "".join(f"b{n}\n" for n in range(5000))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        journal.preview(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", n=4)
    assert column(f"{tmp_path}/out", "Source") == ["a1", "a2", "b0", "b1"]


@pytest.mark.parametrize("more_names", ["", ",zz,zz"])
def test_rejects_files_with_reordered_headers(spark, tmp_path: Path, more_names):
    (tmp_path / "a.csv").write_text(f"je_no,amount{more_names}\nJ1,5\n")
    (tmp_path / "b.csv").write_text(f"amount,je_no{more_names}\n-4,J1\n")
    with pytest.raises(Exception, match="header"):
        journal.normalise(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")


def test_repair_parses_float_suffixes_in_amounts_and_balances(spark, paths):
    header = "Journal Entry Number,Functional Amount"
    Path(paths[0]).write_text(f"{header}\nJ,12d\nJ,-1e1F \nJ,d\nJ,-2\n")
    reports = journal.handle_missing(spark, *paths).reports
    assert column(paths[1], "Functional Amount") == [12, -10, 0, -2]
    assert reports["unbalanced_journals"].isEmpty()


@pytest.mark.parametrize(
    ("query", "counts"),
    [
        (flag_empty_rows, {"rows_in": 6, "rows_out": 6, "rows_flagged": 1}),
        (require_values, {"rows_in": 6, "rows_out": 0, "rows_flagged": 0}),
        (learn_account_group, {"held_out_accuracy": 1}),
    ],
)
def test_queries_write_metrics_to_counts_json(spark, tmp_path: Path, query, counts):
    input_dir = write_tables(
        tmp_path, {"journal_lines": make_journal_rows([{ACCOUNT: "1010"}] * 5 + [{}])}
    )
    shared_dir = Path(shared_root(spark).removeprefix("file:"))
    existing_reports = set(shared_dir.rglob("counts.json"))
    query(spark, input_dir)
    (report,) = set(shared_dir.rglob("counts.json")) - existing_reports
    assert json.loads(report.read_text()) == counts


def test_preview_rejects_negative_row_limit(spark, paths):
    with pytest.raises(ValueError, match="negative"):
        journal.preview(spark, *paths, n=-1)


def test_existing_output_is_not_overwritten(spark, paths):
    journal.preview(spark, *paths, n=2)
    with pytest.raises(AnalysisException, match="already exists"):
        journal.preview(spark, *paths)
    assert len(records(paths[1])) == 2


def test_dates_are_formatted_in_place(spark, paths):
    journal.format_dates(spark, *paths)
    assert list(records(paths[1])[0]) == HEADER.split(",")
    assert column(paths[1], "Effective Date") == [
        "2024-03-15",
        "2024-03-15",
        None,
        None,
        None,
    ]


def test_numbers_are_formatted_only_in_selected_columns(spark, paths):
    journal.format_numbers(
        spark, *paths, ["Functional Amount", "absent"], separators=False
    )
    assert column(paths[1], "Functional Amount") == [
        "1234.50",
        "-1234.50",
        None,
        None,
        "5.00",
    ]
    assert column(paths[1], "JE Line Number") == ["002", "2a", None, "3.9", None]


def test_row_counts_are_reported(spark, paths):
    result = journal.handle_empty_rows(
        spark, *paths, mode="strict", required=["Business Unit"]
    )
    assert result.counts == {"rows_in": 5, "rows_out": 3, "rows_flagged": 0}
    assert json.loads(Path(paths[1], "counts.json").read_text()) == result.counts
    assert len(records(paths[1])) == 3


def test_repair_reports_issues_without_dropping_rows(spark, paths):
    reports = journal.handle_missing(spark, *paths).reports
    assert column(paths[1], "Functional Currency Code") == ["USD"] * 5
    assert column(paths[1], "Period") == ["202403", "Mar 2024", "  ", None, None]
    assert_rows(reports["unbalanced_journals"], [("J2", 5.0)])
    assert_rows(
        reports["required_fields"],
        [
            ("null_value", "Journal Entry Number", 1, True),
            ("null_value", "Business Unit", 2, True),
            ("null_value", "Effective Date", 2, True),
            ("absent_column", "Fiscal Year", 1, True),
        ],
    )
    null_counts = {
        row["column_name"]: row["null_count"] for row in records(paths[1], "nulls_left")
    }
    assert (null_counts["x.y"], null_counts["Period"], "Source" in null_counts) == (
        4,
        2,
        False,
    )


def test_normalise_maps_source_headers_to_canonical_names(spark, paths):
    Path(paths[0]).write_text(
        f"JE No.,B.U.,pd,eff date,amout,Currency,SRC,line_no,x.y\n{BODY}"
    )
    result = journal.normalise(spark, *paths)
    assert list(records(paths[1])[0]) == HEADER.split(",")
    assert [list(record.values()) for record in records(paths[1])] == [
        [
            "J1",
            "BU1",
            "2024-03-01",
            "2024-03-15",
            "1,234.50",
            "USD",
            "AP",
            "00002",
            " kept",
        ],
        [
            "J1",
            None,
            "2024-03-01",
            "2024-03-15",
            "-1,234.50",
            "USD",
            "Unknown",
            None,
            None,
        ],
        ["J2", "BU1", None, None, "0.00", "USD", "Unknown", "00003", None],
        ["J2", "BU1", None, None, "5.00", "USD", "Unknown", None, None],
    ]
    assert (result.counts["rows_in"], result.counts["rows_out"]) == (5, 4)
    assert_rows(result.reports["unbalanced_journals"], [("J2", 5.0)])


def test_normalise_handles_file_with_only_empty_rows(spark, paths):
    Path(paths[0]).write_text(f"{HEADER}\n,,\n")
    result = journal.normalise(spark, *paths)
    assert records(paths[1]) == [] and result.reports["unbalanced_journals"].isEmpty()


def test_normalise_handles_file_without_journal_columns(spark, paths):
    Path(paths[0]).write_text("zz,zz,\n1,2,3\n")
    result = journal.normalise(spark, *paths)
    assert records(paths[1]) == [{"zz0": "1", "zz1": "2", "_c2": "3"}]
    assert "unbalanced_journals" not in result.reports


@pytest.mark.parametrize(
    ("command", "member", "value"),
    [
        (["preview", "-n", "1", "--csv-option", "nullValue=AP"], "Source", None),
        (
            ["format-dates", "--no-fuzzy", "--default-date", "2020-01-01"],
            "Period",
            None,
        ),
        (["handle-missing"], "Functional Amount", 1234.5),
        (["format-numbers", "--floats", "JE Line Number"], "JE Line Number", "2.00"),
        (["empty-rows", "--mode", "flag"], "is_empty_row", False),
        (
            ["normalise", "--decimals", "1", "--threshold", "0.9"],
            "Functional Amount",
            "1,234.5",
        ),
        (["normalise-extracts"], "Functional Currency Code", "USD"),
    ],
)
def test_cli_commands(spark, paths, capsys, command, member, value):
    cli.main([command[0], *paths, *command[1:]])
    assert json.loads(capsys.readouterr().out)["rows"][0][member] == value


@pytest.fixture
def large_input(tmp_path: Path, monkeypatch):
    """Return a glob for two synthetic files that exceed the gzip threshold only when combined."""
    content = f"{HEADER}\n{BODY * 200}"
    for name in ("first half", "second half"):
        (tmp_path / f"{name}.csv").write_text(content)
    monkeypatch.setattr(journal, "_MAX_PLAIN_INPUT_BYTES", len(content))
    return f"{tmp_path}/*.csv"


def assert_gzip_lossless(spark, job, input_path: str, base_dir: Path):
    compressed = job(spark, input_path, f"{base_dir}/packed")
    uncompressed = job(spark, input_path, f"{base_dir}/plain", compression="none")
    parts = [
        file.read_bytes()
        for file in sorted(base_dir.glob("packed/records/part-*.json.gz"))
    ]
    text = b"".join(map(gzip.decompress, parts))
    assert list(map(json.loads, text.splitlines())) == records(f"{base_dir}/plain")
    assert 5 * sum(map(len, parts)) < len(text)
    assert_rows(compressed.rows, uncompressed.rows.collect())
    assert compressed.counts == uncompressed.counts
    for report in uncompressed.reports:
        assert records(f"{base_dir}/packed", report) == records(
            f"{base_dir}/plain", report
        )


@pytest.mark.parametrize(
    "job", [journal.normalise, journal.format_dates, journal.format_numbers]
)
def test_cleaning_jobs_gzip_large_journals(spark, large_input, tmp_path: Path, job):
    assert_gzip_lossless(spark, job, large_input, tmp_path)


def test_handle_missing_gzips_large_journals(spark, large_input, tmp_path: Path):
    assert_gzip_lossless(spark, journal.handle_missing, large_input, tmp_path)


def test_handle_empty_rows_gzips_large_journals(spark, large_input, tmp_path: Path):
    assert_gzip_lossless(spark, journal.handle_empty_rows, large_input, tmp_path)


def test_compression_option_gzips_small_journals(spark, paths, capsys):
    cli.main(["normalise", *paths, "--compression", "gzip"])
    assert [file.suffix for file in Path(paths[1], "records").glob("part-*")] == [".gz"]
    assert len(json.loads(capsys.readouterr().out)["rows"]) == 4


def test_json_records_round_trip_all_values(spark, data_dir):
    expected = {
        line["line_id"]: {name: line[field] for field, name in CANONICAL_NAMES.items()}
        for line in read_rows(data_dir, "journal_lines")
    }
    actual = dict(json_records(spark, data_dir).collect())
    assert {
        line_id: json.loads(record) for line_id, record in actual.items()
    } == expected
    assert not any("\n" in record for record in actual.values())


def test_quarantine_preserves_all_lines_and_keeps_journals_intact(
    spark, sample_dir, tmp_path
):
    lines_df = load_table(spark, sample_dir, "journal_lines")
    result = audit.quarantine(lines_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/lines/verdict=accepted")
    assert result.counts["accepted"] == accepted_df.count() > 0
    assert result.counts["held"] == result.rows.count() > 0
    assert result.counts["rows_in"] == lines_df.count()
    assert result.rows.columns == [*lines_df.columns, "reasons"]
    assert accepted_df.join(result.rows, ENTRY, "left_semi").isEmpty()


def test_counts_are_unaffected_by_task_retries(spark, awkward_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    lines_df = load_table(spark, awkward_dir, "journal_lines")
    flaky_df = lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema)
    baseline = audit.quarantine(lines_df, f"{tmp_path}/smooth")
    retried = audit.quarantine(flaky_df, f"{tmp_path}/retried")
    assert retried.counts == baseline.counts
    assert_rows(retried.rows, baseline.rows.collect())


def test_repair_log_matches_repaired_journal(spark, awkward_dir, tmp_path):
    log_df = audit.repair_with_log(
        load_table(spark, awkward_dir, "journal_lines"), str(tmp_path)
    ).rows
    repaired = {
        row.line_id: row for row in spark.read.parquet(f"{tmp_path}/journal").collect()
    }
    assert len(repaired) == len(read_rows(awkward_dir, "journal_lines"))
    for entry in log_df.collect():
        stored_value = repaired[entry.line_id][field_name(entry.column_name)]
        assert entry.new_value == (None if stored_value is None else str(stored_value))
