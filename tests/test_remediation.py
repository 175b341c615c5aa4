"""Tests for remediation scan counts and edge-case output. All ledger data is synthetic."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerprep.operators import remediation
from ledgerprep.operators.skew import IDS_PER_SALT
from ledgerprep.plans.remediation import _check_total, remediate
from ledgerprep.schema import (
    AMOUNT,
    CURRENCY,
    CURRENCY_MARKER,
    EFFECTIVE_DATE,
    ENTRY,
    LINE_NUMBER,
)
from ledgerprep.sources import workspace
from ledgerprep.sources.tables import load_table
from tests.support.compare import assert_rows
from tests.support.tables import make_journal_rows, write_tables

PLACEHOLDER_DATE = date(1901, 2, 3)


@pytest.fixture
def run(spark, tmp_path):
    def run_remediation(lines):
        input_dir = write_tables(tmp_path, {"journal_lines": make_journal_rows(lines)})
        return remediate(spark, input_dir, f"{tmp_path}/out", PLACEHOLDER_DATE)

    return run_remediation


def rows_read(spark, job_group: str) -> int:
    """Return the total number of input records read by a Spark job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_scans_journal_lines_at_most_five_times(spark, run):
    lines = [
        {ENTRY: f"J{n // 50}", LINE_NUMBER: str(n % 48), AMOUNT: "1"}
        for n in range(1000)
    ]
    spark.sparkContext.setJobGroup("remediation", "mends a ledger")
    assert run(lines).counts == {
        "rows_in": 1000,
        "kept": 960,
        "superseded": 40,
        "empty": 0,
    }
    assert len(lines) < rows_read(spark, "remediation") < 5.5 * len(lines)


def test_null_keys_duplicate_ids_and_journals_spanning_salts(
    spark, as_if_large, run, tmp_path
):
    large_id = 7 * IDS_PER_SALT
    columns = (
        "line_id",
        "extract_id",
        ENTRY,
        LINE_NUMBER,
        AMOUNT,
        EFFECTIVE_DATE,
        CURRENCY,
    )
    lines = [
        (1, 1, "J", "1", "(9.00)", "1 Jan 2020", "EUR"),
        (2, 1, "J", "1", "5", "2024-04-09", "GBP"),
        (2, 1, "J", "1", "5", "2024-04-09", "GBP"),
        (large_id, 1, "J", "2", "-4"),
        (-large_id, None, "J", "3", "-6"),
        (None, 1, "K", " ", "n/a"),
        (3, 1, "K", " ", "0", "2024-05-02"),
        (4, 1, None, None, "0"),
        (5, 1, " ", None, "", None, "  "),
    ]
    result = run([dict(zip(columns, line)) for line in lines])
    assert result.counts == {"rows_in": 9, "kept": 7, "superseded": 1, "empty": 1}
    assert_rows(
        result.rows.select("line_id", EFFECTIVE_DATE, CURRENCY, "balanced"),
        [
            *[(line_id, date(2024, 4, 9), "GBP", True) for line_id in (2, 2, large_id)],
            (-large_id, PLACEHOLDER_DATE, CURRENCY_MARKER, True),
            *[(line_id, date(2024, 5, 2), "GBP", False) for line_id in (None, 3)],
            (4, PLACEHOLDER_DATE, "GBP", False),
        ],
    )
    input_df = load_table(spark, str(tmp_path), "journal_lines")
    superseded_df = spark.read.parquet(f"{tmp_path}/out/superseded")
    assert result.rows.columns == [
        *input_df.columns,
        "amount_zeroed",
        "balanced",
        "has_dummy_date",
    ]
    assert superseded_df.dtypes == [*input_df.dtypes, ("superseded_by", "bigint")]
    assert_rows(superseded_df, [(*input_df.filter("line_id = 1").first(), 2)])


@pytest.mark.parametrize("empty", [0, 2])
def test_empty_or_blank_input_returns_no_rows(as_if_large, run, empty):
    result = run([{}] * empty)
    assert result.counts == {
        "rows_in": empty,
        "kept": 0,
        "superseded": 0,
        "empty": empty,
    }
    assert result.rows.isEmpty()


def test_row_loss_in_first_step_fails_job(run, monkeypatch):
    original_with_successors = remediation.with_successors

    def drop_first_line(*args, **kwargs):
        return original_with_successors(*args, **kwargs).filter("line_id > 1")

    monkeypatch.setattr(remediation, "with_successors", drop_first_line)
    with pytest.raises(RuntimeError, match="read 2 rows"):
        run([{ENTRY: "J"}, {ENTRY: "K"}])


def test_row_count_check_tolerates_double_counted_observation(spark):
    assert (
        _check_total({"kept": 3}, spark.range(3), SimpleNamespace(get={"rows_in": 6}))
        == 3
    )


def test_materialise_split_preserves_rows_and_cleans_up_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_root", lambda spark: str(tmp_path))
    with workspace.scratch_tables(spark):
        matched, unmatched = workspace.materialise_split(
            spark.range(3), F.expr("nullif(id, 1) < 1")
        )
        assert_rows(matched, [(0,)])
        assert_rows(unmatched, [(1,), (2,)])
    assert list(tmp_path.rglob("work-*")) == []
