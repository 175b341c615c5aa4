"""Jobs that persist results must clean up their work tables so repeated runs don't fill the disk."""

import pytest

from ledgerprep.plans.extracts import normalise_extracts
from ledgerprep.plans.incremental import load_new_extracts, build_load_report
from ledgerprep.session import run_concurrently
from ledgerprep.sources import workspace
from ledgerprep.sources.csv_files import stream_extract_files
from ledgerprep.sources.store import TableStore
from ledgerprep.sources.tables import TABLE_SCHEMAS, load_table
from ledgerprep.streaming.runner import read_merged, start_merging

EXTRACT_LINES = [
    "Fiscal Year,Business Unit,Journal Entry Number,JE Line Number,GL Account Number,Amount",
    "2024,North,J1,1,6120,5.00",
    "2024,North,J1,2,1000,-3.00",
]


@pytest.fixture
def work_tables(tmp_path, monkeypatch):
    """Isolate the shared root for this test and return a function that lists its work tables."""
    monkeypatch.setattr(
        workspace, "shared_root", lambda spark: str(tmp_path / "shared")
    )
    return lambda: list(tmp_path.glob("shared/**/work-*"))


def test_scratch_scope_cleans_up_tables_from_concurrent_actions(spark, work_tables):
    with workspace.scratch_tables(spark) as retain:
        (numbers,) = run_concurrently(
            spark, lambda: workspace.materialise(spark.range(3))
        )
        retained_df = retain(numbers.filter("id > 0"))
        assert len(work_tables()) == 2
    assert len(work_tables()) == 1
    assert retained_df.count() == 2


def test_stream_cleans_up_work_tables_after_each_batch(spark, tmp_path, work_tables):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    table_counts = []
    input_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (input_dir / name).write_text("\n".join(EXTRACT_LINES))

    def apply_batch(batch, store):
        store.append("lines", workspace.materialise(batch))
        table_counts.append(len(work_tables()))

    files = stream_extract_files(spark, str(input_dir), files_per_batch=1)
    start_merging(files, output_dir, apply_batch, interval=None).awaitTermination()
    assert table_counts == [1, 1] and work_tables() == []
    assert read_merged(spark, output_dir, "lines").count() == 2 * len(EXTRACT_LINES)


def test_normalised_extracts_and_reports_are_readable_after_cleanup(
    spark, tmp_path, work_tables
):
    rows = [(1, line_no, text) for line_no, text in enumerate(EXTRACT_LINES, start=1)]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["csv_lines"])
    result = normalise_extracts(lines, str(tmp_path / "out"))
    assert work_tables() == []
    assert result.rows.count() == 2
    assert result.reports["unbalanced_journals"].collect() == [(1, "J1", 2.0)]


def test_incremental_loads_leave_no_work_tables(
    spark, tmp_path, awkward_dir, work_tables
):
    lines = load_table(spark, awkward_dir, "journal_lines")
    store = TableStore(spark, str(tmp_path / "store"))
    for batch in (lines.limit(0), lines, lines):
        load_new_extracts(batch, store)
    assert work_tables() == []
    assert (
        sum(row.rows_read for row in build_load_report(store).collect())
        == lines.count()
    )
