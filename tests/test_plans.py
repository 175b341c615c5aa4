"""Tests for physical plan properties that affect performance at scale."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from ledgerprep.functions.columns import with_field_names
from ledgerprep.operators.balances import trial_balance, unbalanced_journals
from ledgerprep.operators.date_quality import date_parse_failures, period_mismatches
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.empty_rows import EMPTY_FLAG, drop_empty_rows, flag_empty_rows
from ledgerprep.operators.formatting import format_numbers
from ledgerprep.operators.headers import conform_columns
from ledgerprep.operators.repair import repair_missing
from ledgerprep.operators.vocabulary import BUILT_IN_VOCABULARY, make_label_matcher
from ledgerprep.queries import balances, checks, profiles, repairs, rows
from ledgerprep.schema import AMOUNT, CANONICAL_NAMES, CELLS, ENTRY, LINE_NUMBER
from ledgerprep.session import temporary_settings
from ledgerprep.sources.csv_files import read_csv
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.outputs import write_table
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import (
    discard_work_tables,
    materialise,
    new_work_path,
    scratch_tables,
    shared_root,
)
from tests.support.compare import get_executed_plan


def clean_lines(lines_df):
    repaired_df = repair_missing(
        parse_journal_dates(drop_empty_rows(lines_df), fuzzy=False)
    )
    return format_numbers(repaired_df, [AMOUNT], [LINE_NUMBER], padding=5)


@pytest.mark.parametrize(
    "without_empty",
    [drop_empty_rows, lambda df: flag_empty_rows(df).filter(f"NOT {EMPTY_FLAG}")],
    ids=["dropped", "flagged"],
)
def test_empty_row_filter_does_not_inline_column_checks(spark, without_empty):
    # Test the narrow table first: it fails fast where the wide one would hang during planning.
    for width in (3, 40):
        columns = (f"if(id = {n}, 'x', NULL) AS cell_{n}" for n in range(width))
        non_empty_df = without_empty(
            spark.range(width + 5).selectExpr("id AS line_id", *columns)
        )
        joined_df = non_empty_df.join(spark.range(100).toDF("line_id"), "line_id")
        assert not re.search("Filter .*trim", get_executed_plan(joined_df))
        assert sorted(row.line_id for row in joined_df.collect()) == list(range(width))


def test_operators_chain_after_all_headers_are_renamed(spark, tmp_path):
    lines = [
        CANONICAL_NAMES,
        {ENTRY: "J1", AMOUNT: "5"},
        {},
        {ENTRY: "J1", AMOUNT: "-3"},
    ]
    path = tmp_path / "journal.csv"
    path.write_text(
        "\n".join(",".join(line.get(field, "") for field in CELLS) for line in lines)
    )
    renamed_df = with_field_names(conform_columns(read_csv(spark, str(path))))
    journal_df = repair_missing(parse_journal_dates(drop_empty_rows(renamed_df)))
    assert len(journal_df.collect()) == 2
    assert unbalanced_journals(journal_df).collect() == [("J1", 2.0)]


def test_cleaning_is_lazy_and_avoids_shuffles_and_python_udfs(spark, awkward_dir):
    spark.sparkContext.setJobGroup("planning", "builds a plan")
    df = clean_lines(load_table(spark, awkward_dir, "journal_lines"))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    assert not re.search("Exchange|Python|Join", get_executed_plan(df))


def test_cleaning_preserves_predicate_pushdown(spark, awkward_dir):
    df = clean_lines(load_table(spark, awkward_dir, "journal_lines")).filter(
        "extract_id = 5"
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert re.search(
            r"PushedFilters: [^]]*EqualTo\(extract_id,5\)", get_executed_plan(df)
        )


def test_balance_check_reads_two_columns_and_shuffles_once(spark, awkward_dir):
    plan = get_executed_plan(balances.unbalanced_journals(spark, awkward_dir))
    assert f"ReadSchema: struct<{ENTRY}:string,{AMOUNT}:string>" in plan
    assert plan.count("Exchange") == 1


def without_fuzzy_parsing(report):
    return lambda spark, data_dir: report(
        load_table(spark, data_dir, "journal_lines"), fuzzy=False
    )


@pytest.mark.parametrize(
    "query",
    [
        balances.journal_totals,
        without_fuzzy_parsing(trial_balance),
        checks.check_required,
        checks.duplicate_lines,
        checks.line_number_gaps,
        without_fuzzy_parsing(date_parse_failures),
        without_fuzzy_parsing(period_mismatches),
        profiles.approx_distinct_profile,
        profiles.approx_frequent_values,
        repairs.distinct_currencies,
        rows.empty_row_counts,
    ],
)
def test_reports_scan_journal_once_without_python_udfs(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_pickled_task_helpers_run_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; sys.modules['ledgerprep'] = None; "
        "print(pickle.load(sys.stdin.buffer)('amout')[0])"
    )
    payload = cloudpickle.dumps(make_label_matcher(BUILT_IN_VOCABULARY, 0.7))
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"Functional Amount"


def test_materialise_writes_to_shared_directory(spark):
    (file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in file


def test_discard_work_tables_preserves_results(spark):
    result_df = write_table(materialise(spark.range(3)), new_work_path(spark, "result"))
    (work_file,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
    discard_work_tables(spark)
    assert HadoopFolder(spark, work_file.rpartition("/")[0]).file_sizes() == {}
    assert result_df.count() == 3


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    existing_df = materialise(spark.range(2))
    with scratch_tables(spark) as retain:
        scratch_df = materialise(existing_df.coalesce(1))
        result_df = retain(scratch_df)
    assert (
        HadoopFolder(spark, scratch_df.inputFiles()[0].rpartition("/")[0]).file_sizes()
        == {}
    )
    assert existing_df.count() == result_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
