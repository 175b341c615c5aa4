from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerprep.plans import accounts, incremental
from ledgerprep.queries.accounts import (
    ACCOUNT_TABLE_REPLAY_SQL,
    account_request_outcomes,
)
from ledgerprep.schema import AMOUNT, CELLS, ENTRY, LINE_KEY, LINE_NUMBER, UNIT
from ledgerprep.session import temporary_settings
from ledgerprep.sources import store as store_module
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.store import MAX_SMALL_FILES, MergedTable, TableStore
from ledgerprep.sources.tables import load_table
from tests.support import brute_force as slow
from tests.support.compare import assert_matches_sql, assert_rows, get_executed_plan
from tests.support.tables import BASE_TIMESTAMP, journal, read_rows


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory that reopens the store, simulating a new job run."""
    return lambda: TableStore(spark, str(tmp_path))


def added_up(stock):
    return stock.groupBy("item").agg(F.sum("count").alias("count"))


def interrupt_before_commit(run_job):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "publish_text", raise_interrupted)
        run_job()


def test_failed_batch_is_not_committed(spark, open_store):
    store = open_store()
    with pytest.raises(ZeroDivisionError), store.batch("first"):
        store.append("numbers", spark.range(3))
        raise ZeroDivisionError
    for reader in (store, open_store()):
        assert not reader.has_table("numbers") and not reader.has_batch("first")


def test_concurrent_writer_is_rejected(spark, open_store):
    first_writer = open_store()
    second_writer = open_store()
    with first_writer.batch("a"):
        first_writer.append("numbers", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.batch("b"):
        second_writer.append("numbers", spark.range(5))
    assert_rows(open_store().read("numbers"), [(0,)])


def test_small_merge_has_low_write_amplification(spark, open_store, tmp_path):
    def make_lines(start, stop, step=1):
        data_exprs = (
            f"md5(string(id % 50000 + {n})) AS {column}"
            for n, column in enumerate(CELLS)
        )
        lineage_exprs = "id AS line_id", "TIMESTAMP_NTZ '2024-01-01' AS exported_at"
        return spark.range(start, stop, step).selectExpr(*lineage_exprs, *data_exprs)

    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        incremental.merge_lines(make_lines(0, 50_000), open_store(), "all")
        initial_files = open_store().read(incremental.LATEST_LINES).inputFiles()
        initial_bytes = get_stored_bytes()
        incremental.merge_lines(
            make_lines(50_000, 100_000, 250), open_store(), "resent"
        )
    merged = open_store().read(incremental.LATEST_LINES)
    assert len(initial_files) == 32 and set(initial_files) < set(merged.inputFiles())
    assert get_stored_bytes() - initial_bytes < initial_bytes / 10
    assert_rows(merged.groupBy("versions").count(), [(1, 49_800), (2, 200)])


def test_merge_upserts_and_deletes_before_and_after_compaction(spark, open_store):
    table = MergedTable("stock", ["item"], added_up, live="count != 0")
    expected = Counter()
    batches = [{"kept": 1, "changed": 2, None: 3}, {None: -3, "new": 5}]
    for batch_id, batch in enumerate([*batches, *[{"changed": 1}] * 3, {None: 1}]):
        store = open_store()
        with store.batch("deliveries", batch_id):
            store.merge(
                table, spark.createDataFrame(batch.items(), "item string, count bigint")
            )
        expected.update(batch)
        assert_rows(open_store().read(table), (+expected).items())
    unused_folders = open_store().unused_folders()
    active_files = open_store().read(table).inputFiles()
    assert unused_folders and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_next_batch_compacts_small_files(spark, open_store):
    store = open_store()
    num_files = MAX_SMALL_FILES + 2 * spark.sparkContext.defaultParallelism
    with store.batch("scattered"):
        store.append("numbers", spark.range(num_files, numPartitions=num_files))
    with store.batch("next"):
        store.append("numbers", spark.range(num_files, num_files + 1, numPartitions=1))
    assert len(open_store().read("numbers").inputFiles()) == 2
    assert_rows(open_store().read("numbers"), [(n,) for n in range(num_files + 1)])


def test_extracts_load_exactly_once_after_interruption(spark, awkward_dir, open_store):
    lines = load_table(spark, awkward_dir, "journal_lines")
    incremental.load_new_extracts(
        lines.filter("extract_id BETWEEN 50 AND 99"), open_store()
    )
    interrupt_before_commit(lambda: incremental.load_new_extracts(lines, open_store()))
    incremental.load_new_extracts(lines, open_store())
    files = open_store().read(incremental.JOURNAL).inputFiles()
    incremental.load_new_extracts(lines, open_store())

    stored_df = open_store().read(incremental.JOURNAL)
    rows = read_rows(awkward_dir, "journal_lines")
    non_empty_rows = [
        row for row in rows if not all(slow.is_blank(row[column]) for column in CELLS)
    ]
    assert_rows(
        stored_df.select("line_id"), [(row["line_id"],) for row in non_empty_rows]
    )
    assert sorted(stored_df.inputFiles()) == sorted(files)
    totals = incremental.build_load_report(open_store()).agg(
        F.sum("rows_read"), F.sum("rows_stored")
    )
    assert_rows(totals, [(len(rows), len(non_empty_rows))])


def test_merge_keeps_latest_export_with_out_of_order_and_replayed_batches(
    spark, awkward_dir, open_store
):
    lines = load_table(spark, awkward_dir, "journal_lines")

    def merge_batch(batch_id):
        batch = lines.filter(f"pmod(line_id, 3) = {batch_id}")
        incremental.merge_lines(batch, open_store(), f"batch {batch_id}")

    merge_batch(2)
    interrupt_before_commit(lambda: merge_batch(0))
    for batch_id in (0, 1, 0, 2):
        merge_batch(batch_id)

    def get_merge_key(row):
        is_key_missing = slow.is_blank(row[ENTRY]) or slow.is_blank(row[LINE_NUMBER])
        return (
            None
            if is_key_missing
            else tuple(row[column] for column in incremental.LINE_KEY)
        )

    versions_by_key = slow.group_by(
        read_rows(awkward_dir, "journal_lines"), get_merge_key
    )
    expected_unkeyed = [tuple(row.values()) for row in versions_by_key.pop(None)]
    expected_latest = [
        (
            *max(rows, key=lambda row: (row["exported_at"], row["line_id"])).values(),
            len(rows),
        )
        for rows in versions_by_key.values()
    ]
    store = open_store()
    assert_rows(
        store.read(incremental.LATEST_LINES).select(*lines.columns, "versions"),
        expected_latest,
    )
    assert_rows(store.read(incremental.UNKEYED_LINES), expected_unkeyed)


@pytest.mark.parametrize("few_changes", [0, 100], ids=["folded whole", "folded by key"])
def test_read_prunes_unused_columns_before_shuffle(
    spark, open_store, monkeypatch, few_changes
):
    def make_line(line_id, amount, unit=None, exported_at=BASE_TIMESTAMP):
        values = {UNIT: unit, ENTRY: "J", LINE_NUMBER: "1", AMOUNT: amount}
        return {"line_id": line_id, "exported_at": exported_at, **values}

    # Synthetic lines covering null and empty key values, duplicate IDs and a null export timestamp.
    first_batch = [
        make_line(1, None, exported_at=BASE_TIMESTAMP + timedelta(1)),
        make_line(2, "2", ""),
        make_line(3, "3", "U"),
    ]
    second_batch = [
        make_line(4, "4"),
        make_line(2, "2", ""),
        make_line(2, "2", ""),
        make_line(5, "5", "U", None),
        {},
    ]
    for name, batch in {
        "first": first_batch,
        "none": [],
        "second": second_batch,
    }.items():
        incremental.merge_lines(journal(spark, batch), open_store(), name)
    monkeypatch.setattr(store_module, "_FEW_CHANGES", few_changes)

    selected_columns = [UNIT, "line_id", AMOUNT, "versions"]
    projected_df = open_store().read(incremental.LATEST_LINES, selected_columns)
    expected_latest = [(None, 1, None, 2), ("", 2, "2", 3), ("U", 3, "3", 2)]
    assert_rows(projected_df, expected_latest)
    assert_rows(
        open_store().read(incremental.LATEST_LINES).select(selected_columns),
        expected_latest,
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(projected_df)
    assert {column for column in CELLS if column in plan} == {*LINE_KEY, AMOUNT}


def test_merge_clusters_lines_by_journal(spark, open_store):
    lines = journal(
        spark, [{ENTRY: f"J{n % 5}", LINE_NUMBER: str(n)} for n in range(50)]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        incremental.merge_lines(lines, open_store(), "all")
    entries = [
        row[ENTRY] for row in open_store().read(incremental.LATEST_LINES).collect()
    ]
    assert len(entries) == 50 and entries == sorted(entries)


def test_incremental_replay_is_idempotent_and_matches_full_replay(
    spark, awkward_dir, open_store
):
    accounts_df = load_table(spark, awkward_dir, "gl_accounts")
    requests_df = load_table(spark, awkward_dir, "account_requests")

    def replay_batch(predicate):
        return accounts.replay_requests(
            accounts_df, requests_df.filter(predicate), open_store(), predicate
        )

    early_filter = "day(requested_at) < 11"
    late_filter = "day(requested_at) >= 11"
    initial_files = replay_batch(early_filter).inputFiles()
    interrupt_before_commit(lambda: replay_batch(late_filter))
    assert set(initial_files) < set(replay_batch(late_filter).inputFiles())
    assert_matches_sql(
        replay_batch(early_filter), ACCOUNT_TABLE_REPLAY_SQL, awkward_dir
    )

    outcomes = account_request_outcomes(spark, awkward_dir).collect()
    success_statuses = ("found", "created", "updated", "deleted")
    rejected_df = (
        open_store().read(accounts.REJECTED_REQUESTS).select("request_id", "reason")
    )
    assert_rows(
        rejected_df, [row[:2] for row in outcomes if row.status not in success_statuses]
    )
