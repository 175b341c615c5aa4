"""Jobs that update a stored journal incrementally. Every run is idempotent and safe to retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.numbers import money_or_zero
from ledgerprep.functions.text import all_non_blank
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.schema import AMOUNT, CELLS, ENTRY, LINE_KEY, LINE_NUMBER
from ledgerprep.session import run_concurrently
from ledgerprep.sources.store import MergedTable, TableStore
from ledgerprep.sources.workspace import materialise_observed, scratch_tables

JOURNAL = "journal"
FINISHED_EXTRACTS = "finished_extracts"
UNKEYED_LINES = "unkeyed_lines"


def load_new_extracts(lines: DataFrame, store: TableStore) -> None:
    """Append new extracts to the stored journal, with exact decimal amounts.

    Each extract must arrive complete. Its lines and its completion record are committed
    atomically, so an interrupted run cannot lose or duplicate lines. Empty rows are dropped.

    To keep the cost proportional to the new data, pass only the files that have arrived since the
    last successful run. Extracts that are already loaded are identified by id and skipped.
    """
    row_counts = lines.groupBy("extract_id").agg(F.count("*").alias("rows_read"))
    if not store.has_table(FINISHED_EXTRACTS):
        _store_extracts(lines, row_counts, store)
        return
    with scratch_tables(store.spark):
        row_counts, bounds = materialise_observed(
            row_counts.join(store.read(FINISHED_EXTRACTS), "extract_id", "left_anti"),
            lowest=F.min("extract_id"),
            highest=F.max("extract_id"),
        )
        if bounds["lowest"] is not None:
            # The range filter is pushed down to the scan, which can skip files from earlier runs.
            in_range = lines.filter(
                F.col("extract_id").between(bounds["lowest"], bounds["highest"])
            )
            new_lines = in_range.join(row_counts, "extract_id", "left_semi").select(
                *lines.columns
            )
            _store_extracts(new_lines, row_counts, store)


def _store_extracts(lines: DataFrame, row_counts: DataFrame, store: TableStore) -> None:
    cleaned = drop_empty_rows(lines).withColumn(AMOUNT, money_or_zero(AMOUNT))
    with store.batch("load_new_extracts"):
        run_concurrently(
            store.spark,
            lambda: store.append(JOURNAL, cleaned),
            lambda: store.append(FINISHED_EXTRACTS, row_counts),
        )


def build_load_report(store: TableStore) -> DataFrame:
    """Return the rows read, rows stored and stored net amount for each loaded extract."""
    stored_totals = (
        store.read(JOURNAL)
        .groupBy("extract_id")
        .agg(
            F.count("*").alias("rows_stored"),
            F.sum(AMOUNT).cast("double").alias("net_amount"),
        )
    )
    return (
        store.read(FINISHED_EXTRACTS)
        .join(stored_totals, "extract_id", "left")
        .fillna(0)
    )


def merge_lines(batch: DataFrame, store: TableStore, batch_name: str) -> None:
    """Upsert a batch of lines, keeping the latest export and a version count for each key.

    Lines with a blank entry or line number go to a separate table. A ``batch_name`` that is
    already committed is skipped.
    """
    if store.has_batch(batch_name):
        return
    has_key = all_non_blank([ENTRY, LINE_NUMBER])
    keyed_lines = batch.filter(has_key).withColumn("versions", F.lit(1).cast("bigint"))
    with store.batch(batch_name):
        run_concurrently(
            store.spark,
            lambda: store.merge(LATEST_LINES, keyed_lines),
            lambda: store.append(UNKEYED_LINES, batch.filter(~has_key)),
        )


def _latest_versions(lines: DataFrame) -> DataFrame:
    payload = F.struct(*(c for c in lines.columns if c not in (*LINE_KEY, "versions")))
    return (
        # This aggregation sorts by its keys. Leading with the high-cardinality entry number speeds
        # up the sort and keeps similar lines together, which improves shuffle compression.
        lines.groupBy(ENTRY, *(key for key in LINE_KEY if key != ENTRY))
        .agg(
            F.max_by(payload, F.struct("exported_at", "line_id")).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(*LINE_KEY, "latest.*", "versions")
    )


LATEST_LINES = MergedTable(
    "latest_lines",
    LINE_KEY,
    _latest_versions,
    carried=("extract_id", *(cell for cell in CELLS if cell not in LINE_KEY)),
)
