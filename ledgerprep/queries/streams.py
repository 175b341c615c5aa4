"""Queries that run each streaming job over a table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.queries.sql import (
    ALL_LINES,
    CELL_LIST,
    FINDING_COUNTS,
    HAS_CONTENT,
    NON_EMPTY_LINES,
    REPLAYED_REQUESTS_CTE,
    cleaned_cells,
    with_dates,
)
from ledgerprep.schema import CELLS
from ledgerprep.sources.tables import load_table, stream_repartitioned, stream_table
from ledgerprep.sources.workspace import new_work_path
from ledgerprep.streaming import accounts, monitors
from ledgerprep.streaming.lines import start_cleaning, start_deduplication
from ledgerprep.streaming.runner import read_appended, read_merged


def _stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "journal_lines")


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of journal lines and return the resulting typed table."""
    output_dir = new_work_path(spark, "stream_clean_lines")
    lines = stream_repartitioned(spark, data_dir, "journal_lines").selectExpr(
        "line_id", *CELLS
    )
    start_cleaning(lines, output_dir).awaitTermination()
    return read_appended(spark, output_dir)


STREAM_CLEAN_LINES_SQL = (
    f"SELECT line_id, {cleaned_cells()} FROM {with_dates(NON_EMPTY_LINES)}"
)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of journal lines in which lines or whole files may be redelivered."""
    output_dir = new_work_path(spark, "stream_drop_repeats")
    lines = stream_repartitioned(spark, data_dir, "journal_lines").selectExpr(*CELLS)
    start_deduplication(lines, output_dir).awaitTermination()
    return read_appended(spark, output_dir)


STREAM_DROP_REPEATS_SQL = (
    f"SELECT DISTINCT {CELL_LIST} FROM journal_lines WHERE {HAS_CONTENT}"
)


def stream_unbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journals that remain unbalanced once the stream has processed all lines."""
    output_dir = new_work_path(spark, "stream_unbalanced_journals")
    monitors.start_balance_monitor(
        _stream_lines(spark, data_dir), output_dir
    ).awaitTermination()
    return read_merged(spark, output_dir, monitors.UNBALANCED_JOURNALS)


STREAM_UNBALANCED_JOURNALS_SQL = f"""
SELECT journal_entry_number, count(*) AS line_count, sum(amount)::DOUBLE AS total_amount,
    max(exported_at) AS last_exported_at
FROM {NON_EMPTY_LINES} GROUP BY 1 HAVING sum(amount) <> 0
"""


def stream_daily_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count empty rows and nulls in critical columns per feed and day."""
    output_dir = new_work_path(spark, "stream_daily_findings")
    extracts = load_table(spark, data_dir, "extracts")
    monitors.start_daily_findings(
        _stream_lines(spark, data_dir), extracts, output_dir
    ).awaitTermination()
    return read_merged(spark, output_dir, monitors.DAILY_FINDINGS)


STREAM_DAILY_FINDINGS_SQL = f"""
SELECT feed, exported_at::DATE AS export_day, {FINDING_COUNTS}
FROM journal_lines LEFT JOIN extracts USING (extract_id) GROUP BY 1, 2
"""


def stream_journal_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each journal's lines into session windows (one-hour gap) and check each balance."""
    output_dir = new_work_path(spark, "stream_journal_bursts")
    monitors.start_burst_monitor(
        _stream_lines(spark, data_dir), output_dir
    ).awaitTermination()
    bursts = read_merged(spark, output_dir, monitors.BURSTS)
    return bursts.withColumn("total_amount", F.col("total_amount").cast("double"))


STREAM_JOURNAL_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, exported_at > INTERVAL 60 MINUTE + lag(exported_at)
        OVER (PARTITION BY journal_entry_number ORDER BY exported_at) AS opens
    FROM {ALL_LINES} WHERE journal_entry_number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY journal_entry_number ORDER BY exported_at) AS burst
    FROM gaps
)
SELECT journal_entry_number, min(exported_at) AS first_at, max(exported_at) AS last_at,
    count(*) AS line_count, sum(amount)::DOUBLE AS total_amount, sum(amount) = 0 AS balanced
FROM numbered GROUP BY journal_entry_number, burst
"""


def stream_account_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the chart of accounts from a stream that may contain late or duplicate requests."""
    output_dir = new_work_path(spark, "stream_account_table")
    requests = stream_table(spark, data_dir, "account_requests")
    opening_accounts = load_table(spark, data_dir, "gl_accounts")
    accounts.start_account_table(
        requests, opening_accounts, output_dir
    ).awaitTermination()
    return read_merged(spark, output_dir, accounts.ACCOUNTS)


STREAM_ACCOUNT_TABLE_SQL = f"""
WITH RECURSIVE {REPLAYED_REQUESTS_CTE}
SELECT account_number, description, request_id AS last_request_id FROM changes
QUALIFY turn = max(turn) OVER (PARTITION BY account_number) AND status <> 'deleted'
"""
