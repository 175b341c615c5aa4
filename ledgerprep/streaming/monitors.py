"""Streaming data quality monitors for incoming journal lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.functions.numbers import money_or_zero
from ledgerprep.operators.checks import finding_counts, summed_finding_counts
from ledgerprep.operators.empty_rows import drop_empty_rows, flag_empty_rows
from ledgerprep.schema import AMOUNT, ENTRY
from ledgerprep.sources.store import MergedTable, TableStore
from ledgerprep.streaming.runner import start_merging

_FEED_AND_DAY = ("feed", "export_day")


def _latest_totals(totals: DataFrame) -> DataFrame:
    """Return each journal's latest running total, identified by the highest line count."""
    latest = F.max(F.struct("line_count", "total_amount", "last_exported_at"))
    return totals.groupBy(ENTRY).agg(latest.alias("latest")).select(ENTRY, "latest.*")


def _sum_findings(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FEED_AND_DAY).agg(*summed_finding_counts())


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each journal's overlapping time spans into sessions.

    The window processes one span per batch and time bucket, regardless of a journal's line count.
    """
    window = Window.partitionBy(ENTRY).orderBy("first_at", "last_at")
    previous_end = F.max("open_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_burst", F.col("first_at") > previous_end)
        .withColumn("burst", F.count_if("opens_burst").over(window))
        .groupBy(ENTRY, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("open_until").alias("open_until"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("burst")
    )


def _with_balanced_flag(spans: DataFrame) -> DataFrame:
    return spans.drop("open_until").withColumn("balanced", F.col("total_amount") == 0)


UNBALANCED_JOURNALS = MergedTable(
    "unbalanced_journals", [ENTRY], _latest_totals, live="total_amount != 0"
)
DAILY_FINDINGS = MergedTable("daily_findings", _FEED_AND_DAY, _sum_findings)
BURSTS = MergedTable(
    "bursts", [ENTRY], _merge_overlapping_spans, view=_with_balanced_flag
)


def start_balance_monitor(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of unbalanced journals, removing a journal once late lines balance it.

    The state store holds totals for all journals; the table holds only the unbalanced ones.
    """
    totals = (
        drop_empty_rows(lines)
        .groupBy(ENTRY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(money_or_zero(AMOUNT)).cast("double").alias("total_amount"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )

    def apply_batch(updated_totals: DataFrame, store: TableStore) -> None:
        store.merge(UNBALANCED_JOURNALS, updated_totals)

    return start_merging(totals, output_dir, apply_batch, interval)


def start_daily_findings(
    lines: DataFrame, extracts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count empty rows and missing critical values per feed and export date.

    Lines with no match in ``extracts`` are counted under a null feed.
    """

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        # Aggregate before the join, so even a very large extract contributes one row per day.
        extract_counts = (
            flag_empty_rows(batch_df)
            .groupBy(
                "extract_id", F.col("exported_at").cast("date").alias("export_day")
            )
            .agg(*finding_counts())
            .join(extracts.select("extract_id", "feed"), "extract_id", "left")
        )
        store.merge(DAILY_FINDINGS, extract_counts)

    return start_merging(lines, output_dir, apply_batch, interval)


def start_burst_monitor(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    gap_minutes: int = 60,
) -> StreamingQuery:
    """Sessionise each journal's lines into bursts by inactivity gap and check each one's balance.

    Spark's session windows require a watermark, which would drop late lines. Bursts are persisted
    instead, so an arbitrarily late line can extend one or merge two.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    time_bucket = F.floor(
        (F.col("exported_at") - epoch).cast("bigint") / (60 * gap_minutes)
    )

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        # The bucket width equals the gap, so lines in one bucket always belong to the same burst.
        spans = batch_df.groupBy(ENTRY, time_bucket.alias("slot")).agg(
            F.min("exported_at").alias("first_at"),
            F.max("exported_at").alias("last_at"),
            F.count("*").alias("line_count"),
            F.sum("amount").alias("total_amount"),
            (F.max("exported_at") + gap).alias("open_until"),
        )
        store.merge(BURSTS, spans)

    amounts = lines.filter(F.col(ENTRY).isNotNull()).select(
        ENTRY, "exported_at", money_or_zero(AMOUNT).alias("amount")
    )
    return start_merging(amounts, output_dir, apply_batch, interval)
