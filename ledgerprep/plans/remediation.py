"""Job that remediates a journal's data quality issues, writes a ledger and reports open issues."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerprep.operators import remediation
from ledgerprep.operators.date_quality import PLACEHOLDER_DATE
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.empty_rows import drop_empty_rows, row_count_aggregates
from ledgerprep.operators.repair import fill_unknown
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.session import run_concurrently
from ledgerprep.sources.outputs import write_table
from ledgerprep.sources.tables import load_repartitioned, load_table
from ledgerprep.sources.workspace import materialise, materialise_split, scratch_tables


def remediate(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    dummy_date: date = PLACEHOLDER_DATE,
) -> JobResult:
    """Drop superseded lines, fill years, dates and currencies, recover amounts and revalidate.

    The input folder contains ``journal_lines``, ``extracts`` and ``business_units``. The job
    writes the ``ledger``, ``superseded`` and ``to_investigate`` tables, and returns the ledger. It
    fails if the kept, superseded and empty row counts do not reconcile with the input.
    """
    lines = load_repartitioned(spark, input_path, "journal_lines")
    extracts, units = (
        load_table(spark, input_path, n) for n in ("extracts", "business_units")
    )
    input_obs, empty_rows_obs, ledger_obs, superseded_obs = (
        Observation() for _ in range(4)
    )
    with scratch_tables(spark):
        current, superseded = _split_current_and_superseded(
            _observe_count(lines, input_obs, "rows_in")
            .transform(remediation.with_successors, source=lines)
            # Empty rows have no key, so they can be dropped after the successor lookup, which
            # then does not have to read every column.
            .observe(empty_rows_obs, *row_count_aggregates(lines))
            .transform(drop_empty_rows)
        )
        subtotals = materialise(remediation.journal_subtotals(current))
        remediated = (
            remediation.with_balance_check(current, subtotals)
            .transform(remediation.fill_currency_from_context, units, subtotals)
            .transform(
                remediation.fill_calendar, extracts, units, dummy_date, subtotals
            )
            .transform(_observe_count, ledger_obs, "kept")
        )
        superseded = _observe_count(superseded, superseded_obs, "superseded")
        ledger, _ = run_concurrently(
            spark,
            lambda: write_table(remediated, f"{output_dir}/ledger"),
            lambda: write_table(superseded, f"{output_dir}/superseded"),
        )
    empty_count = empty_rows_obs.get["rows_in"] - empty_rows_obs.get["rows_out"]
    counts = {**ledger_obs.get, **superseded_obs.get, "empty": empty_count}
    rows_in = _check_total(counts, lines, input_obs)
    with_issues = ledger.withColumn("issues", remediation.open_issues())
    write_table(
        with_issues.filter(F.array_size("issues") > 0), f"{output_dir}/to_investigate"
    )
    return finalise_job(ledger, output_dir, {"rows_in": rows_in, **counts})


def _observe_count(rows: DataFrame, observation: Observation, name: str) -> DataFrame:
    return rows.observe(observation, F.count("*").alias(name))


def _split_current_and_superseded(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialise the parsed current lines and the raw superseded lines in one pass."""
    is_current = F.isnull("superseded_by")
    current_cols = [
        F.when(is_current, F.col(name)).alias(name) for name in versions.columns
    ]
    combined = versions.select(
        *current_cols, F.when(~is_current, F.struct("*")).alias("as_sent")
    )
    parsed = remediation.recover_amounts(parse_journal_dates(fill_unknown(combined)))
    current, superseded = materialise_split(
        parsed.drop("superseded_by"), F.isnull("as_sent")
    )
    return current.drop("as_sent"), superseded.select("as_sent.*")


def _check_total(
    counts: Mapping[str, int], lines: DataFrame, input_obs: Observation
) -> int:
    """Return the input row count, raising an error if ``counts`` do not sum to it."""
    total = sum(counts.values())
    # Upstream of a shuffle, an observation double-counts retried tasks and is skipped for an
    # empty input. The rows are only recounted in those cases.
    rows_in = total if total and total == input_obs.get["rows_in"] else lines.count()
    if total != rows_in:
        raise RuntimeError(f"read {rows_in} rows but accounted for {counts}")
    return rows_in
