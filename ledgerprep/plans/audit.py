"""Jobs that write an audit trail of quarantined lines and repaired values."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerprep.operators.checks import with_hold_reasons
from ledgerprep.operators.empty_rows import drop_empty_rows, row_count_aggregates
from ledgerprep.operators.repair import repair_log, repair_missing
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.session import run_concurrently
from ledgerprep.sources.outputs import write_table


def quarantine(lines: DataFrame, output_dir: str) -> JobResult:
    """Split the journal into accepted and quarantined lines, and return the latter.

    Both are written in one pass, as ``lines/verdict=accepted`` and ``lines/verdict=held``. The job
    fails if the accepted, held and empty row counts do not reconcile with the input.
    """
    is_held = F.array_size("reasons") > 0
    verdict_counts = Observation()
    classified = (
        with_hold_reasons(drop_empty_rows(lines))
        .observe(
            verdict_counts,
            F.count_if(~is_held).alias("accepted"),
            F.count_if(is_held).alias("held"),
        )
        .withColumn("verdict", F.when(is_held, "held").otherwise("accepted"))
    )
    stored, input_counts = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            classified, f"{output_dir}/lines", partition_by=["verdict"]
        ),
        lambda: lines.agg(*row_count_aggregates(lines)).first(),
    )
    counts = {
        **verdict_counts.get,
        "empty": input_counts.rows_in - input_counts.rows_out,
    }
    if sum(counts.values()) != input_counts.rows_in:
        raise RuntimeError(
            f"read {input_counts.rows_in} rows but accounted for {counts}"
        )
    quarantined = stored.filter(F.col("verdict") == "held").drop("verdict")
    return finalise_job(
        quarantined, output_dir, {"rows_in": input_counts.rows_in, **counts}
    )


def repair_with_log(lines: DataFrame, output_dir: str) -> JobResult:
    """Write the repaired ``journal`` and its ``repair_log``, and return the log."""
    _, log = run_concurrently(
        lines.sparkSession,
        lambda: write_table(repair_missing(lines), f"{output_dir}/journal"),
        lambda: write_table(repair_log(lines), f"{output_dir}/repair_log"),
    )
    return finalise_job(log, output_dir)
