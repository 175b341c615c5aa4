"""Job that replays a request log against any keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.operators import request_log
from ledgerprep.operators.keyed_table import TableSpec
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.session import run_concurrently
from ledgerprep.sources.outputs import write_table


def process_requests(
    table: DataFrame | None,
    requests: DataFrame,
    spec: TableSpec,
    output_dir: str,
    validation_error: Column | None = None,
) -> JobResult:
    """Write the final ``table``, ``outcomes`` and ``invalid_requests``, and return the outcomes.

    If no table is given, the replay starts from an empty one. A request is ``invalid`` if any key
    column is null, if it would write a null, or if ``validation_error`` is non-null.
    """
    is_write = F.col("verb").isin("POST", "PUT", "UPSERT")
    reason = F.coalesce(
        *(F.when(F.isnull(key), f"{key} is null") for key in spec.keys),
        *(
            F.when(is_write & F.isnull(value), f"{value} is null")
            for value in spec.values
        ),
        F.lit(validation_error),
    )
    invalid = (
        requests.filter(reason.isNotNull()).withColumn("reason", reason).distinct()
    )
    initial_table = requests.limit(0) if table is None else table
    replayed = request_log.replay_log(
        initial_table, requests.filter(reason.isNull()), spec
    )
    outcomes = request_log.outcomes(replayed, spec).unionByName(
        invalid.select(spec.request_id, *spec.keys, F.lit("invalid").alias("status")),
        allowMissingColumns=True,
    )
    stored_outcomes, _ = run_concurrently(
        requests.sparkSession,
        lambda: write_table(outcomes, f"{output_dir}/outcomes"),
        lambda: write_table(
            request_log.final_table(replayed, spec), f"{output_dir}/table"
        ),
    )
    return finalise_job(
        stored_outcomes, output_dir, reports={"invalid_requests": invalid}
    )


def apply_requests(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    table_path: str | None = None,
    request_id: str = "request_id",
    requested_at: str = "requested_at",
) -> JobResult:
    """Apply a Parquet log of GET, POST, PUT, UPSERT and DELETE requests to a Parquet table."""
    table = spark.read.parquet(table_path) if table_path else None
    spec = TableSpec(keys, values, request_id, requested_at, upserts=True)
    return process_requests(table, spark.read.parquet(input_path), spec, output_dir)
