"""Jobs that read a journal from CSV, clean it, and write it to ``<output_dir>/records`` as JSON.

``csv_options`` are passed to Spark's CSV reader. Columns may be referenced by canonical or field
name; the output uses canonical names. Row and null counts are observed while writing the records,
and currencies while writing the balances, so no job reads its input more than twice.

Every record repeats the column names, which makes uncompressed JSON several times the size of its
CSV. ``compression`` therefore defaults to ``auto``: gzip for inputs over 64 MiB, otherwise none.
It may also be ``none``, ``gzip`` or any other codec supported by Spark's JSON writer.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.columns import quoted, with_canonical_names, with_field_names
from ledgerprep.functions.dates import DEFAULT_DATE
from ledgerprep.functions.numbers import strip_float_suffix
from ledgerprep.operators import checks, empty_rows, formatting
from ledgerprep.operators.balances import unbalanced_journals
from ledgerprep.operators.currencies import (
    single_currency_subquery,
    single_currency_agg,
)
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.headers import conform_columns
from ledgerprep.operators.profiles import first_rows
from ledgerprep.operators.repair import repair_missing
from ledgerprep.operators.vocabulary import DEFAULT_THRESHOLD
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.schema import AMOUNT, CURRENCY, ENTRY, LINE_NUMBER, field_name
from ledgerprep.sources.csv_files import file_position, read_csv
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.outputs import write_json_records

CsvOptions = Mapping[str, Any] | None

_MAX_PLAIN_INPUT_BYTES = 64 * 2**20


def _read_journal(
    spark: SparkSession, input_path: str, csv_options: CsvOptions
) -> DataFrame:
    return with_field_names(read_csv(spark, input_path, **(csv_options or {})))


def _choose_codec(spark: SparkSession, input_path: str, compression: str) -> str | None:
    if compression != "auto":
        return compression
    cumulative_sizes = accumulate(HadoopFolder(spark, input_path).matching_sizes())
    return (
        "gzip"
        if any(size > _MAX_PLAIN_INPUT_BYTES for size in cumulative_sizes)
        else None
    )


def _export(lines: DataFrame, output_dir: str, codec: str | None = None) -> DataFrame:
    records = write_json_records(
        with_canonical_names(lines), f"{output_dir}/records", codec
    )
    return records.toDF(*lines.columns)


def _check_balances(
    lines: DataFrame, output_dir: str
) -> tuple[dict[str, DataFrame], Column]:
    """Write the unbalanced journals and, in the same pass, check if all lines share a currency."""
    # Append an all-null row, which does not affect totals. It supplies any missing columns and
    # keeps the input non-empty, since Spark would drop the observation on an empty input.
    columns = ENTRY, AMOUNT, CURRENCY
    null_exprs = (f"string(NULL) AS {column}" for column in columns)
    projected = lines.select(
        [column for column in columns if column in lines.columns]
    ).unionByName(
        lines.sparkSession.range(1, numPartitions=1).selectExpr(*null_exprs),
        allowMissingColumns=True,
    )
    if not {ENTRY, AMOUNT} <= set(lines.columns):
        return {}, single_currency_subquery(projected)
    observation = Observation()
    name = "unbalanced_journals"
    unbalanced = unbalanced_journals(
        projected.observe(observation, single_currency_agg().alias("code"))
    )
    return {name: write_json_records(unbalanced, f"{output_dir}/{name}")}, F.lit(
        observation.get["code"]
    )


def _build_null_reports(
    spark: SparkSession, nulls: Observation
) -> dict[str, DataFrame]:
    """Build reports from the observed null counts of a repaired journal."""
    counts = spark.range(1, numPartitions=1).selectExpr(
        *(f"{count}L AS {quoted(column)}" for column, count in nulls.get.items())
    )
    return {
        "required_fields": checks.required_findings(counts),
        "nulls_left": checks.null_findings(counts),
    }


def preview(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    n: int = 5,
    csv_options: CsvOptions = None,
) -> JobResult:
    """Write the first ``n`` lines unchanged."""
    first_lines = first_rows(
        _read_journal(spark, input_path, csv_options), n, file_position()
    )
    return finalise_job(_export(first_lines, output_dir), output_dir)


def format_dates(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    fuzzy: bool = True,
    default_date: date = DEFAULT_DATE,
    csv_options: CsvOptions = None,
    compression: str = "auto",
) -> JobResult:
    """Convert period, effective date and entry date from mixed formats to ISO dates."""
    parsed = parse_journal_dates(
        _read_journal(spark, input_path, csv_options), fuzzy, default_date
    )
    return finalise_job(
        _export(parsed, output_dir, _choose_codec(spark, input_path, compression)),
        output_dir,
    )


def format_numbers(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    float_columns: Iterable[str] = (),
    integer_columns: Iterable[str] = (),
    decimals: int = 2,
    separators: bool = True,
    padding: int = 0,
    csv_options: CsvOptions = None,
    compression: str = "auto",
) -> JobResult:
    """Write the listed columns in a uniform number format. If none are listed, nothing changes."""
    formatted = formatting.format_numbers(
        _read_journal(spark, input_path, csv_options),
        map(field_name, float_columns),
        map(field_name, integer_columns),
        decimals,
        separators,
        padding,
    )
    records = _export(
        formatted, output_dir, _choose_codec(spark, input_path, compression)
    )
    return finalise_job(records, output_dir)


def handle_empty_rows(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    mode: str = "auto",
    required: Iterable[str] = (),
    csv_options: CsvOptions = None,
    compression: str = "auto",
) -> JobResult:
    """Drop or flag empty rows, or drop rows that are missing a required value."""
    lines = _read_journal(spark, input_path, csv_options)
    row_counts = Observation()
    required = [field_name(column) for column in required]
    observed = lines.observe(
        row_counts, *empty_rows.row_count_aggregates(lines, mode, required)
    )
    cleaned = empty_rows.handle_empty_rows(observed, mode, required)
    records = _export(
        cleaned, output_dir, _choose_codec(spark, input_path, compression)
    )
    return finalise_job(records, output_dir, row_counts.get)


def handle_missing(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    csv_options: CsvOptions = None,
    compression: str = "auto",
) -> JobResult:
    """Repair missing values, and report remaining nulls and unbalanced journals."""
    lines = _read_journal(spark, input_path, csv_options)
    null_counts = Observation()
    if AMOUNT in lines.columns:
        lines = lines.withColumn(AMOUNT, strip_float_suffix(AMOUNT))
    balances, currency = _check_balances(lines, output_dir)
    repaired = repair_missing(lines, currency).observe(
        null_counts, *checks.null_counts(lines.columns)
    )
    records = _export(
        repaired, output_dir, _choose_codec(spark, input_path, compression)
    )
    return finalise_job(
        records,
        output_dir,
        reports=_build_null_reports(spark, null_counts),
        stored=balances,
    )


def normalise(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    fuzzy: bool = True,
    default_date: date = DEFAULT_DATE,
    decimals: int = 2,
    separators: bool = True,
    padding: int = 5,
    csv_options: CsvOptions = None,
    compression: str = "auto",
) -> JobResult:
    """Match headers, drop empty rows, parse dates, repair, validate and format in one job.

    The order matters: the repair step would fill empty rows, only reads ISO dates, and would turn
    an amount that already has separators into zero.
    """
    raw = read_csv(spark, input_path, **(csv_options or {}))
    lines = with_field_names(conform_columns(raw, threshold=threshold))
    balances, currency = _check_balances(empty_rows.drop_empty_rows(lines), output_dir)

    row_counts = Observation()
    null_counts = Observation()
    repaired = (
        lines.observe(row_counts, *empty_rows.row_count_aggregates(lines))
        .transform(empty_rows.drop_empty_rows)
        .transform(parse_journal_dates, fuzzy, default_date)
        .transform(repair_missing, currency, float_suffix=False)
        .observe(null_counts, *checks.null_counts(lines.columns))
    )
    formatted = formatting.format_numbers(
        repaired, [AMOUNT], [LINE_NUMBER], decimals, separators, padding
    )
    records = _export(
        formatted, output_dir, _choose_codec(spark, input_path, compression)
    )
    return finalise_job(
        records,
        output_dir,
        row_counts.get,
        _build_null_reports(spark, null_counts),
        balances,
    )
