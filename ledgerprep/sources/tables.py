"""Ledger table readers. Each table is a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerprep.schema import CELLS

TABLE_SCHEMAS = {
    "journal_lines": "line_id bigint, extract_id bigint, exported_at timestamp_ntz, "
    + ", ".join(f"{column} string" for column in CELLS),
    "csv_lines": "extract_id bigint, line_no bigint, line_text string",
    "header_samples": "sample_id bigint, extract_id bigint, column_no int, header_text string, "
    "sample_values array<string>, confirmed_name string",
    "extracts": "extract_id bigint, feed string, file_name string, received_at timestamp_ntz",
    "header_aliases": "alias_no bigint, canonical_name string, candidate string",
    "business_units": "business_unit string, currency_code string, fiscal_start_month int",
    "gl_accounts": "account_number string, description string",
    "account_requests": "request_id bigint, requested_at timestamp_ntz, verb string, "
    "account_number string, description string",
    "report_figures": "figure_id bigint, amount double, item_count bigint",
}

_IDS_PER_RUN = 64
_BYTES_PER_BATCH = 2**38


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`load_table`, repartitioning if needed for CPU-heavy queries.

    A table with far fewer input splits than cores, such as a single row group, is repartitioned
    across all cores. A table with enough splits, which includes any large one, is not shuffled.
    """
    df = load_table(spark, data_dir, name)
    return _repartition_if_few_splits(df, df.rdd.getNumPartitions())


def _repartition_if_few_splits(df: DataFrame, num_splits: int) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * num_splits >= parallelism:
        return df
    # Keep adjacent rows in the same partition for better compression and partial aggregation.
    return df.repartition(parallelism, F.expr(f"{df.columns[0]} div {_IDS_PER_RUN}"))


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader with bounded micro-batches, so a restart repeats at most one batch."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def stream_table_from_path(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving under ``path`` using the named table's declared schema."""
    return (
        stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name]).parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in the data directory as a stream."""
    # The streaming file source only accepts a single file as a glob, so wrap the name in braces.
    return stream_table_from_path(spark, table_path(data_dir, f"{{{name}}}"), name)


def stream_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with :func:`stream_table`, repartitioning as in :func:`load_repartitioned`."""
    num_splits = load_table(spark, data_dir, name).rdd.getNumPartitions()
    return _repartition_if_few_splits(stream_table(spark, data_dir, name), num_splits)
