"""Readers for CSV files with a common header and for extracts with per-file headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerprep.sources.tables import stream_reader


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files with a header row. All columns are strings, and empty values are null.

    ``options`` are passed to Spark's CSV reader. Reading fails unless all files have the same
    header. For files with different headers, see :func:`read_extract_files`.
    """

    def read(schema: StructType | None = None, **overrides) -> DataFrame:
        return spark.read.options(**{"header": True, **options, **overrides}).csv(
            path, schema
        )

    df = read()
    if not _has_numbered_names(df.columns):
        return read(df.schema, enforceSchema=False)
    # Spark would validate each header against its auto-generated names, so compare headers here.
    headers = (
        read(df.schema, header=False)
        .select(F.struct("*").alias("fields"), file_position().alias("at"))
        .groupBy("at.file_path")
        .agg(F.min_by("fields", "at").alias("header"))
    )
    if headers.select("header").distinct().count() > 1:
        raise ValueError(f"the files in {path} differ in their header")
    return df


def file_position() -> Column:
    """Return a sort key of file path and position within the file. Use directly after a read."""
    block_columns = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return F.struct(*block_columns, F.monotonically_increasing_id())


def _has_numbered_names(names: Sequence[str]) -> bool:
    """Check whether Spark may have appended a column index to an empty or duplicate name."""
    prefixes = [
        n.lower().removesuffix(str(i))
        for i, n in enumerate(names)
        if n.endswith(str(i))
    ]
    return "_c" in prefixes or len(set(prefixes)) < len(prefixes)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("extract_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a 1-based ``line_no`` within its file. Use directly after a read.

    Spark splits a large file into blocks. Lines are numbered within their block and offset by
    the line count of the preceding blocks, so no file has to be processed by a single task.
    """
    keys = ["extract_id", "block_start"]
    indexed = lines.withColumn("position", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("extract_id").orderBy("block_start")
    offsets = (
        indexed.groupBy(*keys)
        .agg(F.max("position").alias("last"), F.count("*").alias("lines"))
        .select(
            *keys,
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    line_no = F.col("position") + F.col("shift")
    return indexed.join(offsets, keys).select(
        "extract_id", line_no.alias("line_no"), "line_text"
    )


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``extract_id`` (the file's path), ``line_no`` and ``line_text``."""
    return number_lines(_with_file_metadata(spark.read.text(path)))


def stream_extract_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of incoming files. Pass each micro-batch to :func:`number_lines`."""
    return _with_file_metadata(stream_reader(spark, files_per_batch).text(path))
