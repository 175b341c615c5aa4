"""Writers for tables and JSON records.

Writers fail if the path already exists, so no job overwrites earlier output. Each returns a
DataFrame backed by the written files, so downstream steps do not recompute the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import as_column, quoted
from ledgerprep.schema import canonical_name

_KEEP_NULLS = {"ignoreNullFields": "false"}
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_records(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as JSON Lines, with ISO dates and explicit nulls.

    ``compression`` is a codec supported by Spark's JSON writer, such as ``gzip``.
    """
    df.write.options(**_KEEP_NULLS, **_FAST_GZIP).json(path, compression=compression)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def to_json_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and a JSON ``record`` of the rest, keyed by canonical name."""
    fields = (
        as_column(c).alias(canonical_name(c)) for c in df.columns if c not in keep
    )
    return df.select(
        *map(quoted, keep), F.to_json(F.struct(*fields), _KEEP_NULLS).alias("record")
    )
