"""Start streaming queries that can stop at any point and resume without data loss or duplicates.

Each job stores its checkpoint and tables in one output directory. Without a trigger interval it
processes the available data and stops; with one, such as ``"5 minutes"``, it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerprep.session import temporary_settings
from ledgerprep.sources.store import MergedTable, TableStore
from ledgerprep.sources.workspace import scratch_tables

# Rows may arrive months late, so state never expires and is kept off-heap in RocksDB. These are
# defaults; values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM = "stream"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    with temporary_settings(spark, settings):
        return writer.start()


def start_appending(
    stream_df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table that :func:`read_appended` reads."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/rows"
    )
    return _start_query(stream_df.sparkSession, writer, output_dir, interval)


def start_merging(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, TableStore], None],
    interval: str | None,
) -> StreamingQuery:
    """Apply each micro-batch exactly once to the tables that :func:`read_merged` reads.

    Work tables are deleted after each batch so they do not accumulate while the stream runs.
    """
    store = TableStore(stream_df.sparkSession, output_dir)

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(_STREAM, batch_id):
            # The batch is already committed, but must still be consumed to advance the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_tables(store.spark), store.batch(_STREAM, batch_id):
            apply_batch(batch_df, store)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(apply_batch_once)
    return _start_query(stream_df.sparkSession, writer, output_dir, interval)


def read_appended(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed by a :func:`start_appending` job."""
    return spark.read.parquet(f"{output_dir}/rows")


def read_merged(
    spark: SparkSession, output_dir: str, table: str | MergedTable
) -> DataFrame:
    """Read a table written by a :func:`start_merging` job, as of its last committed batch."""
    return TableStore(spark, output_dir).read(table)
