"""Shared storage for intermediate tables, accessible to all executors and safe from their loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerprep.session import temporary_settings
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.outputs import write_table

_CHECKPOINT_DIR = "spark.checkpoint.dir"
# A task sorts by the partition columns unless its open-writer limit exceeds its output partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Paths of the work tables created by :func:`materialise` in this process.
_work_tables: list[str] = []
# The list that tracks new work tables. Each :func:`scratch_tables` block uses its own.
_work_table_scope: ContextVar[list[str]] = ContextVar("owner", default=_work_tables)


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerprep-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/ledgerprep/{app_id}/{purpose}-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage to compute it once and truncate its lineage.

    The written table survives executor loss and gives the planner accurate size statistics.
    """
    return _write_work_table(df, _work_table_scope.get())


def materialise_observed(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialise` a DataFrame and collect aggregate metrics in the same job."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialise(df.observe(observation, *metrics)), observation.get


def materialise_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """:func:`materialise` the rows matching ``condition`` and the remaining rows in one job.

    They are written to separate partitions, so reading one does not scan the other.
    """
    path = new_work_path(df.sparkSession, "work")
    tagged_df = df.withColumn("_side", F.when(condition, 0).otherwise(1))
    with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        stored_df = write_table(tagged_df, path, partition_by=["_side"])
    _work_table_scope.get().append(path)
    return stored_df.filter("_side = 0").drop("_side"), stored_df.filter(
        "_side = 1"
    ).drop("_side")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialised inside a ``with`` block when it exits.

    Yields a function that materialises a result in the enclosing scope, so it outlives the block.
    """
    outer_paths = _work_table_scope.get()
    scratch_paths = []
    token = _work_table_scope.set(scratch_paths)
    try:
        yield lambda df: _write_work_table(df, outer_paths)
    finally:
        _work_table_scope.reset(token)
        _remove_tables(spark, scratch_paths)


def discard_work_tables(spark: SparkSession) -> None:
    """Delete only the work tables materialised by this process.

    Results that have not been written yet may depend on them, so call this at the end of a run.
    """
    _remove_tables(spark, _work_tables)


def _write_work_table(df: DataFrame, made: list[str]) -> DataFrame:
    path = new_work_path(df.sparkSession, "work")
    stored_df = write_table(df, path)
    made.append(path)
    return stored_df


def _remove_tables(spark: SparkSession, made: list[str]) -> None:
    while made:
        HadoopFolder(spark, made.pop()).remove()
