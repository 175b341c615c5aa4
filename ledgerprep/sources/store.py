"""Parquet tables for incremental jobs, with exactly-once batch commits.

A batch writes new folders and then publishes one small commit file, which lists the folders that
make up each table and the batches applied so far. A run that stops before committing has no visible
effect, and files are never modified or deleted. A store supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerprep.operators.skew import lookup_join
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.outputs import write_table

SMALL_FILE_BYTES = 2**22
MAX_SMALL_FILES = 100
# Up to this changes-to-table size ratio, only changed keys are merged; other rows are just scanned.
_FEW_CHANGES = 0.2


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table, which accepts changes without being read or rewritten.

    ``fold`` reduces rows with the same ``keys`` and must be commutative and associative. Merged
    rows that fail the ``live`` predicate are dropped, and ``view`` transforms the rest for readers.
    ``carried`` lists pass-through columns that none of these three need, so they can be pruned.
    """

    name: str
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    live: str = "true"
    view: Callable[[DataFrame], DataFrame] | None = None
    carried: Sequence[str] = ()

    @property
    def changes(self) -> str:
        """The name of the table that holds pending changes."""
        return f"{self.name}_changes"


class TableStore:
    """The tables under a root folder, as of the last committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = HadoopFolder(spark, f"{root}/commits")
        self._state = {"version": 0, "applied": {}, "schemas": {}, "folders": {}}
        if commits := self._commits.file_sizes():
            self._state = json.loads(self._commits.read_text(max(commits)))

    @property
    def version(self) -> int:
        """The number of committed batches."""
        return self._state["version"]

    def has_table(self, table: str) -> bool:
        """Check whether any batch has written this table."""
        return table in self._state["schemas"]

    def has_batch(self, name: str, batch_id: int = 0) -> bool:
        """Check whether a batch has been applied. A stream uses increasing IDs under one name."""
        return self._state["applied"].get(name, -1) >= batch_id

    def read(self, table: str | MergedTable, columns: Sequence[str] = ()) -> DataFrame:
        """Read the given ``columns`` of a table, or all columns by default.

        For a merged table, pass the required columns here. Spark cannot push a later ``select``
        down through a ``fold`` that picks whole rows, and would shuffle every column.
        """
        if isinstance(table, MergedTable):
            to_drop = (
                [name for name in table.carried if name not in columns]
                if columns
                else []
            )
            df = self._folded(table, to_drop)
            df = table.view(df) if table.view else df
        elif self.has_table(table):
            df = self._read_folders(table, self._state["folders"][table])
        else:
            raise LookupError(
                f"no batch has written the table {table!r} in {self.root} yet"
            )
        return df.select(*columns) if columns else df

    @contextmanager
    def batch(self, name: str, batch_id: int = 0) -> Iterator[None]:
        """Commit all writes in a ``with`` block atomically, or roll back if the block fails."""
        previous_state = deepcopy(self._state)
        try:
            for table in self._state["folders"]:
                self._combine_small_files(table)
            yield
            self._state["applied"][name] = batch_id
            self._commit()
        except BaseException:
            self._state = previous_state
            raise

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return a DataFrame backed by the written files."""
        folder = f"{table}/{uuid4().hex}"
        written = write_table(rows, f"{self.root}/{folder}")
        self._state["schemas"][table] = rows.schema.jsonValue()
        usage = HadoopFolder(self.spark, f"{self.root}/{folder}").usage()
        self._state["folders"].setdefault(table, {})[folder] = usage
        return written

    def merge(self, table: MergedTable, changes: DataFrame) -> None:
        """Write changes alongside the base table, to be merged on read.

        The base table is compacted only once pending changes exceed twice its size, so the
        amortised cost of a batch is proportional to the batch size.
        """
        if not self.has_table(table.name):
            self.append(table.name, table.fold(changes).filter(table.live))
            return
        if self._bytes(table.changes) > 2 * self._bytes(table.name):
            merged = self._folded(table)
            self._state["folders"] |= {table.name: {}, table.changes: {}}
            self.append(table.name, merged)
        self.append(table.changes, table.fold(changes))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by aborted runs or compaction, deletable when the store is idle."""
        return [
            f"{self.root}/{table}/{name}"
            for table, active_folders in self._state["folders"].items()
            for name in HadoopFolder(self.spark, f"{self.root}/{table}").file_sizes()
            if f"{table}/{name}" not in active_folders
        ]

    def _folded(
        self, table: MergedTable, drop_columns: Sequence[str] = ()
    ) -> DataFrame:
        base = self.read(table.name).drop(*drop_columns)
        if not self._bytes(table.changes):
            return base
        changes = self.read(table.changes).drop(*drop_columns)
        if self._bytes(table.changes) > _FEW_CHANGES * self._bytes(table.name):
            return table.fold(base.unionByName(changes)).filter(table.live)
        keys = changes.select(*table.keys).distinct()
        matched, unmatched = (
            lookup_join(base, keys, table.keys, how) for how in ("semi", "anti")
        )
        return unmatched.unionByName(
            table.fold(matched.unionByName(changes)).filter(table.live)
        )

    def _bytes(self, table: str) -> int:
        return sum(size for size, _ in self._state["folders"].get(table, {}).values())

    def _combine_small_files(self, table: str) -> None:
        """Compact small files so that many small batches do not slow down later reads."""
        folders = self._state["folders"][table]
        to_compact = {
            name: n
            for name, (size, n) in folders.items()
            if size < n * SMALL_FILE_BYTES
        }
        parallelism = self.spark.sparkContext.defaultParallelism
        if sum(to_compact.values()) > max(MAX_SMALL_FILES, 2 * parallelism):
            for name in to_compact:
                del folders[name]
            self.append(table, self._read_folders(table, to_compact).hint("rebalance"))

    def _read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schemas"][table])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}" for name in folders)
        )

    def _commit(self) -> None:
        self._state["version"] += 1
        self._commits.publish_text(
            f"{self._state['version']:012d}.json", json.dumps(self._state)
        )
