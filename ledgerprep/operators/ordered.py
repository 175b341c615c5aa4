"""Running totals, ranks and previous or next values in groups too large for one task.

A plain window sends a whole group to one task. Here skewed groups are first range-partitioned into
chunks of equal size. Windows run within a chunk, and the contribution of the group's other chunks
is joined in from one summary row per chunk.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerprep.operators.skew import lookup_join, default_partition_count
from ledgerprep.sources.workspace import materialise

# Groups of up to this many rows are never worth splitting.
MAX_WHOLE_GROUP_ROWS = 20_000

CHUNK_COL = "_piece"
_IS_SPLIT_COL = "_is_cut"
_CHUNK_ASSIGNMENT_COL = "_placed"


@dataclass(frozen=True)
class Scan:
    """A window computation over an ordered group. Build one with the functions below."""

    kind: Literal["running_sum", "group_sum", "previous", "following"]
    value: Column

    @property
    def adds(self) -> bool:
        return self.kind in ("running_sum", "group_sum")


def running_sum(value: Column) -> Scan:
    """Build a scan that sums a non-null value up to and including each row."""
    return Scan("running_sum", value)


def group_sum(value: Column) -> Scan:
    """Build a scan that sums a non-null value over the row's whole group."""
    return Scan("group_sum", value)


def previous(value: Column) -> Scan:
    """Build a scan that finds the nearest non-null value before each row."""
    return Scan("previous", value)


def following(value: Column) -> Scan:
    """Build a scan that finds the nearest non-null value after each row."""
    return Scan("following", value)


def _scan_aggregate(scan: Scan, value: Column) -> Column:
    return F.sum(value) if scan.adds else F.last(value, ignorenulls=True)


def _running_window(
    end: int, scan: Scan, keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    direction = F.desc if scan.kind == "following" else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, end)


def _repartition_by_chunk(df: DataFrame) -> DataFrame:
    """Give each chunk its own partition; hash partitioning would put several in some tasks."""
    if _CHUNK_ASSIGNMENT_COL in df.columns:
        return df
    return df.repartitionById(default_partition_count(df), CHUNK_COL).withColumn(
        _CHUNK_ASSIGNMENT_COL, F.lit(True)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by one or more ``keys`` and sorted by ``order``, which is unique in a group.

    Null is a valid key and sorts first.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Split any skewed groups into chunks for :meth:`scan`. Triggers Spark jobs.

        The number of groups split is capped at the partition count, largest first. No remaining
        group can then hold more rows than an average partition.
        """
        rows = materialise(df)
        num_partitions = default_partition_count(df)
        group_sizes = rows.groupBy(*self.keys).agg(F.count("*").alias("_size"))
        skewed_groups = group_sizes.filter(F.col("_size") > MAX_WHOLE_GROUP_ROWS)
        largest_groups = (
            skewed_groups.orderBy(F.desc("_size")).limit(num_partitions).toArrow()
        )
        if largest_groups.num_rows == 0:
            return rows
        groups_to_split = df.sparkSession.createDataFrame(
            largest_groups, skewed_groups.schema
        )
        joined = lookup_join(rows, F.broadcast(groups_to_split), self.keys)
        skewed_rows = joined.filter("_size IS NOT NULL")
        other_rows = joined.filter("_size IS NULL")

        # Spark samples the range boundaries, so materialise to keep chunk ids stable on reuse.
        partitioned = skewed_rows.repartitionByRange(
            num_partitions, *self.keys, *self.order
        )
        split_rows = materialise(
            partitioned.withColumn(CHUNK_COL, F.spark_partition_id())
        )
        unsplit_rows = other_rows.withColumn(
            CHUNK_COL, F.pmod(F.hash(*self.keys), num_partitions)
        )
        return (
            split_rows.withColumn(_IS_SPLIT_COL, F.lit(True))
            .unionByName(unsplit_rows.withColumn(_IS_SPLIT_COL, F.lit(False)))
            .drop("_size")
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to split rows, which may have been filtered or scanned since."""
        if CHUNK_COL not in rows.columns:
            return rows.withColumns(
                {name: self._within(self.keys, s) for name, s in scans.items()}
            )

        chunk_keys = [*self.keys, _IS_SPLIT_COL, CHUNK_COL]
        # The broadcast is bounded: one row per chunk of a split group, so at most two per task.
        carry_over = F.broadcast(self._carried(rows.filter(_IS_SPLIT_COL), scans))

        def apply_carry_over(name: str, scan: Scan) -> Column:
            partial = self._within(chunk_keys, scan)
            return (
                partial + F.coalesce(name, F.lit(0))
                if scan.adds
                else F.coalesce(partial, name)
            )

        joined = lookup_join(_repartition_by_chunk(rows), carry_over, chunk_keys)
        return joined.withColumns(
            {name: apply_carry_over(name, s) for name, s in scans.items()}
        )

    def _within(self, partition_cols: Sequence[str], scan: Scan) -> Column:
        """Express a scan as a plain window function."""
        frame_ends = {
            "running_sum": Window.currentRow,
            "group_sum": Window.unboundedFollowing,
        }
        window = _running_window(
            frame_ends.get(scan.kind, -1), scan, partition_cols, self.order
        )
        return _scan_aggregate(scan, scan.value).over(window)

    def _carried(self, split_rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each chunk's carry-over from the other chunks of its group."""

        def aggregate_chunk(scan: Scan) -> Column:
            if scan.adds:
                return F.sum(scan.value)
            boundary_agg = F.min_by if scan.kind == "following" else F.max_by
            return boundary_agg(
                scan.value, F.when(scan.value.isNotNull(), F.struct(*self.order))
            )

        def compute_carry_over(scan: Scan, partial: Column) -> Column:
            if scan.kind == "group_sum":
                return F.sum(partial).over(Window.partitionBy(*self.keys)) - partial
            return _scan_aggregate(scan, partial).over(
                _running_window(-1, scan, self.keys, [CHUNK_COL])
            )

        return (
            split_rows.groupBy(*self.keys, _IS_SPLIT_COL, CHUNK_COL)
            .agg(*(aggregate_chunk(s).alias(name) for name, s in scans.items()))
            .withColumns(
                {name: compute_carry_over(s, F.col(name)) for name, s in scans.items()}
            )
        )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    id_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Rank the rows of each group by a non-null ``order_by``, ascending; ties share a rank.

    ``id_cols`` uniquely identify a row in its group, so even a long run of ties can be split.
    """
    groups = OrderedGroups(keys, ["_by", *id_cols])
    numbered = groups.scan(
        groups.split(df.withColumn("_by", order_by)),
        _place=running_sum(F.lit(1)),
        _by_before=previous(F.col("_by")),
    )
    tie_start_rank = F.when(
        ~F.col("_by").eqNullSafe(F.col("_by_before")), F.col("_place")
    )
    ranked = groups.scan(numbered, _tie_place=previous(tie_start_rank))
    return ranked.select(
        *df.columns, F.coalesce(tie_start_rank, "_tie_place").alias(name)
    )
