"""Skew-resistant joins for when one journal, account or extract holds much of the data."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.session import temporary_settings
from ledgerprep.sources.workspace import materialise, materialise_observed

# Maximum number of salted join keys per group.
NUM_SALTS = 1024
# Consecutive ids share a salt, so a typical journal's aggregates are still shuffled as one row.
IDS_PER_SALT = 2048
# Consecutive rows go to the same partition, since they compress and pre-aggregate well.
_IDS_PER_RUN = 2048

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024

# Narrow tables up to this row count are broadcast; larger ones are shuffled.
MAX_BROADCAST_ROWS = 500_000

# Narrow rows take about 20 times their shuffle size once they are sorted or hashed.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def default_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def partition_count_for(df: DataFrame, amount: int, per_task: int) -> int:
    """Return the partition count for ``amount`` units of work, with a minimum of one per core."""
    return max(-(-amount // per_task), df.sparkSession.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by key, before CPU-intensive work.

    Adaptive execution sizes partitions by bytes, and would run such work in too few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(default_partition_count(df), 2 * cores), *keys)


@contextmanager
def in_small_tasks(
    rows: DataFrame, row_id: str, rows_per_task: int
) -> Iterator[DataFrame]:
    """Repartition rows before a fan-out, so that task size stays bounded as the input grows.

    Spark sizes a scan by its stored bytes, and never raises the number of shuffle partitions. The
    rows are therefore counted and repartitioned by their numeric ``row_id``, and the session's
    shuffle settings are temporarily adjusted to match. Actions must run inside the ``with`` block.
    """
    row_count = rows.count()
    if row_count <= rows_per_task:
        yield rows
        return
    num_tasks = partition_count_for(rows, row_count, rows_per_task)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = str(max(num_tasks, default_partition_count(rows)))
    settings = dict.fromkeys(
        [initial_partitions_key, "spark.sql.shuffle.partitions"], partitions
    )
    with temporary_settings(rows.sparkSession, settings | _SMALL_PARTITION_SETTINGS):
        yield rows.repartition(num_tasks, F.expr(f"{row_id} div {_IDS_PER_RUN}"))


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within the broadcast limit."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def materialise_lookup_table(table: DataFrame) -> DataFrame:
    """Materialise and count a narrow table, so that joins to it shuffle only if it is large."""
    materialised, metrics = materialise_observed(table, rows=F.count("*"))
    return broadcast_if_small(materialised, metrics["rows"])


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per key, using null-safe equality.

    Spark broadcasts the table if its measured size is small, and otherwise splits skewed
    partitions across tasks. It can only do so when both join sides come directly from a shuffle,
    which an aggregate joined on its grouping keys does not. Null-safe keys hash differently from
    grouping keys, so they force the shuffle that skew handling needs.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    row_id: str,
    having: Column | None = None,
    onto: DataFrame | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, without shuffling a whole group to one task.

    Rows are salted by their numeric ``row_id``. The aggregation collects each group's salts, and
    its result is replicated once per salt for the join back.

    Groups that fail ``having`` are excluded from the join, and their rows get nulls. ``onto`` is
    the subset of rows that needs the aggregates. If it is omitted, the groups are materialised
    first to measure their size, since broadcasting a small result avoids shuffling all the rows.

    ``source`` is aggregated instead of rows that are expensive to compute. It must give the same
    groups, values and salts, as an upstream version of the rows or their :func:`subtotals` can.
    """
    salt = F.expr(f"pmod(xxhash64({row_id} div {IDS_PER_SALT}), {NUM_SALTS})")
    groups = (
        (rows if source is None else source)
        .groupBy(*keys)
        .agg(
            *(value.alias(name) for name, value in aggregates.items()),
            F.collect_set(salt).alias("_salt"),
        )
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    if onto is None:
        onto, replicated = rows, materialise(replicated)
    return lookup_join(
        onto.withColumn("_salt", salt), replicated, [*keys, "_salt"]
    ).drop("_salt")


def subtotals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Pre-aggregate by key and id range, preserving the salts for :func:`with_group_aggregates`."""
    groups = rows.groupBy(*keys, F.expr(f"{row_id} div {IDS_PER_SALT}")).agg(
        *(value.alias(name) for name, value in aggregates.items()),
        F.min(row_id).alias(row_id),
    )
    return groups.select(row_id, *keys, *aggregates)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each hot key across tasks.

    The cost of a hot key is the product of its row counts on both sides, which Spark's skew
    handling does not detect. Both sides are split into buckets, and each pair of buckets (a tile)
    gets its own join key. This triggers a Spark job to find the hot keys.
    """
    tile_cols = ["_left_tile", "_right_tile"]
    all_keys = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    hot_keys = materialise_lookup_table(
        all_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_left_tile"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_right_tile"),
        )
        .filter("_left_tile * _right_tile > 1")
    )

    def assign_tiles(df: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        with_tile_counts = df.join(hot_keys, key, "left").fillna(1, tile_cols)
        tiled = with_tile_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(tile_col)).alias(tile_col),
            F.explode(F.sequence(F.lit(0), F.col(other_tile_col) - 1)).alias(
                other_tile_col
            ),
        )
        return tiled.repartition(default_partition_count(df), key, *tile_cols)

    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    right_tiles = assign_tiles(right, "_right_tile", "_left_tile").hint("merge")
    return (
        assign_tiles(left, "_left_tile", "_right_tile")
        .join(right_tiles, [key, *tile_cols])
        .drop(*tile_cols)
    )
