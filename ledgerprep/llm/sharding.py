"""Cutting a corpus into shards of equal bytes by histogram sort (Kalé and Krishnan, 1993).

Candidate key boundaries, the probes, go to all partitions, which count the exact bytes below each.
The gaps that hold an ideal cut get more probes, until every cut has one within the tolerance. These
passes read only keys and sizes. The documents then move once, straight to their place.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.llm.batches import sizes_to_offsets, to_struct_array
from ledgerprep.llm.corpus import unique_column_name, text_or_empty
from ledgerprep.operators.skew import default_partition_count
from ledgerprep.sources.workspace import materialise_observed

# A shard is sorted in ranges of at most about this size, so that no task gets a whole large shard.
RANGE_BYTES = 2**28
# How far a cut inside a shard may be off, as a share of a range. It only balances the tasks.
_RANGE_TOLERANCE = 0.25
_PROBES_PER_PASS = 4096
_ID_BITS = 20


@dataclass(frozen=True)
class Histogram:
    """Rising key boundaries, with the exact bytes and rows whose key is below each."""

    keys: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray


def stored_size() -> Column:
    """The bytes of a document in a shard: its text in UTF-8, and one that ends it."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shuffle_sort_key() -> Column:
    """A sort key that shuffles the texts but keeps equal ones side by side.

    Its low bits come from the id, so a group of copies can be cut where the balance demands it.
    """
    of_text = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2 + _ID_BITS)
    of_id = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    return F.shiftleft(of_text, _ID_BITS) + of_id


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.001, key: Column | None = None
) -> DataFrame:
    """Add each document's ``size``, its ``shard`` and its ``slot`` there. This runs jobs.

    Shards are consecutive ranges of ``key``, an integer of at most 62 bits and a sign, by default
    :func:`shuffled_order`. Slots count from 0 in key order. Every cut is within ``tolerance``
    times a shard's size of its ideal place, or else at the nearest place between two keys.

    A null text has size 1 and a null key is 0. Rows with one key, such as repeated rows, share a
    shard and take successive slots by id, null first. With few rows some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(
        (shuffle_sort_key() if key is None else key).cast("bigint"), F.lit(0)
    )
    sizes, seen = materialise_observed(
        docs.select(key.alias("key"), stored_size().alias("size")),
        total=F.sum("size"),
        lowest=F.min("key"),
        highest=F.max("key"),
    )
    total, lowest, highest = (
        seen[name] or 0 for name in ("total", "lowest", "highest")
    )
    per_shard = -(-max(default_partition_count(docs), total // RANGE_BYTES) // shards)
    numbers = np.arange(shards * per_shard)
    slack = (
        np.where(numbers % per_shard, _RANGE_TOLERANCE / per_shard, tolerance)
        * total
        / shards
    )
    starts = find_splitters(
        sizes, numbers * (total / len(numbers)), slack, lowest, highest
    )
    first_slots = starts.rows_below - starts.rows_below[numbers - numbers % per_shard]

    @F.arrow_udf("struct<range: int, first_slot: bigint>")
    def place_of(keys: pa.Array) -> pa.Array:
        found = _bucket_indices(starts.keys, keys)
        return to_struct_array(range=found, first_slot=first_slots[found])

    by, place, part = (
        unique_column_name(docs, stem) for stem in ("key", "place", "range")
    )
    exchanged = (
        docs.withColumns({by: key, "size": stored_size()})
        .withColumn(place, place_of(by))
        .withColumn(part, F.col(place)["range"])
        .repartitionById(len(numbers), part)
    )
    position = F.row_number().over(Window.partitionBy(part).orderBy(by, "doc_id")) - 1
    return exchanged.withColumns(
        {
            "shard": (F.col(part) / per_shard).cast("int"),
            "slot": F.col(place)["first_slot"] + position,
        }
    ).drop(by, place, part)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store one folder per shard, each file a run of its slots, without a further shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, targets: np.ndarray, slack: np.ndarray, lowest: int, highest: int
) -> Histogram:
    """For each target a key with that many bytes below it, give or take its slack.

    ``sizes`` has a ``key`` from ``lowest`` to ``highest`` and a ``size`` per row. Where a single
    key is too heavy for the slack, the nearer of its two sides is taken.
    """
    probes = {lowest, highest + 1}
    gaps = {(lowest, highest + 1)}
    while gaps:
        for start, stop in gaps:
            step = -(-(stop - start) // max(_PROBES_PER_PASS // len(gaps), 4))
            probes.update(range(start, stop, step))
        counted = _compute_histogram(sizes, np.array(sorted(probes)))
        keys, below = counted.keys, counted.bytes_below
        upper = np.searchsorted(below, targets, side="right").clip(max=len(keys) - 1)
        nearest = upper - (targets - below[upper - 1] <= below[upper] - targets)
        around = np.column_stack([keys[upper - 1], keys[upper]])
        too_far = (np.abs(below[nearest] - targets) > slack) & (
            around[:, 0] + 1 < around[:, 1]
        )
        probes = set(around.ravel().tolist())
        gaps = set(map(tuple, around[too_far].tolist()))
    return Histogram(keys[nearest], below[nearest], counted.rows_below[nearest])


def _bucket_indices(boundaries: np.ndarray, keys: pa.Array) -> np.ndarray:
    """For each key, the index of the last boundary that is not above it."""
    return (
        np.searchsorted(boundaries, keys.to_numpy(), side="right").astype(np.int32) - 1
    )


def _compute_histogram(sizes: DataFrame, probes: np.ndarray) -> Histogram:
    """One pass over all rows, none below the first probe. It gathers one row per probe."""

    @F.arrow_udf("int")
    def gap_of(keys: pa.Array) -> pa.Array:
        return pa.array(_bucket_indices(probes, keys))

    counted = sizes.groupBy(gap_of("key")).agg(F.sum("size"), F.count("*")).toArrow()
    gaps, *sums = (column.to_numpy() for column in counted.columns)
    between = np.zeros((2, len(probes)), np.int64)
    between[:, gaps] = sums
    return Histogram(probes, *(sizes_to_offsets(row)[:-1] for row in between))
