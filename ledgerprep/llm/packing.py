"""Packing documents into training sequences that each hold the target mixture of sources.

Every source is a queue of tokens: its documents end to end, in a shuffled order. Deficit
round-robin deals the queues out to the sequences. A task holds a consecutive part of every queue,
learns from one carry row per queue how many tokens lie before that part, and takes up the rounds
there. So the tokens are shuffled once, a large source is spread over all tasks, and the result does
not depend on how the corpus is partitioned.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.llm import tokens
from ledgerprep.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    run_starts,
    slice_by_bytes,
    to_struct_array,
    text_udf,
)
from ledgerprep.llm.corpus import deterministic_uniform, with_struct_fields
from ledgerprep.llm.round_robin import DeficitRoundRobin
from ledgerprep.operators.skew import partition_count_for
from ledgerprep.sources.workspace import materialise

TOKENS_PER_TASK = 2**23
_PACKING_SLICE_BYTES = 2**22


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Encode the documents, end each with ``end_id``, and cut them into the pieces of sequences.

    Gives one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` and
    ``length`` in its document, its ``sequence_id`` and ``offset`` there, and its ``ids`` as
    little-endian unsigned 32-bit integers. Only the last sequence can be short. This runs jobs.

    ``weights`` are the positive target shares by source. They hold in every sequence, to within a
    few tokens, until a source runs out. Null and unlisted sources share a queue, which has the
    weight of ``None`` or else the smallest one. Without ``weights`` the targets are the corpus's
    own shares, and the ``max_queues`` largest sources have a queue to themselves.

    A null or empty text is just the end id. Every row is packed, even with a null or repeated id.
    """
    if sequence_length < 1 or (
        weights is not None and min(weights.values(), default=0) <= 0
    ):
        raise ValueError("sequence_length and all weights must be positive")
    encoded, stored_as = _encode_documents(docs, tokenizer_file, end_id)
    if weights is None:
        sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("n")).dropna()
        sources = [
            row.source for row in sizes.orderBy(F.desc("n"), "source").take(max_queues)
        ]
    else:
        sources = [source for source in weights if source is not None]
    queued = encoded.withColumn("queue", _assign_queue(sources))

    lengths = np.zeros(len(sources) + 1, np.int64)
    for queue, length in queued.groupBy("queue").agg(F.sum("doc_tokens")).collect():
        lengths[queue] = length
    if weights is None:
        shares = np.maximum(lengths, 1)
    else:
        shares = np.array(
            [weights.get(None, min(weights.values())), *map(weights.get, sources)]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_queues(
            batches, DeficitRoundRobin(lengths, shares, sequence_length), stored_as
        )

    parts = _partition_queues(
        queued, partition_count_for(docs, int(lengths.sum()), TOKENS_PER_TASK)
    )
    return parts.mapInArrow(
        cut,
        "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
        "sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """One row per sequence: its ``input_ids``, and the ``doc_ids`` and ``lengths`` of its pieces.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def unpacked(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    piece = F.struct("offset", "doc_id", "length", unpacked("ids").alias("ids")).alias(
        "piece"
    )
    in_order = F.sort_array(F.collect_list("piece")).alias("pieces")
    sequences = pieces.select("sequence_id", piece).groupBy("sequence_id").agg(in_order)
    ids = F.flatten("pieces.ids")
    missing = F.when(F.bit_count(F.size(ids)) == 1, 0).otherwise(
        sequence_length - F.size(ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, F.array_repeat(F.lit(pad_id), missing)).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _encode_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> tuple[DataFrame, str]:
    """The stored ``ids`` of every document, and their type: the narrowest that holds them."""
    encoder, vocabulary_size = tokens.broadcast_encoder(
        docs.sparkSession, tokenizer_file
    )
    stored_as = "<u2" if max(vocabulary_size - 1, end_id) < 2**16 else "<u4"

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder().encode(texts)
        ended = np.insert(ids.astype(stored_as), offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        return to_struct_array(
            doc_tokens=sizes, ids=to_binary_array(ended, sizes_to_offsets(sizes))
        )

    udf = text_udf(
        encode, "struct<doc_tokens: bigint, ids: binary>", tokens.SLICE_BYTES
    )
    needed = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text"
    )
    encoded = with_struct_fields(needed, udf("text"), "doc_tokens", "ids").drop("text")
    return materialise(encoded), stored_as


def _assign_queue(sources: list[str]) -> Column:
    """The listed sources have the queues from 1 up, and all others share queue 0."""
    listed = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    return F.coalesce(listed, F.lit(0)).cast("int")


def _partition_queues(queued: DataFrame, tasks: int) -> DataFrame:
    """Give each task a part of every queue, led by a row with the tokens ``carried`` into it."""
    placed = queued.withColumn(
        "place", deterministic_uniform("packing", "doc_id", "doc_tokens")
    )
    placed = placed.withColumn("task", F.floor(F.col("place") * tasks).cast("int"))
    parts = placed.groupBy("queue", "task").agg(F.sum("doc_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("queue").orderBy("task")) - F.col("n")
    carries = parts.select("queue", "task", before.alias("carried"))
    return (
        placed.unionByName(carries, allowMissingColumns=True)
        .repartitionById(tasks, "task")
        .sortWithinPartitions(
            "queue", F.asc_nulls_first("place"), "doc_id", "source", "ids"
        )
        .drop("place", "task")
    )


def _split_queues(
    batches: Iterator[pa.RecordBatch], rounds: DeficitRoundRobin, stored_as: str
) -> Iterator[pa.RecordBatch]:
    position = 0
    for batch in batches:
        queues = batch["queue"].to_numpy()
        for start, stop in pairwise([*run_starts(queues).tolist(), len(queues)]):
            if batch["carried"][start].is_valid:
                position = batch["carried"][start].as_py()
                start = start + 1
            run = batch[start:stop]
            for rows in slice_by_bytes(run["ids"], _PACKING_SLICE_BYTES):
                bounds = position + sizes_to_offsets(run["doc_tokens"][rows].to_numpy())
                turns = rounds.turns(queues[start], position, bounds[-1])
                yield _split_documents(run[rows], bounds, turns, stored_as)
                position = bounds[-1]


def _split_documents(
    docs: pa.RecordBatch,
    bounds: np.ndarray,
    turns: tuple[np.ndarray, ...],
    stored_as: str,
) -> pa.RecordBatch:
    """Cut documents that lie between ``bounds`` in their queue wherever a turn of it starts."""
    windows, turn_starts, offsets = turns
    cuts = np.union1d(bounds, turn_starts.clip(bounds[0], bounds[-1]))
    starts = cuts[:-1]
    doc, turn = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (bounds, turn_starts)
    )
    ids = flatten_bytes(docs["ids"])[0].view(stored_as).astype("<u4")
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": starts - bounds[doc],
            "length": np.diff(cuts),
            "sequence_id": windows[turn],
            "offset": offsets[turn] + starts - turn_starts[turn],
            "ids": to_binary_array(ids, cuts - bounds[0]),
        }
    )
