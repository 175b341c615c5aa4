"""Exact deduplication with counting quotient filters.

Every partition counts the fingerprints of its texts in filters, one per shard of the fingerprint
space, and the filters of a shard are merged. That shuffles a few bytes per distinct text, and a
text with a billion copies is one entry per partition. Only the texts whose fingerprint is counted
more than once are then read again and compared byte by byte, so no hash decides the result.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.batches import flatten_bytes, run_starts, text_udf
from ledgerprep.llm.corpus import lower_ascii, filter_kept_documents, text_or_empty
from ledgerprep.llm.quotient_filter import CountingQuotientFilter
from ledgerprep.operators.skew import (
    lookup_join,
    materialise_lookup_table,
    partition_count_for,
    with_group_aggregates,
)
from ledgerprep.sources.workspace import materialise, materialise_observed

# No filter is built from much more than this many fingerprints, which bounds a task's memory.
FILTER_ENTRIES = 2**20


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group the texts that are equal after lower-casing A to Z. This runs jobs.

    Gives one row per row of ``docs``, without its other columns: ``doc_id``, ``keep_id`` (the
    largest id in its group), ``group_size``, ``kept`` and the ``text_sha256`` of the lower-cased
    text. Fewer ``fingerprint_bits`` send more texts to the comparison but never change the result.

    A null text is the empty text. Every row counts in ``group_size``, and rows that repeat both id
    and text get the same verdict. A null id is smaller than any other.
    """
    if not 8 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 8 to 60")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    digests, seen = materialise_observed(
        texts.select(
            "doc_id", text_udf(_lowercase_digests, "binary")("text").alias("digest")
        ),
        rows=F.count("*"),
    )
    leading_bits = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("bigint")
    digests = digests.withColumn(
        "fingerprint", F.shiftright(leading_bits, 60 - fingerprint_bits)
    )

    shards = partition_count_for(digests, seen["rows"], FILTER_ENTRIES)
    repeated = materialise_lookup_table(
        find_duplicate_fingerprints(digests, fingerprint_bits, shards)
    )
    suspect_ids = lookup_join(digests, repeated, ["fingerprint"], "left_semi").select(
        "doc_id"
    )
    suspects = lookup_join(
        texts, materialise_lookup_table(suspect_ids), ["doc_id"], "left_semi"
    )

    judged = lookup_join(
        digests,
        materialise_lookup_table(_verify_duplicates(suspects)),
        ["doc_id", "digest"],
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return judged.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The :func:`kept_rows` of ``docs`` by the verdicts of :func:`find_exact_copies`."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def find_duplicate_fingerprints(rows: DataFrame, bits: int, shards: int) -> DataFrame:
    """The values of ``fingerprint`` that occur more than once, found by merging filters."""
    # The shard is known from the key of a filter, so the filter holds only the rest.
    stored_bits = ((2**bits - 1) // shards).bit_length()

    def filters_of(fingerprints: np.ndarray) -> pa.RecordBatch:
        rests, homes = np.divmod(fingerprints, shards)
        order = np.argsort(homes)
        starts = run_starts(homes[order])
        parts = np.split(rests[order], starts[1:])
        filters = [
            CountingQuotientFilter.of(part, stored_bits).to_bytes() for part in parts
        ]
        return pa.record_batch({"shard": homes[order][starts], "filter": filters})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch["fingerprint"].to_numpy())
            if sum(map(len, waiting)) >= FILTER_ENTRIES:
                yield filters_of(np.concatenate(waiting))
                waiting = []
        if any(map(len, waiting)):
            yield filters_of(np.concatenate(waiting))

    def merge(shard: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
        rests, counts = CountingQuotientFilter.merged(filters).entries()
        return pa.table(
            {"fingerprint": rests[counts > 1] * shards + shard["shard"][0].as_py()}
        )

    built = rows.select("fingerprint").mapInArrow(build, "shard bigint, filter binary")
    return built.groupBy("shard").applyInArrow(merge, "fingerprint bigint")


def _lowercase_digests(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return pa.array(
        [sha256(data[start:stop]).digest() for start, stop in pairwise(offsets)]
    )


def _verify_duplicates(suspects: DataFrame) -> DataFrame:
    """``keep_id`` and ``group_size`` by ``doc_id`` and ``digest``, grouping on whole texts.

    Copies are counted before the shuffle, and a large group is salted for the way back.
    """
    folded = materialise(suspects.withColumn("text", lower_ascii(F.col("text"))))
    verdict = {"keep_id": F.max("doc_id"), "group_size": F.count("*")}
    judged = with_group_aggregates(
        folded, ["text"], verdict, row_id="doc_id", onto=folded
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    return judged.select("doc_id", digest, *verdict).distinct()
