"""Streaming jobs that clean or deduplicate journal lines and append them to a table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.functions.text import fingerprint
from ledgerprep.operators.dates import parse_journal_dates
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.operators.repair import repair_missing
from ledgerprep.schema import CELLS
from ledgerprep.streaming.runner import start_appending


def start_cleaning(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Drop empty rows, parse dates and repair missing values as lines arrive.

    A null currency code always gets the placeholder, since a later line may have a different code.
    """
    parsed_df = parse_journal_dates(drop_empty_rows(lines))
    return start_appending(
        repair_missing(parsed_df, float_suffix=False), output_dir, interval
    )


def start_deduplication(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Drop empty lines and deduplicate the rest, regardless of how late duplicates arrive.

    The state store holds only a fingerprint for each distinct line.
    """
    hashed_df = drop_empty_rows(lines).withColumn("content", fingerprint(CELLS))
    # Streaming deduplication has no partial aggregation, so every copy of a line would go to
    # one task. Deduplicate each Arrow batch before the shuffle to limit skew.
    partially_deduped_df = hashed_df.mapInArrow(
        _deduplicate_by_content, hashed_df.schema
    )
    deduped_df = partially_deduped_df.dropDuplicates(["content"]).drop("content")
    return start_appending(deduped_df, output_dir, interval)


def _deduplicate_by_content(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprint_codes = batch["content"].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(fingerprint_codes, return_index=True)[1])
