"""Streaming job that watches a directory and ingests CSV extracts that have a valid header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.functions.columns import with_canonical_names
from ledgerprep.operators.raw_extracts import (
    conform_rows,
    build_extract_layouts,
    find_headers,
)
from ledgerprep.operators.vocabulary import (
    BUILT_IN_VOCABULARY,
    DEFAULT_THRESHOLD,
    Vocabulary,
)
from ledgerprep.session import cached
from ledgerprep.sources.csv_files import number_lines
from ledgerprep.sources.store import TableStore
from ledgerprep.streaming.runner import start_merging

LAYOUTS = "layouts"
LOADED_ROWS = "loaded_rows"
VERDICTS = "verdicts"


def start_intake(
    files: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each file from ``stream_extract_files`` once, if its header has the required columns.

    Non-empty rows are appended to one table with canonical column names. Every file gets a
    validation result: ``accepted``, ``missing_required``, ``rows_read`` and ``rows_loaded``.
    """
    is_accepted = F.array_size("missing_required") == 0

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        with cached(number_lines(batch_df)) as lines:
            headers = find_headers(lines)
            layouts = store.append(
                LAYOUTS, build_extract_layouts(headers, vocabulary, threshold)
            )
            conformed_df = with_canonical_names(
                conform_rows(lines, layouts.filter(is_accepted))
            )
            loaded_df = store.append(LOADED_ROWS, conformed_df)
        loaded_counts = loaded_df.groupBy("extract_id").agg(
            F.count("*").alias("rows_loaded")
        )
        validation_df = layouts.select(
            "extract_id",
            is_accepted.alias("accepted"),
            "missing_required",
            F.col("data_rows").alias("rows_read"),
        )
        store.append(
            VERDICTS, validation_df.join(loaded_counts, "extract_id", "left").fillna(0)
        )

    return start_merging(files, output_dir, apply_batch, interval)
