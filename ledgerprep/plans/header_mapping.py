"""Job that stores and reuses the confirmed header mappings for each feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.text import is_filled
from ledgerprep.operators.headers import with_labels
from ledgerprep.operators.keyed_table import TableSpec
from ledgerprep.plans.keyed import process_requests
from ledgerprep.plans.results import JobResult

MAPPING_SPEC = TableSpec(
    ("feed", "label"), ("mapped_name",), "sample_id", "received_at", upserts=True
)


def update_header_mapping(
    headers: DataFrame,
    extracts: DataFrame,
    output_dir: str,
    mapping: DataFrame | None = None,
) -> JobResult:
    """Process headers in arrival order as requests against a mapping keyed by feed and label.

    A confirmed name is upserted, ``none`` deletes the entry, and an unconfirmed header looks it
    up. A header with an unknown feed or a blank label is invalid.
    """
    name = F.col("confirmed_name")
    verb = (
        F.when(name.isNull(), "GET").when(name == "none", "DELETE").otherwise("UPSERT")
    )
    requests = (
        with_labels(headers)
        .join(extracts, "extract_id", "left")
        .select(
            *MAPPING_SPEC.order,
            *MAPPING_SPEC.keys,
            verb.alias("verb"),
            name.alias("mapped_name")
        )
    )
    validation_error = F.when(~is_filled("label"), "label is blank")
    return process_requests(
        mapping, requests, MAPPING_SPEC, output_dir, validation_error
    )
