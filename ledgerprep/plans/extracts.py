"""Job that combines CSV extracts with differing headers into one typed journal table."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerprep.functions.columns import with_canonical_names
from ledgerprep.functions.dates import DEFAULT_DATE
from ledgerprep.operators.balances import unbalanced_journals
from ledgerprep.operators.checks import null_counts
from ledgerprep.operators.raw_extracts import (
    clean_extracts,
    build_extract_layouts,
    find_headers,
    has_column,
)
from ledgerprep.operators.vocabulary import (
    BUILT_IN_VOCABULARY,
    DEFAULT_THRESHOLD,
    Vocabulary,
)
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.schema import AMOUNT, CRITICAL_CELLS, ENTRY, FISCAL_YEAR
from ledgerprep.sources.outputs import write_table
from ledgerprep.sources.workspace import materialise, scratch_tables


def normalise_extracts(
    lines: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary = BUILT_IN_VOCABULARY,
    threshold: float = DEFAULT_THRESHOLD,
    fuzzy: bool = True,
    default_date: date = DEFAULT_DATE,
) -> JobResult:
    """Conform and clean each extract independently, and write all of them to ``journal``.

    Three reports are keyed by extract: ``headers`` (unused headers and missing columns),
    ``null_fields`` and ``unbalanced_journals``. The last two skip checks that need a column the
    extract does not have.
    """
    with scratch_tables(lines.sparkSession):
        header_lines = materialise(find_headers(lines))
        layouts = materialise(
            build_extract_layouts(header_lines, vocabulary, threshold)
        )
        cleaned = clean_extracts(lines, layouts, fuzzy, default_date)
        journal = write_table(cleaned, f"{output_dir}/journal")
        return finalise_job(
            journal, output_dir, reports=_build_reports(journal, layouts)
        )


def _build_reports(journal: DataFrame, layouts: DataFrame) -> dict[str, DataFrame]:
    headers = layouts.select(
        "extract_id",
        "unused_headers",
        "missing_required",
        (~has_column(FISCAL_YEAR)).alias("fiscal_year_absent"),
    )
    null_fields = (
        with_canonical_names(
            journal.groupBy("extract_id").agg(*null_counts(CRITICAL_CELLS))
        )
        .unpivot("extract_id", None, "column_name", "null_count")
        .join(layouts, "extract_id")
        .filter("null_count > 0 AND map_contains_key(positions, column_name)")
        .select("extract_id", "column_name", "null_count")
    )
    unbalanced = unbalanced_journals(journal, keys=["extract_id", ENTRY]).join(
        layouts.filter(has_column(ENTRY) & has_column(AMOUNT)),
        "extract_id",
        "left_semi",
    )
    return {
        "headers": headers,
        "null_fields": null_fields,
        "unbalanced_journals": unbalanced,
    }
