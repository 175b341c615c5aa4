"""Read-only data quality checks for missing values, duplicate lines and missing lines."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import quoted, with_canonical_names
from ledgerprep.functions.numbers import money_or_zero
from ledgerprep.functions.text import fingerprint, is_filled, normalize_code
from ledgerprep.operators.empty_rows import EMPTY_FLAG, drop_empty_rows, flag_empty_rows
from ledgerprep.operators.skew import lookup_join, with_group_aggregates
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CANONICAL_NAMES,
    CELLS,
    CRITICAL_CELLS,
    CURRENCY,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    LINE_NUMBER,
    PREPARER,
    SOURCE,
    UNIT,
    UNKNOWN,
)
from ledgerprep.sources.workspace import materialise

# Hold reason reported for a null in each critical column.
NULL_REASONS = {
    ENTRY: "null_entry_number",
    UNIT: "null_unit",
    ACCOUNT: "null_account",
    EFFECTIVE_DATE: "null_effective_date",
}
FINDING_COUNTS = (
    "rows_in",
    "empty_rows",
    *(f"{reason}s" for reason in NULL_REASONS.values()),
)


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Return a null count aggregate for each column, aliased to the column name.

    These work with both ``agg`` and ``observe``, so a job can collect them during a write.
    """
    return [
        F.expr(f"count(*) - count({name}) AS {name}") for name in map(quoted, columns)
    ]


def required_findings(counts: DataFrame) -> DataFrame:
    """Build the :func:`check_required` report from one row of :func:`null_counts`."""

    def build_finding(rule: str, column: str, violations: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(CANONICAL_NAMES[column]).alias("column_name"),
            violations.cast("bigint").alias("violations"),
        )

    findings = [
        build_finding("null_value", c, F.col(c))
        for c in CRITICAL_CELLS
        if c in counts.columns
    ]
    findings.append(
        build_finding(
            "absent_column", FISCAL_YEAR, F.lit(FISCAL_YEAR not in counts.columns)
        )
    )
    return counts.select(F.inline(F.array(*findings))).withColumn(
        "failed", F.col("violations") > 0
    )


def null_findings(counts: DataFrame) -> DataFrame:
    """Build the :func:`null_profile` report from one row of :func:`null_counts`."""
    per_column = with_canonical_names(counts).unpivot(
        [], None, "column_name", "null_count"
    )
    return per_column.filter("null_count > 0")


def check_required(df: DataFrame) -> DataFrame:
    """Count nulls in the critical columns present in ``df`` and check for a fiscal year column."""
    return required_findings(df.agg(*null_counts(df.columns)))


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls, computed in a single pass."""
    return null_findings(df.agg(*null_counts(df.columns)))


def finding_counts() -> list[Column]:
    """Return ``FINDING_COUNTS`` aggregates over flagged rows. Null counts exclude empty rows."""
    is_empty = F.col(EMPTY_FLAG)
    null_aggs = (F.count_if(~is_empty & F.isnull(column)) for column in NULL_REASONS)
    counts = (F.count("*"), F.count_if(is_empty), *null_aggs)
    return [count.alias(name) for count, name in zip(counts, FINDING_COUNTS)]


def summed_finding_counts() -> list[Column]:
    """Return aggregates that sum previously computed :func:`finding_counts`."""
    return [F.sum(name).alias(name) for name in FINDING_COUNTS]


def build_extract_scorecard(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return one row per extract with its finding counts and a ``passed`` flag."""
    is_journal_level = F.col("of_journal")
    # Two grouping sets compute journal totals and distinct currency codes in a single scan.
    subtotals = (
        flag_empty_rows(lines)
        .withColumns(
            {
                "amount": money_or_zero(AMOUNT),
                "journal": F.col(ENTRY),
                "code": F.col(CURRENCY),
            }
        )
        .groupingSets(
            [("extract_id", "journal"), ("extract_id", "code")],
            "extract_id",
            "journal",
            "code",
        )
        .agg(
            (F.grouping("journal") == 0).alias("of_journal"),
            F.sum("amount").alias("total"),
            *finding_counts(),
        )
    )
    is_currency_used = F.col("code").isNotNull() & (
        F.col("rows_in") > F.col("empty_rows")
    )
    metrics = subtotals.groupBy("extract_id").agg(
        *(
            F.sum(F.when(is_journal_level, F.col(name))).alias(name)
            for name in FINDING_COUNTS
        ),
        F.count_if(is_currency_used).alias("currency_count"),
        F.count_if(is_journal_level & (F.col("total") != 0)).alias(
            "unbalanced_journals"
        ),
    )
    max_violations = F.greatest(
        *(f"{reason}s" for reason in NULL_REASONS.values()), "unbalanced_journals"
    )
    return metrics.join(extracts, "extract_id", "left").select(
        "extract_id",
        "feed",
        *metrics.columns[1:],
        (max_violations == 0).alias("passed"),
    )


def with_hold_reasons(lines: DataFrame) -> DataFrame:
    """Add a ``reasons`` array explaining why each line is held; it is empty for valid lines.

    An entire journal is held if it is ``unbalanced`` or any line has a null in a critical column.
    In the latter case, the lines without such a null get the reason ``other_line``.
    """
    has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in NULL_REASONS))
    flagged = with_group_aggregates(
        lines,
        [ENTRY],
        {
            "_any_null": F.bool_or(has_null),
            "_unbalanced": F.sum(money_or_zero(AMOUNT)) != 0,
        },
        row_id="line_id",
        having=F.col("_any_null") | F.col("_unbalanced"),
    )
    reasons = F.array(
        *(F.when(F.isnull(column), reason) for column, reason in NULL_REASONS.items()),
        F.when(F.col("_any_null") & ~has_null, "other_line"),
        F.when(F.col("_unbalanced"), "unbalanced"),
    )
    return flagged.withColumn("reasons", F.array_compact(reasons)).drop(
        "_any_null", "_unbalanced"
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per group of lines that are identical in all data columns."""
    return (
        drop_empty_rows(lines)
        .groupBy(fingerprint(CELLS).alias("content"), ENTRY)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count("*").alias("copies"),
            F.count_distinct("extract_id").alias("extract_count"),
        )
        .filter("copies > 1")
        .select("first_line_id", "last_line_id", ENTRY, "copies", "extract_count")
    )


def find_resent_extracts(
    lines: DataFrame, min_overlap: float = 0.5, min_coverage: float = 0.9
) -> DataFrame:
    """Find extracts with at least ``min_overlap`` of their lines first seen in one earlier extract.

    ``repeats_extract_id`` identifies the earlier extract, and ``covered_share`` is the fraction of
    its lines that were resent. ``replaces`` is true if that fraction is at least ``min_coverage``.
    """
    fingerprint_counts = (
        drop_empty_rows(lines)
        .groupBy(fingerprint(CELLS).alias("content"), "extract_id")
        .agg(F.count("*").alias("lines"))
        .transform(materialise)
    )
    first_seen = (
        fingerprint_counts.groupBy("content")
        .agg(
            F.min("extract_id").alias("repeats_extract_id"),
            F.min_by("lines", "extract_id").alias("first_lines"),
            F.count("*").alias("extracts"),
        )
        .filter("extracts > 1")
    )
    overlap = F.struct("repeats_extract_id", "repeated_lines", "covered_lines")
    sort_key = F.struct(-F.col("repeated_lines"), "repeats_extract_id")
    largest_overlaps = (
        lookup_join(fingerprint_counts, first_seen, ["content"], "inner")
        .filter("repeats_extract_id < extract_id")
        .groupBy("extract_id", "repeats_extract_id")
        .agg(
            F.sum("lines").alias("repeated_lines"),
            F.sum(F.least("lines", "first_lines")).alias("covered_lines"),
        )
        .groupBy("extract_id")
        .agg(F.min_by(overlap, sort_key).alias("most"))
        .select("extract_id", "most.*")
    )
    line_counts = fingerprint_counts.groupBy("extract_id").agg(
        F.sum("lines").alias("line_count")
    )
    coverage = F.col("covered_lines") / F.col("earlier_lines")
    return (
        largest_overlaps.join(line_counts, "extract_id")
        .filter(F.col("repeated_lines") >= F.col("line_count") * min_overlap)
        .join(
            line_counts.toDF("repeats_extract_id", "earlier_lines"),
            "repeats_extract_id",
        )
        .select(
            "extract_id",
            "repeats_extract_id",
            "line_count",
            "repeated_lines",
            coverage.alias("covered_share"),
            (coverage >= min_coverage).alias("replaces"),
        )
    )


def find_journal_conflicts(
    lines: DataFrame,
    columns: Sequence[str] = (FISCAL_YEAR, UNIT, SOURCE, CURRENCY, PREPARER),
) -> DataFrame:
    """Report which ``columns`` have conflicting values within the same journal and extract.

    Blank values, case and surrounding spaces are ignored. The min and max values are reported.
    """

    def build_min_max(column: str) -> Column:
        values = F.struct(
            F.min(column).alias("smallest_value"), F.max(column).alias("largest_value")
        )
        return values.alias(CANONICAL_NAMES[column])

    journal_keys = ["extract_id", ENTRY]
    normalized_cols = (
        F.when(is_filled(c), normalize_code(c)).alias(c) for c in columns
    )
    return (
        lines.filter(is_filled(ENTRY))
        .select(*journal_keys, *normalized_cols)
        .groupBy(*journal_keys)
        .agg(*map(build_min_max, columns))
        .unpivot(journal_keys, None, "column_name", "values")
        .select(*journal_keys, "column_name", "values.*")
        .filter("smallest_value != largest_value")
    )


def find_line_number_gaps(lines: DataFrame) -> DataFrame:
    """Find journals with line number gaps, duplicate line numbers or unnumbered lines.

    The first missing number is either 1 or the successor of an existing number. Each line emits
    both as candidates, and the smallest unused candidate is the first gap. This requires only
    aggregation and avoids sorting, regardless of journal size.
    """
    digits = F.regexp_extract(F.trim(LINE_NUMBER), r"^(\d{1,18})(?:\.0)?\z", 1)
    # Use 0 as the sentinel for unnumbered lines.
    numbered = lines.filter(F.col(ENTRY).isNotNull()).select(
        ENTRY, F.when(digits != "", digits.cast("bigint")).otherwise(0).alias("own")
    )
    number = F.col("number")
    line_count = F.col("holders")
    number_and_candidates = F.posexplode(F.array("own", F.col("own") + 1, F.lit(1)))
    number_counts = (
        numbered.select(ENTRY, number_and_candidates.alias("place", "number"))
        .groupBy(ENTRY, "number")
        .agg(F.count_if(F.col("place") == 0).alias("holders"))
    )
    is_used = (number > 0) & (line_count > 0)
    max_number = F.max(F.when(is_used, number).otherwise(0))
    missing_count = max_number - F.count_if(is_used)
    return (
        number_counts.groupBy(ENTRY)
        .agg(
            F.sum(F.when(number == 0, line_count).otherwise(0)).alias(
                "unnumbered_lines"
            ),
            F.sum(F.when(is_used, line_count - 1).otherwise(0)).alias(
                "repeated_numbers"
            ),
            missing_count.alias("missing_numbers"),
            F.when(missing_count > 0, F.min(F.when(line_count == 0, number))).alias(
                "first_missing"
            ),
        )
        .filter(
            F.greatest("unnumbered_lines", "repeated_numbers", "missing_numbers") > 0
        )
    )


def unknown_origin_summary(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count lines and journals without a source or preparer by feed and unit, with subtotals."""
    no_source, no_preparer = (
        F.coalesce(c, F.lit(UNKNOWN)) == UNKNOWN for c in (SOURCE, PREPARER)
    )
    count_cols = ("line_count", "unknown_sources", "unknown_preparers")
    details = (
        drop_empty_rows(lines)
        .groupBy(
            "extract_id",
            UNIT,
            F.when(no_source | no_preparer, F.col(ENTRY)).alias("flagged"),
        )
        .agg(F.count("*"), F.count_if(no_source), F.count_if(no_preparer))
        .toDF("extract_id", UNIT, "flagged", *count_cols)
        .join(extracts, "extract_id", "left")
    )
    level = F.when(F.grouping("feed") == 1, "all").when(F.grouping(UNIT) == 1, "feed")
    summary = details.rollup("feed", UNIT).agg(
        level.otherwise("unit").alias("group_level"),
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_distinct("flagged").alias("flagged_journals"),
    )
    # A rollup over empty input has no grand total, so union in a row of zeros.
    default_total = lines.sparkSession.range(1).select(
        F.lit("all").alias("group_level")
    )
    return (
        summary.unionByName(default_total, allowMissingColumns=True)
        .fillna(0)
        .groupBy("group_level", "feed", UNIT)
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "flagged_journals")))
    )
