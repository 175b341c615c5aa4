"""Journal balance checks and imbalance diagnostics.

A journal is a group of lines with the same entry number; lines without one form a separate journal.
Amounts may be strings or numbers. They are summed exactly and reported as doubles.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.functions.numbers import (
    MONEY,
    parse_accounting_notation,
    is_number,
    money_or_zero,
    to_money,
)
from ledgerprep.functions.text import all_non_blank, fingerprint, is_filled
from ledgerprep.operators.components import connected_components
from ledgerprep.operators.dates import parse_dates
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.operators.ordered import (
    OrderedGroups,
    group_sum,
    running_sum,
    with_rank,
)
from ledgerprep.operators.skew import lookup_join
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CELLS,
    CURRENCY,
    DOCUMENT,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    UNIT,
)
from ledgerprep.sources.workspace import materialise


def _exceeds_tolerance(total: Column, tolerance: float) -> Column:
    return F.abs(total) > F.lit(Decimal(str(tolerance)))


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: F.col(column).cast("double") for column in columns})


def _exact_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    amounts = lines.select(*keys, AMOUNT, to_money(AMOUNT).alias("money"))
    is_out_of_range = F.col("money").isNull() & is_number(AMOUNT)
    total = F.when(~F.bool_or(is_out_of_range), F.coalesce(F.sum("money"), F.lit(0)))
    return amounts.groupBy(*keys).agg(
        F.count("*").alias("line_count"), total.alias("total_amount")
    )


def journal_totals(lines: DataFrame, keys: Sequence[str] = (ENTRY,)) -> DataFrame:
    """Return the ``line_count`` and ``total_amount`` of each journal.

    Malformed amounts count as zero. NaN, infinity or a magnitude >= 1e22 makes the total null.
    """
    return _cast_to_double(_exact_totals(lines, keys), "total_amount")


def unbalanced_journals(
    lines: DataFrame, keys: Sequence[str] = (ENTRY,), tolerance: float = 0
) -> DataFrame:
    """Return journals whose total is null or exceeds ``tolerance`` in absolute value.

    Empty rows do not affect totals, so only the key and amount columns are read.
    """
    total = F.col("total_amount")
    unbalanced = _exact_totals(lines, keys).filter(
        total.isNull() | _exceeds_tolerance(total, tolerance)
    )
    return unbalanced.select(*keys, total.cast("double"))


def unbalanced_by_ledger(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return journals that do not balance within a unit, fiscal year and currency.

    ``size_rank`` ranks the absolute imbalances within each unit and currency, largest first.
    """
    total = F.col("total_amount")
    unbalanced = (
        lines.groupBy(UNIT, FISCAL_YEAR, CURRENCY, ENTRY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(money_or_zero(AMOUNT)).alias("total_amount"),
        )
        .filter(_exceeds_tolerance(total, tolerance))
    )
    ranked = with_rank(
        unbalanced, [UNIT, CURRENCY], -F.abs(total), [FISCAL_YEAR, ENTRY], "size_rank"
    )
    return _cast_to_double(ranked, "total_amount")


def unbalanced_journal_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of unbalanced journals with a running total ordered by ``line_id``."""
    amounts = drop_empty_rows(lines).select(
        "line_id", ENTRY, money_or_zero(AMOUNT).alias("amount")
    )
    journals = OrderedGroups([ENTRY], ["line_id"])
    with_totals = journals.scan(
        journals.split(amounts),
        running_amount=running_sum(F.col("amount")),
        total_amount=group_sum(F.col("amount")),
    )
    amount_cols = ("amount", "running_amount", "total_amount")
    unbalanced = with_totals.filter("total_amount != 0").select(
        "line_id", ENTRY, *amount_cols
    )
    return _cast_to_double(unbalanced, *amount_cols)


def classify_imbalances(
    lines: DataFrame, rounding_tolerance: float = 0.05
) -> DataFrame:
    """Return the most likely ``cause`` for each unbalanced journal with an entry number.

    Causes are checked in order: ``zeroed_amount``, ``single_line``, ``repeated_line`` (balances
    after deduplication), ``rounding``, ``wrong_sign`` (balances with one line negated), and
    otherwise ``unexplained``.
    """
    amounts = lines.filter(F.col(ENTRY).isNotNull()).withColumn(
        "amount", to_money(AMOUNT)
    )
    total = F.col("total_amount")
    unbalanced = materialise(
        amounts.groupBy(ENTRY)
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("line_count"),
            F.bool_or(F.col("amount").isNull()).alias("has_zeroed"),
        )
        .filter(total != 0)
    )
    # Run line-level checks only on journals that cannot be classified from their aggregates.
    unclassified = unbalanced.filter("line_count > 1 AND NOT has_zeroed").select(
        ENTRY, "total_amount"
    )
    fingerprints = amounts.select(ENTRY, "amount", fingerprint(CELLS).alias("content"))
    line_checks = (
        lookup_join(fingerprints, unclassified, [ENTRY], "inner")
        .distinct()
        .groupBy(ENTRY)
        .agg(
            F.sum("amount").alias("total_without_copies"),
            F.bool_or(F.col("amount") * 2 == total).alias("is_twice_a_line"),
        )
    )
    cause = (
        F.when(F.col("has_zeroed"), "zeroed_amount")
        .when(F.col("line_count") == 1, "single_line")
        .when(F.col("total_without_copies") == 0, "repeated_line")
        .when(~_exceeds_tolerance(total, rounding_tolerance), "rounding")
        .when(F.col("is_twice_a_line"), "wrong_sign")
        .otherwise("unexplained")
    )
    return unbalanced.join(line_checks, ENTRY, "left").select(
        ENTRY, total.cast("double"), cause.alias("cause")
    )


def balances_after_recovery(lines: DataFrame) -> DataFrame:
    """Return totals of journals that use accounting notation, before and after parsing it.

    The repair step treats ``(5.00)`` and ``1,234.50`` as zero. A journal that is ``balanced`` after
    parsing them only needs a corrected export, not an investigation. It is never marked balanced
    if it has ``unreadable_lines``, whose amounts are missing, malformed or not finite.
    """
    amounts = lines.select(
        ENTRY,
        to_money(AMOUNT).alias("plain"),
        F.when(~is_number(AMOUNT), parse_accounting_notation(AMOUNT, MONEY)).alias(
            "recovered"
        ),
    )
    total_before = F.coalesce(F.sum("plain"), F.lit(0))
    total_after = total_before + F.sum("recovered")
    unparsed_count = F.count_if(F.coalesce("plain", "recovered").isNull())
    totals = amounts.groupBy(ENTRY).agg(
        F.count("recovered").alias("recovered_lines"),
        unparsed_count.alias("unreadable_lines"),
        total_before.alias("total_before"),
        total_after.alias("total_after"),
        ((total_after == 0) & (unparsed_count == 0)).alias("balanced"),
    )
    return _cast_to_double(
        totals.filter("recovered_lines > 0"), "total_before", "total_after"
    )


def match_orphan_lines(lines: DataFrame) -> DataFrame:
    """Match each line with a blank entry number to journals in its extract that it would balance.

    Journals are pre-aggregated by extract and balancing amount to avoid join fan-out.
    """
    balancing_amounts = (
        lines.filter(is_filled(ENTRY))
        .groupBy("extract_id", ENTRY)
        .agg((-F.sum(money_or_zero(AMOUNT))).alias("amount"))
        .filter("amount != 0")
        .groupBy("extract_id", "amount")
        .agg(
            F.count("*").alias("candidate_count"), F.min(ENTRY).alias("suggested_entry")
        )
    )
    orphans = drop_empty_rows(lines.filter(~is_filled(ENTRY))).select(
        "line_id", "extract_id", money_or_zero(AMOUNT).alias("amount")
    )
    matched = lookup_join(orphans, balancing_amounts, ["extract_id", "amount"]).drop(
        "extract_id"
    )
    return _cast_to_double(matched.fillna(0, ["candidate_count"]), "amount")


def trial_balance(lines: DataFrame, fuzzy: bool = True) -> DataFrame:
    """Compute the debit, credit and closing balance per unit, account, currency and month.

    Lines without a date are grouped under a null month and excluded from closing balances.
    """
    ledger_keys = [UNIT, ACCOUNT, CURRENCY]
    amount, zero = F.col("amount"), F.lit(0)
    monthly = (
        parse_dates(drop_empty_rows(lines), [EFFECTIVE_DATE], fuzzy)
        .withColumn("amount", money_or_zero(AMOUNT))
        .groupBy(*ledger_keys, F.trunc(EFFECTIVE_DATE, "month").alias("month_start"))
        .agg(
            F.sum(F.greatest(amount, zero)).alias("debit"),
            F.sum(F.greatest(-amount, zero)).alias("credit"),
        )
    )
    # Each window partition has one row per month, regardless of the account's line count.
    running_window = Window.partitionBy(*ledger_keys).orderBy("month_start")
    net_change = F.when(
        F.col("month_start").isNotNull(), F.col("debit") - F.col("credit")
    )
    balances = monthly.withColumn(
        "closing_balance", F.sum(net_change).over(running_window)
    )
    return _cast_to_double(balances, "debit", "credit", "closing_balance")


def group_linked_journals(lines: DataFrame) -> DataFrame:
    """Group journals linked transitively by shared documents and add each group's total.

    A group that sums to zero is a single posting split across several entry numbers.
    """
    document_entries = (
        lines.filter(all_non_blank([ENTRY, DOCUMENT]))
        .select(DOCUMENT, ENTRY)
        .distinct()
    )
    # Link each journal to one anchor journal per document to avoid generating all pairs.
    anchors = (
        document_entries.groupBy(DOCUMENT)
        .agg(F.min(ENTRY).alias("anchor"), F.count("*").alias("journals"))
        .filter("journals > 1")
    )
    edges = lookup_join(document_entries, anchors, [DOCUMENT], "inner").select(
        ENTRY, "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", ENTRY)

    totals = lines.groupBy(ENTRY).agg(
        F.sum(money_or_zero(AMOUNT)).alias("total_amount")
    )
    journals = totals.join(components, ENTRY)
    groups = journals.groupBy("component").agg(
        F.min(ENTRY).alias("group_entry"),
        F.count("*").alias("group_size"),
        F.sum("total_amount").alias("group_amount"),
    )
    grouped = lookup_join(journals, groups, ["component"]).select(
        ENTRY, "group_entry", "group_size", "total_amount", "group_amount"
    )
    return _cast_to_double(grouped, "total_amount", "group_amount")
