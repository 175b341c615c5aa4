"""Queries that compute balances and detect, measure and classify journal imbalances."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import balances
from ledgerprep.queries.sql import (
    ALL_LINES,
    CELL_LIST,
    NON_EMPTY_LINES,
    as_accounting,
    as_double,
    as_money,
    filled,
    with_dates,
)
from ledgerprep.sources.tables import load_table

_IS_ZEROED = f"{as_money('functional_amount')} IS NULL"
_TOTAL_UNLESS_OVERFLOW = f"""
if(bool_or({_IS_ZEROED} AND {as_double("functional_amount")} IS NOT NULL),
   NULL, sum(amount))::DOUBLE
"""


def journal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and exact total for each journal."""
    return balances.journal_totals(load_table(spark, data_dir, "journal_lines"))


JOURNAL_TOTALS_SQL = f"""
SELECT journal_entry_number, count(*) AS line_count, {_TOTAL_UNLESS_OVERFLOW} AS total_amount
FROM {ALL_LINES} GROUP BY journal_entry_number
"""


def unbalanced_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journals whose debits and credits do not net to zero, with the imbalance amount."""
    return balances.unbalanced_journals(load_table(spark, data_dir, "journal_lines"))


UNBALANCED_JOURNALS_SQL = f"""
SELECT journal_entry_number, {_TOTAL_UNLESS_OVERFLOW} AS total_amount
FROM {NON_EMPTY_LINES} GROUP BY journal_entry_number HAVING total_amount IS DISTINCT FROM 0
"""


def unbalanced_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal imbalances above 0.01 by business unit, fiscal year and currency.

    Grouping by ledger prevents reused entry numbers from masking an imbalance.
    """
    return balances.unbalanced_by_ledger(load_table(spark, data_dir, "journal_lines"))


UNBALANCED_BY_LEDGER_SQL = f"""
SELECT business_unit, fiscal_year, functional_currency_code, journal_entry_number,
    count(*) AS line_count, sum(amount)::DOUBLE AS total_amount,
    rank() OVER (PARTITION BY business_unit, functional_currency_code
                 ORDER BY abs(sum(amount)) DESC) AS size_rank
FROM {ALL_LINES} GROUP BY 1, 2, 3, 4 HAVING abs(sum(amount)) > 0.01
"""


def unbalanced_journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of unbalanced journals, with a running total to help locate each imbalance."""
    return balances.unbalanced_journal_lines(
        load_table(spark, data_dir, "journal_lines")
    )


UNBALANCED_JOURNAL_LINES_SQL = f"""
SELECT line_id, journal_entry_number, l.amount::DOUBLE AS amount,
    (sum(l.amount) OVER (journal ORDER BY line_id))::DOUBLE AS running_amount,
    (sum(l.amount) OVER journal)::DOUBLE AS total_amount
FROM {NON_EMPTY_LINES} l
WINDOW journal AS (PARTITION BY journal_entry_number) QUALIFY total_amount <> 0
"""


def imbalance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each imbalance by its most likely cause for triage."""
    return balances.classify_imbalances(load_table(spark, data_dir, "journal_lines"))


IMBALANCE_CAUSES_SQL = f"""
WITH journals AS (
    SELECT journal_entry_number, sum(amount) AS total, list(2 * amount) AS doubled,
        bool_or({_IS_ZEROED}) AS has_zeroed
    FROM {ALL_LINES} GROUP BY 1
), without_copies AS (
    SELECT journal_entry_number, sum(amount) AS total_once
    FROM (SELECT DISTINCT {CELL_LIST}, amount FROM {ALL_LINES}) GROUP BY 1
)
SELECT journal_entry_number, total::DOUBLE AS total_amount,
    CASE WHEN has_zeroed THEN 'zeroed_amount' WHEN len(doubled) = 1 THEN 'single_line'
        WHEN total_once = 0 THEN 'repeated_line' WHEN abs(total) <= 0.05 THEN 'rounding'
        WHEN list_contains(doubled, total) THEN 'wrong_sign' ELSE 'unexplained' END AS cause
FROM journals JOIN without_copies USING (journal_entry_number) WHERE total <> 0
"""


def balances_after_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which journals balance when amounts in accounting notation are parsed instead of zeroed."""
    return balances.balances_after_recovery(
        load_table(spark, data_dir, "journal_lines")
    )


BALANCES_AFTER_RECOVERY_SQL = f"""
WITH amounts AS (
    SELECT *, if({as_double("functional_amount")} IS NULL,
                 {as_accounting("functional_amount", "DECIMAL(28, 6)")}, NULL) AS recovered
    FROM {ALL_LINES}
)
SELECT journal_entry_number, count(recovered) AS recovered_lines,
    count(*) FILTER ({_IS_ZEROED} AND recovered IS NULL) AS unreadable_lines,
    sum(amount)::DOUBLE AS total_before, sum(coalesce(recovered, amount))::DOUBLE AS total_after,
    total_after = 0 AND unreadable_lines = 0 AS balanced
FROM amounts GROUP BY 1 HAVING recovered_lines > 0
"""


def match_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lines without an entry number to journals in the same extract that they would balance."""
    return balances.match_orphan_lines(load_table(spark, data_dir, "journal_lines"))


MATCH_ORPHAN_LINES_SQL = f"""
WITH journals AS (
    SELECT extract_id, journal_entry_number AS entry, sum(amount) AS total
    FROM {NON_EMPTY_LINES} WHERE {filled("journal_entry_number")} GROUP BY ALL
)
SELECT line_id, o.amount::DOUBLE AS amount, count(entry) AS candidate_count,
    min(entry) AS suggested_entry
FROM {NON_EMPTY_LINES} o
LEFT JOIN journals j ON j.extract_id = o.extract_id AND total <> 0 AND total = -o.amount
WHERE NOT {filled("journal_entry_number")} GROUP BY line_id, o.amount
"""


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and closing balances for journal-to-ledger reconciliation."""
    return balances.trial_balance(load_table(spark, data_dir, "journal_lines"))


TRIAL_BALANCE_SQL = f"""
WITH monthly AS (
    SELECT business_unit, gl_account_number, functional_currency_code,
        date_trunc('month', effective_day)::DATE AS month_start,
        sum(greatest(amount, 0)) AS debits, sum(greatest(-amount, 0)) AS credits
    FROM {with_dates(NON_EMPTY_LINES)} GROUP BY ALL
)
SELECT * EXCLUDE (debits, credits), debits::DOUBLE AS debit, credits::DOUBLE AS credit,
    if(month_start IS NULL, NULL, sum(debits - credits) OVER (
        PARTITION BY business_unit, gl_account_number, functional_currency_code
        ORDER BY month_start NULLS LAST))::DOUBLE AS closing_balance
FROM monthly
"""


def linked_journal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group journals linked by shared documents to identify imbalances caused by split postings."""
    return balances.group_linked_journals(load_table(spark, data_dir, "journal_lines"))


LINKED_JOURNAL_GROUPS_SQL = f"""
WITH RECURSIVE mentions AS (
    SELECT DISTINCT journal_entry_number AS entry, user_defined_field_1 AS document
    FROM journal_lines
    WHERE {filled("journal_entry_number")} AND {filled("user_defined_field_1")}
), links AS (
    SELECT DISTINCT a.entry, b.entry AS other
    FROM mentions a JOIN mentions b ON a.document = b.document AND a.entry <> b.entry
), reach(entry, other) AS (
    SELECT entry, other FROM links
    UNION SELECT reach.entry, links.other FROM reach JOIN links ON links.entry = reach.other
), members AS (
    SELECT entry AS journal_entry_number, min(other) AS group_entry, count(*) AS group_size
    FROM reach GROUP BY 1
), totals AS (
    SELECT journal_entry_number, sum(amount) AS total FROM {ALL_LINES} GROUP BY 1
)
SELECT members.*, total::DOUBLE AS total_amount,
    (sum(total) OVER (PARTITION BY group_entry))::DOUBLE AS group_amount
FROM members JOIN totals USING (journal_entry_number)
"""
