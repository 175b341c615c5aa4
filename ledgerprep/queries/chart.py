"""Queries that validate journal account numbers and names against the chart of accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import chart
from ledgerprep.queries.sql import filled
from ledgerprep.sources.tables import load_table


def _load_lines_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "journal_lines"), load_table(
        spark, data_dir, "gl_accounts"
    )


def unknown_account_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted account numbers missing from the chart of accounts and suggest corrections."""
    return chart.find_unknown_account_postings(
        *_load_lines_and_accounts(spark, data_dir)
    )


UNKNOWN_ACCOUNT_POSTINGS_SQL = f"""
SELECT gl_account_number, count(*) AS line_count,
    count(DISTINCT journal_entry_number) AS journal_count,
    (SELECT min(account_number) FROM gl_accounts
     WHERE upper(trim(account_number, ' ')) = upper(trim(gl_account_number, ' ')))
        AS likely_account
FROM journal_lines
WHERE {filled("gl_account_number")}
    AND gl_account_number NOT IN (SELECT account_number FROM gl_accounts)
GROUP BY gl_account_number
"""


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity between account names on journal lines and the chart's descriptions."""
    return chart.score_account_names(*_load_lines_and_accounts(spark, data_dir))


def recover_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing account numbers by matching account names against the full chart."""
    return chart.recover_account_numbers(*_load_lines_and_accounts(spark, data_dir))


def similar_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of potentially duplicate accounts by description similarity."""
    return chart.find_similar_account_pairs(load_table(spark, data_dir, "gl_accounts"))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with near-duplicate descriptions as merge candidates."""
    return chart.group_duplicate_accounts(load_table(spark, data_dir, "gl_accounts"))
