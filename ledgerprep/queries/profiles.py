"""Approximate profiling and sampling queries for exploring journal data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import profiles
from ledgerprep.schema import CELLS
from ledgerprep.sources.tables import load_table


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each journal column per business unit."""
    return profiles.distinct_profile(load_table(spark, data_dir, "journal_lines"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of rows, to detect placeholders that null checks miss."""
    return profiles.frequent_values(load_table(spark, data_dir, "journal_lines"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of absolute amounts per currency, for setting tolerances and approval limits."""
    return profiles.amount_quantiles(load_table(spark, data_dir, "journal_lines"))


def sample_whole_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% random sample of journals, each with all its lines."""
    lines = load_table(spark, data_dir, "journal_lines").selectExpr("line_id", *CELLS)
    return profiles.sample_journals(lines, rate=0.05)
