"""Queries that predict missing values and detect anomalous journals.

Each model writes its holdout accuracy to ``counts.json`` in a new directory named after the model.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.learning import suggestions
from ledgerprep.learning.classifier import Predictions
from ledgerprep.learning.suggestions import is_holdout
from ledgerprep.learning.unusual import find_anomalous_journals
from ledgerprep.plans.results import finalise_job
from ledgerprep.sources.tables import load_repartitioned
from ledgerprep.sources.workspace import new_work_path


def _write_with_accuracy_report(model_name: str, predictions: Predictions) -> DataFrame:
    df, accuracy = predictions
    return finalise_job(
        df, new_work_path(df.sparkSession, model_name), {"held_out_accuracy": accuracy}
    ).rows


def learn_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict names for unconfirmed columns, training on confirmed headers and their values."""
    headers = load_repartitioned(spark, data_dir, "header_samples")
    predictions = suggestions.suggest_header_names(headers, is_holdout("sample_id"))
    return _write_with_accuracy_report("learn_header_names", predictions)


def learn_missing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sources that repair could only mark as unknown. The holdout split is by extract."""
    lines = load_repartitioned(spark, data_dir, "journal_lines")
    predictions = suggestions.suggest_sources(lines, is_holdout("extract_id"))
    return _write_with_accuracy_report("learn_missing_source", predictions)


def learn_account_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the account group for each line without an account number."""
    lines = load_repartitioned(spark, data_dir, "journal_lines")
    predictions = suggestions.suggest_account_groups(lines, is_holdout("line_id"))
    return _write_with_accuracy_report("learn_account_group", predictions)


def score_unusual_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journals that pass all checks but are the largest outliers for their business unit and source."""
    return find_anomalous_journals(load_repartitioned(spark, data_dir, "journal_lines"))
