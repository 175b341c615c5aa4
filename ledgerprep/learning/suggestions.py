"""Predict values that rules cannot repair: header names, sources and account groups.

Each function extracts features and passes them to the classifier. ``hold_out`` selects labelled
rows to exclude from training for measuring accuracy; these rows also receive predictions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from ledgerprep.functions.text import is_filled, normalize_code
from ledgerprep.learning.classifier import Predictions, clues, train_and_predict
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.operators.skew import in_small_tasks
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CELLS,
    DESCRIPTION,
    LINE_DESCRIPTION,
    SOURCE,
)

# Each row has up to about 30 features, which a task holds in memory to count or sort.
ROWS_PER_TASK = 100_000


def is_holdout(id_column: str) -> Column:
    """Deterministically assign 20% of the ids to the holdout set."""
    return F.col(id_column) % 5 == 0


def _extract_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _split_phrases(text: ColumnOrName) -> Column:
    return F.split(F.lower(F.trim(text)), ",")


def _value_shape(text: ColumnOrName) -> Column:
    """Return a value's character pattern, e.g. ``DOC-AA0012`` becomes ``A-A9999``."""
    masked_text = F.regexp_replace(
        F.regexp_replace(text, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"
    )
    return F.translate(masked_text, "012345678", "999999999")


def _side(amount: ColumnOrName) -> Column:
    """Classify an amount as credit or debit, supporting accounting notation. Null if no digits."""
    text = as_column(amount)
    is_credit = text.rlike(r"(?i)^\s*+[-(]|(?:-|CR)\s*+\z")
    return F.when(text.rlike(r"\d"), F.when(is_credit, "credit").otherwise("debit"))


def _cross_features(*parts: ColumnOrName) -> Column:
    """Combine values into a feature cross, which may be more predictive than each value alone."""
    return F.concat_ws("|", *parts)


def _with_base_features(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add the intermediate columns shared by several features."""
    base_features = {
        "_side": _side(AMOUNT),
        "_phrase": F.get(_split_phrases(LINE_DESCRIPTION), 0),
        "_opening": F.get(_extract_words(DESCRIPTION), 0),
    }
    return with_columns_evaluated_once(drop_empty_rows(lines), base_features)


def suggest_header_names(headers: DataFrame, hold_out: Column) -> Predictions:
    """Predict ``confirmed_name`` from a column's header text and patterns in its sample values."""
    normalized_header = F.regexp_replace(F.lower("header_text"), r"[^\p{L}\p{N}]+", "")
    padded_header = F.concat(F.lit("^"), normalized_header, F.lit("$"))
    features = clues(
        header=F.lower("header_text"),
        letters=normalized_header,
        part=F.regexp_extract_all(padded_header, F.lit("(?=(....))")),
        shape=F.transform(
            "sample_values",
            lambda value: F.coalesce(_value_shape(value), F.lit("null")),
        ),
        word=_extract_words(F.array_join("sample_values", " ")),
    )
    with in_small_tasks(headers, "sample_id", ROWS_PER_TASK) as partitioned_df:
        examples = partitioned_df.withColumnRenamed(
            "confirmed_name", "label"
        ).withColumns(
            {"clues": features, "hold_out": hold_out, "batch": F.col("sample_id")}
        )
        return train_and_predict(examples, "sample_id", "predicted_name")


def suggest_sources(lines: DataFrame, hold_out: Column) -> Predictions:
    """Predict a line's source from its other cells, counting each file as one observation."""
    account_group = F.substring(F.trim(ACCOUNT), 1, 4)
    features = clues(
        **{cell: F.lower(F.trim(cell)) for cell in CELLS if cell != SOURCE},
        group=account_group,
        posting=_cross_features(account_group, "_side"),
        worded_posting=_cross_features(account_group, "_side", "_phrase"),
        opened_posting=_cross_features(account_group, "_side", "_opening"),
        opening=F.col("_opening"),
        journal_word=_extract_words(DESCRIPTION),
        line_word=_extract_words(LINE_DESCRIPTION),
    )
    label = F.when(is_filled(SOURCE), normalize_code(SOURCE))
    with in_small_tasks(lines, "line_id", ROWS_PER_TASK) as partitioned_df:
        examples = _with_base_features(partitioned_df).withColumns(
            {
                "label": label,
                "clues": features,
                "hold_out": hold_out,
                "batch": F.col("extract_id"),
            }
        )
        return train_and_predict(examples, "line_id", "predicted_source")


def suggest_account_groups(lines: DataFrame, hold_out: Column) -> Predictions:
    """Predict the first four digits of the account from both descriptions, source and amount."""
    source = normalize_code(SOURCE)
    amount_digits = F.length(F.regexp_replace(AMOUNT, r"(?s)\..*|\D", ""))
    features = clues(
        line=F.lower(LINE_DESCRIPTION),
        phrase=_split_phrases(LINE_DESCRIPTION),
        sided_phrase=_cross_features("_phrase", "_side"),
        sourced_phrase=_cross_features("_phrase", "_side", source),
        opened_phrase=_cross_features("_phrase", "_side", "_opening"),
        journal=_cross_features(F.lower(DESCRIPTION), "_side"),
        journal_word=_extract_words(DESCRIPTION),
        origin=_cross_features(source, "_side"),
        size=_cross_features(source, "_side", amount_digits),
    )
    label = F.nullif(F.regexp_extract(ACCOUNT, r"^ *(\d{4})", 1), F.lit(""))
    with in_small_tasks(lines, "line_id", ROWS_PER_TASK) as partitioned_df:
        examples = _with_base_features(partitioned_df).withColumns(
            {
                "label": label,
                "clues": features,
                "hold_out": hold_out,
                "batch": F.col("line_id"),
            }
        )
        return train_and_predict(examples, "line_id", "predicted_group")
