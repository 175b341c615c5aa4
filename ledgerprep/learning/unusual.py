"""Rank journals that pass validation but are outliers within their peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.numbers import to_money_lenient
from ledgerprep.functions.text import is_filled, normalize_code
from ledgerprep.operators.dates import parse_dates
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.operators.ordered import with_rank
from ledgerprep.operators.skew import lookup_join
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CRITICAL_CELLS,
    CURRENCY,
    EFFECTIVE_DATE,
    ENTRY,
    ENTRY_DATE,
    SOURCE,
    UNIT,
    UNKNOWN,
)
from ledgerprep.sources.workspace import materialise

MEASURES = ("debit_total", "line_count", "entry_lag_days")

# Some senders restart their entry numbers in every unit.
_JOURNAL_KEYS = [ENTRY, UNIT]
# Amounts are only comparable within the same currency.
_LEDGER_KEYS = [UNIT, CURRENCY]
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the spread, so tiny differences from near-identical peers do not get extreme scores.
_MIN_SPREAD = 0.5
# These dates could be day-first or month-first; misparsing one would add a false lag of months.
_AMBIGUOUS_DATE = r"^\D*(?:0?[1-9]|1[0-2])[-/.](?:0?[1-9]|1[0-2])[-/.]"


def _signed_log1p(measure: str) -> Column:
    return F.signum(measure) * F.log1p(F.abs(measure))


def _valid_journal_measures(lines: DataFrame) -> DataFrame:
    """Compute one row of measures per balanced journal with no missing critical values.

    A balanced journal must use a single currency, with amounts that all parse and are not all zero.
    """

    def code_or_null(cell: str) -> Column:
        return F.when(is_filled(cell), normalize_code(cell))

    is_complete = F.expr(
        " AND ".join(f"{c} IS NOT NULL" for c in (*CRITICAL_CELLS, "amount"))
    )
    date_cols = [EFFECTIVE_DATE, ENTRY_DATE]
    unambiguous_dates = {
        cell: F.when(~F.col(cell).rlike(_AMBIGUOUS_DATE), F.col(cell))
        for cell in date_cols
    }
    is_balanced = (F.sum("amount") == 0) & F.min(code_or_null(CURRENCY)).eqNullSafe(
        F.max(code_or_null(CURRENCY))
    )
    return (
        drop_empty_rows(lines)
        .withColumn("amount", to_money_lenient(AMOUNT))
        .withColumns({"is_complete": is_complete, **unambiguous_dates})
        .transform(parse_dates, date_cols)
        .groupBy(_JOURNAL_KEYS)
        .agg(
            *(
                F.coalesce(F.min(code_or_null(c)), F.lit(UNKNOWN)).alias(c)
                for c in (CURRENCY, SOURCE)
            ),
            F.sum(F.greatest("amount", F.lit(0))).cast("double").alias("debit_total"),
            F.count("*").alias("line_count"),
            F.max(F.datediff(ENTRY_DATE, EFFECTIVE_DATE)).alias("entry_lag_days"),
            (F.bool_and("is_complete") & is_balanced).alias("is_sound"),
        )
        .filter("is_sound AND debit_total > 0")
        .drop("is_sound")
    )


def _rarest_account_shares(lines: DataFrame, journals: DataFrame) -> DataFrame:
    """For each journal, compute the share of same-source journals using its rarest account group."""
    journal_groups = (
        lines.select(
            *_JOURNAL_KEYS,
            F.regexp_extract(ACCOUNT, r"^ *(\d{4})", 1).alias("account_group"),
        )
        .filter("account_group != ''")
        .distinct()
        .join(journals.select(*_JOURNAL_KEYS, SOURCE), _JOURNAL_KEYS)
    )
    shares = (
        journal_groups.groupBy(SOURCE, "account_group")
        .agg(F.count("*").alias("users"))
        .join(journals.groupBy(SOURCE).count(), SOURCE)
        .selectExpr(SOURCE, "account_group", "users / count AS share")
    )
    with_shares = lookup_join(journal_groups, shares, [SOURCE, "account_group"])
    return with_shares.groupBy(_JOURNAL_KEYS).agg(
        F.min("share").alias("rarest_account_share")
    )


def find_anomalous_journals(
    lines: DataFrame, min_score: float = 3.5, min_peers: int = 20
) -> DataFrame:
    """Find and rank valid journals that are outliers for their unit, currency and source.

    Debit total, line count and the lag from effective to entry date are compared on a log scale
    with the peer median and quartiles, which are robust to outliers. If a peer group has fewer than
    ``min_peers`` journals, all of the unit's journals in that currency are used instead. An account
    group that the source rarely posts to is scored like an equally improbable deviation.

    ``score`` is the largest deviation in standard deviations, and ``reason`` names its column.
    """
    lines = lines.withColumn(UNIT, normalize_code(UNIT))
    journals = materialise(_valid_journal_measures(lines))
    quartiles = F.struct(
        *(
            F.percentile_approx(_signed_log1p(m), [0.25, 0.5, 0.75]).alias(m)
            for m in MEASURES
        )
    )
    source_stats = journals.groupBy(*_LEDGER_KEYS, SOURCE).agg(
        F.when(F.count("*") >= min_peers, quartiles).alias("source_norm")
    )
    unit_stats = journals.groupBy(_LEDGER_KEYS).agg(quartiles.alias("unit_norm"))

    def robust_z_score(measure: str) -> Column:
        q1, median, q3 = (
            F.coalesce("source_norm", "unit_norm")[measure][i] for i in range(3)
        )
        spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
        score = F.abs(_signed_log1p(measure) - median) / spread
        return F.struct(score.alias("score"), F.lit(measure).alias("reason"))

    rarity_score = F.struct(
        F.sqrt(2 * F.abs(F.ln("rarest_account_share"))).alias("score"),
        F.lit("rarest_account_share").alias("reason"),
    )
    anomalies = (
        lookup_join(
            lookup_join(journals, source_stats, [*_LEDGER_KEYS, SOURCE]),
            unit_stats,
            _LEDGER_KEYS,
        )
        .join(_rarest_account_shares(lines, journals), _JOURNAL_KEYS, "left")
        .withColumn("largest", F.greatest(rarity_score, *map(robust_z_score, MEASURES)))
        .select(*journals.columns, "rarest_account_share", "largest.*")
        .filter(F.col("score") >= min_score)
    )
    single_group_df = anomalies.withColumn("group", F.lit("all"))
    return with_rank(
        single_group_df, ["group"], -F.col("score"), [ENTRY], "score_rank"
    ).drop("group")
