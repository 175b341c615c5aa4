"""Fill missing currency codes and validate the mapping from business units to currencies.

Unless stated otherwise, codes are compared exactly. Only null counts as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.text import all_non_blank, normalize_code
from ledgerprep.operators.skew import with_group_aggregates
from ledgerprep.schema import CURRENCY, CURRENCY_MARKER, UNIT


def distinct_currencies(lines: DataFrame) -> DataFrame:
    """Return each distinct non-null currency code with its line count."""
    with_currency = lines.filter(F.col(CURRENCY).isNotNull())
    return with_currency.groupBy(CURRENCY).agg(F.count("*").alias("line_count"))


def single_currency_subquery(lines: DataFrame) -> Column:
    """Return a scalar subquery for the currency code, or null unless exactly one is in use.

    The subquery short-circuits at the first differing code, which avoids a full scan of a
    multi-currency journal.
    """
    codes = lines.select(CURRENCY).filter(F.col(CURRENCY).isNotNull())
    any_code = codes.limit(1).scalar()
    different_code = codes.filter(F.col(CURRENCY) != any_code).limit(1).scalar()
    return F.when(different_code.isNull(), any_code)


def single_currency_agg() -> Column:
    """Return an aggregate for a group's currency code, or null unless it has exactly one."""
    return F.when(F.min(CURRENCY) == F.max(CURRENCY), F.min(CURRENCY))


def fill_currency(df: DataFrame, single_currency: Column | None = None) -> DataFrame:
    """Fill null codes with the only currency in use, or else mark them for the unit mapping.

    The mapping needs a business unit column, so no marker is set without one. By default,
    ``single_currency`` is computed over all of ``df``. For a streaming DataFrame it defaults to
    null, since later rows may introduce another currency.
    """
    if CURRENCY not in df.columns:
        return df
    if single_currency is None:
        single_currency = (
            F.lit(None) if df.isStreaming else single_currency_subquery(df)
        )
    fallbacks = [single_currency]
    if UNIT in df.columns:
        fallbacks.append(F.lit(CURRENCY_MARKER))
    return df.withColumn(CURRENCY, F.coalesce(CURRENCY, *fallbacks))


def fill_currency_per_extract(lines: DataFrame) -> DataFrame:
    """Apply :func:`fill_currency` per extract and record each code's source in ``basis``."""
    is_missing = F.col(CURRENCY).isNull()
    single_currency = F.col("_only_code")
    with_extract_currency = with_group_aggregates(
        lines,
        ["extract_id"],
        {"_only_code": F.when(F.bool_or(is_missing), single_currency_agg())},
        row_id="line_id",
        having=single_currency.isNotNull(),
        onto=lines.filter(is_missing),
    )
    is_marked = F.col(CURRENCY) == CURRENCY_MARKER
    basis = F.when(single_currency.isNotNull(), "only_code").when(is_marked, "marker")
    filled = (
        fill_currency(with_extract_currency, single_currency)
        .withColumn("basis", basis)
        .drop("_only_code")
    )
    # Most lines already have a currency code, so they bypass the join.
    return (
        lines.filter(~is_missing)
        .withColumn("basis", F.lit("given"))
        .unionByName(filled)
    )


def fill_currency_from_units(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Fill null codes from the unit mapping; add ``basis`` and ``contradicts_mapping``."""
    source_code = F.col(CURRENCY)
    mapped_code = F.col("currency_code")
    basis = (
        F.when(source_code.isNotNull(), "given")
        .when(mapped_code.isNotNull(), "mapping")
        .otherwise("marker")
    )
    return (
        lines.join(units.select(UNIT, "currency_code"), UNIT, "left")
        .withColumns(
            {
                CURRENCY: F.coalesce(source_code, mapped_code, F.lit(CURRENCY_MARKER)),
                "basis": basis,
                "contradicts_mapping": F.coalesce(
                    source_code != mapped_code, F.lit(False)
                ),
            }
        )
        .select(*lines.columns, "basis", "contradicts_mapping")
    )


def infer_unit_currencies(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Compare each unit's most frequent code (trimmed, case-insensitive) with its mapped code."""
    counts = (
        lines.filter(all_non_blank([UNIT, CURRENCY]))
        .groupBy(
            normalize_code(UNIT).alias(UNIT), normalize_code(CURRENCY).alias("code")
        )
        .agg(F.count("*").alias("lines"))
    )
    inferred = counts.groupBy(UNIT).agg(
        F.min_by("code", F.struct(-F.col("lines"), "code")).alias("currency_code"),
        F.sum("lines").alias("line_count"),
        (F.max("lines") / F.sum("lines")).alias("code_share"),
    )
    mapping = units.select(UNIT, F.col("currency_code").alias("mapped_code"))
    status = (
        F.when(F.col("mapped_code").isNull(), "unmapped")
        .when(F.col("mapped_code") == F.col("currency_code"), "agrees")
        .otherwise("differs")
    )
    joined = inferred.join(mapping, UNIT, "left")
    return joined.withColumn("mapping_status", status).drop("mapped_code")
