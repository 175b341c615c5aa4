"""Sketches and samples for profiling a journal too large to inspect directly.

Each takes a single pass and shuffles only fixed-size summaries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.functions.numbers import to_double
from ledgerprep.schema import AMOUNT, CELLS, CURRENCY, ENTRY, UNIT, canonical_name

# 2**14 registers give distinct counts a standard error below one percent.
_DISTINCT_SKETCH_BITS = 14
# This size keeps the quantile rank error within about 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8192
_MERGE_GROUPS = 128


def _merge_group() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges all the sketches."""
    return F.spark_partition_id() % _MERGE_GROUPS


def _unpivot_summaries(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot summary columns into rows of ``column_name`` and ``summary``."""
    renamed = df.selectExpr(*id_cols, *columns).toDF(
        *id_cols, *map(canonical_name, columns)
    )
    return renamed.unpivot(list(id_cols), None, "column_name", "summary")


def distinct_profile(lines: DataFrame, columns: Sequence[str] = CELLS) -> DataFrame:
    """Return the non-null count and approximate distinct count per business unit and column."""

    def summarise_column(column: str) -> Column:
        # Hash the values first, because the sketch would skip empty strings.
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        sketch = f"hll_sketch_agg({hashed}, {_DISTINCT_SKETCH_BITS})"
        return F.expr(
            f"struct(count({column}) AS filled, {sketch} AS sketch) AS {column}"
        )

    partial = lines.groupBy(F.col(UNIT).alias("unit"), _merge_group()).agg(
        *map(summarise_column, columns)
    )
    return (
        _unpivot_summaries(partial, ["unit"], columns)
        .groupBy(F.col("unit").alias(UNIT), "column_name")
        .agg(
            F.sum("summary.filled").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def frequent_values(
    lines: DataFrame, columns: Sequence[str] = CELLS, min_share: float = 0.01
) -> DataFrame:
    """Return approximate counts of each column's values in at least ``min_share`` of the rows.

    A value with less than half that share is never returned.
    """
    # A sketch that tracks n values has a count error of at most 3.5 / n of the rows.
    max_tracked = math.ceil(15 / min_share)
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    partial = lines.groupBy(_merge_group()).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({c}, {max_tracked}) AS {c}")
            for c in columns
        ),
    )
    return (
        _unpivot_summaries(partial, ["rows"], columns)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        )
        .selectExpr(
            "rows", "column_name", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(F.col("item").isNotNull() & (F.col("count") >= F.col("rows") * cutoff))
        .selectExpr("column_name", "item AS cell_value", "count AS count_estimate")
    )


def amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count finite amounts and estimate quantiles of their absolute values, per currency."""
    abs_amounts = with_columns_evaluated_once(lines, {"size": F.abs(to_double(AMOUNT))})
    sketch = F.kll_sketch_agg_double("size", _QUANTILE_SKETCH_SIZE)
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return (
        # Spark orders NaN above infinity, so one comparison filters out both.
        abs_amounts.filter(F.col("size") < math.inf)
        .groupBy(CURRENCY, _merge_group())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(CURRENCY)
        .agg(
            F.sum("rows").alias("amount_count"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select(CURRENCY, "amount_count", *quantiles)
    )


def sample_journals(lines: DataFrame, rate: float = 0.05, seed: int = 0) -> DataFrame:
    """Return all lines of a random sample of the journals that have an entry number.

    Sampling hashes the entry number, so it is deterministic and needs no shuffle.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, got {rate}")
    num_buckets = 2**40
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), ENTRY), num_buckets) < int(
        rate * num_buckets
    )
    return lines.filter(F.col(ENTRY).isNotNull() & is_sampled)


def first_rows(df: DataFrame, n: int = 5, order_by: Column | None = None) -> DataFrame:
    """Return the first ``n`` rows by ``line_id``, or by ``order_by`` if that column is absent.

    With neither, return the first rows read.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if "line_id" in df.columns:
        order_by = F.col("line_id").try_cast("bigint")
    if order_by is None:
        return df.limit(n)
    with_position = df.withColumn("_position", order_by)
    return (
        with_position.orderBy(F.asc_nulls_last("_position")).limit(n).drop("_position")
    )
