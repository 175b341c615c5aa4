"""Utilities for loading a corpus and adding columns without name collisions."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.operators.skew import broadcast_if_small
from ledgerprep.sources.tables import table_path
from ledgerprep.sources.workspace import materialise_observed

ASCII_SPACE = " \t\n\v\f\r"

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}

DerivedColumnsFn = Callable[[Column], Mapping[str, Column]]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents`` or ``embeddings`` table from a data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition stored documents that have too few partitions. Large tables are never shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if 2 * docs.rdd.getNumPartitions() > parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster built-in ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def deterministic_uniform(seed: str, *columns: str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive_columns: DerivedColumnsFn
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    name = unique_column_name(df, "value")
    return (
        with_columns_evaluated_once(df, {name: expr})
        .withColumns(dict(derive_columns(F.col(name))))
        .drop(name)
    )


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Evaluate a struct once per row and add the given fields as columns."""
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in field_names}
    )


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive_columns: DerivedColumnsFn,
) -> DataFrame:
    """Left join ``lookup_df`` and add columns derived from the matched row (null if unmatched).

    ``on`` maps the lookup table's join keys to expressions over ``df``. The join is null-safe.
    """
    key_aliases = {key: unique_column_name(df, f"key_{key}") for key in on}
    match_col = unique_column_name(df, "found")
    values = F.struct(*(column for column in lookup_df.columns if column not in on))
    packed_df = lookup_df.select(*key_aliases, values).toDF(
        *key_aliases.values(), match_col
    )
    join_conditions = [
        on[key].eqNullSafe(F.col(name)) for key, name in key_aliases.items()
    ]
    joined_df = df.join(packed_df, join_conditions, "left")
    return joined_df.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        match_col, *key_aliases.values()
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is flagged as ``kept``. Triggers a Spark job.

    Rows with the same id and text are deduplicated. Only rows with repeated ids are grouped by text.
    """
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_repeated, metrics = materialise_observed(
        flags_by_id.filter("NOT kept OR n > 1"),
        ids=F.count("*"),
        repeated=F.count_if("kept"),
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        id_col = unique_column_name(docs, "id")
        ids = broadcast_if_small(
            ids.select(F.col("doc_id").alias(id_col)), metrics["ids"]
        )
        return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(id_col)), how)

    unique_docs = filter_by_ids(dropped_or_repeated, "anti")
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        filter_by_ids(dropped_or_repeated.filter("kept"), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
