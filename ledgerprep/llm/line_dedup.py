"""Dropping the lines that many documents share, such as menus, footers and licence notes.

Lines travel only as 128-bit hashes with their position. The positions to drop are then joined to
the whole documents, so the texts are shuffled once and never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import with_columns_evaluated_once
from ledgerprep.llm.corpus import (
    ASCII_SPACE,
    lower_ascii,
    unique_column_name,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)
from ledgerprep.operators.skew import lookup_join
from ledgerprep.sources.workspace import materialise

_HASH_COLUMNS = ["high", "low"]
# A line is counted and joined under this many keys, so that one in every document is spread out.
_NUM_SALTS = 1024


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Replace ``text`` by its lines that stay, and add ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``, and are compared without outer ASCII white space and with A to Z in lower
    case. A line that then has ``min_length`` characters and is in ``min_documents`` documents stays
    only in the one with the largest id, there as often as it occurs. This runs jobs.

    A null or empty text is one empty line and stays as it is. Rows that share an id count as one
    document, and each loses lines from its own text. A null id is smaller than any other.
    """
    lines = materialise(_hash_lines(docs, min_length))
    lines = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), _NUM_SALTS))
    # Both lookups grow with the corpus, so they are hashed per partition and never broadcast.
    shared = _find_frequent_lines(lines, min_documents).hint("shuffle_hash")
    repeats = lookup_join(lines, shared, [*_HASH_COLUMNS, "salt"], "inner").filter(
        "NOT doc_id <=> keeper"
    )
    drops = repeats.groupBy("doc_id", "version").agg(
        F.collect_set("position").alias("positions")
    )

    dropped = unique_column_name(docs, "dropped")
    marked = with_lookup_columns(
        docs,
        materialise(drops).hint("shuffle_hash"),
        {"doc_id": F.col("doc_id"), "version": _text_version()},
        lambda found: {dropped: found["positions"]},
    )
    rebuilt = with_derived_columns(
        marked, _split_lines(), lambda lines: _reassemble_text(lines, F.col(dropped))
    )
    return rebuilt.drop(dropped)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _text_version() -> Column:
    """Tells apart different texts under one id."""
    return F.xxhash64("text")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """One row for every line that is long enough to be dropped."""
    versions = docs.select("doc_id", "text", _text_version().alias("version"))
    lines = versions.select(
        "doc_id", "version", F.posexplode(_split_lines()).alias("position", "line")
    )
    lines = with_columns_evaluated_once(
        lines, {"stripped": F.btrim("line", F.lit(ASCII_SPACE))}
    )
    long_enough = lines.filter(F.length("stripped") >= min_length)
    return long_enough.withColumn("key", lower_ascii(F.col("stripped"))).select(
        "doc_id",
        "version",
        "position",
        *(F.xxhash64(F.lit(half), "key").alias(half) for half in _HASH_COLUMNS),
    )


def _find_frequent_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The ``keeper`` of each line that is in too many documents, once per salt that it has."""
    holders = lines.select(*_HASH_COLUMNS, "doc_id", "salt").distinct()
    counted = holders.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("documents"),
        F.max("doc_id").alias("keeper"),
        F.collect_set("salt").alias("salts"),
    )
    shared = counted.filter(F.col("documents") >= min_documents)
    return shared.select(*_HASH_COLUMNS, F.explode("salts").alias("salt"), "keeper")


def _reassemble_text(lines: Column, dropped: Column) -> dict[str, Column]:
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    joined = F.array_join(F.transform(staying, lambda position: lines[position]), "\n")
    return {
        "text": F.when(dropped.isNull(), F.col("text")).otherwise(joined),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
    }
