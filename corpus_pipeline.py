"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema and ignore extra columns. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm import language, mixing
from ledgerprep.llm.corpus import load_table, ensure_min_partitions
from ledgerprep.llm.line_dedup import drop_duplicate_lines
from ledgerprep.llm.near_dedup import drop_near_duplicates
from ledgerprep.llm.packing import pack_documents
from ledgerprep.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, piece_digests
from ledgerprep.llm.tokens import tokenizer_path
from ledgerprep.session import build_session
from ledgerprep.sources.workspace import discard_work_tables, scratch_tables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in unrecognized languages and fill null ``lang`` values with the prediction.

    The language filters are trained on the labeled rows; if there are none, all rows are dropped.
    Texts that are null, empty or have no letters are dropped. Duplicate rows get the same result.
    """
    docs = ensure_min_partitions(docs.select(*COLUMNS))
    predictions = language.identify_languages(
        docs, language.train_language_filters(docs)
    )
    recognized_docs = predictions.filter(language.is_recognised())
    return recognized_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more documents, and drop documents that become blank.

    ``n_chars`` is recomputed for modified documents. Other rows, including null texts, are
    unchanged.
    """
    deduped_docs = drop_duplicate_lines(ensure_min_partitions(docs.select(*COLUMNS)))
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_docs = deduped_docs.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on 5-word shingles), keeping each cluster's lowest id.

    Rows with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(ensure_min_partitions(docs.select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count, flattening the source and language distributions.

    The topic distribution is preserved. A null source or language is its own category. Rows with
    the same id use the same random draw.
    """
    margins = mixing.tempered_margins(mixing.keyword_topic())
    return (
        mixing.mix_documents(docs.select(*COLUMNS), margins)
        .filter("sampled")
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces packed into 2,048-token sequences with the same data mixture.

    A null or empty text becomes a single end-of-document token.
    """
    pieces = pack_documents(
        ensure_min_partitions(docs), tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return piece_digests(pieces, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        discard_work_tables(spark)


if __name__ == "__main__":
    main()
