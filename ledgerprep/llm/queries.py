"""Predefined queries that run each corpus operator over the tables in a data directory.

They return decisions, counts and digests. Call the operators directly to get the texts and tokens.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm import language, mixing, pii
from ledgerprep.llm.corpus import load_table, ensure_min_partitions, text_or_empty
from ledgerprep.llm.exact_dedup import find_exact_duplicates
from ledgerprep.llm.line_dedup import drop_duplicate_lines
from ledgerprep.llm.near_dedup import find_near_duplicates
from ledgerprep.llm.near_links import SimilarityConfig
from ledgerprep.llm.packing import pack_documents
from ledgerprep.llm.pii_examples import generate_labelled_examples
from ledgerprep.llm.sharding import shard_documents
from ledgerprep.llm.token_counts import apply_edits, count_tokens
from ledgerprep.llm.tokens import tokenizer_path
from ledgerprep.llm.top_k import top_k_inner_products
from ledgerprep.sources.workspace import materialise

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _load_documents(spark, data_dir).withColumn("held_out", held_out)
    filters = language.train_language_filters(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, filters)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each 50th embedding's top 5 neighbours by inner product, after quantising to 1/256."""

    def quantise(component: Column) -> Column:
        return F.when(F.abs(component) < float("inf"), F.floor(component * 256))

    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantise))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = f"""
WITH folded AS (SELECT doc_id, {_LOWER_ASCII_SQL.format("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = _load_documents(spark, data_dir)
    return piece_digests(
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    )


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select packed pieces with a checksum in place of their token ids, plus ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    metadata_cols = "doc_tokens", "sequence_id", "offset", "source"
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_cols, *extra_cols
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards balanced by byte size.

    The boundaries are recomputed when the shard count changes, so ``grown_shard`` is null.
    """
    docs = load_table(spark, data_dir, "documents")
    return shard_documents(
        docs.withColumn("text_crc32", F.crc32(text_or_empty())), 16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, and all ``spans`` as text."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    tagger = pii.train_tagger(generate_labelled_examples(spark))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.detect_pii(_load_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking pattern-matched PII."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER)
    docs_with_spans = pii.detect_pii(_load_documents(spark, data_dir), tagger=None)
    counts_df = count_tokens(docs_with_spans, tokenizer).select(
        "doc_id",
        "n_tokens",
        "token_tree",
        pii.masking_edits(F.col("spans")).alias("edits"),
        F.when(F.size("spans") > 0, F.col("text")).alias("text"),
    )
    materialised_df = materialise(counts_df).withColumn(
        "tokens_before", F.col("n_tokens")
    )
    return apply_edits(materialised_df, F.col("edits"), tokenizer).select(
        "doc_id",
        "tokens_before",
        F.size("edits").cast("bigint").alias("n_edits"),
        F.col("n_tokens").alias("tokens_after"),
        "reencoded_chars",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    deduplicated_df = drop_duplicate_lines(_load_documents(spark, data_dir))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS stripped,
        {_LOWER_ASCII_SQL.format("stripped")} AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
        AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed
    WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a tempered source/language mix."""
    doc_features = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        mixing.keyword_topic().alias("topic"),
        mixing.word_count().alias("n_tokens"),
    )
    margins = mixing.tempered_margins("topic")
    return mixing.mix_documents(materialise(doc_features), margins, tokens="n_tokens")
