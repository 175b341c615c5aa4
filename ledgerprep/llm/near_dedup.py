"""Near-duplicate detection by banded HyperMinHash sketches, confirmed on full shingle sets.

No pairs are ever listed. Instead:

1. Every text is sketched, and of identical texts only one goes on.
2. Documents that agree in a band share a bucket. All buckets with the same smallest document, their
   anchor, form a neighbourhood, so a text travels once for many bands.
3. A task links the near copies within a neighbourhood. A crowded neighbourhood is cut into blocks
   that each get the anchor, which already connects most of a large family of copies.
4. What that leaves open is finished exactly. Documents with too many shingles that no other
   component has are ruled out, which disposes of buckets that only share boilerplate. The rest are
   compared block against block, leaving out the pairs within the largest component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm import hyperminhash
from ledgerprep.llm.batches import to_binary_array, to_struct_array, text_udf
from ledgerprep.llm.corpus import filter_kept_documents, with_struct_fields
from ledgerprep.llm.near_links import TILE_KEYS, SimilarityConfig, find_tile_edges
from ledgerprep.llm.shingles import TokenizedTexts
from ledgerprep.operators.components import connected_components
from ledgerprep.operators.skew import (
    broadcast_if_small,
    lookup_join,
    materialise_lookup_table,
    default_partition_count,
)
from ledgerprep.sources.workspace import materialise, materialise_observed

# A block holds about this much text, in which a document counts for some bytes more than it has.
# So both the memory of a tile and its number of pairs are bounded.
BLOCK_BYTES = 2**21
_DOCUMENT_BYTES = 2**12


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group the documents that are connected by chains of near copies. This runs jobs.

    Gives one row per row of ``docs``, without its other columns: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (whether that is its own).

    A text that is null or has no words is linked with nothing, and so is a row with a null id; both
    are kept. Rows that share an id are one document, which is linked wherever one of its texts is.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialise(_compute_sketches(texts, similarity))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    originals = _with_original_id(linkable)
    members = _find_candidate_groups(originals.filter("doc_id = original"), similarity)
    groups = _verify_candidate_groups(members, texts, similarity)

    copies = originals.filter("doc_id != original").select("doc_id", "original")
    components = materialise_lookup_table(connected_components(groups.union(copies)))
    component = F.coalesce("component", "doc_id")
    return lookup_join(
        sketches, components.toDF("doc_id", "component"), ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The :func:`kept_rows` of ``docs`` by the verdicts of :func:`find_near_copies`."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch(texts: pa.Array) -> pa.Array:
        sets = TokenizedTexts(texts).hashed_shingles(similarity.shingle_words)
        rows = np.arange(len(texts) + 1) * hyperminhash.NUM_BUCKETS
        registers = to_binary_array(hyperminhash.sketch(sets).ravel(), rows)
        return to_struct_array(n_shingles=sets.sizes, registers=registers)

    udf = text_udf(sketch, "struct<n_shingles: bigint, registers: binary>")
    digested = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return with_struct_fields(digested, udf("text"), "n_shingles", "registers").drop(
        "text"
    )


def _min_id_per_shared_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The smallest ``doc_id`` of each key that several documents have, ready to be looked up."""
    ends = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("largest")
    )
    return materialise_lookup_table(
        ends.filter(F.col(name) < F.col("largest")).drop("largest")
    )


def _with_original_id(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the very same text."""
    found = sketches.join(
        _min_id_per_shared_key(sketches, "digest", "original"), "digest", "left"
    )
    return found.withColumn("original", F.coalesce("original", "doc_id"))


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """``anchor`` and ``doc_id`` for the documents of all shared buckets, anchors included."""
    width = similarity.band_registers * hyperminhash.REGISTER_DTYPE.itemsize
    bands = sketches.withColumn("band", F.explode(F.lit(list(range(similarity.bands)))))
    registers = F.substring("registers", F.col("band") * width + 1, width)
    buckets = bands.select("doc_id", F.xxhash64("band", registers).alias("bucket"))
    anchored = buckets.join(
        _min_id_per_shared_key(buckets, "bucket", "anchor"), "bucket"
    )
    return anchored.select("anchor", "doc_id").distinct()


def _verify_candidate_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Links that connect exactly what the near copies within the neighbourhoods connect."""
    members, counted = materialise_observed(members, rows=F.count("*"))

    def join(
        rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join a table of ids that has no more rows than there are members."""
        return lookup_join(rows, broadcast_if_small(table, counted["rows"]), [key], how)

    weighed = texts.withColumn("weight", F.octet_length("text") + _DOCUMENT_BYTES)
    texts = materialise(
        join(weighed.filter(F.col("text").rlike(r"\S")), members, "doc_id", "semi")
    )
    placed = join(texts, members, "doc_id")
    sizes = placed.groupBy("anchor").agg(_block_count(F.lit(True)).alias("blocks"))
    crowded, seen = materialise_observed(sizes.filter("blocks > 1"), rows=F.count("*"))
    sized = join(placed, crowded, "anchor", "left").fillna(1, "blocks")
    links = materialise(_compute_edges(_build_anchor_tiles(sized), similarity))
    if seen["rows"] == 0:
        return links

    components = materialise(connected_components(links)).toDF("doc_id", "component")
    crowd = join(join(members, crowded, "anchor", "semi"), components, "doc_id", "left")
    crowd = materialise(
        crowd.withColumn("component", F.coalesce("component", "doc_id"))
    )
    return components.union(_find_cross_block_edges(crowd, texts, similarity, join))


def _find_cross_block_edges(
    crowd: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    join: Callable[..., DataFrame],
) -> DataFrame:
    """The links between the components of crowded neighbourhoods that their blocks have missed.

    Neighbourhoods with the same largest component mostly overlap, and are merged under it.
    """
    documents = join(texts, crowd.drop("anchor").distinct(), "doc_id")
    crowd = join(
        crowd,
        materialise(_find_cross_component_candidates(documents, similarity)),
        "doc_id",
        "semi",
    )
    counts = crowd.groupBy("anchor", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    moved = join(crowd, counts.groupBy("anchor").agg(largest), "anchor")
    merged = materialise(
        moved.selectExpr("largest AS anchor", "doc_id", "component").distinct()
    )

    placed = join(texts, merged, "doc_id").withColumn(
        "inside", F.expr("component = anchor")
    )
    sizes = placed.groupBy("anchor").agg(
        _block_count(~F.col("inside")).alias("outer"),
        _block_count(F.col("inside")).alias("inner"),
    )
    return _compute_edges(
        _build_cross_block_tiles(join(placed, materialise(sizes), "anchor")), similarity
    )


def _block_count(belongs: Column) -> Column:
    return F.ceil(F.sum(F.when(belongs, F.col("weight")).otherwise(0)) / BLOCK_BYTES)


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id"), F.col(blocks))


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Tiles of one block each, with the anchor in all ``blocks`` of its neighbourhood."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.when(F.expr("doc_id = anchor"), all_blocks).otherwise(
        F.array(_assign_block("blocks"))
    )
    block = F.col("block")
    return members.withColumn("block", F.explode(own)).withColumns(
        {"first_block": block, "second_block": block, "component": F.col("doc_id")}
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Tiles for all pairs of blocks but those that lie both ``inside`` the largest component."""
    inside, outer = F.col("inside"), F.col("outer")
    block = F.when(inside, outer + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    partners = F.when(inside, outer).otherwise(outer + F.col("inner"))
    paired = members.filter(outer > 0).select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), partners - 1)).alias("partner"),
    )
    return paired.withColumns(
        {
            "first_block": F.least("block", "partner"),
            "second_block": F.greatest("block", "partner"),
        }
    )


def _compute_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = tiles.select(*TILE_KEYS, "block", "component", "text").repartition(
        default_partition_count(tiles), *TILE_KEYS
    )
    return rows.sortWithinPartitions(*TILE_KEYS, "block", "component").mapInArrow(
        lambda batches: find_tile_edges(batches, similarity), "a bigint, b bigint"
    )


def _find_cross_component_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The ids of the documents that have enough shingles in common with other components."""

    def hashes(texts: pa.Array) -> pa.Array:
        sets = TokenizedTexts(texts).hashed_shingles(similarity.shingle_words)
        return pa.ListArray.from_arrays(sets.offsets, sets.values.view(np.int64))

    sets = documents.withColumn("set", text_udf(hashes, "array<bigint>")("text"))
    sets = sets.select(
        "doc_id", "component", F.xxhash64("text").alias("version"), "set"
    )
    sized = materialise(sets).withColumn("size", F.size("set").cast("bigint"))
    shingles = sized.withColumn("shingle", F.explode("set")).drop("set")
    spans = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("wide")
    )
    shared = lookup_join(shingles, spans.filter("wide"), ["shingle"], "left_semi")
    counts = shared.groupBy("doc_id", "version", "size").count()
    return counts.filter(similarity.is_reached(F.col("count"), F.col("size"))).select(
        "doc_id"
    )
