"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. An edit is looked up
in the tree. Only the leaves containing it or the character on either side of it are re-encoded,
since no pre-token outside them can change. Their ancestors' sums are then recomputed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm import tokens
from ledgerprep.llm.batches import slice_by_bytes, to_struct_array, text_udf
from ledgerprep.llm.corpus import (
    text_or_empty,
    with_derived_columns,
    with_struct_fields,
)
from ledgerprep.llm.edits import Edit, normalize_edits, splice
from ledgerprep.llm.segment_tree import CHARS, TOKENS, SegmentTree

LEAF_WORDS = 16
# If an insertion would grow leaves beyond this size, the tree is rebuilt with more leaves.
_MAX_LEAF_WORDS = 4 * LEAF_WORDS

_EDIT_RESULT_SCHEMA = "struct<text: string, token_tree: binary, n_tokens: bigint, reencoded_chars: bigint>"
_ARROW_EDIT_RESULT = pa.struct(
    {
        "text": pa.string(),
        "token_tree": pa.binary(),
        "n_tokens": pa.int64(),
        "reencoded_chars": pa.int64(),
    }
)


@dataclass
class _Region:
    """Consecutive leaves affected by edits, and the character range they cover."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, and the ``token_tree`` that :func:`apply_edits` updates incrementally.

    Reads only ``text`` and does not shuffle. A null or empty text has no tokens, and duplicate
    rows get the same result. The tree is serialized to bytes and can be stored with its document.
    """
    get_encoder, _ = tokens.broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        trees = build_trees(get_encoder(), texts)
        return to_struct_array(
            n_tokens=[tree.totals[TOKENS] for tree in trees],
            token_tree=[tree.to_bytes() for tree in trees],
        )

    udf = text_udf(
        count_batch, "struct<n_tokens: bigint, token_tree: binary>", tokens.SLICE_BYTES
    )
    return with_struct_fields(docs, udf("text"), "n_tokens", "token_tree")


def apply_edits(docs: DataFrame, edits: Column, tokenizer_file: str) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``docs`` must come from :func:`count_tokens` or this function, with the same tokenizer.
    ``edits`` is an array of ``start``, ``end`` and ``replacement``, with code point offsets into
    the unedited text. Rows without edits are unchanged, and their texts are not sent to Python.

    Edits apply by start, then end, then array order. Offsets are clamped to the text bounds and to
    the end of the previous edit. An edit without a start is ignored, one without an end inserts,
    and one without a replacement deletes. A null text is treated as empty. A tree that is null or
    was built for a text of a different length is rebuilt.
    """
    get_encoder, _ = tokens.broadcast_encoder(docs.sparkSession, tokenizer_file)

    def edit_row(row: dict) -> tuple:
        tree = row["token_tree"] and SegmentTree.from_bytes(row["token_tree"])
        text, tree, reencoded_chars = edit_document(
            get_encoder(), row["text"], tree, row["edits"]
        )
        return text, tree.to_bytes(), tree.totals[TOKENS], reencoded_chars

    @F.arrow_udf(_EDIT_RESULT_SCHEMA)
    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_bytes(batch.field("text")):
                results = [row and edit_row(row) for row in batch[rows].to_pylist()]
                yield pa.array(results, _ARROW_EDIT_RESULT)

    def merge_result(result: Column) -> dict[str, Column]:
        columns = {
            name: F.coalesce(result[name], name)
            for name in ("text", "n_tokens", "token_tree")
        }
        return {
            **columns,
            "reencoded_chars": F.coalesce(result["reencoded_chars"], F.lit(0)),
        }

    inputs = F.struct(text_or_empty().alias("text"), "token_tree", edits.alias("edits"))
    return with_derived_columns(
        docs, edit_batches(F.when(F.size(edits) > 0, inputs)), merge_result
    )


def build_trees(encoder: tokens.WordEncoder, texts: pa.Array) -> list[SegmentTree]:
    """Build a segment tree for each text. Texts must be non-null."""
    return [
        SegmentTree.over(_build_leaves(sums)) for sums in _prefix_sums(encoder, texts)
    ]


def edit_document(
    encoder: tokens.WordEncoder, text: str, tree: SegmentTree | None, edits: list[dict]
) -> tuple[str, SegmentTree, int]:
    """Apply edits and return the new text, its tree, and the number of re-encoded characters."""
    edits = normalize_edits(edits, len(text))
    edited_text = splice(text, edits)
    if not tree or tree.totals[CHARS] != len(text):
        return (
            edited_text,
            build_trees(encoder, pa.array([edited_text]))[0],
            len(edited_text),
        )

    regions = _find_edited_regions(tree, edits)
    region_texts = [
        splice(text, region.edits, region.start, region.end) for region in regions
    ]
    region_sums = _prefix_sums(encoder, pa.array(region_texts, pa.string()))
    # Process right to left so that inserted leaves do not shift the remaining regions.
    for region, sums in reversed(list(zip(regions, region_sums))):
        first = region.first_leaf
        stop = region.last_leaf + 1
        if len(sums) <= (stop - first) * _MAX_LEAF_WORDS:
            tree.update(first, _build_leaves(sums, stop - first))
        else:
            suffix = tree.leaves[stop:]
            new_leaves = [
                tree.leaves[:first],
                _build_leaves(sums),
                suffix[suffix[:, CHARS] > 0],
            ]
            tree = SegmentTree.over(np.concatenate(new_leaves))
    return edited_text, tree, sum(map(len, region_texts))


def _prefix_sums(encoder: tokens.WordEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's cumulative character and token counts at each word start and its end."""
    sums, offsets = encoder.measure(texts)
    return [sums[start : stop + 1] for start, stop in pairwise(offsets.tolist())]


def _build_leaves(sums: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Distribute words evenly over ``num_leaves`` leaves, by default sized by ``LEAF_WORDS``."""
    num_words = len(sums) - 1
    num_leaves = num_leaves or num_words // LEAF_WORDS + 1
    boundaries = sums[np.arange(num_leaves + 1) * num_words // num_leaves]
    return boundaries[1:] - boundaries[:-1]


def _find_edited_regions(tree: SegmentTree, edits: list[Edit]) -> list[_Region]:
    regions = []
    for edit in edits:
        leaf, start, _ = tree.find(edit.start - 1)
        if not regions or leaf > regions[-1].last_leaf:
            regions.append(_Region(leaf, start))
        regions[-1].last_leaf, _, regions[-1].end = tree.find(edit.end)
        regions[-1].edits.append(edit)
    return regions
