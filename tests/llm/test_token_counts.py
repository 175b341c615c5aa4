import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerprep.llm import queries
from ledgerprep.llm.pii_patterns import find_pattern_spans
from ledgerprep.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from ledgerprep.llm.segment_tree import SegmentTree
from ledgerprep.llm.token_counts import (
    apply_edits,
    build_trees,
    count_tokens,
    edit_document,
)
from ledgerprep.llm.tokens import WordEncoder, tokenizer_path
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    odd_rows,
    random_text,
    token_ids,
    tokenizer,
    with_colliding_columns,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows

FRAGMENTS = [*" \n\t\r,.'!7aZéİΣß語😀\xa0\x85 　́\x1c\x00", " the", "'ll", " a b c" * 6]
texts = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=60).map(
    "".join
)
edits = st.fixed_dictionaries(
    {"start": st.integers(-2, 150), "end": st.integers(-2, 150), "replacement": texts}
)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER]
)


@cache
def encoder(name=COUNTING_TOKENIZER):
    return WordEncoder(tokenizer(name))


def count(text):
    return len(token_ids(COUNTING_TOKENIZER, text))


def make_edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        texts | st.text() | st.text(st.characters(max_codepoint=0x540)), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, batch):
    ids, offsets = encoder(name).encode(pa.array(batch))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [token_ids(name, text) for text in batch]


@parametrize_tokenizers
def test_encodes_low_code_points_before_each_boundary_type(name):
    text = "".join(f"{c}, a{c}!{c} \n{c}{c}" for c in map(chr, range(0x3100)))
    assert encoder(name).encode(pa.array([text]))[0].tolist() == token_ids(name, text)


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(prefix_space_tokenizer).check()


@parametrize_tokenizers
@settings(max_examples=200, deadline=None)
@given(texts, st.lists(st.lists(edits, max_size=4), max_size=4))
def test_segment_tree_stays_exact_across_edit_batches(name, text, edit_batches):
    (tree,) = build_trees(encoder(name), pa.array([text]))
    for batch in edit_batches:
        text, tree, _ = edit_document(encoder(name), text, tree, batch)
        assert tree.totals == [len(text), len(token_ids(name, text))]
        assert tree.to_bytes() == SegmentTree.over(tree.leaves).to_bytes()


def test_small_edit_reencodes_few_chars_after_large_insertion():
    text = random_text(random.Random(1), 20_000)
    (tree,) = build_trees(encoder(), pa.array([text]))
    text, tree, _ = edit_document(encoder(), text, tree, [make_edit(500, 500, text)])
    text, tree, reencoded_chars = edit_document(
        encoder(), text, tree, [make_edit(9000, 9003, "  x")]
    )
    assert reencoded_chars < 400 and tree.totals == [len(text), count(text)]


def test_handles_incomplete_overlapping_and_out_of_range_edits():
    edge_case_edits = [
        make_edit(50, 60, "!"),
        None,
        make_edit(None, 1, "?"),
        make_edit(2, 5, "Y"),
        make_edit(1, 3, "X"),
    ]
    edge_case_edits += [
        make_edit(6, None, "+"),
        make_edit(6, 7, None),
        make_edit(-4, -2, "<"),
    ]
    (tree,) = build_trees(encoder(), pa.array(["abcdefgh"]))
    for input_tree in (tree, None, SegmentTree.over(np.array([[3, 99]]))):
        text, tree, _ = edit_document(
            encoder(), "abcdefgh", input_tree, edge_case_edits
        )
        assert (text, tree.totals) == ("<aXYf+h!", [8, count("<aXYf+h!")])


def test_incremental_counts_match_full_recount_on_masked_sample_corpus(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in queries.token_counts(spark, sample_dir).collect()
    }
    rows = read_rows(sample_dir, "documents")
    for row in rows:
        masked = row["text"]
        spans = find_pattern_spans(row["text"])
        for kind, start, end in sorted(spans, key=lambda span: -span.start):
            masked = f"{masked[:start]}<{kind.upper()}>{masked[end:]}"
        assert results_by_id[row["doc_id"]][1:4] == (
            count(row["text"]),
            len(spans),
            count(masked),
        )
    edited_doc_chars = sum(
        len(row["text"]) for row in rows if results_by_id[row["doc_id"]].n_edits
    )
    assert (
        0
        < sum(row.reencoded_chars for row in results_by_id.values())
        < edited_doc_chars / 5
    )


def test_handles_edge_case_rows(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    counted_df = count_tokens(
        with_colliding_columns(documents(spark, odd_rows())), path
    )
    prefix_edits = F.expr(
        "array(named_struct('start', 0, 'end', 2, 'replacement', ' Né '))"
    )
    edited_df = apply_edits(
        counted_df, F.when(F.col("doc_id") % 2 == 0, prefix_edits), path
    )
    assert_extra_columns_preserved(edited_df, "n_tokens")
    expected = [
        f" Né {(text or '')[2:]}" if doc_id is not None and doc_id % 2 == 0 else text
        for doc_id, text, *_ in map(dict.values, odd_rows())
    ]
    assert_rows(
        edited_df.select("text", "n_tokens"), [(text, count(text)) for text in expected]
    )
    assert (
        apply_edits(
            count_tokens(documents(spark, []), path), prefix_edits, path
        ).collect()
        == []
    )
