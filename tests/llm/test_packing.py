import random
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.llm import packing, queries
from ledgerprep.llm.packing import assemble_sequences, pack_documents
from ledgerprep.llm.queries import PACKING_TOKENIZER
from ledgerprep.llm.round_robin import DeficitRoundRobin
from ledgerprep.llm.tokens import tokenizer_path
from tests.llm.support import (
    make_doc,
    documents,
    make_docs,
    odd_rows,
    random_text,
    token_ids,
    with_colliding_columns,
)
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def pack(docs, **options):
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), end_id=1, **options)


def encode_document(text) -> bytes:
    return np.array([*token_ids(PACKING_TOKENIZER, text), 1], "<u4").tobytes()


def assert_contiguous(pieces, offset_col: str, total_length: int) -> None:
    pieces = sorted(pieces, key=lambda piece: piece[offset_col])
    boundaries = accumulate((piece.length for piece in pieces), initial=0)
    assert [*(piece[offset_col] for piece in pieces), total_length] == list(boundaries)


def assert_sequences_are_full(pieces, sequence_length: int) -> None:
    total_tokens = sum(piece.length for piece in pieces)
    for sequence_id, group in slow.group_by(
        pieces, lambda piece: piece.sequence_id
    ).items():
        assert_contiguous(
            group,
            "offset",
            min(sequence_length, total_tokens - sequence_id * sequence_length),
        )


def allocate_tokens(lengths, weights, window_size):
    """Return a matrix of token counts with one row per window and one column per queue."""
    scheduler = DeficitRoundRobin(np.array(lengths), np.array(weights), window_size)
    allocation = np.zeros((-(-sum(lengths) // window_size), len(lengths)), int)
    for queue in np.flatnonzero(lengths):
        windows, tokens_sent, offsets = scheduler.turns(queue, 0, lengths[queue])
        assert offsets.tolist() == allocation[windows].sum(axis=1).tolist()
        allocation[windows, queue] = np.diff(tokens_sent, append=lengths[queue])
    return allocation


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3000), st.floats(1e-6, 1)), min_size=1, max_size=6
    ),
    st.sampled_from([3, 16, 2048]),
)
def test_round_robin_fills_windows_and_allocates_all_tokens(queues, window_size):
    lengths, weights = zip(*queues)
    allocation = allocate_tokens(lengths, weights, window_size)
    assert (allocation >= 0).all() and allocation.sum(axis=0).tolist() == list(lengths)
    assert set(allocation[:-1].sum(axis=1)) <= {window_size}


def test_deficit_carryover_keeps_cumulative_allocation_proportional():
    weights = np.array([0.613, 0.3, 0.0837, 0.0033])
    cumulative_tokens = allocate_tokens([50_000] * 4, weights, 50)[:1500].cumsum(axis=0)
    assert (
        np.abs(cumulative_tokens - np.outer(np.arange(1, 1501) * 50, weights)).max()
        < 1.5
    )


def test_sample_corpus_round_trips_and_preserves_source_mix_per_sequence(
    spark, sample_dir
):
    pieces = queries.packing(spark, sample_dir).collect()
    assert_sequences_are_full(pieces, 2048)
    pieces_by_doc = slow.group_by(pieces, lambda piece: piece.doc_id)
    source_tokens = Counter()
    for row in read_rows(sample_dir, "documents"):
        ids, doc_pieces = encode_document(row["text"]), pieces_by_doc.pop(row["doc_id"])
        assert_contiguous(doc_pieces, "start", len(ids) // 4)
        assert all(
            p.ids_crc32 == crc32(ids[4 * p.start :][: 4 * p.length]) for p in doc_pieces
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {len(ids) // 4}
        source_tokens[row["source"]] += len(ids) // 4
    assert not pieces_by_doc

    packed_tokens = Counter()
    for piece in pieces:
        packed_tokens[piece.sequence_id, piece.source] += piece.length
    for sequence_id in range(source_tokens.total() // 2048):
        for source, tokens in source_tokens.items():
            assert (
                abs(
                    packed_tokens[sequence_id, source]
                    - 2048 * tokens / source_tokens.total()
                )
                < 3
            )


def test_custom_weights_are_respected_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(1)
    sources = ["web"] * 4 + ["books", "unlisted", None]
    rows = [
        make_doc(n, random_text(rng, rng.randrange(60)), source=sources[n % 7])
        for n in range(400)
    ]
    options = {"sequence_length": 40, "weights": {"web": 4, "books": 3, None: 1}}
    pieces = pack(documents(spark, rows), **options).collect()
    assert_sequences_are_full(pieces, 40)
    book_tokens = Counter(
        p.sequence_id for p in pieces if p.source == "books" for _ in range(p.length)
    )
    assert {book_tokens[sequence_id] for sequence_id in range(max(book_tokens))} == {15}

    monkeypatch.setattr(packing, "TOKENS_PER_TASK", 1000)
    assert_rows(pack(documents(spark, rows[::-1]).coalesce(2), **options), pieces)


@pytest.mark.parametrize(("words", "padding"), [(11, 0), (12, 3)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces = pack(documents(spark, make_docs(["a " * words])), sequence_length=8)
    (a_id,) = token_ids(PACKING_TOKENIZER, "a")
    assert_rows(
        assemble_sequences(pieces, pad_id=0, sequence_length=8),
        [
            (0, [a_id] * 8, [0], [8]),
            (1, [a_id] * (words - 8) + [1] + [0] * padding, [0], [words - 7]),
        ],
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    pieces = pack(with_colliding_columns(documents(spark, rows))).collect()
    assert_sequences_are_full(pieces, 2048)

    def enumerate_tokens(doc_id, start, ids):
        return (
            (doc_id, *token) for token in enumerate(memoryview(ids).cast("I"), start)
        )

    expected = Counter(
        t
        for row in rows
        for t in enumerate_tokens(row["doc_id"], 0, encode_document(row["text"]))
    )
    assert (
        Counter(t for p in pieces for t in enumerate_tokens(p.doc_id, p.start, p.ids))
        == expected
    )
