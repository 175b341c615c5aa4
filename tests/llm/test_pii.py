"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerprep.llm import queries
from ledgerprep.llm.crf import LinearChainCRF, fit_crf
from ledgerprep.llm.pii import detect_pii, mask_text, train_tagger
from ledgerprep.llm.pii_examples import LABELLED_SCHEMA, generate_labelled_examples
from ledgerprep.llm.pii_patterns import PII_KINDS, find_pattern_spans
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_docs,
    odd_rows,
    with_colliding_columns,
)
from tests.support.tables import read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..-+ ()_aé0٣\n",
    "a@b.c",
    "255",
    "256",
    "1.1.",
    "4111111111111111",
    "+1 202555",
]


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == list(reference_pii_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@a"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_pattern_spans(f"+{unit * 300_000} @ .") == []


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2, 6, 4])
    model = LinearChainCRF(rng.normal(size=(9, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(9, size=(2, lengths.sum()))

    def find_best_path(emissions):
        def score_path(path):
            transition_score = sum(
                model.transitions[pair] for pair in pairwise((0, *path))
            )
            return transition_score + emissions[range(len(path)), path].sum()

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    sequences = np.split(model.weights[features].sum(axis=0), lengths.cumsum()[:-1])
    assert model.decode(features, lengths).tolist() == [
        label for s in sequences for label in find_best_path(s)
    ]


def test_crf_learns_labels_from_transitions_alone():
    features = np.zeros((1, 120), int)
    lengths = np.full(20, 6)
    labels = np.tile([1, 2, 0], 40)
    model = fit_crf(features, lengths, labels, (1, 3))
    assert model.decode(features, lengths).tolist() == labels.tolist()


def test_tagger_has_high_precision_and_recall_on_held_out_spans(spark, tagger):
    held_out = generate_labelled_examples(spark, seed=1).toArrow()
    rows = enumerate(held_out["spans"].to_pylist())
    expected = {
        (row_index, tuple(span.values())) for row_index, spans in rows for span in spans
    }
    predicted = set(tagger.spans(held_out["text"].combine_chunks()))
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    expected = {
        "😀 Mail jo(at)example.org, or ann@example.org.": [
            ("email", "jo(at)example.org", False),
            ("email", "ann@example.org", True),
        ],
        "Né: call (202) 555-0100\n+1 202 555 0199": [
            ("phone", "(202) 555-0100", False),
            ("phone", "+1 202 555 0199", True),
        ],
        "paid with 4111 1111 1111 1112!!": [("card", "4111 1111 1111 1112", False)],
        "Version 2.0 of 2024-03-15 cost 1,200.50 (see 12 May 2023, no. 48213).": [],
    }
    for row in detect_pii(documents(spark, make_docs(expected)), tagger).collect():
        actual = [
            (kind, row.text[start:end], from_pattern)
            for kind, start, end, from_pattern in row.spans
        ]
        assert actual == expected[row.text]


def test_masking_covers_overlapping_spans(spark):
    docs = documents(
        spark, make_docs(["é a@10.0.0.1.net, b@c.org!", "clean", "", None])
    )
    masked_df = detect_pii(docs, tagger=None).select(mask_text(F.col("spans")))
    assert [text for (text,) in masked_df.collect()] == [
        "é <EMAIL><IP>, <EMAIL>!",
        "clean",
        "",
        None,
    ]


def test_detects_pii_in_sample_corpus(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for row in read_rows(sample_dir, "documents"):
        result, base_spans = results_by_id[row["doc_id"]], sorted(
            reference_pii_spans(row["text"]), key=lambda s: s[1]
        )
        serialized, counts = [":".join(map(str, span)) for span in base_spans], Counter(
            s[0] for s in base_spans
        )
        assert result[1:5] == tuple(counts[kind] for kind in PII_KINDS)
        assert result.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        card_spans = (
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b\d{16}\b", row["text"])
        )
        assert {*serialized, *card_spans} <= set(result.spans.split(","))
        assert not result.spans or base_spans or re.search(r"@|\b\d{16}\b", row["text"])


def test_handles_edge_case_rows(spark, tagger):
    result_df = detect_pii(with_colliding_columns(documents(spark, odd_rows())), tagger)
    assert_extra_columns_preserved(result_df, "spans")
    kinds = Counter(
        tuple(span.kind for span in row.spans) for row in result_df.collect()
    )
    assert kinds == {("email", "phone"): 1, (): len(odd_rows()) - 1}
    assert detect_pii(documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, []), ("", None), ("a 1", [None, ("ip", None, 3)])]]
)
def test_tagger_trained_without_valid_spans_detects_nothing(spark, rows):
    empty_tagger = train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert list(empty_tagger.spans(pa.array(["jo(at)example.org", ""]))) == []
    assert list(empty_tagger.spans(pa.array(["", "!"]))) == []
