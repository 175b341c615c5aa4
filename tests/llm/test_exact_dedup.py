from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.llm import exact_dedup
from ledgerprep.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from ledgerprep.llm.quotient_filter import CountingQuotientFilter
from tests.llm.support import (
    make_doc,
    documents,
    fold,
    make_docs,
    odd_rows,
    with_colliding_columns,
)
from tests.support import brute_force as slow
from tests.support.compare import assert_rows


def reference_exact_dedup(rows):
    for text, group in slow.group_by(rows, lambda row: fold(row["text"])).items():
        ids = [row["doc_id"] for row in group]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (n, keep_id, len(ids), n == keep_id, sha256(text).hexdigest()) for n in ids
        )


@settings(max_examples=300, deadline=None)
@given(st.data(), st.sampled_from([1, 5, 12, 62]))
def test_filter_serialisation_and_merge_are_lossless(data, bits):
    multisets = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40), min_size=1
    )
    partial_counts = data.draw(st.lists(multisets, min_size=1, max_size=4))
    filters = [
        CountingQuotientFilter.of(
            np.array(list(counts)), bits, np.array(list(counts.values()))
        )
        for counts in partial_counts
    ]
    deserialised = (
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    )
    entries = CountingQuotientFilter.merged(deserialised).entries()
    assert list(zip(*entries)) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_filter_serialises_repeated_fingerprint_compactly():
    assert len(CountingQuotientFilter.of(np.full(10**6, 12345), 48).to_bytes()) < 40


def test_returns_only_duplicate_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_ENTRIES", 15_000)
    df = spark.range(100_000, numPartitions=3).selectExpr(
        "id % 99990 * 7 AS fingerprint"
    )
    assert_rows(
        find_duplicate_fingerprints(df, 20, shards=5), [(7 * n,) for n in range(10)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_fingerprint_collisions_and_skew(spark):
    rows = make_docs(
        f"Text {n % 2500}" if n % 3 else "HOT" if n % 2 else "hot" for n in range(6000)
    )
    assert_rows(
        find_exact_duplicates(documents(spark, rows), fingerprint_bits=8),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_rows(
        find_exact_duplicates(with_colliding_columns(documents(spark, rows))),
        reference_exact_dedup(rows),
    )


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    rows = [
        *make_docs(["a", "A", "b", None, ""]),
        make_doc(2, "b"),
        make_doc(None, "a"),
    ]
    deduped_df = drop_exact_duplicates(with_colliding_columns(documents(spark, rows)))
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "A"), (2, "b"), (4, "")])
