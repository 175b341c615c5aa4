import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.llm import hyperminhash, near_dedup, queries
from ledgerprep.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ledgerprep.llm.near_links import SimilarityConfig
from ledgerprep.llm.shingles import ShingleSets, TokenizedTexts
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    fold,
    make_docs,
    odd_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def shingles(text, width):
    words = fold(text).split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_dedup(rows, width):
    shingle_sets = [(row["doc_id"], shingles(row["text"], width)) for row in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    min_ids = {
        doc_id: min(group)
        for doc_id, group in slow.find_connected_components(edges).items()
    }
    return [
        (n, len(ngrams), min_ids.get(n, n), min_ids.get(n, n) == n)
        for n, ngrams in shingle_sets
    ]


def perturb_text(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["x", "y"])
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄä \n\v\xa0\x1c\x00", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_counts_and_overlaps_match_reference(texts, width):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    for actual in (tokenized.hashed_shingles(width), tokenized.exact_shingles(width)):
        shingle_sets = [
            set(part) for part in np.split(actual.values, actual.offsets[1:-1])
        ]
        assert actual.sizes.tolist() == [len(shingles(text, width)) for text in texts]
        expected = [
            len(shingles(texts[0], width) & shingles(text, width)) for text in texts
        ]
        assert [len(shingle_sets[0] & other) for other in shingle_sets] == expected


@pytest.mark.parametrize("union", [10, 200, 20_000])
@pytest.mark.parametrize("similarity", [0, 0.4, 0.8])
def test_jaccard_estimates_and_densified_registers_are_unbiased(union, similarity):
    rng = np.random.default_rng(0)
    samples = defaultdict(list)
    size = round(union * (1 + similarity) / 2)
    for _ in range(200):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        values = np.sort([hashes[:size], hashes[-size:]]).ravel()
        sketch_a, sketch_b = hyperminhash.sketch(
            ShingleSets(values, np.array([0, size, 2 * size]))
        )
        estimate = hyperminhash.estimate_jaccard(
            sketch_a, size, sketch_b[None], np.array([size])
        )
        assert hyperminhash.may_reach_threshold(similarity, *estimate)
        samples["estimate"].append(estimate[0])
        samples["agreement"].append(np.mean(sketch_a == sketch_b))
    assert list(map(np.mean, samples.values())) == pytest.approx(
        [similarity] * 2, abs=0.015
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = reference_near_dedup(read_rows(sample_dir, "documents"), 4)
    assert_rows(queries.near_dedup(spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_near_duplicates_in_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 40_000)
    rng = random.Random(1)
    original = random_text(rng, 100)
    boilerplate = random_text(rng, 40)
    texts = [perturb_text(original, rng.randrange(1, 7), rng) for _ in range(150)] + [
        original
    ] * 30
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(3, 20))}" for _ in range(100)
    ]
    texts += [perturb_text(text, 2, rng) for text in rng.sample(texts, 60)]
    rows = make_docs(rng.sample(texts, len(texts)))
    assert_rows(
        find_near_duplicates(documents(spark, rows)), reference_near_dedup(rows, 5)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        "a b c d e f",
        "a b c d",
        "A b\tc d e",
        "a b c",
        "p q r s t u v",
        "p q r s t u v w x",
    ]
    docs = with_colliding_columns(documents(spark, make_docs(texts)))
    deduped_df = drop_near_duplicates(docs, SimilarityConfig(shingle_words=1))
    assert_rows(deduped_df.select("doc_id"), [(0,), (3,), (4,), (5,)])
    assert_extra_columns_preserved(deduped_df)


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    assert_rows(
        find_near_duplicates(with_colliding_columns(documents(spark, rows))),
        reference_near_dedup(rows, 5),
    )
