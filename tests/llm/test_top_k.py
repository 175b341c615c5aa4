import random

import numpy as np
import pytest

from ledgerprep.llm.top_k import PivotTable, select_pivots, top_k_inner_products
from tests.llm.support import with_colliding_columns
from tests.support.compare import assert_rows


def reference_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def table(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_matches_brute_force_across_blocks_with_ties_and_skew(spark):
    rng = random.Random(1)
    vectors = {
        n: rng.choices(range(-3, 4), k=3) if n % 3 else [2, 2, 2] for n in range(300)
    }
    df = table(spark, list(vectors.items()))
    result_df = top_k_inner_products(
        df.filter("vec_id < 70"), df, k=5, pivots=4, block_rows=32
    )
    assert_rows(result_df, reference_top_k(vectors, range(70), 5))


def test_prunes_most_clustered_vectors_without_false_negatives():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 16)).repeat(100, axis=0)
    vectors += rng.integers(-5, 6, vectors.shape)
    ids = np.arange(len(vectors))
    pivot_table = PivotTable(ids, vectors, select_pivots(vectors, 32))
    for query_id in ids[::97]:
        top_ids, _, num_scored = pivot_table.search(vectors[query_id], 5, query_id)
        ranking = np.lexsort((ids, -vectors @ vectors[query_id]))
        assert top_ids.tolist() == ranking[ranking != query_id][:5].tolist()
        assert num_scored < len(vectors) / 2


def test_handles_invalid_vectors_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    valid = {1: [1.0, 0.5], 2: [2.0], 3: [0.0, 0.0, 0.0], 4: [-1.0, 4.0]}
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [-inf]),
        (9, [1e200]),
        (None, [1.0]),
    ]
    duplicates = [(1, [1.0, 0.5]), (2, [-7.0])]
    df = with_colliding_columns(
        table(spark, [*valid.items(), *invalid, *duplicates], "double")
    )
    assert_rows(top_k_inner_products(df, df, k=9), reference_top_k(valid, valid, 9))


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 0], 2: [2**30, 1], 3: [2**30, -1], 4: []}
    df = table(spark, list(vectors.items()))
    assert_rows(top_k_inner_products(df, df, k=2), reference_top_k(vectors, vectors, 2))


@pytest.mark.parametrize("queries", [[], [(1, [1])]])
def test_empty_candidates_return_no_rows(spark, queries):
    assert (
        top_k_inner_products(table(spark, queries), table(spark, []), k=5).collect()
        == []
    )
