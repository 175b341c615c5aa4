import re

import numpy as np
import pytest

from ledgerprep.llm import mixing, queries
from ledgerprep.llm.mixing import Margin, mix_documents
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_docs,
    odd_rows,
    with_colliding_columns,
)
from tests.support.compare import assert_rows, get_executed_plan


def sum_weighted_tokens(pdf, column, weight):
    return (pdf["n_tokens"] * weight).groupby(pdf[column], dropna=False).sum()


@pytest.mark.parametrize("cells_per_task", [0, mixing.CELLS_PER_TASK])
def test_weights_match_reference_raking_and_sample_meets_targets(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "least(id % 6, 2) AS source",
        "int(id % 4 = 0) AS lang",
        "int(id % 10 < 3) AS topic",
        "1 + id % 7 AS n_tokens",
    )
    targets = {"source": [0.3, 0.3, 0.4], "lang": [0.6, 0.4], "topic": [0.5, 0.5]}
    margins = [
        Margin(column, dict(zip("012", shares))) for column, shares in targets.items()
    ]
    pdf = mix_documents(docs, margins, token_share=0.1, tokens="n_tokens").toPandas()

    budget = 0.1 * pdf["n_tokens"].sum()
    weights = np.ones(len(pdf))
    for column, shares in list(targets.items()) * 30:
        factors = (
            budget
            * np.array(shares)
            / sum_weighted_tokens(pdf, column, weights).to_numpy()
        )
        weights *= factors[pdf[column]]
    assert np.abs(pdf["probability"] - weights).max() < 1e-3
    for column, shares in targets.items():
        sampled_shares = sum_weighted_tokens(pdf, column, pdf["sampled"]) / budget
        assert sampled_shares.tolist() == pytest.approx(shares, rel=0.08)


def test_underrepresented_levels_are_fully_sampled_and_unlisted_levels_excluded(spark):
    sizes = {"large": 70, "small": 10, "unlisted": 10, None: 10, "blank": 0}
    rows = [
        make_doc(n, "word " * num_words, source=name)
        for n, (name, num_words) in enumerate(sizes.items())
    ]
    margin = Margin("source", {"large": 7, "small": 12, None: 1})
    assert_rows(
        mix_documents(documents(spark, rows), [margin], 0.4).select(
            "source", "probability"
        ),
        [
            ("large", 0.2),
            ("small", 1.0),
            ("unlisted", 0.0),
            (None, 0.2),
            ("blank", 0.0),
        ],
    )


def test_sample_corpus_matches_all_margins_without_python_udfs(spark, sample_dir):
    mixed_df = queries.source_mixing(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(mixed_df))
    pdf = mixed_df.toPandas()
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 1}.items():
        shares = sum_weighted_tokens(pdf, column, 1) ** exponent
        expected = 0.6 * pdf["n_tokens"].sum() * shares / shares.sum()
        assert len(expected) > 2
        assert np.allclose(
            sum_weighted_tokens(pdf, column, pdf["probability"]), expected, rtol=1e-3
        )


def test_keyword_topic_and_word_count(spark):
    docs = documents(
        spark, make_docs(["x = 1 | License", " x  = 1\n", "a | b", "plain", None])
    )
    actual = docs.select(mixing.keyword_topic(), mixing.word_count()).collect()
    assert actual == [
        ("legal", 5),
        ("technical", 3),
        ("listing", 3),
        ("general", 1),
        ("general", 0),
    ]


def test_handles_edge_cases(spark):
    margins = mixing.tempered_margins(mixing.keyword_topic())
    mixed_df = mix_documents(
        with_colliding_columns(documents(spark, odd_rows())), margins
    )
    assert_extra_columns_preserved(mixed_df, "sampled")
    results = mixed_df.collect()
    assert len(results) == len(odd_rows())
    assert all(0 <= row.probability <= 1 and row.sampled is not None for row in results)
    assert (
        len({row.sampled for row in results if row.doc_id == odd_rows()[2]["doc_id"]})
        == 1
    )


def test_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), [Margin("source")]).collect() == []
