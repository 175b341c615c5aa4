import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerprep.llm import language, queries
from ledgerprep.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.support import (
    to_arrow_table,
    assert_extra_columns_preserved,
    make_doc,
    documents,
    make_docs,
    odd_rows,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def is_held_out(row):
    return crc32(str(row["doc_id"]).encode()) % 3 == 1


def test_held_out_documents_are_predicted_but_excluded_from_training(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents")
    results = {
        row.doc_id: row for row in queries.language_id(spark, sample_dir).collect()
    }
    assert [results[row["doc_id"]].held_out for row in rows] == list(
        map(is_held_out, rows)
    )
    assert all(0 <= row.score <= 1 for row in results.values())
    correct = [
        results[row["doc_id"]].lang_pred == row["lang"]
        for row in filter(is_held_out, rows)
    ]
    assert np.mean(correct) > 0.98

    mislabelled = [row | {"lang": "xx"} if is_held_out(row) else row for row in rows]
    pq.write_table(to_arrow_table(mislabelled), tmp_path / "documents.parquet")
    assert_rows(queries.language_id(spark, str(tmp_path)), results.values())


def test_handles_edge_cases(spark):
    docs = with_colliding_columns(documents(spark, odd_rows()))
    predictions_df = identify_languages(docs, train_language_filters(docs))
    assert_extra_columns_preserved(predictions_df, "score")
    results = predictions_df.collect()
    assert len(results) == len(odd_rows())
    for row in results:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif len(row.text) > 100:
            assert row.lang_pred == (row.lang or "en")
        else:
            assert row.lang_pred in ("en", "de", "ru")


def test_handles_multiple_bitmasks_and_unknown_language(spark):
    rng = random.Random(1)

    def make_text(alphabet_id):
        return "".join(
            rng.choices([*map(chr, range(0x4E00 + 64 * alphabet_id)[-4:]), " "], k=400)
        )

    train_rows = [
        make_doc(n, make_text(n % 11 + 1), f"l{n % 11:02d}") for n in range(33)
    ]
    filters = train_language_filters(documents(spark, train_rows))
    test_df = documents(
        spark, make_docs([*map(make_text, range(1, 12)), random_text(rng, 50)])
    )
    result_df = identify_languages(test_df, filters).select(
        "lang_pred", language.is_recognised()
    )
    assert result_df.collect() == [
        *((f"l{n:02d}", True) for n in range(11)),
        ("l00", False),
    ]


def test_saturated_filter_score_is_corrected_for_false_positives():
    random_bits = np.random.default_rng(0).random((1, 2**21)) < 0.8
    filters = LanguageFilters(
        ("crowded",), random_bits.astype(np.uint8), np.array([0.8**2])
    )
    text = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    assert filters.shares(pa.array([text])) < 0.03


def test_unlabelled_or_empty_input_identifies_no_language(spark):
    unlabelled_df = documents(spark, [make_doc(1, "some words", lang=None)])
    predictions_df = identify_languages(
        unlabelled_df, train_language_filters(unlabelled_df)
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    empty_df = documents(spark, [])
    assert (
        identify_languages(empty_df, train_language_filters(empty_df)).collect() == []
    )
