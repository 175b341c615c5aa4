import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from ledgerprep.sources.workspace import materialise
from tests.llm.support import (
    to_arrow_table,
    make_doc,
    documents,
    odd_rows,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

FOOTER = "thein erhe onan reing the footer"


@pytest.fixture(scope="module")
def planted():
    """Return clean documents plus cases that trigger each filtering stage (IDs 100 and up)."""
    rng = random.Random(1)
    rows = [
        make_doc(n, random_text(rng, 120, lang), lang, "books" if n % 5 == 0 else "web")
        for n, lang in enumerate(["en", "de"] * 50)
    ]
    rows += [
        make_doc(100, "12 34"),
        make_doc(101, random_text(rng, 50, "ru"), None),
        make_doc(102, FOOTER),
    ]
    rows += [make_doc(n, f"{random_text(rng, 50)}\n{FOOTER}", None) for n in (103, 104)]
    return [*rows, make_doc(105, rows[0]["text"] + " the"), rows[1] | {"doc_id": 106}]


def run_pipeline_stages(spark, docs, preprocess=lambda docs: docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialise(stage(spark, preprocess(docs), ""))
    return results


@pytest.fixture(scope="module")
def results(spark, planted):
    return run_pipeline_stages(spark, documents(spark, planted))


def test_stages_filter_expected_documents_and_preserve_clean_ones(planted, results):
    outputs = {
        name: {row.doc_id: row for row in df.collect()} for name, df in results.items()
    }
    assert set(range(107)) - outputs["language_id"].keys() == {100, 101}
    assert outputs["language_id"].keys() - outputs["line_dedup"].keys() == {102}
    assert outputs["line_dedup"].keys() - outputs["near_dedup"].keys() == {105, 106}
    assert [outputs["near_dedup"][n].asDict() for n in range(100)] == planted[:100]
    assert outputs["near_dedup"][103].asDict() == make_doc(
        103, planted[103]["text"].split("\n")[0]
    )
    assert outputs["near_dedup"][104].text.endswith(FOOTER)

    assert (
        outputs["packing"].keys()
        == outputs["source_mixing"].keys()
        < outputs["near_dedup"].keys()
    )
    is_book = [row.source == "books" for row in outputs["source_mixing"].values()]
    assert sum(is_book) / len(is_book) == pytest.approx(1 / 3, abs=0.07)


def test_run_applies_stages_in_order(spark, planted, results, tmp_path):
    pq.write_table(to_arrow_table(planted), tmp_path / "documents.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), results["packing"].collect())


def test_task_retries_do_not_change_output(spark, planted, results):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0 == TaskContext.get().partitionId():
            raise ConnectionError("made up for the test")

    def inject_task_failure(docs):
        return docs.mapInArrow(fail_on_first_attempt, docs.schema)

    retried_results = run_pipeline_stages(
        spark, documents(spark, planted), inject_task_failure
    )
    assert_rows(retried_results["packing"], results["packing"].collect())


@pytest.mark.parametrize(
    ("name", "lost_ids"),
    [
        # Drops texts without letters, plus 1010 and 1015, which match no synthetic language.
        ("language_id", [*range(1000, 1006), -(2**62), None, 1010, 1015]),
        ("line_dedup", []),
        ("near_dedup", [-86, -86, 1007, 1012, 1014]),
    ],
)
def test_filtering_stages_handle_edge_case_rows(spark, name, lost_ids):
    docs = documents(spark, odd_rows())
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_colliding_columns(docs), ""
    )
    assert result_df.dtypes == docs.dtypes
    expected_ids = Counter(row["doc_id"] for row in odd_rows()) - Counter(lost_ids)
    assert Counter(row.doc_id for row in result_df.collect()) == expected_ids


def test_mixing_and_packing_handle_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, odd_rows()))
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert mixed_rows and all(row.asDict() in odd_rows() for row in mixed_rows)
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs, "").filter(
        "start = 0"
    )
    assert_rows(
        first_pieces_df.select("doc_id"), [(row["doc_id"],) for row in odd_rows()]
    )


def test_empty_corpus_produces_empty_output(spark):
    assert all(
        df.isEmpty() for df in run_pipeline_stages(spark, documents(spark, [])).values()
    )
