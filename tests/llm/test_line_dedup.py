from collections import defaultdict

import pytest

from ledgerprep.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    fold,
    make_docs,
    odd_rows,
    with_colliding_columns,
)
from tests.support.compare import assert_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            doc_ids_by_line[fold(line).strip()].add(row["doc_id"])

    def should_keep(line, doc_id):
        key = fold(line).strip()
        is_short_or_rare = len(key.decode()) < 20 or len(doc_ids_by_line[key]) < 3
        return is_short_or_rare or doc_id == max(doc_ids_by_line[key] - {None})

    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, row["doc_id"])]
        yield row["doc_id"], row["text"] and "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


def test_drops_duplicate_lines_in_known_example(spark):
    shared = "Twenty characters: é"
    short = "Nineteen of them: é"
    rare = "a line in two documents"
    texts = [
        f"{shared}\n{short}\n{rare}\n{rare}\n\n{shared}",
        f" \vTWENTY characters: é\r\n{short}\n{rare}\n{shared.upper()}\n\xa0{shared}",
        shared,
        f"{shared}\n{short}\n{shared}\n",
    ]
    deduped_df = drop_duplicate_lines(
        with_colliding_columns(documents(spark, make_docs(texts)))
    )
    assert_extra_columns_preserved(deduped_df, "n_lines")
    assert_rows(
        deduped_df.select(*RESULT_COLUMNS),
        [
            (0, f"{short}\n{rare}\n{rare}\n", 6, 2),
            (1, f"{short}\n{rare}\n{shared.upper()}\n\xa0{shared}", 5, 1),
            (2, "", 1, 1),
            (3, texts[3], 4, 0),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_lines_and_long_documents(spark):
    book = "\n".join(f"this is line number {n} of a book" for n in range(40_000))
    pages = (f"the same header on every page\n{n}" for n in range(3000))
    rows = make_docs([book, book, *pages, book])
    assert_rows(
        drop_duplicate_lines(documents(spark, rows)).select(*RESULT_COLUMNS),
        reference_line_dedup(rows),
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows):
    deduped_df = drop_duplicate_lines(with_colliding_columns(documents(spark, rows)))
    assert_rows(deduped_df.select(*RESULT_COLUMNS), reference_line_dedup(rows))
