import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerprep.llm import queries
from ledgerprep.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import to_arrow_table, odd_rows
from tests.support.compare import assert_matches_sql, collect_sql_query_params


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    rows = [row | {"doc_id": n} for n, row in enumerate(odd_rows())]
    pq.write_table(to_arrow_table(rows), data_dir / "documents.parquet")
    nan, inf = float("nan"), float("inf")
    vectors = [
        [0.5, -0.001],
        None,
        [1, None],
        [nan, 1],
        [inf, 1],
        [0, 0],
        [0.3, 2],
        [0.3, 2],
        [9],
    ]
    embeddings = {
        "vec_id": range(-50, 175, 25),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "sql"), collect_sql_query_params([queries]))
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir, TABLE_SCHEMAS)
