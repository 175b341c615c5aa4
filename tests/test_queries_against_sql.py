import importlib
import pkgutil

import pytest

from ledgerprep import queries
from tests.support.compare import assert_matches_sql, collect_sql_query_params

MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
]


@pytest.mark.parametrize(("query", "sql"), collect_sql_query_params(MODULES))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
