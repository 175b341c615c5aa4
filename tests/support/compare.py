"""Order-insensitive comparison of DataFrames against expected rows or a DuckDB query."""

import re
from collections import Counter
from collections.abc import Iterable
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame

from ledgerprep.sources.tables import TABLE_SCHEMAS, table_path


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.14g}"
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows(df: DataFrame, expected_rows: Iterable) -> None:
    """Assert that rows match as multisets, comparing doubles to 14 significant digits."""
    actual = Counter(map(_normalize_value, df.collect()))
    expected = Counter(map(_normalize_value, expected_rows))
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = tuple(TABLE_SCHEMAS)
) -> None:
    """Assert that columns and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def collect_sql_query_params(modules: Iterable[ModuleType]) -> list:
    """Return pytest parameters pairing each ``NAME_SQL`` constant with its ``name`` query."""
    return [
        pytest.param(getattr(module, name), sql, id=name)
        for module in modules
        for constant, sql in vars(module).items()
        if constant.endswith("_SQL") and (name := constant.removesuffix("_SQL").lower())
    ]


def evaluate_expression(
    spark, expression: Column, values: list, arrow_type=pa.string()
) -> list:
    """Evaluate an expression on a ``value`` column and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(expression).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, omitting AQE initial plans."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan)
