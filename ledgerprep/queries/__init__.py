"""Predefined queries over a folder of ledger tables, each called as ``query(spark, data_dir)``.

A query that can be expressed in plain SQL is followed by an equivalent DuckDB statement with the
same name in upper case and the suffix ``_SQL``. The tests check that their results match.
"""
