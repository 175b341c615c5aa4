"""Batch jobs that chain the operators and write their results and data quality reports."""
