"""Prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, each operator preserves all input rows and columns and adds its output columns,
overwriting any with the same name. Extra columns never affect the result, regardless of their
names. Texts are never truncated, and empty input produces empty output.
"""
