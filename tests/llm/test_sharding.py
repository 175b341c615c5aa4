from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerprep.llm import queries, sharding
from ledgerprep.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_docs,
    odd_rows,
    with_colliding_columns,
)
from tests.support import brute_force as slow
from tests.support.compare import assert_rows, get_executed_plan
from tests.support.tables import read_rows


def get_validated_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = slow.group_by(rows, lambda row: row.shard)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    return {shard: sum(row.size for row in group) for shard, group in shards.items()}


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    actual = queries.sharding(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    sizes = get_validated_shard_sizes(actual)
    max_doc_size = max(row.size for row in actual)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_doc_size for size in sizes.values()
    )


def test_hot_key_is_split_to_meet_tolerance_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 20_000)
    text_expr = (
        "if(id % 3 = 0, repeat('hot', 5), repeat(string(id div 2), id div 2 % 4))"
    )
    docs = spark.range(40_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    sharded_df = shard_documents(docs, 7, tolerance=0.002)
    sizes = get_validated_shard_sizes(sharded_df.collect())
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 7] * 7, rel=0.004
    )
    assert get_executed_plan(sharded_df).count("Exchange") == 1


def test_shards_are_written_in_custom_key_order(spark, tmp_path):
    docs = documents(spark, make_docs(["a" * 11, *["bb"] * 4, "c" * 5, "d" * 5]))
    write_shards(shard_documents(docs, 3, key=-F.col("doc_id")), f"{tmp_path}/out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "shard", "slot"),
        [(6, 0, 0), (5, 0, 1), (4, 1, 0), (3, 1, 1), (2, 1, 2), (1, 1, 3), (0, 2, 0)],
    )


def test_handles_edge_case_rows(spark):
    sharded_df = shard_documents(
        with_colliding_columns(documents(spark, odd_rows())), 4
    )
    assert_extra_columns_preserved(sharded_df, "size", "shard", "slot")
    actual = sharded_df.collect()
    expected = Counter(
        (row["doc_id"], len((row["text"] or "").encode()) + 1) for row in odd_rows()
    )
    assert Counter((row.doc_id, row.size) for row in actual) == expected
    assert get_validated_shard_sizes(actual).keys() <= {0, 1, 2, 3}


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 16).collect() == []
