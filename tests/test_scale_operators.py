import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerprep.operators import ordered
from ledgerprep.operators.components import connected_components
from ledgerprep.operators.skew import lookup_join, tiled_join, with_group_aggregates
from ledgerprep.session import temporary_settings
from tests.support import brute_force as slow
from tests.support.compare import assert_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share a hot key and 10% have a null key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id div 7) END AS key",
        "pmod(hash(id), 100) AS value",
        "if(id % 9000 < 3, id, null) AS rare",
    )


def largest_task_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_chunked_scans_match_window_functions(skewed):
    groups = ordered.OrderedGroups(["key"], ["id"])
    chunked = groups.split(skewed)
    scanned = groups.scan(
        chunked,
        so_far=ordered.running_sum(F.col("value")),
        total=ordered.group_sum(F.col("value")),
        before=ordered.previous(F.col("rare")),
        after=ordered.following(F.col("rare")),
    )
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.sum("value").over(window.orderBy("id")),
        F.sum("value").over(window),
        F.max("rare").over(
            window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min("rare").over(
            window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    actual = scanned.select(*skewed.columns, "so_far", "total", "before", "after")
    assert_rows(actual, expected.collect())
    assert (
        chunked.groupBy(ordered.CHUNK_COL).count().agg(F.max("count")).first()[0]
        < 15_000
    )


def test_chunked_rank_matches_window_rank(skewed):
    order = F.least("value", F.lit(20))
    expected = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(order))
    )
    assert_rows(
        ordered.with_rank(skewed, ["key"], order, ["id"], "rank"), expected.collect()
    )


def test_group_aggregates_match_window_and_distribute_hot_key(skewed):
    joined = with_group_aggregates(
        skewed, ["key"], {"total": F.sum("value")}, row_id="id"
    )
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_rows(joined, expected.collect())
    assert largest_task_share(joined.filter("total >= 0")) < 0.3


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, skewed):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    totals = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    with temporary_settings(spark, skew_settings):
        assert "skew=true" in get_executed_plan(lookup_join(skewed, totals, ["key"]))
        assert "skew=true" not in get_executed_plan(skewed.join(totals, "key", "left"))


def test_tiled_join_matches_inner_join_and_limits_skew(spark):
    left = spark.range(400).selectExpr("if(id < 300, 0, id) AS key", "id AS a")
    right = spark.range(500).selectExpr("if(id < 200, 0, id) AS key", "id AS b")
    tiled = tiled_join(left, right, "key", tile_rows=20)
    assert_rows(tiled, left.join(right, "key").collect())
    assert largest_task_share(tiled) < 0.3


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    edges += [(b, a) for a, b in edges[:50]]
    df = spark.createDataFrame([*edges, (9999, 9999)], "x bigint, y bigint")
    expected = [
        (node, min(group))
        for node, group in slow.find_connected_components(edges).items()
    ]
    assert_rows(connected_components(df), expected)
