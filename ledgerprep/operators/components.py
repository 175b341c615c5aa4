"""Groups of things joined by chains of links: the connected components of a graph.

The graph is contracted until no link is left. In each pass every node takes the name of its
smallest neighbour, which settles stars and cliques at once. Where that stalls, as on a sorted
chain, the next pass orders the nodes by a fresh hash. Such a pass removes a constant share of the
nodes of any graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020),
so the number of passes is logarithmic.
"""

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.skew import (
    broadcast_if_small,
    lookup_join,
    default_partition_count,
    partition_count_for,
)
from ledgerprep.sources.workspace import materialise, materialise_observed

_EDGES_PER_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that is linked to another. This runs jobs.

    ``links`` has two non-null columns of one type, in either direction. A component is known by
    its smallest node.
    """
    links, tasks = links.toDF("a", "b"), default_partition_count(links)
    passes, links_before, hashed = [], inf, False
    for number in count():
        ordered = links.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        distinct = ordered.filter("a != b").distinct().coalesce(tasks)
        links, left = materialise_observed(distinct, links=F.count("*"))
        if left["links"] == 0:
            break
        stalled = 2 * left["links"] > links_before
        hashed = hashed or stalled
        links_before = left["links"]
        tasks = partition_count_for(links, links_before, _EDGES_PER_TASK)
        most_nodes = 2 * links_before
        seed = number if stalled else None
        renaming = materialise(_min_neighbour_labels(links, seed).coalesce(tasks))
        passes.append((renaming, most_nodes))
        for end in ("a", "b"):
            names = broadcast_if_small(renaming.toDF(end, "name"), most_nodes)
            links = (
                lookup_join(links, names, [end])
                .drop(end)
                .withColumnRenamed("name", end)
            )

    if not passes:
        return links.toDF("node", "component")
    components = _resolve_labels(passes)
    return _relabel_by_min_node(materialise(components)) if hashed else components


def _min_neighbour_labels(links: DataFrame, seed: int | None) -> DataFrame:
    """Each ``node`` with its new ``name``: itself or the neighbour that sorts or hashes first."""

    def drawn(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("name")
        )

    first = (
        F.min("a") if seed is None else F.min(F.least(drawn("a"), drawn("b")))["name"]
    )
    ends = links.withColumn("node", F.explode(F.array("a", "b")))
    return ends.groupBy("node").agg(first.alias("name"))


def _resolve_labels(passes: list[tuple[DataFrame, int]]) -> DataFrame:
    """Follow every node through all renamings, from the last and smallest table backwards."""
    later, later_nodes = passes[-1]
    for renaming, nodes in reversed(passes[:-1]):
        finals = broadcast_if_small(later.toDF("name", "final"), later_nodes)
        joined = lookup_join(renaming, finals, ["name"])
        later = joined.select("node", F.coalesce("final", "name"))
        later_nodes = nodes
    return later.toDF("node", "component")


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    smallest = components.groupBy("component").agg(F.min("node").alias("smallest"))
    named = lookup_join(components, smallest, ["component"])
    return named.select("node", F.col("smallest").alias("component"))
