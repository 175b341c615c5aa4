"""Exact top-k search by inner product, eliminating candidates with a table of pivot distances.

By the triangle inequality, a candidate is at least ``|d(q, p) - d(x, p)|`` away from a query, for
every pivot ``p`` (Micó, Oncina and Vidal, LAESA, 1994). As ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``,
the largest of these lower bounds puts a ceiling on its score. Candidates are scored from the
highest ceiling down, until none of the rest can reach the k-th best score.

Queries and candidates are cut into blocks, and each task searches one block with another. The
bounds bite on clustered vectors. Evenly spread ones in many dimensions are nearly all scored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerprep.llm.batches import concat_ranges
from ledgerprep.operators.skew import default_partition_count, partition_count_for
from ledgerprep.sources.workspace import materialise_observed

# Bounds are loosened by this share of the vectors' lengths, far more than rounding can move them.
_EPSILON = 1e-5
# Below these squared lengths no score and no bound can overflow.
_MAX_SQUARED_LENGTH = {"bigint": 9.2e18, "double": 1e300}
_FIRST_STEP, _LARGEST_STEP = 32, 1024


class PivotTable:
    """A block of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._pivots = pivots
        self._lengths = _lengths(vectors)
        self._distances = _distances(pivots, vectors)
        self._slack = _EPSILON * (self._lengths + 2 * _lengths(pivots).max())

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """The best ids other than ``own_id``, their scores, and how many were scored."""
        ceilings = self._ceilings(query)
        waiting = np.argsort(-ceilings)
        waiting = waiting[self._ids[waiting] != own_id]
        best = waiting[:0]
        scores = np.zeros(0, self._vectors.dtype)
        to_reach, step, scored = -np.inf, _FIRST_STEP, 0
        while len(rows := waiting[:step][ceilings[waiting[:step]] >= to_reach]):
            found = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            good = found >= to_reach
            best = np.concatenate([best, rows[good]])
            scores = np.concatenate([scores, found[good]])
            order = np.lexsort((self._ids[best], -scores))[:k]
            best, scores = best[order], scores[order]
            if len(best) == k:
                to_reach = scores[-1]
            waiting = waiting[step:]
            step = min(4 * step, _LARGEST_STEP)
            scored = scored + len(rows)
        return self._ids[best], scores, scored

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        """For every candidate, a score that it cannot exceed."""
        length = _lengths(query[None])
        gaps = self._distances - _distances(self._pivots, query[None])
        nearest = np.maximum(
            np.abs(gaps, out=gaps).max(axis=0) - self._slack - _EPSILON * length, 0
        )
        return ((1 + _EPSILON) * (length**2 + self._lengths**2) - nearest**2) / 2


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Of both tables only the integer ``vec_id`` and the array ``embedding`` are read. Scores are
    exact integers if both hold integers, else doubles. A query never finds its own id, ties go to
    the smaller id, and with fewer than ``k`` candidates all are returned. This runs jobs.

    Rows take no part if their id or vector is null, a component is null or not finite, or the
    vector's product with itself would overflow. Shorter vectors are padded with zeros. Of rows that
    share an id, the greatest vector counts, once. An empty table gives no rows.

    The pivots are picked among ``pivot_sample`` candidates, which affects only the speed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    types = (
        table.schema["embedding"].dataType.elementType
        for table in (queries, candidates)
    )
    number = (
        "bigint" if all(isinstance(each, IntegralType) for each in types) else "double"
    )
    queries, query_rows, query_width = _materialize_vectors(queries, number)
    candidates, candidate_rows, candidate_width = _materialize_vectors(
        candidates, number
    )
    width = max(query_width, candidate_width)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivot_vectors = select_pivots(_to_matrix(sample, width), pivots)

    def search(tile: pa.Table) -> pa.Table:
        asking = tile.filter(tile["is_query"])
        offered = tile.filter(pc.invert(tile["is_query"]))
        ids = offered["vec_id"].to_numpy()
        vectors = _to_matrix(offered, width)
        found = [(ids[:0], ids[:0], np.zeros(0, vectors.dtype))]
        if len(ids):
            table = PivotTable(ids, vectors, pivot_vectors)
            for query_id, query in zip(
                asking["vec_id"].to_numpy(), _to_matrix(asking, width)
            ):
                best, scores, _ = table.search(query, k, query_id)
                found.append((np.full(len(best), query_id), best, scores))
        return pa.table(
            list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
        )

    blocks = {
        "query_block": query_rows // block_rows + 1,
        "candidate_block": partition_count_for(candidates, candidate_rows, block_rows),
    }
    tiles = _replicate_to_tiles(queries, "query_block", blocks).unionByName(
        _replicate_to_tiles(candidates, "candidate_block", blocks)
    )
    found = (
        tiles.repartition(default_partition_count(tiles), *blocks)
        .groupBy(*blocks)
        .applyInArrow(search, f"query_id bigint, vec_id bigint, score {number}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def select_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors that lie far apart, as such pivots give the tightest bounds."""
    chosen = []
    to_chosen = np.full(len(vectors), np.inf)
    for _ in range(min(count, len(vectors))):
        chosen.append(to_chosen.argmax())
        to_chosen = np.minimum(to_chosen, _distances(vectors[chosen[-1:]], vectors)[0])
    return vectors[chosen].astype(float)


def _materialize_vectors(table: DataFrame, number: str) -> tuple[DataFrame, int, int]:
    """The rows that take part, how many they are, and their largest number of components."""
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x, 2))
    usable = table.filter(
        F.col("vec_id").isNotNull() & (squared < _MAX_SQUARED_LENGTH[number])
    )
    once = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").cast(f"array<{number}>").alias("embedding")
    )
    stored, seen = materialise_observed(
        once, rows=F.count("*"), width=F.max(F.size("embedding"))
    )
    return stored, seen["rows"], seen["width"] or 1


def _replicate_to_tiles(
    vectors: DataFrame, own: str, blocks: dict[str, int]
) -> DataFrame:
    """Put each row in one block of its own side, and copy it for each block of the other."""
    (other,) = blocks.keys() - {own}
    return vectors.select(
        "*",
        F.lit(own == "query_block").alias("is_query"),
        F.pmod(F.hash("vec_id"), blocks[own]).alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other),
    )


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    vectors = rows["embedding"].combine_chunks()
    components = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * width, components.dtype)
    matrix[concat_ranges(np.arange(len(vectors)) * width, sizes)] = components
    return matrix.reshape(-1, width)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    products = first.astype(float) @ second.astype(float).T
    squared = _lengths(first)[:, None] ** 2 + _lengths(second) ** 2 - 2 * products
    return np.sqrt(np.maximum(squared, 0))
