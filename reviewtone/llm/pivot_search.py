"""Exact top-k inner product search over integer vectors, using pivot-based pruning.

By the triangle inequality, ``|d(q, p) - d(x, p)|`` is at most ``d(q, x)`` for every pivot ``p``.
Because ``2 q·x = |q|² + |x|² - d(q, x)²``, the largest of these lower bounds gives an upper bound on
the score. A query evaluates a shard's candidates in descending order of upper bound, and stops
when the next bound is below its k-th best score. The remaining candidates cannot be in the top k
and are pruned without computing their inner products.

Pivots prune most candidates when vectors are clustered or have low intrinsic dimensionality. For
uniformly distributed high-dimensional vectors they prune few, and the cost approaches a full scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.tiles import (
    as_matrices,
    count_required_partitions,
    hash_partition_id,
    build_hits_table,
    is_finite,
    search_tiles,
    select_valid_vectors,
)
from reviewtone.operators.packed_vectors import matrix_to_list_array
from reviewtone.sources.storage import materialize

# Well above the rounding error of float32 distances, so an upper bound is never underestimated.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotSettings:
    """Performance tuning options for the search. None of them affects the result.

    ``n_pivots`` pivots are selected from a sample of ``pivot_sample`` candidates. There are at
    least ``min_shards`` shards, and each task is limited to roughly ``max_shard_rows`` candidates
    and ``max_block_rows`` queries.
    """

    n_pivots: int = 24
    pivot_sample: int = 2_000
    min_shards: int = 6
    max_shard_rows: int = 131_072
    max_block_rows: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    floored = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), floored)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A candidate
    with the same id as the query is excluded, and ties are broken by the smaller id. Rows with a
    null id, vector or component are dropped, and ids are deduplicated by keeping the minimum
    vector. Short or empty vectors are zero-padded. The result is empty if either input is empty.
    A score that overflows 64 bits raises an error.
    """
    candidates = materialize(select_valid_vectors(candidates))
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(settings.pivot_sample)
    pivots = _select_farthest_pivots(sample.toArrow()["vector"], settings.n_pivots)

    @F.arrow_udf("array<float>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            pivot_distances(*as_matrices(vectors, pivots, dtype=np.float64))
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        vectors, query_vectors = as_matrices(
            shard["vector"], block["vector"], dtype=np.int64
        )
        dists, query_dists = as_matrices(
            shard["distances"], block["distances"], dtype=np.float32
        )
        table = PivotTable(shard["vec_id"].to_numpy(), vectors, dists)
        query_rows = zip(block["vec_id"].to_pylist(), query_vectors, query_dists)
        return build_hits_table(
            block, [table.search(*row, k)[:2] for row in query_rows]
        )

    n_shards = max(
        settings.min_shards,
        count_required_partitions(candidates, settings.max_shard_rows),
    )
    shards = candidates.withColumns(
        {"distances": compute_distances("vector"), "shard": hash_partition_id(n_shards)}
    )
    queries = select_valid_vectors(queries).withColumn(
        "distances", compute_distances("vector")
    )
    return search_tiles(
        shards, n_shards, queries, settings.max_block_rows, search_shard, "bigint", k
    )


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    distances = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.column_stack(distances).astype(np.float32)


class PivotTable:
    """An in-memory index of one shard's integer vectors and their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._small_vectors = vectors.astype(np.float32)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._distances = np.ascontiguousarray(distances.T)
        self._longest = np.sqrt(self._squares.max())
        self._farthest = float(distances.max())

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a query's top ``k`` ids, their scores and the number of candidates evaluated."""
        squared_norm = np.square(query, dtype=np.float64).sum()
        upper_bounds = self._score_caps(squared_norm, distances)
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        rows = order[:0]
        scores = np.empty(0, np.int64)
        n_evaluated = 0
        threshold = np.iinfo(np.int64).min
        while (
            n_evaluated < len(order) and upper_bounds[order[n_evaluated]] >= threshold
        ):
            batch = order[n_evaluated : n_evaluated + min(n_evaluated + 2 * k, 2_048)]
            batch = batch[upper_bounds[batch] >= threshold]
            products = self._products(batch, query, np.sqrt(squared_norm))
            mask = products >= threshold
            rows = np.append(rows, batch[mask])
            scores = np.append(scores, products[mask])
            top_k = np.lexsort((self._ids[rows], -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_evaluated = n_evaluated + len(batch)
            if len(rows) == k:
                threshold = scores[-1]
        return self._ids[rows], scores, n_evaluated

    def _score_caps(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        diffs = self._distances - distances[:, None]
        max_diffs = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        lower_bounds = (
            max_diffs - _TOLERANCE * (self._farthest + float(distances.max()))
        ).clip(0)
        return ((squared_norm + self._squares) * (1 + _TOLERANCE) - lower_bounds**2) / 2

    def _products(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        # float32 is much faster, and is exact as long as no partial sum can reach 2²⁴.
        if query_norm * self._longest < 2**24:
            return (
                self._small_vectors.take(rows, 0) @ query.astype(np.float32)
            ).astype(np.int64)
        if np.abs(self._vectors[rows] @ query.astype(np.float64)).max() >= 2**63:
            raise OverflowError("an inner product does not fit 64 bits")
        return self._vectors[rows] @ query


def _select_farthest_pivots(sample: pa.ChunkedArray, n_pivots: int) -> pa.Array:
    """Select pivots from the sample by farthest-first traversal, with the origin as the first."""
    (vectors,) = as_matrices(sample, dtype=np.float64)
    pivots = [np.zeros(vectors.shape[1])]
    min_distances = np.full(len(vectors), np.inf)
    while len(pivots) < min(n_pivots, len(vectors)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(vectors - pivots[-1], axis=1)
        )
        pivots.append(vectors[min_distances.argmax()])
    return matrix_to_list_array(np.array(pivots))
