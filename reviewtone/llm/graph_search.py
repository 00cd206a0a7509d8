"""Approximate nearest neighbour search by cosine similarity, using a small-world graph per shard.

The index is a regular table with one row per node, so it can be persisted and reused.
Each query traverses every shard's graph, the candidates are rescored exactly, and the per-shard
results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtone.llm.small_world import NO_NODE, SmallWorld
from reviewtone.llm.tiles import (
    as_matrices,
    count_required_partitions,
    hash_partition_id,
    build_hits_table,
    search_tiles,
    select_valid_vectors,
)
from reviewtone.sources.storage import materialize

_PROBES, _PROBE_NEIGHBOURS = 100, 10
_MAX_BLOCK_ROWS = 32_768


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings, independent of cluster size.

    The index has at least ``min_shards`` shards of up to roughly ``max_shard_rows`` rows. Each new
    node is linked to ``degree`` neighbours chosen from the ``beam`` nearest candidates. Each shard
    then measures recall against brute force on held-out vectors and increases its search beam
    width until recall reaches ``target_recall``.
    """

    degree: int = 16
    beam: int = 48
    target_recall: float = 0.95
    min_shards: int = 6
    max_shard_rows: int = 100_000

    def __post_init__(self):
        if not 2 <= self.degree <= self.beam:
            raise ValueError("degree must be at least 2 and at most beam")


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build a sharded graph index of ``vectors`` (vec_id, vector), ignoring other columns.

    Returns one row per ``shard`` and ``node`` with the ``vector``, the ``vec_ids`` that share it in
    the shard, the flattened ``neighbours`` array, and the shard's ``degree``, search ``beam`` and
    measured ``recall``. Duplicate vectors share a node so they cannot displace other edges.

    Rows with a null id or a null, empty, zero or non-finite vector are dropped. Ids are
    deduplicated by keeping the minimum vector. Shorter vectors are treated as zero-padded.
    """
    n_shards = max(
        settings.min_shards, count_required_partitions(vectors, settings.max_shard_rows)
    )
    vectors = _filter_nonzero_vectors(vectors)

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        (matrix,) = as_matrices(rows["vector"], dtype=np.float64)
        _, unique_indices, inverse, counts = np.unique(matrix, True, True, True, axis=0)
        ids = rows["vec_id"].to_numpy()[inverse.argsort(kind="stable")]
        grouped_ids = pa.ListArray.from_arrays(np.r_[0, counts.cumsum()], ids)
        order = np.random.default_rng(0).permutation(len(unique_indices))
        graph, beam, recall = _build_graph(
            _l2_normalize(matrix[unique_indices[order]]), settings
        )
        nodes = rows.take(unique_indices[order])
        metadata = {"degree": settings.degree, "beam": beam, "recall": recall}
        return pa.table(
            {
                "shard": nodes["shard"],
                "node": np.arange(len(order), dtype=np.int32),
                "vector": nodes["vector"],
                "vec_ids": grouped_ids.take(order),
                "neighbours": pa.ListArray.from_arrays(*graph.to_flat()),
                **{
                    name: np.full(len(order), value) for name, value in metadata.items()
                },
            }
        )

    schema = f"""
        shard int, node int, vector {vectors.schema["vector"].dataType.simpleString()},
        vec_ids array<bigint>, neighbours array<int>, degree bigint, beam bigint, recall double
    """
    shards = vectors.withColumn("shard", hash_partition_id(n_shards)).repartitionById(
        n_shards, "shard"
    )
    return materialize(shards.groupBy("shard").applyInArrow(index_shard, schema))


def search_index(
    index: DataFrame, queries: DataFrame, k: int, brute_force: bool = False
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    ``queries`` are preprocessed like the vectors in :func:`build_index`. A query's own id is
    excluded. ``score`` is the double-precision cosine similarity of the original vectors, with ties
    broken by the smaller id. An empty index returns no rows. ``brute_force`` bypasses the graphs
    and scores every vector.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        matrix, query_matrix = as_matrices(
            shard["vector"], block["vector"], dtype=np.float64
        )
        if brute_force:
            candidates = [np.arange(len(matrix))] * len(query_matrix)
        else:
            neighbours = shard["neighbours"].combine_chunks().flatten().to_numpy()
            graph = SmallWorld.from_flat(
                _l2_normalize(matrix), shard["degree"][0].as_py(), neighbours
            )
            candidates = graph.search(
                _l2_normalize(query_matrix), max(shard["beam"][0].as_py(), 2 * k)
            )
        grouped_ids = shard["vec_ids"].combine_chunks()
        ids = grouped_ids.values.to_numpy()
        offsets = grouped_ids.offsets.to_numpy()
        norms = np.linalg.norm(matrix, axis=1)

        def rerank(
            query_id: int, query: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            nodes = nodes[nodes != NO_NODE]
            cosines = (matrix[nodes] * query).sum(axis=1) / (
                norms[nodes] * np.linalg.norm(query)
            )
            top = np.lexsort((ids[offsets[nodes]], -cosines))[: k + 1]
            positions = offsets[nodes[top], None] + np.arange(k + 1)
            row, column = np.nonzero(positions < offsets[nodes[top] + 1, None])
            hit_ids = ids[positions[row, column]]
            scores = cosines[top[row]]
            order = np.lexsort((hit_ids, -scores))
            order = order[hit_ids[order] != query_id][:k]
            return hit_ids[order], scores[order]

        return build_hits_table(
            block,
            list(map(rerank, block["vec_id"].to_pylist(), query_matrix, candidates)),
        )

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries = _filter_nonzero_vectors(queries)
    return search_tiles(
        index, n_shards, queries, _MAX_BLOCK_ROWS, search_shard, "double", k
    )


def measure_recall(index: DataFrame, queries: DataFrame, k: int) -> float:
    """Return recall@k against brute-force search, or 1 if there are no true neighbours."""
    expected = search_index(index, queries, k, brute_force=True).select(
        "query_id", "vec_id"
    )
    joined = expected.join(
        search_index(index, queries, k), ["query_id", "vec_id"], "left"
    )
    n_matched, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_matched / n_expected if n_expected else 1.0


def _build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[SmallWorld, int, float]:
    """Build a graph of unit vectors and return it with its tuned beam width and measured recall."""
    graph = SmallWorld.unlinked(vectors, settings.degree)
    n_initial = len(vectors) - min(_PROBES, len(vectors) // 5)
    graph.insert(0, n_initial, settings.beam)
    probes, beam = vectors[n_initial:], settings.beam
    distances = (np.square(vectors[:n_initial] - probe).sum(axis=1) for probe in probes)
    expected = [row.argsort()[:_PROBE_NEIGHBOURS].copy() for row in distances]
    while True:
        recall = np.mean(
            list(map(np.isin, expected, graph.search(probes, beam))) or 1.0
        )
        if recall >= settings.target_recall or beam >= n_initial:
            break
        beam += beam // 2
    graph.insert(n_initial, len(vectors), settings.beam)
    return graph, beam, recall


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return select_valid_vectors(df.where(F.exists("vector", lambda x: x != 0)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
