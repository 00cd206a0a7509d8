import duckdb
import numpy as np
import pyarrow as pa
import pytest

from reviewtone.llm import jobs, jobs_sql
from reviewtone.llm.graph_search import (
    GraphSettings,
    build_index,
    measure_recall,
    search_index,
)
from reviewtone.llm.pivot_search import (
    PivotSettings,
    PivotTable,
    pivot_distances,
    top_inner_products,
)
from reviewtone.llm.small_world import NO_NODE, SmallWorld
from reviewtone.operators.frames import literal_table
from tests.brute_force import read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_dataframe, write_tables

INVALID_VECTORS = [None, [1, None, 0], [float("nan"), 1, 1], [float("-inf"), 1, 1]]


def assert_exact_top_k(spark, data_dir, **options):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = pa.table(conn.sql(jobs_sql.EXACT_TOP_K))
    assert_same_rows(jobs.exact_top_k(spark, data_dir, **options).toArrow(), expected)


def brute_force_neighbours(data_dir, k=5):
    """Return each query's k nearest neighbour IDs and its cosine similarity to every candidate."""
    rows = [
        (r["vec_id"], np.array(r["embedding"], float))
        for r in read_rows(data_dir, "embeddings")
    ]
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if np.isfinite(vector).all() and vector.any()
    }
    normalized = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in valid_vectors.items()
    }
    similarities = {
        q: {c: normalized[q] @ normalized[c] for c in normalized if c != q}
        for q in normalized
        if q % 50 == 0
    }
    nearest_ids = {
        q: sorted(scores, key=lambda c: (-scores[c], c))[:k]
        for q, scores in similarities.items()
    }
    return nearest_ids, similarities


def random_unit_vectors(count, width, seed=0):
    vectors = np.random.default_rng(seed).normal(size=(count, width)).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_exact_search_on_sample_embeddings(spark, large_sample_dir):
    assert_exact_top_k(spark, large_sample_dir)


def test_exact_search_with_ties_duplicates_and_invalid_vectors_across_tiles(
    spark, tmp_path
):
    quantized_vectors = np.random.default_rng(0).integers(-3, 4, size=(200, 3)) / 50
    vectors = [
        *quantized_vectors.tolist(),
        *[[0.05, 0.05, -0.01]] * 100,
        [0, 0, 0],
        [9e4, -7e4, 1],
    ]
    rows = [
        (10 * i - 500, vector) for i, vector in enumerate(vectors + INVALID_VECTORS)
    ]
    settings = PivotSettings(min_shards=1, max_shard_rows=80, max_block_rows=60)
    assert_exact_top_k(
        spark, write_tables(tmp_path, embeddings=rows), settings=settings
    )


def test_exact_search_with_few_candidates_ragged_vectors_and_duplicates(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (2, [6]),
        (3, []),
        (None, [9]),
        (4, [2**60, 1, 7]),
    ]
    vectors_df = make_dataframe(spark, "vec_id long, vector array<bigint>", rows)
    actual = top_inner_products(
        vectors_df, vectors_df.where("vec_id = 1"), 20
    ).collect()
    assert sorted(actual) == [(1, 1, 4, 2**61 + 3), (1, 2, 2, 10), (1, 3, 3, 0)]


def test_pivots_prune_most_clustered_candidates():
    rng = np.random.default_rng(1)
    centres = 200 * random_unit_vectors(20, 32)
    vectors = (centres[np.arange(5_000) % 20] + rng.normal(size=(5_000, 32))).astype(
        np.int64
    )
    distances = pivot_distances(vectors, vectors[:20])
    table = PivotTable(np.arange(5_000), vectors, distances)
    for query_id in range(0, 5_000, 499):
        ids, scores, n_evaluated = table.search(
            query_id, vectors[query_id], distances[query_id], 10
        )
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert ids.tolist() == ranking[ranking != query_id][:10].tolist()
        assert (scores == vectors[ids] @ vectors[query_id]).all() and n_evaluated < 500


def test_raises_on_int64_score_overflow():
    vectors = np.array([[2**40], [2**40]])
    distances = pivot_distances(vectors, np.zeros((1, 1)))
    with pytest.raises(OverflowError):
        PivotTable(np.arange(2), vectors, distances).search(
            0, vectors[0], distances[0], 1
        )


@pytest.mark.parametrize("job", [jobs.exact_top_k, jobs.nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, tmp_path, job, rows):
    assert job(spark, write_tables(tmp_path, embeddings=rows)).collect() == []


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    nearest_ids, similarities = brute_force_neighbours(large_sample_dir)
    rows = sorted(jobs.nearest_neighbours(spark, large_sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (q, rank) for q in sorted(nearest_ids) for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert all(
        abs(row.score - similarities[row.query_id][row.vec_id]) < 1e-14 for row in rows
    )
    assert np.mean([row.vec_id in nearest_ids[row.query_id] for row in rows]) >= 0.95


def test_nearest_neighbours_with_many_duplicates_and_invalid_vectors(spark, tmp_path):
    vectors = [
        *(7 * random_unit_vectors(600, 3)).tolist(),
        *[[1, 2, 3]] * 300,
        [0, 0, 0],
        [],
        *INVALID_VECTORS,
    ]
    rows = [(25 * i - 500, vector) for i, vector in enumerate(vectors)]
    data_dir = write_tables(tmp_path, embeddings=rows + rows[:5])
    nearest_ids, _ = brute_force_neighbours(data_dir)
    expected = [
        (q, rank, c)
        for q in sorted(nearest_ids)
        for rank, c in enumerate(nearest_ids[q], 1)
    ]
    assert (
        sorted(row[:3] for row in jobs.nearest_neighbours(spark, data_dir).collect())
        == expected
    )


def test_saved_index_contains_all_rows_and_reports_recall(spark, output_dir):
    vectors_df = literal_table(
        spark, vec_id=range(4_000), vector=list(random_unit_vectors(4_000, 48))
    )
    settings = GraphSettings(degree=6, beam=12, min_shards=1, max_shard_rows=2_000)
    build_index(vectors_df, settings).write.parquet(output_dir)
    index_df = spark.read.parquet(output_dir)
    nodes = index_df.drop("vector").collect()
    assert sorted(vec_id for node in nodes for vec_id in node.vec_ids) == list(
        range(4_000)
    )
    assert {node.shard for node in nodes} == {0, 1}
    assert all(node.recall >= 0.95 and node.beam > 12 for node in nodes)
    queries_df = literal_table(
        spark, vec_id=range(-60, 0), vector=list(random_unit_vectors(60, 48, seed=1))
    )
    assert 0.9 <= measure_recall(index_df, queries_df, 10) < 1
    assert search_index(index_df, queries_df.limit(0), 10).isEmpty()


def test_graph_is_layered_and_round_trips_through_flat_format():
    graph = SmallWorld.unlinked(random_unit_vectors(1_000, 8), degree=4)
    graph.insert(0, 1_000, beam=16)
    assert [len(layer) for layer in graph.layers] == [1_000, 250, 62, 15, 3]
    for layer in graph.layers:
        adjacency = [row[row != NO_NODE].tolist() for row in layer]
        assert all(
            0 < len(set(row) - {node}) == len(row) for node, row in enumerate(adjacency)
        )
        assert layer.max() < len(layer)
    offsets, neighbours = graph.to_flat()
    assert offsets[1] == 8 + 4 * 4 and offsets[-1] == len(neighbours)
    reloaded = SmallWorld.from_flat(graph.vectors, 4, neighbours)
    assert all(map(np.array_equal, reloaded.layers, graph.layers))
