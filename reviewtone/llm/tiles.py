"""Vector validation and sharded search helpers shared by both vector search implementations.

Neither the queries nor the candidates are broadcast, since both may grow with the data. A *tile*
pairs one bounded block of queries with one bounded shard of candidates and runs as a single task.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.operators.ordered import top_per_group

# Maximum vector components per shard or block, so higher dimensions mean fewer rows per partition.
MAX_PARTITION_CELLS = 2**23


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop null ids and invalid vectors, then return the minimum ``vector`` per ``vec_id``."""
    valid_df = df.where(F.isnotnull("vec_id") & is_finite(F.col("vector")))
    return valid_df.groupBy(F.col("vec_id").cast("long")).agg(
        F.min("vector").alias("vector")
    )


def count_required_partitions(df: DataFrame, max_rows: int) -> int:
    """Return the number of partitions needed for each one to fit in a single task."""
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    return max(
        1, math.ceil(n_rows * max(1 / max_rows, (n_dims or 0) / MAX_PARTITION_CELLS))
    )


def hash_partition_id(n_partitions: int) -> Column:
    """Assign a partition by hashing ``vec_id``, so clusters of similar vectors do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int")


def search_tiles(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    max_block_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` hits across all shards as ``(query_id, rank, vec_id, score)``.

    ``search(shard, block)`` must return one row per query, with its ``query_id`` and the list
    columns ``vec_id`` and ``score``. Hits are ranked by descending score, then ascending id.
    """
    n_blocks = count_required_partitions(queries, max_block_rows)

    def group_by_tile(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tiled = replicated.withColumn(
            "tile", F.col("shard") * n_blocks + F.col("block")
        )
        return tiled.repartitionById(n_shards * n_blocks, "tile").groupBy("tile")

    def search_if_non_empty(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search(shard, block) if len(shard) and len(block) else pa.table({})

    blocks = group_by_tile(
        queries.withColumn("block", hash_partition_id(n_blocks)), "shard", n_shards
    )
    tiles = group_by_tile(shards, "block", n_blocks).cogroup(blocks)
    schema = f"query_id bigint, vec_id array<bigint>, score array<{score_type}>"
    tile_results = tiles.applyInArrow(search_if_non_empty, schema)
    hits = tile_results.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def build_hits_table(
    block: pa.Table, hits: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build a tile's result table from the ids and scores found for each query in its block."""
    ids, scores = zip(*hits)
    return pa.table({"query_id": block["vec_id"], "vec_id": ids, "score": scores})


def as_matrices(*columns: pa.Array | pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to the longest vector in any column."""
    lengths = [np.asarray(pc.list_value_length(column)) for column in columns]
    n_dims = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(column), n_dims), dtype) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(n_dims) < row_lengths[:, None]] = pc.list_flatten(column)
    return matrices
