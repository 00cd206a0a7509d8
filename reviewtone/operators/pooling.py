"""Document vectors: the IDF-weighted mean of a document's word vectors."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.arrays import count_elements
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.lookup import (
    MAX_BROADCAST_KEY_BYTES,
    key_size_in_entries,
    find_hot_keys,
)
from reviewtone.operators.packed_vectors import (
    list_array_to_matrix,
    mean_by_key,
    pack,
    matrix_to_list_array,
    unpack_matrix,
)
from reviewtone.sources.storage import materialize

# Maximum size of the vector data broadcast to each Python worker.
MAX_BROADCAST_BYTES = 256 * 2**20

# Small enough that a chunk of weighted vectors stays in the CPU cache while it is summed.
_CELLS_PER_CHUNK = 512


def weighted_vectors(vectors: DataFrame, idf: DataFrame) -> DataFrame:
    """Return ``(word, vector, weight)``, where the weight is the word's IDF, defaulting to 1."""
    weights = idf.select(F.col("term").alias("word"), "idf")
    return vectors.join(weights, "word", "left").select(
        "word", "vector", F.coalesce("idf", F.lit(1.0)).alias("weight")
    )


@contextmanager
def pool(
    documents: DataFrame,
    embeddings: DataFrame,
    width: int,
    tokens: str = "tokens",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Iterator[DataFrame]:
    """Add ``n_known``, ``total_weight`` and the weighted mean ``vector`` of each document's tokens.

    Repeated tokens count once per occurrence. Out-of-vocabulary tokens are excluded from the
    denominator, and a document with no known tokens gets a zero vector. ``embeddings`` is the
    output of :func:`weighted_vectors`.

    Embeddings that fit in ``max_broadcast_bytes`` are broadcast, which avoids a shuffle. For a
    larger table, only the frequent words are broadcast. The remaining tokens, which include no hot
    keys, are extracted once and joined to their vectors, and each task emits one partial mean per
    document. The broadcast is unpersisted when the context exits.
    """
    capacity = max_broadcast_bytes // max(4 * width, MAX_BROADCAST_KEY_BYTES)
    if (embeddings.agg(F.sum(key_size_in_entries("word"))).first()[0] or 0) <= capacity:
        with _shipped(embeddings, width) as full_broadcast:
            pooled = documents.withColumn(
                "_pooled", _pool_by_broadcast(full_broadcast, tokens)
            )
            yield pooled.select(*documents.columns, "_pooled.*")
        return

    indexed_df = materialize(
        documents.withColumn("_row", F.monotonically_increasing_id())
    )
    frequent_words = find_hot_keys(indexed_df, tokens, capacity).toDF("word")
    merged_mean_expr = """
        zip_with(_head.vector, _tail.vector, (head, tail) ->
            (head * _head.total_weight + tail * _tail.total_weight)
            / (_head.total_weight + _tail.total_weight))
    """
    with _shipped(embeddings.join(frequent_words, "word"), width) as hot_broadcast:
        tail_df = indexed_df.select(
            "_row", _tokens_not_in_broadcast(hot_broadcast, tokens).alias("rest")
        )
        joined = indexed_df.join(
            _pool_by_join(tail_df, embeddings, width), "_row", "left"
        )
        yield joined.withColumn(
            "_head", _pool_by_broadcast(hot_broadcast, tokens)
        ).select(
            *documents.columns,
            F.expr("_head.n_known + coalesce(_tail.n_known, 0) AS n_known"),
            F.expr(
                "_head.total_weight + coalesce(_tail.total_weight, 0) AS total_weight"
            ),
            F.expr(f"coalesce({merged_mean_expr}, _head.vector) AS vector"),
        )


@contextmanager
def _shipped(embeddings: DataFrame, width: int) -> Iterator[Broadcast]:
    """Broadcast the embeddings as ``(words, weights, matrix)``. The caller must check their size."""
    table = embeddings.toArrow()
    broadcast = embeddings.sparkSession.sparkContext.broadcast(
        (
            table["word"].combine_chunks(),
            table["weight"].to_numpy(),
            list_array_to_matrix(table["vector"].combine_chunks(), width),
        )
    )
    try:
        yield broadcast
    finally:
        broadcast.unpersist()


def _pool_by_broadcast(broadcast: Broadcast, tokens: str) -> Column:
    def pool_batch(documents: pa.Array) -> pa.Array:
        words, weights, matrix = broadcast.value
        token_ids = pc.index_in(documents.flatten(), words).fill_null(-1).to_numpy()
        is_known = token_ids >= 0
        doc_ids = pc.list_parent_indices(documents).to_numpy()[is_known]
        n_known = np.bincount(doc_ids, minlength=len(documents))

        cell_keys, counts = np.unique(
            doc_ids << 32 | token_ids[is_known], return_counts=True
        )
        row_ids = cell_keys >> 32
        word_ids = cell_keys & 0xFFFFFFFF
        cell_weights = weights[word_ids] * counts
        total_weight = np.bincount(row_ids, cell_weights, len(documents)).astype(
            np.float64
        )
        cell_weights /= total_weight[row_ids]
        means = np.zeros((len(documents), matrix.shape[1]))
        for start in range(0, len(row_ids), _CELLS_PER_CHUNK):
            chunk = slice(start, start + _CELLS_PER_CHUNK)
            chunk_rows, offsets = np.unique(row_ids[chunk], return_index=True)
            means[chunk_rows] += np.add.reduceat(
                matrix[word_ids[chunk]] * cell_weights[chunk, None], offsets
            )

        fields = {
            "n_known": n_known,
            "total_weight": total_weight,
            "vector": matrix_to_list_array(means),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_known bigint, total_weight double, vector array<double>"
    return F.arrow_udf(pool_batch, schema)(tokens)


def _tokens_not_in_broadcast(broadcast: Broadcast, tokens: str) -> Column:
    """Return the tokens missing from the broadcast table, or an empty array for a null document."""

    def find_missing_tokens(documents: pa.Array) -> pa.Array:
        flat_tokens = documents.flatten()
        is_missing = pc.invert(pc.is_in(flat_tokens, broadcast.value[0]))
        doc_ids = pc.list_parent_indices(documents).filter(is_missing).to_numpy()
        offsets = doc_ids.searchsorted(np.arange(len(documents) + 1))
        return pa.ListArray.from_arrays(offsets, flat_tokens.filter(is_missing))

    return F.arrow_udf(find_missing_tokens, "array<string>")(tokens)


def _pool_by_join(documents: DataFrame, embeddings: DataFrame, width: int) -> DataFrame:
    """Pool the ``rest`` tokens of each ``_row`` into a ``_tail`` struct using a join."""
    unpack = partial(_unpack_means, width=width)

    @F.arrow_udf("array<double>")
    def unpack_to_array(packed: pa.Array) -> pa.Array:
        return matrix_to_list_array(unpack(packed))

    partials = partial_means(documents, embeddings, width)
    means = mean_by_key(
        partials.repartition("key").sortWithinPartitions("key"), unpack, _pack_means
    )
    return means.withColumn("mean", unpack_to_array("packed")).selectExpr(
        "key AS _row",
        f"""struct(bigint(round(mean[0] * weight)) AS n_known, weight AS total_weight,
                   slice(mean, 2, {width}) AS vector) AS _tail""",
    )


def partial_means(documents: DataFrame, embeddings: DataFrame, width: int) -> DataFrame:
    """Return ``(key, weight, packed)`` with one partial mean per document and join task.

    Each mean vector is prefixed with the weighted mean of ``1 / weight``. Multiplying that value
    by the total weight recovers the number of known tokens.
    """

    @F.arrow_udf("binary")
    def pack_with_inverse_weight(weights: pa.Array, vectors: pa.Array) -> pa.Array:
        return _pack_means(
            np.column_stack(
                [1 / weights.to_numpy(), list_array_to_matrix(vectors, width)]
            )
        )

    token_counts = explode_non_null(
        documents, count_elements(F.col("rest")), "use", "_row"
    )
    words = embeddings.select(
        "word", "weight", pack_with_inverse_weight("weight", "vector").alias("packed")
    )
    joined = token_counts.selectExpr("_row", "use.item AS word", "use.n").join(
        words, "word"
    )
    weighted_df = joined.selectExpr("_row AS key", "weight * n AS weight", "packed")
    unpack = partial(_unpack_means, width=width)
    return mean_by_key(weighted_df.sortWithinPartitions("key"), unpack, _pack_means)


def _pack_means(means: np.ndarray) -> pa.Array:
    """Serialize rows of doubles, downcasting vectors to float32 when lossless (e.g. single words)."""
    downcast = means[:, 1:].astype(np.float32)
    is_lossless = (np.abs(downcast - means[:, 1:]) <= 1e-15 * np.abs(downcast)).all(
        axis=1
    )
    compact = pack(np.hstack([means[:, :1].copy().view(np.float32), downcast]))
    return pc.if_else(is_lossless, compact, pack(means))


def _unpack_means(packed: pa.Array, width: int) -> np.ndarray:
    is_compact = pc.binary_length(packed).to_numpy() < 8 * (width + 1)
    compact = unpack_matrix(packed.filter(is_compact), width + 2, np.float32)
    means = np.empty((len(packed), width + 1))
    means[is_compact] = np.hstack(
        [compact[:, :2].copy().view(np.float64), compact[:, 2:]]
    )
    means[~is_compact] = unpack_matrix(
        packed.filter(~is_compact), width + 1, np.float64
    )
    return means
