"""Vectors serialized as binary values for efficient shuffling.

Spark and Arrow copy a binary value in one operation, but copy an array element by element.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_BLOCK = 64


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_matrix(
    packed: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Deserialize the output of :func:`pack` into a read-only matrix."""
    rows = packed.cast(pa.binary(width * np.dtype(dtype).itemsize))
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if not len(rows):
        return np.empty((0, width), dtype)
    values = np.frombuffer(rows.buffers()[1], dtype, (rows.offset + len(rows)) * width)
    return values.reshape(-1, width)[rows.offset :]


def pack_int16(matrix: np.ndarray) -> pa.Array:
    """Quantize and pack each row as int16 with a per-row scale, about half the size of float32.

    The error is at most 1/65,000 of the row's largest absolute value, regardless of magnitude.
    """
    quantized = np.empty((len(matrix), matrix.shape[1] + 2), np.int16)
    for start in range(0, len(matrix), _ROWS_PER_BLOCK):
        rows = matrix[start : start + _ROWS_PER_BLOCK]
        out = quantized[start : start + _ROWS_PER_BLOCK]
        scales = (
            (np.abs(rows).max(axis=1, keepdims=True) / 32_767)
            .astype(np.float32)
            .clip(1e-37)
        )
        out[:, :2], out[:, 2:] = scales.view(np.int16), np.rint(rows / scales)
    return pack(quantized)


def unpack_int16(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Dequantize the output of :func:`pack_int16` into a new float32 matrix."""
    rows = unpack_matrix(packed, width + 2, np.int16)
    return rows[:, 2:] * rows[:, :2].copy().view(np.float32)


def truncate_int16_vectors(packed_col: str, width: int) -> Column:
    """Truncate a column of :func:`pack_int16` vectors to their first ``width`` dimensions."""
    return F.substring(packed_col, 1, 2 * (width + 2))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to one Arrow list per row, which Spark reads as an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def list_array_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def mean_by_key(
    df: DataFrame,
    decode: Callable[[pa.Array], np.ndarray],
    encode: Callable[[np.ndarray], pa.Array] = pack,
) -> DataFrame:
    """Compute the weighted mean vector for each key within each partition.

    Input and output both have the columns ``(key, weight, packed)``. Partitions must be sorted by
    ``key``. Only the current key's running sum is carried between batches, so a key may have any
    number of rows.
    """
    return df.select("key", "weight", "packed").mapInArrow(
        lambda batches: _iter_weighted_means(batches, decode, encode),
        "key bigint, weight double, packed binary",
    )


def with_mean_by_key(
    df: DataFrame,
    decode: Callable[[pa.Array], np.ndarray],
    encode: Callable[[np.ndarray], pa.Array] = pack,
) -> DataFrame:
    """Replace each row's ``packed`` vector with its key's :func:`mean_by_key`, without a join.

    Rows are buffered without their vectors until the mean for their key is available.
    """
    passthrough_cols = [name for name in df.columns if name != "packed"]

    def attach_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []

        def buffer_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            # A batch's columns share one buffer, so a copy is needed to free the vectors' memory.
            buffered_batches.append(
                batch.select(passthrough_cols).take(np.arange(len(batch)))
            )
            return batch

        for means in filter(
            len, _iter_weighted_means(map(buffer_batch, batches), decode, encode)
        ):
            rows = pa.Table.from_batches(buffered_batches)
            indices = pc.index_in(rows["key"], means["key"]).drop_null()
            buffered_batches[:] = rows[len(indices) :].to_batches()
            matched_rows = rows[: len(indices)].append_column(
                "packed", means["packed"].take(indices)
            )
            yield from matched_rows.to_batches()

    reordered_df = df.select(*passthrough_cols, "packed")
    return reordered_df.mapInArrow(attach_means, reordered_df.schema)


def _iter_weighted_means(
    batches: Iterator[pa.RecordBatch],
    decode: Callable[[pa.Array], np.ndarray],
    encode: Callable[[np.ndarray], pa.Array],
) -> Iterator[pa.RecordBatch]:
    def compute_means(
        keys: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        packed = encode(sums / weights[:, None].astype(sums.dtype))
        return pa.record_batch({"key": keys, "weight": weights, "packed": packed})

    pending = None
    for batch in filter(len, batches):
        keys, weights = batch["key"].to_numpy(), batch["weight"].to_numpy()
        vectors = decode(batch["packed"])
        weighted = vectors * weights[:, None].astype(vectors.dtype)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys = keys[starts]
        weights, sums = np.add.reduceat(weights, starts), np.add.reduceat(
            weighted, starts
        )
        if pending is not None and pending[0][0] == keys[0]:
            weights[:1] += pending[1]
            sums[:1] += pending[2]
        elif pending is not None:
            yield compute_means(*pending)
        yield compute_means(keys[:-1], weights[:-1], sums[:-1])
        pending = keys[-1:], weights[-1:], sums[-1:]
    if pending is not None:
        yield compute_means(*pending)
