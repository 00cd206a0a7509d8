"""Helpers for applying a Python function to a text column in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8 * 2**20


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of texts in an Arrow UDF, giving one ``return_type`` value per row.

    Texts are passed whole as UTF-8 bytes, with nulls as empty bytes. No other column is serialized
    to Python.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(chunk.to_pylist()) for chunk in _iter_chunks(texts)]
        )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return values

    utf8 = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return F.arrow_udf(process_batch, return_type)(utf8)


def broadcast_model[T](model: T) -> Callable[[], T]:
    """Broadcast a model and return a function that lazily loads and caches it in tasks.

    The caller must check the model's size. A plain broadcast would require the model's class to be
    installed on the executors.
    """
    pickled = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def get_model() -> T:
        if not cache:
            cache.append(pickle.loads(pickled.value))
        return cache[0]

    return get_model


def lower_case(text: bytes) -> bytes:
    """Lowercase UTF-8 text in any script; invalid bytes become the replacement character."""
    return text.decode(errors="replace").lower().encode()


def _iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield similarly sized slices of up to roughly :data:`CHUNK_BYTES`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy()
    total_bytes = int(sizes.sum())
    target_offsets = np.linspace(0, total_bytes, total_bytes // CHUNK_BYTES + 2)[1:-1]
    split_indices = np.unique(np.cumsum(sizes).searchsorted(target_offsets))
    for start, end in pairwise([0, *split_indices[split_indices > 0], len(texts)]):
        yield texts[start:end]
