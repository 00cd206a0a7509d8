"""Tokenized documents stored as flat arrays of word IDs for vectorized token processing.

Spark interprets a lambda separately for each array element. NumPy processes all tokens in a batch
at once, and a packed text is transferred from the JVM to Python as just a few binary values.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_TEXT = "keys array<bigint>, uses array<bigint>, documents binary, lengths binary, words binary"

_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_HASHES_IN_CACHE = 16_384
_BULK_BYTES = 12 * 2**20


class Lists(NamedTuple):
    """A ragged array with one list per document, stored as ``lengths`` and flattened ``items``."""

    lengths: np.ndarray
    items: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return np.r_[0, self.lengths.cumsum()]

    def each(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-list value once for every item in that list."""
        return values.repeat(self.lengths)

    def places(self) -> np.ndarray:
        """Return each item's 0-based position within its list."""
        return np.arange(len(self.items)) - self.each(self.offsets[:-1])

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the items by a boolean mask, keeping lists that become empty."""
        indices = np.flatnonzero(mask)
        return Lists(np.diff(indices.searchsorted(self.offsets)), self.items[indices])

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at ``indices``, in that order."""
        reordered = Lists(self.lengths[indices], self.items)
        return reordered._replace(
            items=self.items[reordered.each(self.offsets[indices]) + reordered.places()]
        )

    def to_arrow(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Build an Arrow list array with the same lengths, using ``values`` as the items."""
        return pa.ListArray.from_arrays(self.offsets, values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each Arrow list, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def rebatch_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Concatenate single-column batches into arrays large enough to contain many repeated words."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch.column(0))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BULK_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def pack_text(doc_ids: pa.ChunkedArray, token_keys: pa.ChunkedArray) -> pa.Table:
    """Pack document IDs and their token keys into one row with the :data:`PACKED_TEXT` schema.

    ``keys`` holds the distinct token keys in ascending order, and ``uses`` holds their counts.
    """
    flat_keys = pc.list_flatten(token_keys)
    keys, counts = np.unique(flat_keys.to_numpy(), return_counts=True)
    word_ids = pc.index_in(flat_keys, pa.array(keys)).to_numpy()
    return pa.table(
        {
            "keys": [keys],
            "uses": [counts],
            "documents": [doc_ids.to_numpy().tobytes()],
            "lengths": [list_lengths(token_keys).tobytes()],
            "words": [pa.compress(word_ids.tobytes(), "zstd", asbytes=True)],
        }
    )


def unpack_text(
    row: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Lists]:
    """Unpack a row into its keys, key counts, document IDs and tokens as indices into the keys."""
    keys, counts = (row[name].values.to_numpy() for name in ("keys", "uses"))
    doc_ids, lengths = (
        np.frombuffer(row[name].as_py(), np.int64) for name in ("documents", "lengths")
    )
    word_id_buffer = pa.decompress(
        row["words"].as_buffer(), 4 * int(counts.sum()), "zstd"
    )
    return (
        keys,
        counts,
        doc_ids,
        Lists(lengths, np.frombuffer(word_id_buffer, np.int32)),
    )


def xxhash64(numbers: np.ndarray, *literals: int) -> np.ndarray:
    """Hash 64-bit integers with XXH64, matching Spark SQL's ``xxhash64(number, *literals)``."""
    hashes = np.full(len(numbers), 42, np.uint64)
    constants = [
        np.array([n], np.int32 if -(2**31) <= n < 2**31 else np.int64) for n in literals
    ]
    for start in range(0, len(numbers), _HASHES_IN_CACHE):
        chunk = slice(start, start + _HASHES_IN_CACHE)
        for values in (numbers[chunk], *constants):
            hashes[chunk] = _hash_with_seeds(values, hashes[chunk])
    return hashes.view(np.int64)


def _hash_with_seeds(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    p1, p2, p3, p4, p5 = _PRIMES
    state = seeds + (p5 + values.itemsize)
    if values.itemsize == 8:
        state = (
            rotate_left(state ^ rotate_left(values.view(np.uint64) * p2, 31) * p1, 27)
            * p1
            + p4
        )
    else:
        state = rotate_left(state ^ values.view(np.uint32) * p1, 23) * p2 + p3
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return state ^ state >> 32
