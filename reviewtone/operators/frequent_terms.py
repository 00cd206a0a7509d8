"""Exact counts of the most frequent terms in a corpus, without shuffling the long tail.

Most distinct bigrams and longer n-grams occur once or twice and never make it into a size-limited
vocabulary. The first pass therefore counts terms in a fixed number of hash buckets. A bucket's
count is an upper bound for its terms, so the second pass only emits terms from the top buckets.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewtone.functions.tokens import check_ngram_range, join_tokens
from reviewtone.operators.packed_texts import (
    Lists,
    rebatch_column,
    list_lengths,
    xxhash64,
)
from reviewtone.operators.packed_vectors import pack, unpack_matrix
from reviewtone.operators.terms import TermSettings, sum_frequencies
from reviewtone.sources.storage import materialize

_CELLS_PER_BLOCK = 2**14
_MAX_BLOCKS = 64


class FrequentTerms:
    """Counts the frequent terms in the column ``text``, tokenizing it only once."""

    def __init__(self, documents: DataFrame, text: str, settings: TermSettings):
        check_ngram_range(settings.ngram_range)
        self._ngram_range = settings.ngram_range
        words = join_tokens(settings.words(text)).alias("words")
        self._texts = materialize(documents.select(words))
        self.n_documents = self._texts.count()
        self._cells = self._count_cells(
            min(_MAX_BLOCKS, settings.max_features // 150 + 1)
        )

    def floor_for(self, n_buckets: int) -> int:
        """Return the minimum count among the top ``n_buckets`` buckets, or 1 if fewer are used."""
        if not 0 < n_buckets < len(self._cells):
            return 1
        return max(1, int(np.partition(self._cells, -n_buckets)[-n_buckets]))

    def frequencies(self, min_count: int) -> DataFrame:
        """Return exact ``(term, df, cf)`` for every term with at least ``min_count`` occurrences.

        Rarer terms may also be included because of hash collisions.
        """
        bucket_bitmap = np.packbits(self._cells >= min_count)
        ngram_range = self._ngram_range

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            is_frequent = np.unpackbits(bucket_bitmap).view(bool)
            for words, word_ids in map(
                _dictionary_encode_words, rebatch_column(batches)
            ):
                for length, starts, buckets in _iter_hashed_ngrams(
                    words, word_ids, ngram_range, len(is_frequent)
                ):
                    yield _count_ngrams(
                        words, word_ids, starts[is_frequent[buckets]], length
                    )

        return sum_frequencies(
            self._texts.mapInArrow(count_terms, "term string, df bigint, cf bigint")
        )

    def _count_cells(self, n_blocks: int) -> np.ndarray:
        """Count occurrences per hash bucket, aggregating the per-task counts by block."""
        n_buckets = n_blocks * _CELLS_PER_BLOCK
        ngram_range = self._ngram_range

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.int64)
            for words, word_ids in map(
                _dictionary_encode_words, rebatch_column(batches)
            ):
                for _, _, buckets in _iter_hashed_ngrams(
                    words, word_ids, ngram_range, n_buckets
                ):
                    counts += np.bincount(buckets, minlength=n_buckets)
            blocks = pack(counts.reshape(n_blocks, -1))
            yield pa.record_batch({"block": np.arange(n_blocks), "counts": blocks})

        def sum_block_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partial_counts = (
                unpack_matrix(batch["counts"], _CELLS_PER_BLOCK, np.int64)
                for batch in batches
            )
            total = sum(counts.sum(axis=0, keepdims=True) for counts in partial_counts)
            yield pa.record_batch({"block": [key[0].as_py()], "counts": pack(total)})

        schema = "block bigint, counts binary"
        by_block = self._texts.mapInArrow(count_buckets, schema).groupBy("block")
        totals = by_block.applyInArrow(sum_block_counts, schema).toArrow()
        bucket_counts = np.zeros((n_blocks, _CELLS_PER_BLOCK), np.int64)
        bucket_counts[totals["block"].to_numpy()] = unpack_matrix(
            totals["counts"], _CELLS_PER_BLOCK, np.int64
        )
        return bucket_counts.ravel()


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """Split single-spaced texts and return the distinct words and each text's word IDs."""
    documents = pc.split_pattern(texts.filter(pc.not_equal(texts, "")), " ")
    encoded = documents.flatten().dictionary_encode()
    return encoded.dictionary, Lists(
        list_lengths(documents), encoded.indices.to_numpy()
    )


def _iter_hashed_ngrams(
    words: pa.Array, text: Lists, ngram_range: tuple[int, int], n_buckets: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the length, start positions and hash buckets for each n-gram length in the range."""
    min_n, max_n = ngram_range
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    checksums = np.fromiter(map(zlib.crc32, word_bytes), np.int64)[text.items]
    remaining_tokens = text.each(text.lengths) - text.places()
    hashes = np.zeros(len(remaining_tokens) + 1, np.int64)
    for length in range(1, max_n + 1):
        hashes = xxhash64(hashes[:-1] ^ checksums[length - 1 :])
        if length >= min_n:
            starts = np.flatnonzero(remaining_tokens >= length)
            yield length, starts, (hashes[starts] & 0xFFFFFFFF) * n_buckets >> 32


def _count_ngrams(
    words: pa.Array, text: Lists, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return ``(term, df, cf)`` for the n-grams at ``starts``, grouped by word IDs, not by hash."""
    term_ids = np.zeros(len(starts), np.int64)
    for offset in range(length):
        prefixes = pa.array(
            term_ids << 32 | text.items[starts + offset]
        ).dictionary_encode()
        term_ids = prefixes.indices.to_numpy().astype(np.int64)
    cf = np.bincount(term_ids)
    term_doc_pairs = np.sort(
        term_ids << 32 | text.each(np.arange(len(text.lengths)))[starts]
    )
    df = np.bincount(term_doc_pairs[np.diff(term_doc_pairs, prepend=-1) > 0] >> 32)
    start_by_term = np.empty(len(cf), np.int64)
    start_by_term[term_ids] = starts
    term_words = [
        words.take(text.items[start_by_term + offset]) for offset in range(length)
    ]
    terms = pc.binary_join_element_wise(*term_words, pa.scalar(" ", words.type))
    return pa.record_batch({"term": terms, "df": df, "cf": cf})
