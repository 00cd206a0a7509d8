"""Count vocabulary terms across a corpus without building n-gram strings.

Few bigrams and longer n-grams are in the vocabulary, yet building a string for each dominates the
cost of row-by-row counting. This module encodes words as integer ids and extends an n-gram only
while it is a prefix of a vocabulary term.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.functions.tokens import check_ngram_range, join_tokens
from reviewtone.operators.packed_texts import Lists, list_lengths


def term_vectors(
    words: Column, vocabulary: Sequence[str], ngram_range: tuple[int, int]
) -> Column:
    """Return a sparse vector of vocabulary term counts over the n-grams of the ``words`` array."""
    check_ngram_range(ngram_range)
    vocab_words, levels = _build_prefix_index(vocabulary, ngram_range)
    size = len(vocabulary)

    def count_terms(texts: pa.Array) -> pa.Array:
        documents = pc.split_pattern(texts, " ")
        tokens = Lists(
            list_lengths(documents), _lookup_indices(documents.flatten(), vocab_words)
        )
        doc_ids = tokens.each(np.arange(len(texts)))
        remaining = tokens.each(tokens.lengths) - tokens.places()
        starts = np.flatnonzero(tokens.items >= 0)
        prefix_ids, cell_keys = np.zeros_like(starts), []
        for depth, (prefix_keys, term_ids) in enumerate(levels):
            in_bounds = remaining[starts] > depth
            starts = starts[in_bounds]
            prefix_ids = _lookup_indices(
                pa.array(prefix_ids[in_bounds] << 32 | tokens.items[starts + depth]),
                prefix_keys,
            )
            starts = starts[prefix_ids >= 0]
            prefix_ids = prefix_ids[prefix_ids >= 0]
            cell_keys.append(
                (doc_ids[starts] << 32 | term_ids[prefix_ids])[
                    term_ids[prefix_ids] >= 0
                ]
            )
        return _sparse_vectors(np.concatenate(cell_keys), len(texts), size)

    return F.arrow_udf(count_terms, VectorUDT())(join_tokens(words))


def _build_prefix_index(
    vocabulary: Sequence[str], ngram_range: tuple[int, int]
) -> tuple[pa.Array, list[tuple[pa.Array, np.ndarray]]]:
    """Return the vocabulary's distinct words and a trie with one level per prefix length.

    A prefix key packs the id of the parent prefix and the id of the last word. Each level pairs
    its keys with their vocabulary indices, using -1 for a prefix that is not itself a term.
    """
    min_n, max_n = ngram_range
    word_ids = {}
    trie = [{} for _ in range(max_n)]
    term_id_by_prefix = {}
    for term_id, term in enumerate(vocabulary):
        if all(words := term.split(" ")) and min_n <= len(words) <= max_n:
            prefix_id = 0
            for word, level in zip(words, trie):
                prefix_id = level.setdefault(
                    prefix_id << 32 | word_ids.setdefault(word, len(word_ids)),
                    len(level),
                )
            term_id_by_prefix[len(words), prefix_id] = term_id
    levels = []
    for length, level in enumerate(trie, 1):
        term_ids = np.int64(
            [
                term_id_by_prefix.get((length, prefix_id), -1)
                for prefix_id in level.values()
            ]
        )
        levels.append((pa.array(list(level), pa.int64()), term_ids))
    return pa.array(list(word_ids), pa.string()), levels


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _sparse_vectors(cell_keys: np.ndarray, n_rows: int, size: int) -> pa.Array:
    """Count ``row << 32 | index`` keys and return the counts as serialized MLlib sparse vectors."""
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    rows = Lists(np.bincount(cell_keys >> 32, minlength=n_rows), cell_keys & 0xFFFFFFFF)
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, size, np.int32),
        "indices": rows.to_arrow(rows.items.astype(np.int32)),
        "values": rows.to_arrow(counts.astype(np.float64)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
