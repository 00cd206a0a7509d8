import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from reviewtone.operators.frames import literal_table
from reviewtone.operators.packed_vectors import pack_int16, unpack_int16
from reviewtone.operators.phrases import NeighbourCounts
from reviewtone.sources.storage import materialize


def get_counts_and_vectors(embeddings):
    table = embeddings.toArrow()
    words = table["word"].to_pylist()
    return dict(zip(words, table["n"].to_pylist())), dict(
        zip(words, table["vector"].to_numpy())
    )


def cosine_similarity_matrix(matrix):
    normalized = np.array(matrix) / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ normalized.T


def assert_valid_embeddings(embeddings, texts):
    """Assert all tokens have valid vectors and similarity tracks co-occurrence for frequent words."""
    documents = [text.split() for text in texts]
    expected = Counter(word for document in documents for word in document)
    counts, vectors = get_counts_and_vectors(embeddings)
    assert counts == expected
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape[1] == 200
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )
    if len(documents) < 2000:
        return

    rank = {word: i for i, (word, _) in enumerate(expected.most_common())}
    cooccurrences = np.zeros((500, len(rank)))
    for document in documents:
        for i, word in enumerate(document):
            if rank[word] < 500:
                for context_word in (
                    document[max(i - 7, 0) : i] + document[i + 1 : i + 8]
                ):
                    cooccurrences[rank[word], rank[context_word]] += 1
    pairs = np.triu_indices(500, 1)
    similarity = cosine_similarity_matrix([vectors[word] for word in list(rank)[:500]])
    assert (
        np.corrcoef(cosine_similarity_matrix(cooccurrences)[pairs], similarity[pairs])[
            0, 1
        ]
        > 0.5
    )


def make_two_topic_corpus(spark, n_duplicates=0):
    """Build documents drawn from either a0-a29 or b0-b29, plus optional duplicate spam documents."""
    samples = np.random.default_rng(0).integers(30, size=(4000, 12))
    documents = [
        [f"{'ab'[i % 2]}{n}" for n in word_ids] for i, word_ids in enumerate(samples)
    ]
    documents += [["buy", "now"] * 6] * n_duplicates + [["alone"], []]
    return literal_table(spark, id=range(len(documents)), tokens=documents)


def assert_topics_separated(vectors):
    similarity = cosine_similarity_matrix(
        [vectors[f"{topic}{n}"] for topic in "ab" for n in range(30)]
    )
    min_within_topic = min(similarity[:30, :30].min(), similarity[30:, 30:].min())
    assert min_within_topic > similarity[:30, 30:].max() + 0.3


@pytest.mark.parametrize("size", [0, 1e-30, 1, 1e30])
def test_int16_quantization_error_is_bounded_at_any_scale(size):
    vectors = np.float32(size * np.random.default_rng(0).normal(size=(150, 8)))
    errors = np.abs(unpack_int16(pack_int16(vectors), 8) - vectors)
    assert (errors.max(axis=1) <= np.abs(vectors).max(axis=1) / 65_000).all()


@pytest.mark.parametrize(
    "n_other_words, found", [(37, []), (38, [("new", "york", 4, 5.125)])]
)
def test_phrase_score_threshold_is_exclusive(spark, n_other_words, found):
    documents = [["new", "york"]] * 4 + [[f"w{i}"] for i in range(n_other_words)]
    phrases = NeighbourCounts(literal_table(spark, tokens=documents)).phrases()
    assert list(map(tuple, phrases.collect())) == found
