"""Test that vectorized phrase counting and merging match a token-by-token implementation."""

from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtone.operators.frames import literal_table
from reviewtone.operators.lookup import MAX_BROADCAST_ENTRIES
from reviewtone.operators.packed_texts import xxhash64
from reviewtone.operators.phrases import NeighbourCounts, PhraseJoiner
from reviewtone.sources.storage import materialize
from tests import brute_force
from tests.comparing import get_query_plan


def make_random_documents(count=300, words=("a", "b", "é", "a_b", "c")):
    rng = np.random.default_rng(0)
    return [rng.choice(words, rng.integers(9)).tolist() for _ in range(count)]


@pytest.mark.parametrize("literals", [(), (42, -1), (2**40, 3)])
def test_xxhash64_matches_spark(spark, literals):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    hashed = literal_table(spark, n=values).select(
        F.xxhash64("n", *map(F.lit, literals))
    )
    np.testing.assert_equal(xxhash64(values, *literals), hashed.toArrow()[0].to_numpy())


def test_many_short_phrases_are_merged_without_shuffle(spark):
    phrases = spark.range(MAX_BROADCAST_ENTRIES + 1).selectExpr(
        "'a' || id AS w1", "'b' AS w2"
    )
    documents = literal_table(
        spark, tokens=[["a7", "b", "b", "a200000", "b", "a1"], ["b"]]
    )
    merged = PhraseJoiner(phrases).join(documents, "tokens")
    assert "Exchange" not in get_query_plan(merged)
    assert [row.tokens for row in merged.collect()] == [
        ["a7_b", "b", "a200000_b", "a1"],
        ["b"],
    ]


@pytest.mark.parametrize("max_entries, n_phrases", [(0, 4), (100, 4), (100, 0)])
def test_broadcast_and_join_fallback_agree_on_overlapping_phrases(
    spark, max_entries, n_phrases
):
    pairs = [("a", "b"), ("b", "é"), ("é", "é"), ("a_b", "a")][:n_phrases]
    joiner = PhraseJoiner(
        spark.createDataFrame(pairs, "w1 string, w2 string"), max_entries
    )
    assert joiner.is_shipped == bool(max_entries)
    token_lists = make_random_documents()
    documents = literal_table(
        spark, id=range(len(token_lists) + 1), tokens=[*token_lists, None]
    )
    merged = joiner.join(documents, "tokens").orderBy("id").collect()
    expected = [brute_force.apply_phrases(tokens, set(pairs)) for tokens in token_lists]
    assert [row.tokens for row in merged] == [*expected, None]


def test_bigrams_are_counted_without_exploding_tokens(spark):
    token_lists = [*make_random_documents(), ["a", None, "b"]]
    documents = literal_table(spark, tokens=[*token_lists, None]).repartition(3)
    with patch(
        "reviewtone.operators.phrases.materialize", wraps=materialize
    ) as materialize_spy:
        counts = NeighbourCounts(documents)
    assert "Generate" not in get_query_plan(materialize_spy.call_args_list[0].args[0])
    bigram_counts = Counter(
        pair for tokens in token_lists for pair in pairwise(tokens) if pair[1]
    )
    assert {(w1, w2): n for w1, w2, n in counts.pairs.collect()} == bigram_counts
    assert dict(counts.words.collect()) == Counter(
        word for tokens in token_lists for word in tokens
    )
