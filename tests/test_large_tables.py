"""Test that the fallback for tables too large to broadcast produces the same results."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtone.functions.tokens import split_tokens
from reviewtone.operators import pooling
from reviewtone.operators.frames import collect_bounded, literal_table
from reviewtone.operators.lookup import MAX_BROADCAST_KEY_BYTES, Lookup, find_hot_keys
from reviewtone.operators.packed_vectors import mean_by_key, pack, unpack_matrix
from reviewtone.operators.phrases import join_phrases
from reviewtone.operators.pooling import pool, weighted_vectors
from reviewtone.operators.skew import join_salted
from reviewtone.plans import embeddings_sql, inputs, text_sql
from reviewtone.streaming import jobs, jobs_sql
from tests.comparing import assert_matches_sql, get_query_plan


@pytest.mark.parametrize("max_entries", [0, 1, 100])
def test_lookup_preserves_order_duplicates_and_unmatched_keys(spark, max_entries):
    table = literal_table(spark, key=["a", 'é"', "c"], n=[1, 2, 3]).select(
        "key", F.struct("n")
    )
    df = literal_table(
        spark, id=[1, 2, 3], keys=[["c", "x", "a", "c", 'é"'], [], ["x"]]
    )
    result = Lookup(table, max_entries).attach(df, F.col("keys"), "found")
    assert result.columns == ["id", "keys", "found"]
    values = dict(result.select("id", "found.n").collect())
    assert values == {1: [3, None, 1, 3, 2], 2: [], 3: [None]}


def test_lookup_with_oversized_key_or_empty_table(spark):
    long_key = "a" * (MAX_BROADCAST_KEY_BYTES + 1)
    table = literal_table(spark, key=[long_key], value=["short"])
    df = literal_table(spark, keys=[[long_key, "b"]])
    for entries, expected in (
        (table, ["short", "b"]),
        (table.limit(0), [long_key, "b"]),
    ):
        result = Lookup(entries).attach(df, F.col("keys"), "keys", or_key=True)
        assert result.first()[0] == expected


def test_cleaning_with_join_fallback(spark, sample_dir):
    cleaner = replace(inputs.cleaner(spark, sample_dir), max_shipped_entries=50)
    cleaned = cleaner.negated(inputs.reviews(spark, sample_dir)).selectExpr(
        "review_id",
        "array_join(tokens, ' ') AS cleaned",
        "bigint(size(tokens)) AS n_tokens",
    )
    assert_matches_sql(cleaned, text_sql.CLEAN_NEGATED, sample_dir)


def test_pooling_with_join_fallback(spark, data_dir):
    documents = inputs.negated_reviews(spark, data_dir).select("review_id", "tokens")
    embeddings = weighted_vectors(*inputs.load_embeddings(spark, data_dir))
    with (
        patch.object(
            pooling, "materialize", wraps=pooling.materialize
        ) as materialize_spy,
        pool(documents, embeddings, 200, max_broadcast_bytes=5 * 800) as pooled,
    ):
        assert get_query_plan(pooled).count("[outside(") == 1
        assert_matches_sql(
            pooled.drop("tokens"), embeddings_sql.REVIEW_VECTORS, data_dir
        )
    assert materialize_spy.call_count == 1


def test_partial_means_emits_one_vector_per_document_and_float32_for_single_word(spark):
    vectors = [np.float32([i / 7, 1, 0.1, -i]) for i in range(50)]
    words = [f"w{i}" for i in range(50)]
    weights = 1.1 + np.arange(50)
    table = F.broadcast(
        literal_table(spark, word=words, vector=vectors, weight=weights)
    )
    documents = literal_table(
        spark, _row=[1, 2, 3], rest=[words * 2, ["w3"] * 3, ["unknown"]]
    )
    partials = pooling.partial_means(documents.coalesce(1), table, 4).collect()
    assert [(row.key, len(row.packed)) for row in partials] == [
        (1, 8 + 4 * 8),
        (2, 8 + 4 * 4),
    ]
    assert [row.weight for row in partials] == pytest.approx(
        [2 * weights.sum(), 3 * weights[3]]
    )


def test_single_long_token_does_not_disable_broadcast(spark):
    long_token = "a" * (10 * MAX_BROADCAST_KEY_BYTES)
    table = literal_table(
        spark, word=[long_token, "b"], vector=[[1.0], [3.0]], weight=[1.0, 1.0]
    )
    assert Lookup(table.select("word", "weight"), max_entries=11).is_shipped
    assert not Lookup(table.select("word", "weight"), max_entries=10).is_shipped
    documents = literal_table(spark, tokens=[[long_token] * 30 + ["b"] * 2 + ["c"]])
    with pool(documents, table, 1) as pooled:
        assert not pooled.inputFiles() and pooled.first().vector == [36 / 32]
    assert {key for (key,) in find_hot_keys(documents, "tokens", 11).collect()} == {
        long_token,
        "b",
    }


def test_stream_scoring_with_model_too_large_to_broadcast(spark, odd_dir, monkeypatch):
    model = replace(inputs.saved_dense_model(spark, odd_dir), max_shipped_entries=5)
    monkeypatch.setattr(inputs, "saved_dense_model", lambda *_: model)
    scored = jobs.stream_dense_scoring(spark, odd_dir)
    assert_matches_sql(scored, jobs_sql.STREAM_DENSE_SCORING, odd_dir)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(9_000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    key_counts = df.where("key != 4000").groupBy("key").count()
    joined = join_salted(df.hint("merge"), key_counts, ["key"], "count", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row[:3] for row in rows) == sorted(
        df.join(key_counts, "key").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 2_000


@pytest.mark.parametrize("max_entries", [1, 100])
def test_phrases_are_merged_greedily_left_to_right(spark, max_entries):
    phrases = literal_table(spark, w1=["a", "b", "c", "x"], w2=["b", "c", "d", "x"])
    expected = {
        "a b c": "a_b c",
        "a b c d": "a_b c_d",
        "y b c d": "y b_c d",
        "x x x x x": "x_x x_x x",
        "a": "a",
        "": "",
    }
    documents = literal_table(spark, text=list(expected)).withColumn(
        "tokens", split_tokens("text")
    )
    merged = join_phrases(documents, phrases, max_entries).collect()
    assert {row.text: " ".join(row.tokens) for row in merged} == expected
    assert all(row.n_merged == expected[row.text].count("_") for row in merged)


def test_mean_by_key_aggregates_hot_key_across_batches(spark):
    rng = np.random.default_rng(0)
    keys = np.r_[
        np.zeros(20_000, np.int64), np.ones(15_000, np.int64), np.arange(2, 6_000)
    ]
    weights = rng.random(len(keys)) + 1
    vectors = rng.normal(size=(len(keys), 3))
    partials = literal_table(spark, key=keys, weight=weights, packed=pack(vectors))
    sorted_df = partials.repartition(1).sortWithinPartitions("key")
    means = mean_by_key(
        sorted_df, lambda packed: unpack_matrix(packed, 3, np.float64)
    ).toArrow()
    sums = np.array([np.bincount(keys, weights * column) for column in vectors.T])
    expected = sums / np.bincount(keys, weights)
    assert means["key"].to_pylist() == list(range(6_000))
    np.testing.assert_allclose(
        unpack_matrix(means["packed"], 3, np.float64).T, expected
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "the list")
