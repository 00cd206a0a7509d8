"""Tests that batched and row-wise vectorization produce the same features."""

import numpy as np
import pyarrow as pa
import pytest

from reviewtone.models.sparse import SparseModel
from reviewtone.operators import fitting
from reviewtone.operators.frames import literal_table
from reviewtone.operators.terms import TermSettings
from reviewtone.operators.tfidf import Vectorizer
from tests.comparing import get_query_plan

TERMS = [
    "é0",
    "é1",
    "é0 é0",
    "é1 é3",
    "é4 é0 é1",
    "é0 é0 é0",
    "é3 é3 é3 é3",
    "é0  é1",
    "",
]


@pytest.mark.parametrize(
    "ngram_range, terms",
    [((1, 2), TERMS), ((1, 3), TERMS), ((2, 4), TERMS), ((2, 2), ["é0"]), ((1, 2), [])],
)
def test_batch_transform_matches_row_wise_without_building_ngram_strings(
    spark, ngram_range, terms
):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"É{n}" for n in rng.integers(6, size=i % 30)) for i in range(300)
    ]
    reviews_df = literal_table(
        spark, review=[None, "", *texts, "é4", "é0", "é1", "?"]
    ).coalesce(1)
    vocabulary = pa.table({"term": terms, "idf": 1.0 + np.arange(len(terms))})
    vectorizer = Vectorizer(TermSettings(("é2",), ngram_range), vocabulary)
    features_df = vectorizer.transform_corpus(reviews_df, "review")
    assert features_df.collect() == vectorizer.transform(reviews_df, "review").collect()
    assert "zip_with" not in get_query_plan(features_df)


def test_sparse_model_avoids_building_trigram_strings(spark, monkeypatch):
    original_checkpoint = fitting.checkpoint
    plans = []

    def record_plan(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(fitting, "checkpoint", record_plan)
    texts = ["not at all bad", "not at all good"] * 2
    train_df = literal_table(spark, review=texts, target=[1, 0] * 2).coalesce(1)
    model = SparseModel.fit(train_df, "review", TermSettings(ngram_range=(3, 3)))
    assert model.vectorizer.terms == ["at all bad", "at all good"]
    predictions = model.score(train_df).collect()
    assert [row.predicted for row in predictions] == ["positive", "negative"] * 2
    assert len(plans) == 1 and "zip_with" not in plans[0] + get_query_plan(
        model.score(train_df)
    )
