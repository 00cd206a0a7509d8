"""Test that pruning infrequent terms yields the same vocabulary as counting every term."""

import numpy as np
import pytest

from reviewtone.operators.frames import literal_table
from reviewtone.operators.terms import TermSettings, term_frequencies
from reviewtone.operators.tfidf import Vectorizer


def fit_and_compare_vocabularies(spark, monkeypatch, texts, settings):
    """Assert the vocabularies match; return the number of terms overall and counted per fit pass."""
    documents = literal_table(spark, review=texts).repartition(3)
    all_frequencies = term_frequencies(documents, settings.terms("review"))
    from_frequencies = Vectorizer.from_frequencies
    n_counted = []
    expected = from_frequencies(all_frequencies, len(texts), settings)

    def from_frequencies_spy(frequencies, *args):
        n_counted.append(frequencies.count())
        return from_frequencies(frequencies, *args)

    monkeypatch.setattr(Vectorizer, "from_frequencies", from_frequencies_spy)
    fitted = Vectorizer.fit(documents, "review", settings)
    assert fitted.vocabulary.to_pydict() == expected.vocabulary.to_pydict()
    return all_frequencies.count(), n_counted


def make_long_tail_texts():
    samples = np.random.default_rng(0).zipf(1.3, (1_000, 20))
    return [" ".join(f"É{word_id}" for word_id in word_ids) for word_ids in samples] + [
        None,
        "",
        "é1",
    ]


def test_rare_bigrams_are_pruned(spark, monkeypatch):
    settings = TermSettings(stop_words=("é2",), max_features=100)
    n_terms, (n_counted,) = fit_and_compare_vocabularies(
        spark, monkeypatch, make_long_tail_texts(), settings
    )
    assert n_counted < n_terms / 10


def test_pruning_threshold_is_lowered_when_top_terms_are_filtered_out(
    spark, monkeypatch
):
    spam_text = " ".join(f"spam{i}" for i in range(30)) + " "
    texts = [spam_text * 50, "good film", "good plot", "dull film", "dull plot"]
    _, n_counted = fit_and_compare_vocabularies(
        spark, monkeypatch, texts, TermSettings(max_features=3)
    )
    assert len(n_counted) == 2


@pytest.mark.parametrize("ngram_range", [(1, 3), (3, 3)])
def test_rare_trigrams_are_pruned(spark, monkeypatch, ngram_range):
    settings = TermSettings(ngram_range=ngram_range, max_features=100)
    n_terms, n_counted = fit_and_compare_vocabularies(
        spark, monkeypatch, make_long_tail_texts(), settings
    )
    assert sum(n_counted) < n_terms / 5
