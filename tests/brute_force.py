"""Naive in-memory reference implementations of the ML steps, used to validate the Spark jobs."""

import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from reviewtone.plans.shared_sql import over
from tests.comparing import run_sql


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def labelled_reviews(data_dir: str) -> list[dict]:
    reviews = read_rows(data_dir, "reviews")
    return [row for row in reviews if row["sentiment"] in ("positive", "negative")]


def cleaned_texts(data_dir: str, documents_sql: str, cleaner: str) -> dict:
    """Map each id from an ``(id, review)`` SQL query to its ``plain`` or ``negated`` text."""
    table = run_sql(
        over(documents_sql, f"SELECT id, text FROM {cleaner}_text"), data_dir
    )
    return dict(zip(table["id"].to_pylist(), table["text"].to_pylist()))


def compute_idf(documents: list) -> dict[str, float]:
    doc_freq = Counter(term for document in documents for term in set(document))
    return {
        term: np.log((1 + len(documents)) / (1 + freq)) + 1
        for term, freq in doc_freq.items()
    }


class Tfidf:
    def __init__(
        self,
        data_dir: str,
        texts: list,
        max_features=10_000,
        pairs=True,
        triples=False,
        keep=(),
    ):
        stop_word_rows = [
            row for row in read_rows(data_dir, "stop_words") if row["word"] not in keep
        ]
        self.stop_words = {
            row["word"] for row in stop_word_rows if row["list_name"] == "vectorizer"
        }
        self.pairs, self.triples = pairs, triples
        documents = [self.terms(text) for text in texts]
        doc_freq = Counter(term for document in documents for term in set(document))
        corpus_freq = Counter(term for document in documents for term in document)
        candidates = [
            term for term in doc_freq if 2 <= doc_freq[term] <= 0.95 * len(texts)
        ]
        vocabulary = sorted(
            sorted(candidates, key=lambda term: (-corpus_freq[term], term))[
                :max_features
            ]
        )
        self.index = {term: i for i, term in enumerate(vocabulary)}
        self.idf = compute_idf(documents)

    def terms(self, text: str | None) -> list[str]:
        words = re.findall(r"\w{2,}", (text or "").lower())
        words = [word for word in words if word not in self.stop_words]
        trigrams = [
            " ".join(trigram)
            for trigram in zip(words, words[1:], words[2:])
            if self.triples
        ]
        return (
            words
            + [" ".join(bigram) for bigram in pairwise(words) if self.pairs]
            + trigrams
        )

    def matrix(self, texts: list) -> np.ndarray:
        features = np.zeros((len(texts), len(self.index)))
        for row, text in enumerate(texts):
            for term in self.terms(text):
                if term in self.index:
                    features[row, self.index[term]] += self.idf[term]
        return features / np.linalg.norm(features, axis=1, keepdims=True).clip(1e-300)


def load_tfidf(data_dir: str) -> Tfidf:
    tfidf = Tfidf(data_dir, [])
    vocabulary = read_rows(data_dir, "saved_vocabulary")
    tfidf.index = {row["term"]: row["term_index"] for row in vocabulary}
    tfidf.idf = {row["term"]: row["idf"] for row in vocabulary}
    return tfidf


def apply_phrases(tokens: list[str], phrases: set[tuple[str, str]]) -> list[str]:
    merged, i = [], 0
    while i < len(tokens):
        length = 1 + (tuple(tokens[i : i + 2]) in phrases)
        merged.append("_".join(tokens[i : i + length]))
        i += length
    return merged


def mean_pool(texts: list[str], vectors: dict, idf: dict) -> np.ndarray:
    sums = np.zeros((len(texts), len(next(iter(vectors.values())))))
    weights = np.zeros((len(texts), 1))
    for row, text in enumerate(texts):
        for word, count in Counter(text.split()).items():
            if word in vectors:
                sums[row] += (
                    count * idf.get(word, 1.0) * np.asarray(vectors[word], float)
                )
                weights[row] += count * idf.get(word, 1.0)
    return sums / weights.clip(1e-300)


def pool_with_saved_embeddings(data_dir: str, texts: list[str]) -> np.ndarray:
    vectors = {
        row["word"]: np.array(row["vector"])
        for row in read_rows(data_dir, "word_vectors")
    }
    idf = {row["term"]: row["idf"] for row in read_rows(data_dir, "word_idf")}
    return mean_pool(texts, vectors, idf)


def encode_labels(labels: list[str]) -> np.ndarray:
    return np.array([label == "positive" for label in labels], float)


def probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return positive-class probabilities. ``coefficients[0]`` is the intercept."""
    return 1 / (1 + np.exp(-(coefficients[0] + features @ coefficients[1:])))


def logistic_objective(
    features: np.ndarray, y: np.ndarray, coefficients: np.ndarray, c: float = 5
) -> float:
    margins = coefficients[0] + features @ coefficients[1:]
    return (
        c * (np.logaddexp(0, margins) - y * margins).sum()
        + (coefficients[1:] ** 2).sum() / 2
    )


def fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, c: float = 5
) -> np.ndarray:
    """Fit by Newton's method in the row space of ``features``, which contains the optimal weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(features @ features.T)
    is_nonzero = eigenvalues > 1e-10
    singular_values = np.sqrt(eigenvalues[is_nonzero])
    eigenvectors = eigenvectors[:, is_nonzero]
    design = np.column_stack([np.ones(len(y)), eigenvectors * singular_values])
    penalty = np.r_[0, np.ones(len(singular_values))] / c
    solution = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ solution))
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (p - y) + penalty * solution)
        solution -= step
        if np.abs(step).max() < 1e-7:
            return np.r_[
                solution[0], eigenvectors @ (solution[1:] / singular_values) @ features
            ]
    raise AssertionError("Newton's method did not converge")


def sparse_probabilities(
    data_dir: str,
    train_texts: list,
    labels: list,
    test_texts: list,
    c: float = 5,
    **tfidf_options,
) -> np.ndarray:
    """Fit TF-IDF logistic regression on ``train_texts`` and return probabilities for ``test_texts``."""
    tfidf = Tfidf(data_dir, train_texts, **tfidf_options)
    return probabilities(
        tfidf.matrix(test_texts),
        fit_logistic_regression(tfidf.matrix(train_texts), encode_labels(labels), c),
    )


def auc(scores: np.ndarray, y: np.ndarray) -> float:
    return float((1 + np.sign(scores[y == 1, None] - scores[y == 0])).mean() / 2)


def compute_metrics(scores: np.ndarray, y: np.ndarray) -> dict[str, float]:
    y_pred = scores > 0.5
    return {
        "accuracy": float((y_pred == y).mean()),
        "f1": float(2 * (y_pred * y).sum() / (y_pred.sum() + y.sum())),
        "roc_auc": auc(scores.round(12), y),
    }
