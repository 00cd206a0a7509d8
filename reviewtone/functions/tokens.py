"""Tokenization, token filtering and n-gram generation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.functions.arrays import bind_once
from reviewtone.functions.negation import NEGATORS
from reviewtone.functions.text import (
    lowercase,
    null_to_empty,
    replace_whitespace_with_spaces,
)

# Vectorizer token pattern: two or more Unicode letters, numbers or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"

# Matches already cleaned text: only lowercase ASCII tokens separated by single spaces.
_ONLY_WORDS = r"\A[_a-z]{2,}+(?: [_a-z]{2,}+)*+\z"


def split_tokens(text: Column) -> Column:
    """Split on runs of whitespace; empty text produces no tokens."""
    return F.array_remove(F.split(replace_whitespace_with_spaces(text), " "), "")


def join_tokens(tokens: Column) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(tokens, " ")


def word_tokens(text: Column) -> Column:
    """Tokenize raw or cleaned text into lowercase words for the vectorizer.

    Already cleaned text is split on spaces, which is faster than regex extraction.
    """

    def tokenize(value: Column) -> Column:
        regex_tokens = F.regexp_extract_all(lowercase(value), F.lit(WORD), 0)
        return F.when(value.rlike(_ONLY_WORDS), F.split(value, " ")).otherwise(
            regex_tokens
        )

    return bind_once(null_to_empty(text), tokenize)


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens found in ``words``, preserving order and duplicates among the rest."""
    if not words:
        return tokens
    return F.filter(tokens, lambda token: ~token.isin(list(words)))


def drop_short_tokens(
    tokens: Column, min_length: int = 3, keep: Sequence[str] = NEGATORS
) -> Column:
    """Drop tokens shorter than ``min_length``, except those in ``keep``."""
    exempt = [word for word in keep if len(word) < min_length]
    return F.filter(
        tokens, lambda token: (F.length(token) >= min_length) | token.isin(exempt)
    )


def check_ngram_range(ngram_range: tuple[int, int]) -> None:
    """Raise ``ValueError`` unless the range satisfies ``1 <= min_n <= max_n``."""
    min_n, max_n = ngram_range
    if not 1 <= min_n <= max_n:
        raise ValueError(
            f"ngram_range must be ascending and start from 1 or more: {ngram_range}"
        )


def ngrams(tokens: Column, ngram_range: tuple[int, int] = (1, 2)) -> Column:
    """Generate space-joined n-grams for every length in ``ngram_range``, inclusive."""
    check_ngram_range(ngram_range)
    min_n, max_n = ngram_range

    def extend_ngrams(grams: Column, words: Column) -> Column:
        return F.zip_with(
            grams, words, lambda gram, word: F.concat(gram, F.lit(" "), word)
        )

    def build_ngrams(words: Column, length: int) -> Column:
        if length == 1:
            return words
        count = F.greatest(F.size(words) - (length - 1), F.lit(0))
        return reduce(
            extend_ngrams, [F.slice(words, start + 1, count) for start in range(length)]
        )

    return bind_once(
        tokens,
        lambda words: F.concat(
            *[build_ngrams(words, n) for n in range(min_n, max_n + 1)]
        ),
    )
