"""Negation scope detection: find the tokens negated by a word such as ``not``.

All functions expect the output of :func:`reviewtone.functions.text.normalize`: lowercase,
trimmed and single-spaced. Only whole tokens open or close a scope, so ``good.`` does not close
one and ``not,`` does not open one.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.functions.arrays import zip_with_next

# Negation words. Cleaning exempts them from the stop word and minimum length filters.
NEGATORS = (
    "not",
    "no",
    "nor",
    "never",
    "neither",
    "nobody",
    "nothing",
    "nowhere",
    "without",
)

# Tokens that open and close a negation scope, and the prefix for tokens inside one.
SCOPE_OPENERS = ("not", "no", "never", "neither", "without")
SCOPE_CLOSERS = (".", "!", "?", "but")
NEGATION_PREFIX = "NOT_"

_OPENER = f"(?<![^ ])(?:{'|'.join(SCOPE_OPENERS)})"
_BOUNDARIES = SCOPE_OPENERS + SCOPE_CLOSERS

# Matches a whole opener or closer. The first-character lookahead rejects most tokens cheaply.
_BOUNDARY = (
    f"(?=[{''.join(token[0] for token in _BOUNDARIES)}])"
    f"(?:{'|'.join(map(re.escape, _BOUNDARIES))})(?![^ ])"
)


def mark_negation(normalized: Column) -> Column:
    """Prefix every token inside a negation scope with ``NOT_``."""

    def mark_segment(segment: Column) -> Column:
        is_scope = _first_token(segment).isin(*SCOPE_OPENERS)
        marked = F.replace(segment, F.lit(" "), F.lit(f" {NEGATION_PREFIX}"))
        return F.when(is_scope, marked).otherwise(segment)

    return F.array_join(
        F.transform(_split_at_scope_boundaries(normalized), mark_segment), " "
    )


def count_negated_tokens(marked: Column) -> Column:
    """Count the tokens prefixed by :func:`mark_negation`."""
    return F.regexp_count(marked, F.lit(NEGATION_PREFIX)).cast("long")


def has_negation(normalized: Column) -> Column:
    """Check whether :func:`mark_negation` would mark any token, stopping at the first match."""
    return normalized.rlike(f" (?<={_OPENER} )(?!{_BOUNDARY})")


def extract_negation_scopes(normalized: Column) -> Column:
    """Extract negation scopes as an array of ``(negator, ended_by, length)``.

    ``ended_by`` is the closing token, ``negator`` if another scope begins, or ``end``.
    """

    def build_scope_struct(segment: Column, next_segment: Column) -> Column:
        boundary = _first_token(next_segment)
        ended_by = F.when(boundary.isin(*SCOPE_OPENERS), "negator").otherwise(boundary)
        return F.struct(
            _first_token(segment).alias("negator"),
            F.coalesce(ended_by, F.lit("end")).alias("ended_by"),
            (F.length(segment) - F.length(F.replace(segment, F.lit(" ")))).alias(
                "length"
            ),
        )

    candidates = zip_with_next(
        _split_at_scope_boundaries(normalized), build_scope_struct
    )
    return F.filter(candidates, lambda scope: scope["negator"].isin(*SCOPE_OPENERS))


def _split_at_scope_boundaries(normalized: Column) -> Column:
    """Split before each opener or closer, so every segment is one full scope or outside any."""
    return F.split(normalized, f" (?={_BOUNDARY})")


def _first_token(segment: Column) -> Column:
    return F.substring_index(segment, " ", 1)
