"""Group rare spelling variants under a more frequent word at edit distance 1.

A word's multiset of letters is encoded as a binary vector, with one dimension for the first ``e``,
one for the second ``e`` and so on. One edit changes at most two dimensions. PartEnum (Arasu et al.,
"Efficient Exact Set-Similarity Joins", 2006) partitions the dimensions and enumerates the ways to
omit as many parts as may differ. The remaining dimensions form a signature, and words one edit
apart always share at least one. Words are self-joined on signature, and each candidate is verified.

Multisets ignore order, so anagrams share all signatures, and they are common in large vocabularies.
The join key therefore also includes the half of the word that the edit leaves unchanged. If that
key is still skewed, the other half is bisected again to avoid hot keys. Neither step loses any
matching pairs.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.operators.frames import ensure_min_partitions, explode_non_null
from reviewtone.operators.skew import join_salted
from reviewtone.sources.storage import materialize

# ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-z\u00c0-\u00ff]"

_DIMENSIONS = 63
_MAX_HAMMING = 2
# Verification time is quadratic in segment length, so longer segments are bisected first.
_MAX_VERIFIED_LETTERS = 4_096


@dataclass(frozen=True)
class SpellingSettings:
    """Word filters and the minimum frequency ratio between a preferred form and its variants.

    The other settings only affect performance. The dimensions are split into ``partitions``, and
    each of those into ``parts``; more parts give more signatures and fewer candidates. A
    prefix/suffix key shared by more than ``crowded_from`` words is extended to reduce skew.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10
    partitions: int = 1
    parts: int = 4
    crowded_from: int = 1_000

    def __post_init__(self):
        if self.min_ratio <= 1:
            raise ValueError(
                "a form must be more common than its variant: min_ratio > 1"
            )
        if self.partitions < 1 or self.parts <= _MAX_HAMMING // self.partitions:
            raise ValueError(
                "there must be more parts than can differ within one partition"
            )

    def masks(self) -> list[int]:
        """Return one bitmask per signature, selecting the dimensions it includes.

        By the pigeonhole principle, some partition has at most ``_MAX_HAMMING // partitions``
        differences, so omitting that many of its parts can mask them all.
        """
        n_parts = self.partitions * self.parts
        n_selected = self.parts - _MAX_HAMMING // self.partitions
        parts = [
            sum(1 << bit for bit in range(i, _DIMENSIONS, n_parts))
            for i in range(n_parts)
        ]
        partitions = [parts[i :: self.partitions] for i in range(self.partitions)]
        return [
            sum(subset)
            for partition in partitions
            for subset in combinations(partition, n_selected)
        ]


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are not truncated. Null and empty texts produce no rows, and duplicates are preserved.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{max(min_length, 1)},}}+"), 0)
    tokens = explode_non_null(
        ensure_min_partitions(docs.select("doc_id", "text")), runs, "word", "doc_id"
    )
    return tokens.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_variants(
    tokens: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)``, given one row per ``word`` occurrence.

    Words that are null, too short or too rare are excluded. Empty input produces empty output.
    ``n_near`` counts the words at Levenshtein distance 1, measured in code points. ``form`` is the
    most frequent of those (ties broken by code point order) if it is at least ``min_ratio`` times
    as frequent as the word, and null otherwise. ``root`` is the last word in the chain of forms.
    """
    counts = tokens.groupBy("word").agg(F.count("*").alias("n"))
    meets_min_length = F.length("word") >= settings.min_length
    words = materialize(
        counts.where(meets_min_length & (F.col("n") >= settings.min_count))
    )
    symmetric_expr = "stack(2, word, n, other, other_n, other, other_n, word, n)"
    pairs = materialize(find_one_edit_pairs(words, settings)).selectExpr(
        f"{symmetric_expr} AS (word, n, form, form_n)"
    )
    forms = materialize(
        pairs.where(F.col("form_n") >= settings.min_ratio * F.col("n"))
        .groupBy("word")
        .agg(F.expr("min(struct(-form_n, form, form_n)) AS best"))
        .select("word", "best.form", "best.form_n")
    )
    return (
        words.join(
            pairs.groupBy("word").agg(F.count("*").alias("n_near")), "word", "left"
        )
        .join(_with_roots(forms), "word", "left")
        .withColumns(
            {"root": F.coalesce("root", "word"), "n_near": F.zeroifnull("n_near")}
        )
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def find_one_edit_pairs(
    words: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair of the distinct ``words`` one edit apart.

    A pair may match on several join keys. Keeping only the match with the first shared signature
    and the rightmost possible edit position deduplicates the pairs without a shuffle.
    """
    masks = settings.masks()
    segments = _segment_words(
        words.select("word", "n", _letter_vector("word").alias("vector")), settings
    )

    # An insertion changes only one dimension, so the first few signatures are enough to mask it.
    insertion_mask_ids = {
        [mask >> bit & 1 for mask in masks].index(0) for bit in range(_DIMENSIONS)
    }
    is_longer = F.length("middle") > F.col("width")
    mask_ids = F.when(is_longer, F.lit(sorted(insertion_mask_ids))).otherwise(
        F.lit(list(range(len(masks))))
    )
    join_keys = ["before", "after", "width", "number"]
    masked_vector = F.col("vector").bitwiseAND(F.lit(masks)[F.col("number")])
    signatures = segments.withColumn("number", F.explode(mask_ids)).withColumn(
        "signature", F.xxhash64(masked_vector, *join_keys)
    )

    diff_bits = "(a.vector ^ b.vector)"
    match_clauses = [
        f"WHEN ({diff_bits} & {mask}L) = 0 THEN {i}" for i, mask in enumerate(masks)
    ]
    is_match = f"""
        CASE WHEN bit_count({diff_bits}) > {_MAX_HAMMING} THEN false
             WHEN number != CASE {" ".join(match_clauses)} END THEN false
             WHEN length(a.middle) > width THEN false
             WHEN length(b.middle) = width AND a.middle >= b.middle THEN false
             WHEN after != '' AND startswith(b.middle, a.middle) THEN false
             ELSE levenshtein(a.middle, b.middle, 1) = 1 END
    """
    return (
        signatures.alias("a")
        .join(signatures.alias("b").hint("merge"), ["signature", *join_keys])
        .where(is_match)
        .selectExpr(
            "before || a.middle || after AS word",
            "a.n",
            "before || b.middle || after AS other",
            "b.n AS other_n",
        )
    )


def _letter_vector(word_col: str) -> Column:
    """Hash a word's letters into a bit vector. Collisions are XORed, so distances never increase."""
    occurrence = "if(letter = seen.letter, seen.nth + 1, 0)"
    letter_bit = f"shiftleft(1L, pmod(hash(letter, {occurrence}), {_DIMENSIONS}))"
    return F.expr(f"""
        aggregate(sort_array(array_remove(split({word_col}, ''), '')),
                  struct(0L AS bits, '' AS letter, 0 AS nth),
                  (seen, letter) -> struct(seen.bits ^ {letter_bit}, letter, {occurrence})).bits
    """)


def _segment_words(words: DataFrame, settings: SpellingSettings) -> DataFrame:
    """Generate several ``(before, middle, after)`` splits of each word.

    Words one edit apart have a split in which only ``middle`` differs. ``width`` is the length of
    the shorter middle, so each word is emitted as both the shorter and the longer side of a pair.
    """
    width_expr = "explode(array(length(word), length(word) - 1)) AS width"
    partitioned = materialize(words.repartition("word"))
    pending = partitioned.selectExpr(
        "'' AS before", "word AS middle", "'' AS after", width_expr, "n", "vector"
    ).where("width >= 0")
    limit = F.when(F.col("width") > _MAX_VERIFIED_LETTERS, 1).otherwise(
        settings.crowded_from
    )
    needs_split = (F.col("n_words") > limit) & (F.col("width") > 1)
    join_keys = ["before", "after", "width"]
    completed = []
    while True:
        bisected = _bisect_middle_segments(pending)
        key_counts = bisected.groupBy(*join_keys).agg(F.count("*").alias("n_words"))
        key_counts = materialize(key_counts.where("n_words > 1"))
        candidates = materialize(
            join_salted(bisected, key_counts, join_keys, "n_words", "middle")
        )
        completed.append(candidates.where(~needs_split).drop("n_words"))
        if key_counts.where(needs_split).isEmpty():
            return reduce(DataFrame.unionByName, completed)
        pending = candidates.where(needs_split)


def _bisect_middle_segments(segments: DataFrame) -> DataFrame:
    """Emit two rows per input row, one for each half of ``middle`` that could contain the edit.

    A middle too short to split is left unchanged.
    """
    left_len = "shiftright(width + 1, 1)"
    right_len = "shiftright(width, 1)"
    halves = f"""stack(2,
        before || left(middle, {left_len}), substring(middle, {left_len} + 1), after, nullif({right_len}, 0),
        before, left(middle, length(middle) - {right_len}), right(middle, {right_len}) || after, {left_len})
    """
    bisected = segments.selectExpr(
        f"{halves} AS (before, middle, after, width)", "n", "vector"
    )
    return bisected.where("width IS NOT NULL")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each word that has a form.

    Counts grow geometrically along a chain, so chains are short. Each word inherits its form's
    root, and a form is only referenced by words one edit away, so the join has no hot keys.
    """
    resolved = forms.withColumn("root", F.col("form"))
    while True:
        parent_roots = resolved.selectExpr("word AS form", "root AS higher")
        joined = materialize(resolved.join(parent_roots, "form", "left"))
        if joined.where("higher != root").isEmpty():
            return resolved
        resolved = joined.withColumn("root", F.coalesce("higher", "root")).drop(
            "higher"
        )
