"""Phrase detection: finding adjacent words that co-occur far more often than expected by chance.

The score follows Mikolov et al., "Distributed Representations of Words and Phrases and their
Compositionality" (2013), scaled by the number of distinct unigrams and bigrams.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.arrays import zip_with_next
from reviewtone.operators.frames import explode_non_null
from reviewtone.operators.lookup import (
    MAX_BROADCAST_ENTRIES,
    MAX_BROADCAST_KEY_BYTES,
    Lookup,
)
from reviewtone.operators.packed_texts import Lists, rebatch_column, list_lengths
from reviewtone.sources.storage import materialize

MIN_COUNT = 2
THRESHOLD = 5

# Memory overhead per collected phrase, excluding its text: offsets, word IDs and their hash table.
_BYTES_PER_PHRASE = 64


class NeighbourCounts:
    """Unigram and bigram counts for the array column ``tokens``.

    The input is scanned once. A document's last token is paired with null, so a word's count is
    the sum over the bigrams that start with it. Each task pre-aggregates batches of documents as
    pairs of word IDs, and Spark sums the partial counts.
    """

    def __init__(self, documents: DataFrame):
        partial_counts = documents.select("tokens").mapInArrow(
            lambda batches: map(_count_neighbours, rebatch_column(batches)),
            "w1 string, w2 string, n bigint",
        )
        counts = materialize(
            partial_counts.groupBy("w1", "w2").agg(F.sum("n").alias("n"))
        )
        self.pairs = counts.where("w2 IS NOT NULL")
        self.words = materialize(counts.groupBy("w1").agg(F.sum("n")).toDF("word", "n"))

    def pairs_with_word_counts(self) -> DataFrame:
        """Join bigram counts to their unigram counts, returning ``(w1, w2, n, n1, n2)``.

        Each distinct bigram is joined once, regardless of frequency. Both sides are materialized,
        so adaptive query execution can split the skewed partition of a word with many bigrams.
        """
        return (
            self.pairs.join(self.words.toDF("w1", "n1"), "w1")
            .join(self.words.toDF("w2", "n2"), "w2")
            .select("w1", "w2", "n", "n1", "n2")
        )

    def phrases(
        self, min_count: int = MIN_COUNT, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return ``(w1, w2, n, score)`` for the bigrams that score strictly above ``threshold``."""
        if threshold < 0:
            raise ValueError(f"the phrase threshold must not be negative: {threshold}")
        vocabulary_size = sum(
            df.agg(F.count("*")).scalar() for df in (self.words, self.pairs)
        )
        discounted_count = (F.col("n") - min_count).cast("double")
        score = discounted_count * vocabulary_size / F.expr("double(n1) * n2")
        return (
            self.pairs_with_word_counts()
            .where(F.col("n") > min_count)
            .select("w1", "w2", "n", score.alias("score"))
            .where(F.col("score") > threshold)
        )


class PhraseJoiner:
    """Merges adjacent tokens that match a ``(w1, w2)`` phrase table into single tokens.

    Phrases that fit within the byte budget of ``max_shipped_entries`` keys are broadcast as pairs
    of word IDs. A larger table stays distributed and is joined, with the same result.
    """

    def __init__(
        self, phrases: DataFrame, max_shipped_entries: int = MAX_BROADCAST_ENTRIES
    ):
        phrases = materialize(phrases.select("w1", "w2"))
        total_bytes = F.sum(
            F.octet_length("w1") + F.octet_length("w2") + _BYTES_PER_PHRASE
        )
        self._shipped = self._gaps = None
        if (
            phrases.agg(total_bytes).first()[0] or 0
        ) <= max_shipped_entries * MAX_BROADCAST_KEY_BYTES:
            self._shipped = phrases.sparkSession.sparkContext.broadcast(
                _encode_phrases(phrases)
            )
        else:
            separators = phrases.select(F.concat_ws(" ", "w1", "w2"), F.lit("\t"))
            self._gaps = Lookup(separators, max_shipped_entries)

    @property
    def is_shipped(self) -> bool:
        """Whether the phrases are broadcast, in which case streaming input is supported."""
        return self._gaps is None or self._gaps.is_shipped

    def join(
        self, df: DataFrame, tokens_col: str, count_col: str | None = None
    ) -> DataFrame:
        """Merge phrases in ``tokens_col`` and store the number of merges in ``count_col`` if given.

        Merges are greedy from left to right and never overlap.
        """
        if self._gaps is None:
            df = df.withColumn(
                "_merged", _merge_by_broadcast(self._shipped, tokens_col)
            )
        else:
            df = self._merge_by_lookup(df, tokens_col)
        if count_col:
            df = df.withColumn(
                count_col, (F.size(tokens_col) - F.size("_merged")).cast("long")
            )
        return df.drop(tokens_col).withColumnRenamed("_merged", tokens_col)

    def _merge_by_lookup(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Merge phrases by looking up the separator that follows each token.

        A token that starts a phrase is followed by a tab, any other by a space. A regex then merges
        each tab-separated pair whose left token is not already part of a merge.
        """
        bigrams = zip_with_next(
            F.col(tokens_col), lambda first, second: F.concat_ws(" ", first, second)
        )
        delimited_tokens = F.expr(
            f"zip_with({tokens_col}, _gaps, (token, gap) -> token || nvl(gap, ' '))"
        )
        merged_text = F.regexp_replace(
            F.array_join(delimited_tokens, ""), r"\t([^\t ]+)[\t ]", "_$1 "
        )
        df = self._gaps.attach(df, bigrams, "_gaps")
        return df.withColumn(
            "_merged", F.array_remove(F.split(merged_text, " "), "")
        ).drop("_gaps")


def join_phrases(
    documents: DataFrame,
    phrases: DataFrame,
    max_shipped_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Merge each phrase in ``tokens`` into one token and store the merge count in ``n_merged``."""
    return PhraseJoiner(phrases, max_shipped_entries).join(
        documents, "tokens", "n_merged"
    )


def _count_neighbours(documents: pa.Array) -> pa.RecordBatch:
    encoded = documents.flatten().dictionary_encode(null_encoding="encode")
    words = encoded.dictionary
    sentinel_id = len(encoded.dictionary)
    word_ids = Lists(
        list_lengths(documents), encoded.indices.to_numpy().astype(np.int64)
    )
    next_ids = np.roll(np.where(word_ids.places() > 0, word_ids.items, sentinel_id), -1)
    bigram_keys, counts = np.unique(word_ids.items << 32 | next_ids, return_counts=True)
    left_ids = bigram_keys >> 32
    right_ids = bigram_keys & 0xFFFFFFFF
    right_ids = pa.array(right_ids, mask=right_ids == sentinel_id)
    return pa.record_batch(
        {"w1": words.take(left_ids), "w2": words.take(right_ids), "n": counts}
    )


def _encode_phrases(phrases: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the phrases encoded as sorted, packed pairs of word IDs.

    This collects the table to the driver, so the caller must check its size first.
    """
    left_words, right_words = (
        column.combine_chunks() for column in phrases.dropna().toArrow().columns
    )
    encoded = pa.concat_arrays([left_words, right_words]).dictionary_encode()
    left_ids, right_ids = encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
    return encoded.dictionary, np.unique(left_ids << 32 | right_ids)


def _merge_by_broadcast(broadcast_phrases: Broadcast, tokens_col: str) -> Column:
    """Merge phrases in ``tokens_col`` using the broadcast phrase table.

    In a chain of overlapping matches, every other match is merged, starting with the first.
    """

    def merge(documents: pa.Array) -> pa.Array:
        words, phrase_keys = broadcast_phrases.value
        tokens = documents.flatten()
        token_indices = Lists(list_lengths(documents), np.arange(len(tokens)))
        word_ids = (
            pc.index_in(tokens, words).fill_null(len(words)).to_numpy().astype(np.int64)
        )
        is_phrase = pc.is_in(
            pa.array(word_ids[:-1] << 32 | word_ids[1:]), pa.array(phrase_keys)
        )
        starts = np.flatnonzero(
            np.asarray(is_phrase) & (token_indices.places()[1:] > 0)
        )
        chain_starts = np.maximum.accumulate(starts * (np.diff(starts, prepend=-2) > 1))
        starts = starts[(starts - chain_starts) % 2 == 0]

        separator = pa.scalar("_", tokens.type)
        phrase_tokens = pc.binary_join_element_wise(
            tokens.take(starts), tokens.take(starts + 1), separator
        )
        token_indices.items[starts], token_indices.items[starts + 1] = (
            len(tokens) + np.arange(len(starts)),
            -1,
        )
        merged_indices = token_indices.where(token_indices.items >= 0)
        merged_tokens = pa.concat_arrays([tokens, phrase_tokens]).take(
            merged_indices.items
        )
        return pa.ListArray.from_arrays(
            merged_indices.offsets, merged_tokens, mask=documents.is_null()
        )

    return F.arrow_udf(merge, "array<string>")(tokens_col)
