"""Text cleaning: plain for the sparse model, with negation marking for the dense model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtone.functions.negation import NEGATORS, mark_negation
from reviewtone.functions.text import keep_letters, normalize
from reviewtone.functions.tokens import drop_short_tokens, join_tokens
from reviewtone.operators.frames import collect_bounded
from reviewtone.operators.lemmas import inflected_forms
from reviewtone.operators.lookup import MAX_BROADCAST_ENTRIES, Lookup
from reviewtone.operators.phrases import PhraseJoiner
from reviewtone.sources.storage import Release

MAX_STOP_WORDS = 100_000
NORMALIZED = "_normalized"


def with_normalized(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Add the :data:`NORMALIZED` column so that multiple cleaners can reuse the normalized text."""
    return df.withColumn(NORMALIZED, normalize(F.col(text_col)))


def select_stop_words(
    stop_words: DataFrame, list_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``word`` column of the named stop word list, excluding words in ``keep``."""
    is_stop_word = (F.col("list_name") == list_name) & ~F.col("word").isin(list(keep))
    return stop_words.where(is_stop_word).select("word")


def collect_stop_words(
    stop_words: DataFrame, list_name: str, keep: Sequence[str] = ()
) -> tuple[str, ...]:
    """Collect the distinct words of the named stop word list, excluding words in ``keep``."""
    words_df = select_stop_words(stop_words, list_name, keep)
    rows = collect_bounded(words_df, MAX_STOP_WORDS, "a stop list")
    return tuple(sorted({word for (word,) in rows}))


@dataclass(frozen=True)
class Cleaner:
    """Converts raw reviews into lists of lemmatized content words.

    Stop words and lemmas share one ``(token, replacement)`` lookup table, so each token is looked
    up once. Stop words map to an empty string, which the short-token filter then drops.

    A cleaner is saved with its model and holds the model-specific preprocessing settings:
    ``phrases`` lists the bigrams (w1, w2) that a dense model treats as single tokens, and
    ``marks_negation`` controls whether :meth:`text` marks negation for a sparse model.
    """

    rewrites: DataFrame
    max_shipped_entries: int = MAX_BROADCAST_ENTRIES
    phrases: DataFrame | None = None
    marks_negation: bool = False

    @classmethod
    def from_word_lists(
        cls, stop_words: DataFrame, nouns: DataFrame, irregular_forms: DataFrame
    ) -> "Cleaner":
        """Build a cleaner from the ``cleaner`` stop word list and the noun lexicon."""
        words_to_remove = select_stop_words(stop_words, "cleaner", keep=NEGATORS)
        return cls(
            inflected_forms(nouns, irregular_forms, words_to_remove).toDF(
                "token", "replacement"
            )
        )

    @property
    def is_row_wise(self) -> bool:
        """Whether cleaning requires no join and therefore supports streaming DataFrames."""
        return self._lookup.is_shipped and (
            self.phrases is None or self._joiner.is_shipped
        )

    def plain(
        self, df: DataFrame, text_col: str = "review", output_col: str = "tokens"
    ) -> DataFrame:
        """Add cleaned tokens without negation marking: ``can't stand it`` -> ``not stand``."""
        return self._finish(df, keep_letters(_ensure_normalized(text_col)), output_col)

    def negated(
        self,
        df: DataFrame,
        text_col: str = "review",
        output_col: str = "tokens",
        count_col: str | None = None,
    ) -> DataFrame:
        """Add cleaned tokens with negation marking: ``can't stand it`` -> ``not _stand _it``.

        The letter filter keeps only the underscore of the negation marker. It becomes part of the
        token, so marked words bypass stop word removal and lemmatization. Phrases are merged last,
        and the number of merges is written to ``count_col`` if given.
        """
        marked_text = mark_negation(_ensure_normalized(text_col))
        tokens_df = self._finish(
            df, keep_letters(marked_text, keep_underscore=True), output_col
        )
        if self.phrases is not None:
            return self._joiner.join(tokens_df, output_col, count_col)
        return (
            tokens_df.withColumn(count_col, F.lit(0).cast("long"))
            if count_col
            else tokens_df
        )

    def text(
        self, df: DataFrame, text_col: str = "review", output_col: str = "cleaned"
    ) -> DataFrame:
        """Add the sparse model's input text, marking negation if ``marks_negation`` is set."""
        return (self.negated_text if self.marks_negation else self.plain_text)(
            df, text_col, output_col
        )

    def plain_text(
        self, df: DataFrame, text_col: str = "review", output_col: str = "cleaned"
    ) -> DataFrame:
        """Add the tokens from :meth:`plain` as a space-separated string."""
        return self.plain(df, text_col, output_col).withColumn(
            output_col, join_tokens(F.col(output_col))
        )

    def negated_text(
        self, df: DataFrame, text_col: str = "review", output_col: str = "cleaned"
    ) -> DataFrame:
        """Add the tokens from :meth:`negated` as a space-separated string."""
        return self.negated(df, text_col, output_col).withColumn(
            output_col, join_tokens(F.col(output_col))
        )

    def prepared(self) -> "Cleaner":
        """Load the lookup table eagerly instead of on first use, and return this cleaner."""
        _ = self._lookup
        return self

    def save(self, release: Release) -> None:
        """Save the cleaner to ``release`` without overwriting an existing phrases table."""
        release.write("cleaner", self.rewrites)
        release.write_json("cleaner.json", {"marks_negation": self.marks_negation})
        if self.phrases is not None and not release.has("phrases"):
            release.write("phrases", self.phrases)

    @classmethod
    def load(cls, release: Release) -> "Cleaner":
        """Load a cleaner written by :meth:`save`."""
        settings = (
            release.read_json("cleaner.json") if release.has("cleaner.json") else {}
        )
        phrases = release.read("phrases") if release.has("phrases") else None
        return cls(release.read("cleaner"), phrases=phrases, **settings)

    @cached_property
    def _joiner(self) -> PhraseJoiner:
        return PhraseJoiner(self.phrases, self.max_shipped_entries)

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.rewrites, self.max_shipped_entries)

    def _finish(
        self, df: DataFrame, filtered_text: Column, output_col: str
    ) -> DataFrame:
        tokens_df = self._lookup.attach(
            df, F.split(filtered_text, " "), output_col, or_key=True
        )
        return tokens_df.withColumn(output_col, drop_short_tokens(F.col(output_col)))


def _ensure_normalized(text_col: str) -> Column:
    return F.col(text_col) if text_col == NORMALIZED else normalize(F.col(text_col))
