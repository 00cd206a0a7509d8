"""String transformations that normalize raw review text for tokenization."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtone.functions.arrays import bind_once

# Body of a regex character class: Unicode whitespace plus the separators U+001C to U+001F.
WHITESPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Matches from "http" or "www" to the next whitespace, even when it starts mid-word.
URL = rf"(?:http|www)[^{WHITESPACE}]+"

# English contractions and their replacements, applied in order.
CONTRACTIONS = (
    ("n't", " not"),
    ("'s", ""),
    ("'ve", " have"),
    ("'re", " are"),
    ("'ll", " will"),
    ("'d", " would"),
    ("'m", " am"),
)

# Matches the text up to the next tag, then the tag. Consuming each unclosed "<" run in one step
# keeps the scan linear; matching only the tag is quadratic on a long line of unclosed "<".
_NEXT_TAG = r"\G((?:[^<]++|<[^>\n]*+(?!>))*+)<[^>\n]*+>"

# Whitespace other than the plain space. Printable ASCII is excluded first, because that is
# several times faster than testing every character against the whole class.
_NON_SPACE_WHITESPACE = rf"[^ -~](?<=[{WHITESPACE}])"


def null_to_empty(text: Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_tags(text: Column) -> Column:
    """Replace each tag, from ``<`` to the nearest ``>`` on the same line, with a space."""
    return F.regexp_replace(text, _NEXT_TAG, "$1 ")


def count_tags(text: Column) -> Column:
    """Count the tags that :func:`strip_tags` would replace."""
    return F.regexp_count(text, F.lit(_NEXT_TAG)).cast("long")


def lowercase(text: Column) -> Column:
    """Lowercase using Unicode root rules, independent of the executor locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def strip_urls(text: Column) -> Column:
    """Remove URLs without inserting a replacement."""

    # Most texts have no URL, and a substring check rules them out much faster than the regex.
    def strip_if_present(value: Column) -> Column:
        may_contain_url = value.contains("http") | value.contains("www")
        return F.when(may_contain_url, F.regexp_replace(value, URL, "")).otherwise(
            value
        )

    return bind_once(text, strip_if_present)


def count_urls(text: Column) -> Column:
    """Count the URLs that :func:`strip_urls` would remove."""
    return F.regexp_count(text, F.lit(URL)).cast("long")


def replace_whitespace_with_spaces(text: Column) -> Column:
    """Replace each whitespace character with a plain space."""
    return F.regexp_replace(text, _NON_SPACE_WHITESPACE, " ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse every run of whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(replace_whitespace_with_spaces(text), "  +", " "))


def expand_contractions(text: Column) -> Column:
    """Expand contractions by plain substring replacement: ``can't`` becomes ``ca not``."""
    for contraction, expansion in CONTRACTIONS:
        text = F.replace(text, F.lit(contraction), F.lit(expansion))
    return text


def normalize(text: Column) -> Column:
    """Normalize raw text to single-spaced lowercase words without tags, URLs or contractions."""
    return collapse_whitespace(
        expand_contractions(strip_urls(lowercase(strip_tags(null_to_empty(text)))))
    )


def keep_letters(normalized: Column, keep_underscore: bool = False) -> Column:
    """Keep only ``a`` to ``z``, spaces and optionally ``_``: ``well-made`` becomes ``wellmade``."""
    # Java matches explicitly listed characters with one table lookup, which is faster than a range.
    allowed_chars = f"{ascii_lowercase} {'_' if keep_underscore else ''}"
    return F.regexp_replace(normalized, f"[^{allowed_chars}]+", "")


def merge_phrase(text: Column, phrase: str = "not bad") -> Column:
    """Merge a fixed phrase into one ``_``-joined token, ignoring word boundaries."""
    return F.replace(text, F.lit(phrase), F.lit(phrase.replace(" ", "_")))
