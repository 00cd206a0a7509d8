"""Parse HTML pages into flat lists of visible text blocks."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from reviewtone.llm.batches import map_texts

# HTML tag categories: void elements, block-level elements, and elements that contain no prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Semantic HTML elements and ARIA roles.
_HEADERS = frozenset(["banner", "header"])
_BOILERPLATE_KINDS = frozenset(
    "alert aside complementary contentinfo dialog footer menu nav navigation search".split()
)
# Class and id keywords that indicate boilerplate, and neutral words that are ignored.
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_HINT_WORDS = _ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav
    navbar newsletter notice pagination popup related replies reply responses share sidebar social
    subscribe""".split()
)
_NEUTRAL_WORDS = frozenset(
    """area banner bar block bottom box buttons container inline left links list page post posts
    reader right section site slot top user wrap wrapper""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")

_HIDDEN, _LINK, _HEADER, _FURNITURE, _FORM, _INLINE_ADVERT = (
    1 << bit for bit in range(6)
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Minimum prose for an ancestor of the headline to count as the body rather than a title wrapper.
_MIN_BODY_WORDS, _MIN_BODY_SHARE = 12, 0.2


class Block(NamedTuple):
    """The text between two block-level tags, with features derived from its page.

    ``page_share`` is the block's fraction of the page's words. ``heading`` is 1 for a heading and 2
    for the headline. ``place`` is -1 before the body, 0 inside it and 1 after it, where the body is
    the element containing the headline and its prose. ``standing`` is 2 if the body is an
    ``article`` or ``main``, 1 if it is another element and 0 if it is the whole page; the value is
    negated for blocks outside the body. ``name_hint`` is a boilerplate score from 0 to 1 based on
    class and id names, and ``hinted_share`` is the fraction of the body's prose that scores 1.
    """

    text: str
    words: int
    link_density: float
    page_share: float
    heading: int
    in_header: bool
    in_furniture: bool
    place: int
    standing: int
    name_hint: float
    hinted_share: float


def extract_text_blocks(html: Column) -> Column:
    """Return an array of :class:`Block` structs in document order, empty for null input."""
    arrow_types = {
        str: pa.string(),
        int: pa.int32(),
        float: pa.float64(),
        bool: pa.bool_(),
    }
    fields = {
        name: arrow_types[py_type] for name, py_type in Block.__annotations__.items()
    }
    return_type = pa.list_(pa.struct(fields))

    def split_pages(pages: list[bytes]) -> pa.Array:
        return pa.array(
            [split_blocks(page.decode(errors="replace")) for page in pages], return_type
        )

    return map_texts(html, split_pages, from_arrow_type(return_type).simpleString())


def split_blocks(html: str) -> list[Block]:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    Unclosed elements are allowed. A single ``<br>`` becomes a space, and two in a row end the
    block. An unterminated tag or comment at the end of the page is dropped, as in a browser.
    """
    html = _OVERLONG_CHAR_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
    )
    parser = _BlockParser()
    # Flush trailing text with a newline, because close() takes quadratic time on unterminated tags.
    parser.feed(html + "\n")
    parser.end_block()
    return _compute_block_features(parser.runs, parser.elements)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the text runs in ``[start, end)``."""

    tag: str
    parent: "_Element | None"
    marks: int = 0
    block_tag: str = ""
    level: int = 0
    hint: float = 0.0
    start: int = 0
    end: int = sys.maxsize
    # The closest enclosing ``article`` or ``main``, which may be the element itself.
    declared: "_Element | None" = None


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        """Estimated word count excluding links, headings, headers and boilerplate."""
        if self.element.level or self.element.marks & (_HEADER | _FURNITURE):
            return 0
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.runs: list[_TextRun] = []
        self.elements = [_Element("", None)]
        self._open = self.elements[0]
        self._n_open = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open.block_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open.block_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open = _create_child_element(
                self._open, tag, dict(attrs), len(self.runs)
            )
            self.elements.append(self._open)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            self._open.end, closed_tag = len(self.runs), self._open.tag
            self._open = self._open.parent
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open.marks & _HIDDEN:
            self._pieces.append((data, self._open))
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, since the standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush buffered text into a run, emitting any inline ads as a separate run."""
        buffer, self._pieces = self._pieces, []
        for ad_flag in (0, _INLINE_ADVERT) if buffer else ():
            chunks = [
                chunk for chunk in buffer if chunk[1].marks & _INLINE_ADVERT == ad_flag
            ]
            if words := "".join(text for text, _ in chunks).split():
                link_words = "".join(
                    text for text, element in chunks if element.marks & _LINK
                ).split()
                link_density = sum(map(len, link_words)) / sum(map(len, words))
                first_element = next(
                    element for text, element in chunks if text.strip()
                )
                self.runs.append(
                    _TextRun(" ".join(words), len(words), link_density, first_element)
                )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], start: int
) -> _Element:
    """Create an element from its tag, its attributes and the state inherited from its parent."""
    block_tag = tag if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else parent.block_tag
    level = _HEADING_LEVELS.get(tag, parent.level)
    tag_and_role = {tag, attributes.get("role")}
    child = _Element(tag, parent, parent.marks, block_tag, level, 0.0, start)
    child.declared = child if tag_and_role & {"article", "main"} else parent.declared
    if child.declared is child:
        # Some frameworks wrap the whole page in one form.
        child.marks &= (
            ~(_FORM | _FURNITURE | _HEADER) if "main" in tag_and_role else ~_FORM
        )

    style = (attributes.get("style") or "").replace(" ", "").lower()
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    if tag in _NON_TEXT_TAGS or "hidden" in attributes or "display:none" in style:
        child.marks |= _HIDDEN
    elif tag_and_role & _BOILERPLATE_KINDS:
        child.marks |= _FURNITURE
    elif tag_and_role & _HEADERS:
        child.marks |= _HEADER
    elif tag == "form":
        child.marks |= _FORM
    elif tag == "a" and "href" in attributes:
        child.marks |= _LINK

    if names and tag in _BLOCK_TAGS and not level:
        child.hint = max(
            _keyword_fraction(_BOILERPLATE_HINT_WORDS, name) for name in names
        )
    elif any(_keyword_fraction(_ADVERT_WORDS, name) == 1 for name in names):
        child.hint, child.marks = 1.0, child.marks | _INLINE_ADVERT
    return child


def _keyword_fraction(keywords: frozenset[str], name: str) -> float:
    """Return the fraction of non-neutral words in ``name`` that are in ``keywords``.

    For example, ``ad-slot`` scores 1 and ``related-work`` 0.5 against the boilerplate keywords.
    """
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _NEUTRAL_WORDS
    return len(words & keywords) / max(len(words), 1)


def _compute_block_features(
    runs: list[_TextRun], elements: list[_Element]
) -> list[Block]:
    """Convert text runs to blocks, adding the features that depend on the whole page."""
    cumulative_prose = [0, *accumulate(run.prose for run in runs)]

    def count_prose(start: int, end: int = sys.maxsize) -> float:
        return cumulative_prose[min(end, len(runs))] - cumulative_prose[start]

    headline_idx = _find_headline(runs)
    if headline_idx is None:
        candidates = [elem for elem in elements if elem.declared is elem] or elements[
            :1
        ]
        body = max(candidates, key=lambda elem: count_prose(elem.start, elem.end))
    else:
        body = runs[headline_idx].element
        min_words = max(_MIN_BODY_WORDS, _MIN_BODY_SHARE * count_prose(headline_idx))
        while (
            body.parent
            and body.declared is not body
            and count_prose(headline_idx, body.end) < min_words
        ):
            body = body.parent
        body = (
            body.declared if body.declared and body.declared.tag == "article" else body
        )
    body_type = 2 if body.declared is body else 1 if body.parent else 0
    starts_at_h1 = (
        body_type < 2
        and headline_idx is not None
        and runs[headline_idx].element.level == 1
    )
    start = headline_idx if starts_at_h1 else body.start

    # The class or id of an element that wraps the whole body describes layout, not content.
    for element in elements[1:]:
        contains_body = (
            element.start <= start and min(body.end, len(runs)) <= element.end
        )
        element.hint = 0.0 if contains_body else max(element.hint, element.parent.hint)
    hinted_words = sum(
        run.prose for run in runs[start : body.end] if run.element.hint == 1
    )
    hinted_share = hinted_words / max(count_prose(start, body.end), 1)
    n_words = sum(run.words for run in runs)
    return [
        Block(
            *run_fields,
            page_share=run_fields[1] / n_words,
            heading=(element.level > 0) + (idx == headline_idx),
            in_header=bool(element.marks & _HEADER),
            in_furniture=bool(element.marks & (_FURNITURE | _FORM)),
            place=(idx >= body.end) - (idx < start),
            standing=body_type if start <= idx < body.end else -body_type,
            name_hint=element.hint,
            hinted_share=hinted_share,
        )
        for idx, (*run_fields, element) in enumerate(runs)
    ]


def _find_headline(runs: list[_TextRun]) -> int | None:
    """Return the index of the ``h1`` or ``h2`` run followed by the most prose, or None.

    ``h2`` headings and prose that follows links are down-weighted. Headings inside an ``article``
    or ``main`` are strongly boosted. Ties are broken by the earlier position.
    """
    candidates, following_prose = [], 0.0
    for idx, (_, _, link_density, element) in reversed(list(enumerate(runs))):
        excluded_flags = _FURNITURE if element.declared else _FURNITURE | _HEADER
        if element.level in (1, 2) and not element.marks & excluded_flags:
            score = (following_prose + 1) / 4**element.level
            candidates.append((score * (100 if element.declared else 1), -idx))
        following_prose = runs[idx].prose + following_prose * (1 - 0.9 * link_density)
    return -max(candidates)[1] if candidates else None
