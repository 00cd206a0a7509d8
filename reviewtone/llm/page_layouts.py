"""Generate labelled synthetic pages with varied layouts to train the block classifier.

The classifier only uses page structure, so the words are placeholders. The same components are
rendered with or without semantic elements, and with helpful, absent or misleading class names. A
tree that relied on markup alone would fail on most of these pages.
"""

import random
from collections.abc import Callable, Iterator
from itertools import count

_MISLEADING_NAMES = (
    "sidebar widget related-work has-comments cookies menu share-price ad-free".split()
)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._chance = random.Random(seed)
        self._serials = count()
        self._elements = ("semantic", "semantic", "boxes", "flat", "flat")[seed % 5]
        self._names = ("helpful", "absent", "misleading")[seed % 3]
        self._is_named = self._names == "helpful" and self._elements != "flat"
        # Some pages contain only a short article, with no surrounding boilerplate.
        self._is_bare = seed % 7 == 0
        lengths = {
            "semantic": [3, 12, 120],
            "boxes": [24, 60, 120],
            "flat": [40, 80, 120],
        }
        self._longest = self._chance.choice(
            [3, 12] if self._is_bare else lengths[self._elements]
        )
        self._main: list[str] = []

    def build(self) -> tuple[str, str]:
        above = self._some(self._masthead, self._menu, self._notice, self._menu)
        content = self._article() + self._some(self._teasers, self._comments)
        content = self._chance.choice(
            [content, self._box("main", "content", content, True)]
        )
        page = above + content + self._some(self._sidebar, self._menu, self._footer)
        return page, "\n".join(self._main)

    def jumble(self) -> tuple[str, str]:
        """Build an ``article`` with random block lengths and order, surrounded by boilerplate."""

        def generate_blocks(
            render: Callable[..., str], max_blocks: int
        ) -> Iterator[str]:
            for _ in range(self._chance.randint(0, max_blocks)):
                tag = self._chance.choice(["p", "p", "h3"])
                max_words = 3 ** self._chance.randrange(5)
                if self._chance.random() < 0.3:
                    yield self._block(
                        "p", 1, min(max_words, 12), self._chance.choice([0.8, 1])
                    )
                else:
                    yield render(tag, 1, max_words)

        above, below = ("".join(generate_blocks(self._block, 2)) for _ in range(2))
        article = "".join(generate_blocks(self._kept, self._chance.choice([4, 40])))
        return f"{above}<article>{article}</article>{below}", "\n".join(self._main)

    def _article(self) -> str:
        title = (
            self._title()
            if self._elements == "semantic" or self._chance.random() < 0.7
            else ""
        )
        parts = [self._paragraph()]
        for _ in range(self._chance.randint(0, 2 if self._is_bare else 6)):
            parts.append(
                self._some(self._chance.choice([self._interlude, self._insert]))
            )
            parts.append(self._paragraph())
        text = "".join(parts) + self._chance.choice(["", self._some(self._insert)])
        text = self._chance.choice([text, self._box("div", "text", text, is_main=True)])
        return self._box("article", "post", title + text, is_main=True)

    def _title(self) -> str:
        linked = self._elements != "flat" and self._chance.random() < 0.2
        tag = self._chance.choice(["h1", "h1", "h2"])
        max_words = self._chance.choice([4, 20])
        headline = self._kept(tag, 1, max_words, linked)
        has_markup_hints = self._elements == "semantic" or self._is_named
        if not has_markup_hints or self._chance.random() < 0.6:
            return headline
        kicker = self._some(lambda: self._block("p", 1, 3))
        byline = self._block("div", 1, 8)
        return self._box("header", "post-header", kicker + headline + byline)

    def _paragraph(self) -> str:
        min_words = 1 if self._elements == "semantic" else self._longest // 6 + 1
        linked = self._chance.choice([0, 0, 0, 0.25]) if self._longest > 12 else 0
        return self._kept("p", min_words, self._longest, linked)

    def _interlude(self) -> str:
        tag, n_blocks = self._chance.choice([("h2", 1), ("p", 1), ("p", 2), ("li", 3)])
        linked = (tag, self._elements) == (
            "h2",
            "semantic",
        ) and self._chance.random() < 0.4
        return "".join(self._kept(tag, 1, 7, linked) for _ in range(n_blocks))

    def _insert(self) -> str:
        """Render an in-article insert. Only markup distinguishes a text advert from a paragraph."""
        if self._elements == "semantic" and self._chance.random() < 0.4:
            return self._box(
                self._chance.choice(["aside", "form"]), "", self._block("p", 1, 30)
            )
        if self._is_named:
            return self._chance.choice([self._notice, self._notice, self._comments])()
        if self._names == "misleading":
            return f'<div class="related-work">{self._kept("p", 8, 80)}</div>'
        return self._block("p", 2, 12, linked=self._chance.uniform(0.7, 1))

    def _masthead(self) -> str:
        name = self._block(
            self._chance.choice(["h1", "div"]), 1, 4, self._chance.choice([0, 1])
        )
        return self._box(
            "header", "header", name + self._block("p", 2, 8) + self._menu()
        )

    def _menu(self) -> str:
        return self._box(
            "nav", "menu", self._repeat(lambda: self._block("li", 1, 3, linked=1))
        )

    def _notice(self) -> str:
        return self._box("div", "advert", self._block("p", 3, 30))

    def _teasers(self) -> str:
        teasers = self._repeat(
            lambda: self._block("h3", 3, 9, linked=1) + self._block("p", 6, 30)
        )
        return self._box("section", "related", teasers)

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._block("div", 2, 6, linked=self._chance.choice([0.5, 1]))
            reply = self._chance.choice(["", self._block("div", 1, 2, linked=1)])
            return self._box(
                "article", "comment", author + self._block("p", 3, 70) + reply
            )

        return self._box(
            "section",
            "comments",
            self._block("h2", 1, 3) + self._repeat(render_comment),
        )

    def _sidebar(self) -> str:
        about = self._block("h3", 1, 3) + self._block("p", 5, 35)
        return self._box("aside", "sidebar", self._menu() + about + self._menu())

    def _footer(self) -> str:
        return self._box("footer", "footer", self._block("p", 2, 24))

    def _box(
        self, tag: str, css_class: str, inner_html: str, is_main: bool = False
    ) -> str:
        if self._elements == "flat":
            return inner_html
        misleading_name = (
            self._chance.choice(_MISLEADING_NAMES) if is_main else "content"
        )
        css_class = {"helpful": css_class, "absent": "", "misleading": misleading_name}[
            self._names
        ]
        tag = tag if self._elements == "semantic" else "div"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _some(self, *renderers: Callable[[], str]) -> str:
        probability = 0 if self._is_bare else 0.6
        return "".join(
            render() for render in renderers if self._chance.random() < probability
        )

    def _repeat(self, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._chance.randint(1, 3)))

    def _kept(self, tag: str, min_words: int, max_words: int, linked: float = 0) -> str:
        words = self._words(min_words, max_words)
        self._main.append(" ".join(words))
        return _render_element(tag, words, linked)

    def _block(
        self, tag: str, min_words: int, max_words: int, linked: float = 0
    ) -> str:
        return _render_element(tag, self._words(min_words, max_words), linked)

    def _words(self, min_words: int, max_words: int) -> list[str]:
        return [f"w{next(self._serials)}"] * self._chance.randint(min_words, max_words)


def made_up_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page, deterministic for a given seed."""
    return _SyntheticPage(seed).build()


def jumbled_page(seed: int) -> tuple[str, str]:
    """Return a page of random blocks, so the model learns an ``article`` can have any structure."""
    return _SyntheticPage(seed).jumble()


def _render_element(tag: str, words: list[str], linked: float) -> str:
    n_linked = round(linked * len(words))
    return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'
