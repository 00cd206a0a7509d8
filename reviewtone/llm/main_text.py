"""Extract the main text of a web page, removing menus, adverts, comments and other boilerplate.

A page is flattened into text blocks, and a decision tree classifies each one. The features include
the word count and link density of the block and its two neighbours, since boilerplate tends to be
short, link-heavy and contiguous (Kohlschütter et al., 2010). They also include the block's position
in the page, because an advert may be prose and a paragraph may be a single word. Class names are
only a weak signal: they are absent or misleading on most of the training pages.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from typing import Self

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.functions.arrays import bind_once
from reviewtone.llm.html_blocks import Block, split_blocks, extract_text_blocks
from reviewtone.llm.page_layouts import jumbled_page, made_up_page
from reviewtone.operators.frames import literal_table
from reviewtone.sources.storage import materialize

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "page_share",
    "heading",
    "place",
    "standing",
    "in_header",
    "in_furniture",
    "name_hint",
    "hinted_share",
)

_N_SYNTHETIC_PAGES = 630
# Upweight hand-labelled pages: they cover cases that the more numerous synthetic pages lack.
_HAND_LABELLED_PAGE_WEIGHT = 15.0
_MAIN_TEXT_MARKER = "¶"
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return the bundled hand-labelled pages plus synthetic ones as (html, main_text, weight)."""
    raw_html = (
        files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    )
    seeds = range(_N_SYNTHETIC_PAGES)
    rows = [
        (*(made_up_page if seed % 4 else jumbled_page)(seed), 1.0) for seed in seeds
    ]
    for page in raw_html.split("<!DOCTYPE html>")[1:]:
        marked_text = "\n".join(
            block.text
            for block in split_blocks(page)
            if _MAIN_TEXT_MARKER in block.text
        )
        rows.append(
            (
                *(text.replace(_MAIN_TEXT_MARKER, "") for text in (page, marked_text)),
                _HAND_LABELLED_PAGE_WEIGHT,
            )
        )
    html, main_text, weight = zip(*rows)
    return literal_table(spark, html=html, main_text=main_text, weight=weight).coalesce(
        1
    )


@dataclass(frozen=True)
class Split:
    """A decision tree node. Values <= ``threshold`` go to ``low``; a ``True`` leaf is main text."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


@dataclass(frozen=True)
class MainTextExtractor:
    """A decision tree that classifies blocks as main text or boilerplate using :data:`FEATURES`."""

    tree: Split | bool

    @classmethod
    def fit(
        cls, pages: DataFrame, max_depth: int = 14, min_leaf_fraction: float = 0.001
    ) -> Self:
        """Train on ``pages`` (html, main_text), such as the output of :func:`load_labelled_pages`.

        A block is labelled as main text if it equals a line of ``main_text``. Rows with a null
        ``main_text`` are ignored, and an optional ``weight`` column sets each page's sample weight.
        Every leaf covers at least ``min_leaf_fraction`` of the total block weight. With no training
        examples, the tree keeps every block.
        """
        weight = (
            F.coalesce("weight", F.lit(1.0))
            if "weight" in pages.columns
            else F.lit(1.0)
        )
        blocks = pages.dropna(subset="main_text").select(
            F.split("main_text", "\n").alias("lines"),
            weight.alias("weight"),
            F.inline(_extract_block_features(F.col("html"))),
        )
        examples = materialize(
            blocks.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                F.array_contains("lines", F.col("text")).cast("double").alias("label"),
                "weight",
            )
        )
        if examples.isEmpty():
            return cls(True)
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=64, weightCol="weight", seed=0
        )
        classifier.setImpurity("entropy").setMinWeightFractionPerNode(min_leaf_fraction)
        return cls(
            _parse_tree(iter(classifier.fit(examples).toDebugString.splitlines()[1:]))
        )

    def extract(self, html: Column) -> Column:
        """Return the main text blocks of the full page, joined by newlines in document order.

        Returns an empty string for null or empty HTML and for pages containing only boilerplate.
        Malformed markup is parsed on a best-effort basis. Duplicate blocks are preserved, identical
        pages produce identical text, and an empty DataFrame stays empty.
        """
        main_blocks = F.filter(
            _extract_block_features(html),
            lambda block: _tree_to_column(self.tree, block),
        )
        return F.array_join(main_blocks["text"], "\n")


def _extract_block_features(html: Column) -> Column:
    """Return each block's ``text`` and :data:`FEATURES`, using zeros for a missing neighbour."""

    def featurize_blocks(blocks: Column) -> Column:
        def build_features(block: Column, index: Column) -> Column:
            prev_block = F.get(blocks, index - 1)
            next_block = F.get(blocks, index + 1)
            values = {name: block[name] for name in FEATURES if name in Block._fields}
            for name in ("words", "link_density"):
                values |= {
                    f"previous_{name}": prev_block[name],
                    f"next_{name}": next_block[name],
                }
            features = [
                F.zeroifnull(values[name].cast("double")).alias(name)
                for name in FEATURES
            ]
            return F.struct(block["text"].alias("text"), *features)

        return F.transform(blocks, build_features)

    return bind_once(extract_text_blocks(html), featurize_blocks)


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse a tree from ``toDebugString`` output, MLlib's only public view of the nodes."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return line.endswith("1.0")
    feature, threshold = _TREE_SPLIT_PATTERN.fullmatch(line).groups()
    low = _parse_tree(lines)
    next(lines)
    return Split(FEATURES[int(feature)], float(threshold), low, _parse_tree(lines))


def _tree_to_column(tree: Split | bool, block: Column) -> Column:
    """Compile the tree to a Column expression, so blocks are classified without a shuffle."""
    if isinstance(tree, bool):
        return F.lit(tree)
    condition = block[tree.feature] <= tree.threshold
    return F.when(condition, _tree_to_column(tree.low, block)).otherwise(
        _tree_to_column(tree.high, block)
    )
