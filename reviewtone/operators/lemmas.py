"""Noun lemmatization from a lexicon of base forms and a table of irregular plurals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (plural suffix, singular suffix) pairs for regular English nouns.
SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def inflected_forms(
    nouns: DataFrame,
    irregular_forms: DataFrame,
    excluded_words: DataFrame | None = None,
) -> DataFrame:
    """Build a ``(form, lemma)`` lookup table of every word that lemmatization changes.

    A word's candidates are the word itself and either its irregular lemmas or, if it has none, the
    results of the suffix rules. The shortest candidate in the lexicon is selected. Ties prefer the
    word itself, then the first in code point order. Each ``word`` in ``excluded_words`` maps to
    the empty lemma, which takes precedence because it is the shortest.

    The rules are applied in reverse, generating plurals from each noun. The table therefore scales
    with the lexicon rather than the corpus, and also covers unseen text.
    """
    plural_exprs = [
        f"CASE WHEN endswith(lemma, '{singular}') "
        f"THEN left(lemma, length(lemma) - {len(singular)}) || '{plural}' END"
        for plural, singular in SUFFIX_RULES
    ]
    regular_candidates = nouns.selectExpr(
        f"explode(array(lemma, {', '.join(plural_exprs)})) AS form",
        "lemma",
        "false AS is_irregular",
    )
    # An irregular form disables the suffix rules even if its lemma is missing from the lexicon.
    irregular_candidates = (
        irregular_forms.selectExpr("form", "lemma AS wanted")
        .join(nouns, F.expr("wanted = lemma"), "left")
        .selectExpr("form", "lemma", "true")
    )
    candidates = regular_candidates.where("form IS NOT NULL").union(
        irregular_candidates
    )
    if excluded_words is not None:
        candidates = candidates.union(excluded_words.selectExpr("word", "''", "true"))

    shortest_expr = "min(struct(length(lemma), lemma != form, lemma))"
    best_lemma_expr = f"""
        CASE WHEN bool_or(is_irregular)
             THEN {shortest_expr} FILTER (WHERE (is_irregular AND lemma IS NOT NULL) OR lemma = form)
             ELSE {shortest_expr}
        END
    """
    lemmas = candidates.groupBy("form").agg(
        F.expr(best_lemma_expr)["lemma"].alias("lemma")
    )
    return lemmas.where("lemma != form")


def lemmatize(
    words: DataFrame, forms: DataFrame, token_col: str = "token"
) -> DataFrame:
    """Add ``lemma`` to a table of distinct words, defaulting to the word if not in ``forms``."""
    return words.join(
        forms.withColumnRenamed("form", token_col), token_col, "left"
    ).withColumn("lemma", F.coalesce("lemma", token_col))
