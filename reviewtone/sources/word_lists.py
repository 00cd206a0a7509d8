"""Word lists loaded from the data folder, with built-in English defaults as a fallback."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reviewtone.functions.negation import NEGATORS
from reviewtone.operators.frames import literal_table
from reviewtone.sources.storage import exists
from reviewtone.sources.tables import read_table

log = logging.getLogger(__name__)

WORD_LISTS = ("stop_words", "noun_lemmas", "irregular_nouns")

# Nouns that film reviews often use in the plural, and common irregular plurals.
_NOUNS = """actor actress adaptation audience book budget camera cartoon character cinema classic
    comedy costume credit critic detail dialogue director documentary drama effect emotion ending
    episode family fan feature fight film flaw friend genre girl hero hour idea image joke kid laugh
    lead line location minute moment monster movie novel performance picture plot problem
    production remake review role scene screen script season sequel sequence shot song star story
    studio theme thing thriller ticket title trailer twist version viewer villain writer year"""
_IRREGULAR_NOUNS = {
    "children": "child",
    "feet": "foot",
    "heroes": "hero",
    "knives": "knife",
    "lives": "life",
    "men": "man",
    "mice": "mouse",
    "teeth": "tooth",
    "wives": "wife",
    "women": "woman",
}


def read_word_list(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read one of the :data:`WORD_LISTS` from ``data_dir``, falling back to the built-in list."""
    if data_dir and exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    log.info("using the built-in %s", name)
    if name == "noun_lemmas":
        return literal_table(
            spark, lemma=sorted({*_NOUNS.split(), *_IRREGULAR_NOUNS.values()})
        )
    if name == "irregular_nouns":
        return literal_table(
            spark, form=list(_IRREGULAR_NOUNS), lemma=list(_IRREGULAR_NOUNS.values())
        )
    stop_words = sorted({*StopWordsRemover.loadDefaultStopWords("english"), *NEGATORS})
    list_names = ["cleaner"] * len(stop_words) + ["vectorizer"] * len(stop_words)
    return literal_table(spark, word=stop_words * 2, list_name=list_names)
