"""Jobs that run each operator on the full tables in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text) as ``<name>.parquet``. Each classifier holds out one fold of the documents for
evaluation, flagged as ``held_out``.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.llm import word_bpe
from reviewtone.llm.bpe import Vocabulary, round_trip
from reviewtone.llm.graph_search import GraphSettings, build_index, search_index
from reviewtone.llm.language import LanguageIdentifier, LanguageSettings
from reviewtone.llm.lexical_search import LexicalIndex, SearchSettings
from reviewtone.llm.main_text import MainTextExtractor, load_labelled_pages
from reviewtone.llm.mixing import MixSettings, plan_mix
from reviewtone.llm.pivot_search import PivotSettings, quantize, top_inner_products
from reviewtone.llm.quality import QualityModel, QualitySettings, text_statistics
from reviewtone.llm.simhash import SimHashSettings, group_near_duplicates
from reviewtone.llm.spelling import (
    SpellingSettings,
    group_variants,
    extract_letter_runs,
)
from reviewtone.llm.toxicity import ToxicityModel, ToxicitySettings
from reviewtone.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    compute_host_reputation,
    classify_urls,
)
from reviewtone.operators.frames import ensure_min_partitions
from reviewtone.sources.storage import materialize
from reviewtone.sources.tables import read_with_inferred_schema

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

_DIGEST_EXPRS = (
    "octet_length(trip.packed_ids) div 4 AS n_tokens",
    "sha2(trip.packed_ids, 256) AS ids_sha256",
    "sha2(trip.decoded, 256) AS decoded_sha256",
)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 when the score is at least 0.5."""
    model = train_toxicity_model(spark, data_dir, settings)
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    return _predict_with_threshold(
        docs, _in_fold(0, 5), model.score(F.col("text")), TOXICITY_THRESHOLD
    )


def score_quality(
    spark: SparkSession, data_dir: str, *, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score every document for quality; ``predicted`` is 1 when the score is at least 0.7."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    doc_stats = materialize(
        docs.select("doc_id", text_statistics(docs.text).alias("statistics"))
    )
    held_out = _in_fold(2, 4)
    labels = _read_labels(spark, data_dir, "quality").where(~held_out).distinct()
    model = QualityModel.fit(doc_stats.join(labels, "doc_id"), settings)
    return _predict_with_threshold(
        doc_stats, held_out, model.score(F.col("statistics")), QUALITY_THRESHOLD
    )


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Predict every document's language, or ``und`` if it contains no letters."""
    model = train_language_identifier(spark, data_dir, settings)
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    predictions = docs.select("doc_id", model.predict(F.col("text")).alias("found"))
    held_out = _in_fold(0, 5).alias("held_out")
    return predictions.select(
        "doc_id", held_out, F.col("found.lang").alias("lang_pred"), "found.score"
    )


def find_near_copies(
    spark: SparkSession, data_dir: str, *, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(docs, settings).withColumn(
        "fingerprint", hex_fingerprint
    )


def mix_sources(
    spark: SparkSession, data_dir: str, *, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each document's ``copies`` in the data mix; ``taken`` is their total word count."""
    docs = read_with_inferred_schema(
        spark, data_dir, "documents", "doc_id", "text", "source"
    )
    return plan_mix(docs, settings).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through byte-level BPE; return token counts and id and byte digests."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    round_trip_col = round_trip(F.col("text"), read_vocabulary(tokenizer_dir))
    return docs.select("doc_id", round_trip_col.alias("trip")).selectExpr(
        "doc_id", *_DIGEST_EXPRS
    )


def encode_and_decode_words(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through BPE with end-of-word markers; return counts and digests."""
    docs = ensure_min_partitions(
        read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")[
            "doc_id", "text"
        ]
    )
    tokenizer = word_bpe.WordTokenizer.read(
        _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    )
    round_trip_col = word_bpe.round_trip(F.col("text"), tokenizer)
    return docs.select("doc_id", round_trip_col.alias("trip")).selectExpr(
        "doc_id", *_DIGEST_EXPRS
    )


def group_spellings(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SpellingSettings = SpellingSettings(),
) -> DataFrame:
    """Map each long word in the documents to the much more frequent word it may be a typo of."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    return group_variants(extract_letter_runs(docs, settings.min_length), settings)


def search_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Index all documents and return the top ``k`` BM25 matches for each benchmark item."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    items = read_with_inferred_schema(spark, data_dir, "benchmark", "item_id", "text")
    queries = items.selectExpr("item_id AS query_id", "text")
    hits = LexicalIndex.build(docs, settings).search(queries, k)
    return hits.withColumnRenamed("query_id", "item_id")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = read_with_inferred_schema(
        spark, data_dir, "pages", "page_id", "url", "html"
    )
    text = MainTextExtractor.fit(load_labelled_pages(spark)).extract(F.col("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = URL_RULES,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation."""
    pages = read_with_inferred_schema(
        spark, data_dir, "pages", "page_id", "url", "html"
    )
    reputation = compute_host_reputation(pages, rules, settings=settings)
    return classify_urls(
        pages.select("page_id", "url"), rules, reputation, settings
    ).drop("url")


def exact_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Find the exact top ``k`` inner products per query over integer-quantized embeddings.

    The queries are the rows whose id is divisible by ``query_every``.
    """
    vectors = _read_embeddings(spark, data_dir).withColumn(
        "vector", quantize(F.col("vector"), scale)
    )
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return top_inner_products(vectors, queries, k, settings)


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index all embeddings and find ``k`` approximate nearest neighbours by cosine similarity.

    The queries are the rows whose id is divisible by ``query_every``.
    """
    vectors = _read_embeddings(spark, data_dir)
    queries = vectors.where(F.col("vec_id") % query_every == 0)
    return search_index(build_index(vectors, settings), queries, k)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    docs = read_with_inferred_schema(spark, data_dir, "documents", "doc_id", "text")
    labels = _read_labels(spark, data_dir, "toxic").where(~_in_fold(0, 5))
    return ToxicityModel.fit(docs, labels, settings)


def train_language_identifier(
    spark: SparkSession, data_dir: str, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train the language identifier on the documents, excluding the held-out fold."""
    docs = read_with_inferred_schema(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    )
    examples = docs.where(~_in_fold(0, 5)).select("text", F.col("lang").alias("label"))
    return LanguageIdentifier.fit(examples, settings)


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Read the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(_resolve_tokenizer_path(tokenizer_dir, RANKS_FILE))


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read_with_inferred_schema(spark, data_dir, "labels", "doc_id", name)
    return labels.select("doc_id", F.col(name).cast("int").alias("label"))


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_with_inferred_schema(
        spark, data_dir, "embeddings", "vec_id", "embedding"
    )
    return embeddings.select("vec_id", F.col("embedding").alias("vector"))


def _predict_with_threshold(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
