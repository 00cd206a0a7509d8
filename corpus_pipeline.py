"""Convert raw documents to training token ids: filter, deduplicate, mix and encode.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with
the labelled documents used to train the two filters. All stages but the last preserve their input
columns, regardless of name, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.llm import bpe, mixing, simhash
from reviewtone.llm.jobs import (
    TOXICITY_THRESHOLD,
    train_language_identifier,
    read_vocabulary,
    train_toxicity_model,
)
from reviewtone.operators.frames import digest
from reviewtone.session import build_session
from reviewtone.sources.storage import job_folder, publish, find_matching_release
from reviewtone.sources.tables import read_with_inferred_schema

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept.

    A single toxic passage is enough to drop a very long text. Duplicate rows get the same result.
    """
    return docs.where(
        train_toxicity_model(spark, sf_dir).score(F.col("text")) < TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low language identification score, null text or no letters.

    Very long texts are scored as a whole. Duplicate rows get the same result.
    """
    prediction = train_language_identifier(spark, sf_dir).predict(F.col("text"))
    return docs.where(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per near-duplicate cluster.

    Documents are linked if their SimHashes over 3-word shingles differ by at most 3 bits. All
    shingles are used, even for very long texts. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target sizes, including each document at most twice.

    Null and empty texts are dropped, and long texts are never truncated. Duplicate rows count as
    one document and are sampled together.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row's text as token ids; null text produces no tokens.

    ``token_ids`` holds little-endian 32-bit integers. ``round_trips`` indicates whether decoding
    reproduces the text, which fails only for invalid UTF-8. Long texts are not truncated.
    """
    round_trip_col = bpe.round_trip(F.col("text"), read_vocabulary())
    return docs.select(
        "doc_id", "source", "text", round_trip_col.alias("trip")
    ).selectExpr(
        "doc_id",
        "source",
        "octet_length(trip.packed_ids) div 4 AS n_tokens",
        "trip.packed_ids AS token_ids",
        "trip.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is published as Parquet in ``output_dir`` and read back by the next stage.
    A rerun with the same ``output_dir`` resumes after the last completed stage, or restarts from
    the beginning if the documents or their labels have changed.
    """
    job_dir = job_folder(spark, output_dir, "corpus")
    docs = read_with_inferred_schema(
        spark, sf_dir, "documents", "doc_id", "text", "source"
    )
    input_digest = output_dir and _compute_tables_digest(
        docs, read_with_inferred_schema(spark, sf_dir, "labels")
    )
    for name, stage in STAGES:
        release = find_matching_release(spark, f"{job_dir}/{name}", input_digest)
        if release is None:
            with publish(spark, f"{job_dir}/{name}", basis=input_digest) as release:
                release.write("documents", stage(spark, docs, sf_dir))
        docs = release.read("documents")
    return docs


def _compute_tables_digest(*tables: DataFrame) -> str:
    """Hash the tables, casting rows to strings because Spark cannot hash every column type."""
    return digest(*(table.select(F.struct("*").cast("string")) for table in tables))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output_dir", help="folder to publish each stage's table in")
    chosen = parser.parse_args()
    encoded = run(build_session("corpus_pipeline"), chosen.data_dir, chosen.output_dir)
    encoded.groupBy("source").agg(F.count("*"), F.sum("n_tokens")).orderBy(
        "source"
    ).show()
