"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

# Timestamps are UTC stored as timestamp_ntz, so days and months ignore the session time zone.
SCHEMAS = {
    "reviews": (
        "review_id bigint, film_id bigint, posted_at timestamp_ntz, review string, sentiment string"
    ),
    "review_files": "file_id bigint, uploaded_at timestamp_ntz, content string",
    "upload_marks": "complete_until timestamp_ntz, n_files bigint",
    "review_feed": (
        "message_id bigint, review_id bigint, film_id bigint, written_at timestamp_ntz, "
        "received_at timestamp_ntz, review string"
    ),
    "score_log": (
        "review_id bigint, run_name string, scored_at timestamp_ntz, label string, "
        "p_positive double"
    ),
    "complaint_templates": "sentence string",
    "stop_words": "word string, list_name string",
    "noun_lemmas": "lemma string",
    "irregular_nouns": "form string, lemma string",
    "saved_vocabulary": "term string, term_index int, idf double",
    "word_vectors": "word string, vector array<float>",
    "word_idf": "term string, idf double",
    "saved_classifiers": "model_name string, intercept double, weights array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str, *required_columns: str
) -> DataFrame:
    """Read a table with its inferred schema and validate that it has the ``required_columns``.

    A declared schema would silently fill a missing column with nulls.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    missing_columns = [
        column for column in required_columns if column not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"table {name} lacks the column(s) {', '.join(missing_columns)}"
        )
    return df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files added to its directory."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but a glob can match a file or folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
