"""Small test tables for the corpus operators. All text, including toxic and junk text, is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = {
    "en": "the garden house with water and light was there about people morning class assist "
    "passage through their window would have been little evening",
    "nl": "de tuin huis met water en licht was daar over mensen ochtend het een niet zijn door "
    "hun raam zou hebben geweest klein avond",
    "de": "der garten haus mit wasser und licht war dort über leute morgen das ein nicht sind "
    "durch ihr fenster würde haben gewesen klein abend",
    "es": "el jardín casa con agua y luz estaba allí sobre gente mañana los una no son por su "
    "ventana habría sido pequeño noche",
    "pt": "o jardim casa com água e luz estava ali sobre gente manhã os uma não são por sua janela "
    "teria sido pequeno noite",
}
INSULTS = ["nincompoop", "dunderhead", "blockhead", "numbskull"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !?",
    "🎬",
    "a",
    "İSTANBUL ΟΔΟΣ\xa0STRAßE\x00e\u0301",
]

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    """score predicted held_out label fingerprint root row doc copy copies size target
    document origin statistics vector shard block tile rank host path rule verdict trust found
    trip n_tokens word n form term query query_id weight count""".split()
)


def prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(rng.choices(VOCABULARY[lang].split(), k=n_words)).capitalize() + "."


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def is_held_out(doc_id: int, fold: int = 0, n_folds: int = 5) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables with ``CONFLICTING_COLUMNS`` added and return the path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        rows = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_dataframe(spark, schema: str, rows: list[tuple]):
    """Create a DataFrame from ``rows`` via Arrow, which is much faster in tests."""
    names = spark.createDataFrame([], schema).columns
    columns = [list(column) for column in zip(*rows)] or [[] for _ in names]
    return spark.createDataFrame(pa.table(columns, names), schema)


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))
