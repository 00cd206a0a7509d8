"""Build a small data directory of edge-case rows. All text, valid or malformed, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reviewtone.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}

START = datetime(2025, 1, 30, 22)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "NA",
    "no",
    "not",
    "It is 42!",
    "I can't stand it",
    "(not bad) and knot badge, not badly",
    "Not good. Great actors",
    "Not good . Great actors but never, never never dull ! no ? fine",
    "No plot but great actors",
    "A well-made café, awwww",
    "They've seen the actor's snake_case; it isn’t curly, n't's 'd've",
    "Great<br />films: http://example.com/a 10/10 <b\n>open <a<b> www",
    "HTTP://EXAMPLE.COM/A\xa0wolves\u2028boxes\x1cwomen\u200bchildren\x85axes\u3000stories",
    "İSTANBUL ΟΔΟΣ STRAßE x² 映画 🎬 𝒜𝒜 e\u0301e",
    'quotes "and", commas\\ and\r\nline breaks',
    "film film film film film",
    "_plot __plot plot not _plot plot i it",
    "good film " * 300,
    "NOT_good not NOT_good",
]

_POSITIVE_WORDS = "good great superb warm witty".split()
_NEGATIVE_WORDS = "bad dull awful cheap flat".split()
_NEUTRAL_WORDS = (
    "film films plot actor actors the a was not but . stories scene music".split()
)
_TITLES = ["new york harbour lights", "long cold winter", "red moon"]


def generate_reviews(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate ``(text, sentiment)`` pairs whose words usually predict the sentiment."""
    rng = random.Random(seed)
    reviews = []
    for _ in range(count):
        is_positive = rng.random() < 0.5
        words = rng.choices(
            _POSITIVE_WORDS if is_positive else _NEGATIVE_WORDS, k=2
        ) + rng.choices(_POSITIVE_WORDS + _NEGATIVE_WORDS, k=1)
        words += rng.choices(_NEUTRAL_WORDS, k=rng.randrange(8))
        words += rng.sample(_TITLES, rng.random() < 0.4)
        rng.shuffle(words)
        reviews.append((" ".join(words), "positive" if is_positive else "negative"))
    return reviews


def as_csv(records: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("review", "sentiment"), *records])
    return buffer.getvalue()


def _reviews() -> list[tuple]:
    labels = [
        "positive",
        "negative",
        "negative",
        None,
        "positive",
        "Positive",
        "",
        "negative ",
    ]
    edge_cases = [
        (text, labels[i % len(labels)]) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return [
        (
            2**40 + 3 * i,
            [7, 7, 2**35, None, 100 + i][i % 5],
            None if i % 13 == 0 else START + timedelta(hours=13 * i),
            text,
            label,
        )
        for i, (text, label) in enumerate(edge_cases + generate_reviews(100, seed=1))
    ]


def _review_files() -> list[tuple]:
    contents = [
        as_csv(generate_reviews(60, seed=2)),
        as_csv([(text, "positive") for text in EDGE_CASE_TEXTS]),
        as_csv([(text, "positive") for text in EDGE_CASE_TEXTS]),
        None,
        "",
        "\ufeff\r\n\n",
        "review,sentiment",
        "sentiment,review\npositive,fine\n",
        "review,sentiment,stars\nfine,positive,5\n",
        '\ufeff\n"review","sentiment"\r\n\r\n"a ""b"", c\r\n\r\nd",negative\r\n"",""\r\n,\r\n',
        'review,sentiment\none field\na,b,c\n ok ,positive\nx,Positive\n"ends\\",negative\n \n',
        'review,sentiment\nfine,positive\n"cut off,negative\nmore,positive\n',
    ]
    return [
        (10 + i, START + timedelta(hours=i), text) for i, text in enumerate(contents)
    ]


def _review_feed() -> list[tuple]:
    texts = EDGE_CASE_TEXTS + [text for text, _ in generate_reviews(40, seed=3)]
    messages = [
        (
            2**33 + i,
            2**40 + i % 25,
            [7, None, 8][i % 3],
            None if i % 7 == 0 else START - timedelta(hours=17 * (i % 2)),
            START + timedelta(hours=i),
            text,
        )
        for i, text in enumerate(texts)
    ]
    return messages + messages[:9] + messages[8:9] * 30


def _score_log() -> list[tuple]:
    rng = random.Random(4)
    score_generators = {
        "fine": rng.random,
        "coarse": lambda: rng.choice([0.0, 0.3, 0.5, 0.7, 1.0]),
        "Constant": lambda: 0.5,
        "flaky": lambda: rng.choice([None, -1.0, float("nan"), 1.5, 0.2, 0.9]),
        "failed": lambda: None,
    }
    labels = ["positive", "negative"] * 4 + [None, "POSITIVE"]
    rows = [
        (
            2**40 + i,
            run,
            START + timedelta(minutes=30 * i),
            rng.choice(labels),
            generate_score(),
        )
        for run, generate_score in score_generators.items()
        for i in rng.sample(range(150), 90)
    ]
    rows += [(2**40 + 3 * i, "one class", START, "positive", i / 10) for i in range(8)]
    rows += [
        (2**40 + 3 * i, "other class", START, "negative", i / 10) for i in range(4)
    ]
    return rows + rows[::10]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(5)
    terms = [
        *_POSITIVE_WORDS,
        *_NEGATIVE_WORDS,
        "film",
        "plot",
        "actor",
        "story",
        "good film",
        "film film",
        "unused",
    ]
    words = [
        *_POSITIVE_WORDS,
        *_NEGATIVE_WORDS,
        *(f"_{word}" for word in _POSITIVE_WORDS),
        "film",
        "plot",
        "not",
        "unused",
    ]
    stop_words = "the a was it is i and but not no never they have don't".split()
    nouns = (
        "film actor story box wolf child woman ax axis axe new news plot scene".split()
    )
    return {
        "reviews": _reviews(),
        "review_files": _review_files(),
        "review_feed": _review_feed(),
        "score_log": _score_log(),
        "complaint_templates": [
            ("Dull and cheap",),
            ("It was not good",),
            ("Never again",),
        ],
        "stop_words": [
            (word, name)
            for word in [*stop_words, "the"]
            for name in ("cleaner", "vectorizer")
        ],
        "noun_lemmas": [(noun,) for noun in nouns],
        "irregular_nouns": [
            ("children", "child"),
            ("axes", "axis"),
            ("axes", "ax"),
            ("boxes", "unlisted"),
        ],
        "saved_vocabulary": [(term, i, 1 + i / 4) for i, term in enumerate(terms)],
        "word_vectors": [(word, rng.normal(size=200).tolist()) for word in words],
        "word_idf": [(word, 1 + i / 3) for i, word in enumerate([*words[2:], "music"])],
        "saved_classifiers": [
            ("sparse", 0.1, rng.normal(size=len(terms)).tolist()),
            ("dense", -0.2, rng.normal(scale=0.1, size=200).tolist()),
        ],
    }


def write_file(path: Path, table: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def append_file_atomically(data_dir: str, table: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a table, as required by a running streaming query."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    filename = f"part-{len(list(table_dir.glob('*')))}.parquet"
    write_file(table_dir / f"_{filename}", table, rows)
    (table_dir / f"_{filename}").rename(table_dir / filename)


def write_data_dir(data_dir: Path, **overrides: list[tuple]) -> str:
    for table, rows in (edge_case_tables() | overrides).items():
        write_file(data_dir / f"{table}.parquet" / "part-0.parquet", table, rows)
    return str(data_dir)
