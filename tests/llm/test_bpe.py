import base64
import hashlib
import os
import random
import time
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtone.llm import batches, jobs
from reviewtone.llm.bpe import SPLIT_PATTERN, RankQueue, Vocabulary, decode, encode
from tests.brute_force import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, write_tables

SINGLE_BYTES = [bytes([b]) for b in range(256)]


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("standard", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.read_vocabulary()


@pytest.fixture(scope="module")
def standard():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / jobs.RANKS_FILE).read_bytes().splitlines()
    )
    return make_reference_encoder([base64.b64decode(line.split()[0]) for line in lines])


def assert_same_encoding(vocabulary, reference_encoder, texts):
    ids = vocabulary.encode_batch([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(reference_encoder, texts))
    assert vocabulary.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def assert_digests(spark, data_dir, reference_encoder):
    expected = []
    for doc in read_rows(data_dir, "documents"):
        ids = np.array(reference_encoder(doc["text"] or ""), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids, (doc["text"] or "").encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    rows = jobs.encode_and_decode(spark, data_dir).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_sample_documents(spark, sample_dir, standard):
    assert_digests(spark, sample_dir, standard)


def test_edge_case_and_duplicate_rows_across_chunks(
    spark, tmp_path, standard, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  I'LL\r\n\n x\x1c\x85y ",
        "word " * 50_000,
        None,
    ]
    texts.append("a newly assigned letter, \u088f's, and digit, \U00011de0's")
    docs = [(i, text, None, None) for i, text in enumerate(texts)] + [
        (None, "a", None, None)
    ]
    assert_digests(spark, write_tables(tmp_path, documents=docs * 2), standard)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.encode_and_decode(spark, write_tables(tmp_path)).collect() == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.sampled_from("ae t'sS1\n\t.é") | st.characters(codec="utf-8")))
)
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, standard, texts):
    assert_same_encoding(vocabulary, standard, texts)


def test_pre_tokenization_matches_tiktoken_for_unicode_planes_0_to_3(
    vocabulary, standard
):
    chars = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    snippets = [f"a{char}'s {char}7" for char in chars]
    texts = [" ".join(snippets[i : i + 512]) for i in range(0, len(snippets), 512)]
    assert_same_encoding(vocabulary, standard, texts)


def test_long_pre_tokens(vocabulary, standard):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_same_encoding(
        vocabulary, standard, [letters, "a" * 9_999, "-" * 9_999, "7" * 9_999]
    )


def test_multi_megabyte_pre_token_avoids_quadratic_time(vocabulary):
    text = (
        np.random.default_rng(0)
        .choice(list(b"etaoinshr"), 2_000_000)
        .astype(np.uint8)
        .tobytes()
    )
    start_time = time.process_time()
    assert vocabulary.decode_batch(vocabulary.encode_batch([text])).to_pylist() == [
        text
    ]
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    tokens = SINGLE_BYTES + rng.sample(candidates, 35)
    texts = ["".join(rng.choices("aaabbb ", k=rng.randrange(60))) for _ in range(30)]
    assert_same_encoding(Vocabulary(tokens), make_reference_encoder(tokens), texts)


@pytest.mark.parametrize("n_ranks", [1, 64, 65, 4_096, 300_000])
def test_rank_queue_pops_lowest_rank_first(n_ranks):
    rng = np.random.default_rng(0)
    queue = RankQueue(n_ranks)
    positions_by_rank = {}
    for step in range(400):
        if step < 50:
            ranks = np.r_[rng.integers(n_ranks, size=4), n_ranks - 1]
            queue.push(ranks, np.arange(5) + 5 * step)
            for position, rank in enumerate(ranks, 5 * step):
                positions_by_rank.setdefault(rank, []).append(position)
        assert bool(queue) == bool(positions_by_rank)
        if positions_by_rank:
            rank, positions = queue.pop()
            assert rank == min(positions_by_rank) and sorted(
                positions
            ) == positions_by_rank.pop(rank)


def test_encode_and_decode_columns(spark, vocabulary, standard):
    texts_df = make_dataframe(
        spark, "text binary", [(b"Hello world",), (None,), (b"bad \xff",)]
    )
    encoded = texts_df.select(encode(F.col("text"), vocabulary)).collect()
    assert [ids for (ids,) in encoded] == [
        standard("Hello world"),
        [],
        standard("bad \ufffd"),
    ]

    ids = [standard("Hi"), [], None, [None], [-1], [50_256], standard("🎬")[:1]]
    ids_df = make_dataframe(
        spark, "ids array<int>", [(token_ids,) for token_ids in ids]
    )
    decoded = [
        data for (data,) in ids_df.select(decode(F.col("ids"), vocabulary)).collect()
    ]
    assert decoded == [b"Hi", b"", None, None, None, None, b"\xf0\x9f"]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary(SINGLE_BYTES[1:])
