import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewtone.llm import jobs
from reviewtone.llm.word_bpe import Merges, WordTokenizer, decode, encode
from tests.brute_force import read_rows
from tests.comparing import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, write_tables

# Synthetic texts that exercise edge cases in normalization, special tokens and BPE merges.
EDGE_CASE_BPE_TEXTS = [
    "It's 42°C, isn't it? WE'LL see; they'd've",
    "<|startoftext|>a<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 <|endoftext",
    "ΣΑΣ Σ e\u0301 \u0301 A\u030a\u0323 \ud55c\u11a8 \u1112\u1161\u11ab \ufb01",
    "a\x1cb\x1fc\x85d\u2028e\u3000f\u200bg\ufeffh\x0bi",
    "aaaaaaaaa !!!!!!!!!!! abababababa lolololol </w> a</w>",
    "\u088f's \ua7cb\u1c89x a\u0345\u1abf\u0334 \U00011935\U00011930 \U00011de0\U00011de0",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / jobs.WORD_TOKENIZER_FILE


@pytest.fixture(scope="module")
def ours(path):
    return WordTokenizer.read(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode_batch([text.encode() for text in texts])
    assert [text for text, a, b in zip(texts, ids.to_pylist(), expected_ids) if a != b][
        :3
    ] == []
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert tokenizer.decode_batch(ids).to_pylist() == expected_texts


def expected_digests(reference, doc_id, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    payloads = (
        np.array(ids, "<u4").tobytes(),
        reference.decode(ids, skip_special_tokens=False).encode(),
    )
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(payload).hexdigest() for payload in payloads),
    )


def test_matches_reference_on_edge_case_texts(ours, library):
    assert_matches_reference_tokenizer(
        ours, library, EDGE_CASE_BPE_TEXTS + EDGE_CASE_TEXTS[1:]
    )


def test_matches_reference_on_first_two_unicode_planes(ours, library):
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    samples = [f"A\u0345{char}\u0334{char}'s" for char in chars]
    assert_matches_reference_tokenizer(
        ours, library, [" ".join(samples[i::4096]) for i in range(4096)]
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aAbl o!'s1<|>é\n"), max_size=4))
def test_matches_reference_on_arbitrary_text(ours, library, texts):
    assert_matches_reference_tokenizer(ours, library, texts)


def test_matches_reference_on_very_long_words(ours, library):
    random_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    assert_matches_reference_tokenizer(
        ours, library, ["a" * 1_000_001, "ha" * 100_000, random_word]
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, bb, ab, bbb = range(5)
    merges = Merges([(b, b, bb), (a, b, ab), (bb, b, bbb)])
    words = [[a, b, b], [b, b, b], [b], [b] * 5, [a, b, a, b], [b, a]]
    merged = merges.apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert merged.to_pylist() == [[a, bb], [bbb], [b], [bb, bbb], [ab, ab], [b, a]]


def test_rejects_unsupported_tokenizer_configs(path):
    config = json.loads(path.read_bytes())
    with pytest.raises(ValueError, match="another kind"):
        WordTokenizer(config | {"normalizer": None})
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        WordTokenizer(config)


def test_matches_reference_on_sample_documents(spark, sample_dir, library):
    docs = read_rows(sample_dir, "documents")
    expected = [expected_digests(library, doc["doc_id"], doc["text"]) for doc in docs]
    assert sorted(jobs.encode_and_decode_words(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_cases_long_texts_and_duplicates(spark, tmp_path, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_BPE_TEXTS, "A long text. " * 100_000]
    docs = [(i or None, text, None, None) for i, text in enumerate(texts)] * 2
    rows = jobs.encode_and_decode_words(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    expected = [expected_digests(library, *doc[:2]) for doc in docs]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.encode_and_decode_words(spark, write_tables(tmp_path)).collect() == []


def test_encodes_and_decodes_dataframe_columns(spark, ours, library):
    texts_df = make_dataframe(
        spark, "text binary", [(b"Hello, world",), (None,), (b"a\xffb",)]
    )
    encoded_df = texts_df.select(encode(F.col("text"), ours))
    assert "Exchange" not in get_query_plan(encoded_df)
    expected_ids = [
        library.encode(text).ids for text in ("Hello, world", "", "a\ufffdb")
    ]
    assert [ids for (ids,) in encoded_df.collect()] == expected_ids

    id_rows = [(expected_ids[0],), (None,), ([],), ([-1, 320, None, 10**6, 49407],)]
    decoded = (
        make_dataframe(spark, "ids array<int>", id_rows)
        .select(decode(F.col("ids"), ours))
        .collect()
    )
    expected_texts = ["hello</w> ,</w> world</w>", None, "", "a</w> <|endoftext|>"]
    assert [text for (text,) in decoded] == expected_texts
