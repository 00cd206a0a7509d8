import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reviewtone.llm import jobs, jobs_sql
from reviewtone.llm.lexical_search import (
    LexicalIndex,
    SearchSettings,
    Shard,
    build_postings,
    split_terms,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    run_corpus_sql,
    write_tables,
)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, queries, k, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    term_counts = [(doc_id, counts) for doc_id, counts in term_counts if counts]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    n_documents = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)

    def score(counts, query_text):
        length_norm = 100 - b + b * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in tokenize(query_text)
            if term in counts
        )

    return Counter(
        (query_id, rank, doc_id, -negated_score)
        for query_id, text in set(queries)
        for rank, (negated_score, doc_id) in enumerate(
            sorted((-score(counts, text), doc_id) for doc_id, counts in term_counts)[
                :k
            ],
            1,
        )
        if negated_score
    )


def test_sample_benchmark(spark, sample_dir):
    expected = run_corpus_sql(jobs_sql.SEARCH_DOCUMENTS, sample_dir)
    assert_same_rows(jobs.search_documents(spark, sample_dir).toArrow(), expected)


def test_edge_case_long_tied_and_duplicate_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "hay " * 300_000 + "Needle",
        "needle_ÉTÉ",
        *["the same text"] * 30,
    ]
    docs = [(50 - i, text) for i, text in enumerate(texts)]
    docs += [(None, "needle"), (-(2**62), "twice"), (-(2**62), "twice")]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "NEEDLE ÉtÉ",
        "same",
        "twice twice",
        "unheard",
        "hay, " * 20_000,
    ]
    queries = [*enumerate(query_texts), (8, "same"), (8, "needle"), (None, "text")]
    data_dir = write_tables(
        tmp_path, documents=[(*d, None, None) for d in docs], benchmark=queries
    )
    actual = Counter(map(tuple, jobs.search_documents(spark, data_dir).collect()))
    assert actual == brute_force_bm25(docs, queries, 20)


@pytest.mark.parametrize("k1, b", [(12, 25), (20, 100), (0, 0)])
def test_saved_index_with_many_shards_and_blocks_matches_brute_force(
    spark, output_dir, k1, b
):
    rng = random.Random(0)

    def make_text(max_words):
        return prose(rng, rng.randrange(1, max_words), rng.choice(["en", "de", "es"]))

    docs = [
        (i, make_text(150) if i % 3 else "the advert")
        for i in rng.sample(range(600), 600)
    ]
    queries = [(f"q{i}", make_text(6)) for i in range(30)]
    settings = SearchSettings(k1, b, shard_bytes=8_000, block_bytes=1_000)
    index = LexicalIndex.build(
        make_dataframe(spark, "doc_id long, text string", docs), settings
    )
    assert index.postings.select("shard").distinct().count() > 16
    index.postings.write.parquet(output_dir)
    loaded_index = replace(index, postings=spark.read.parquet(output_dir))
    result_df = loaded_index.search(
        make_dataframe(spark, "query_id string, text string", queries), 3
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_bm25(
        docs, queries, 3, k1, b
    )


def test_postings_are_grouped_by_length_norm_then_term_frequency():
    terms = split_terms([b"a a b", b"b", b"a c c", b"A,a.c"])
    postings = build_postings(
        np.array([70, 80, 90, 60]), terms, np.array([105, 85, 105, 105])
    )
    runs = {
        row["term"]: [(*run.values(),) for run in row["runs"]]
        for row in postings.to_pylist()
    }
    assert runs == {
        b"": [(85, 1, [80]), (105, 1, [70, 90, 60])],
        b"a": [(105, 1, [2]), (105, 2, [1, 3])],
        b"b": [(85, 1, [0]), (105, 1, [1])],
        b"c": [(105, 1, [3]), (105, 2, [2])],
    }


def test_prunes_strata_that_cannot_reach_top_k():
    terms = split_terms([b"word" + b" pad" * n for n in range(100)])
    length_norms = 75 + np.arange(100)
    shard = Shard(build_postings(np.arange(100), terms, length_norms), SearchSettings())
    doc_ids, _, n_visited = shard.best(np.array([1]), np.array([5]), 3)
    assert (doc_ids.tolist(), n_visited, shard.n_strata) == ([0, 1, 2], 3, 100)


def test_ties_across_strata_are_broken_by_smallest_doc_id():
    terms = split_terms([b"word", b"word word", b"word word word"])
    shard = Shard(
        build_postings(np.array([9, 8, 7]), terms, np.array([100, 200, 300])),
        SearchSettings(),
    )
    assert shard.best(np.array([1]), np.array([5]), 1)[0].tolist() == [7]


@pytest.mark.parametrize(
    "tables", [{"benchmark": [(1, "word")]}, {"documents": [(1, "word", None, None)]}]
)
def test_empty_table_returns_no_rows(spark, tmp_path, tables):
    assert (
        jobs.search_documents(spark, write_tables(tmp_path, **tables)).collect() == []
    )
