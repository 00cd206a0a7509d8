import random
from collections import Counter
from itertools import combinations, permutations, product
from os.path import commonprefix

import pytest

from reviewtone.llm import jobs, jobs_sql, spelling
from reviewtone.llm.spelling import (
    SpellingSettings,
    group_variants,
    find_one_edit_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    run_corpus_sql,
    write_tables,
)

# All misspellings are synthetic test data.


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def collect_near_pairs(spark, words, settings):
    words_df = make_dataframe(
        spark, "word string, n long", [(word, 1) for word in words]
    )
    return sorted(
        tuple(sorted(row[::2]))
        for row in find_one_edit_pairs(words_df, settings).collect()
    )


@pytest.mark.parametrize(
    "partitions, parts", [(1, 3), (1, 4), (1, 7), (2, 2), (2, 5), (3, 1)]
)
def test_vectors_within_hamming_distance_two_share_a_signature(partitions, parts):
    masks = SpellingSettings(partitions=partitions, parts=parts).masks()
    assert all(masks)
    for a, b in product(range(63), repeat=2):
        assert any(not mask & (1 << a | 1 << b) for mask in masks)


@pytest.mark.parametrize("wrong", [{"parts": 2}, {"partitions": 0}, {"min_ratio": 1}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        SpellingSettings(**wrong)


@pytest.mark.parametrize(
    "settings",
    [SpellingSettings(), SpellingSettings(partitions=2, parts=3, crowded_from=2)],
)
def test_finds_each_one_edit_pair_exactly_once(spark, settings):
    rng = random.Random(0)
    words = {"".join(letters) for n in range(9) for letters in product("aé", repeat=n)}
    words |= {"".join(rng.choices("ab🎬", k=rng.randrange(5, 9))) for _ in range(700)}
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert collect_near_pairs(spark, words, settings) == expected


def test_splits_skewed_bucket_of_same_prefix_anagrams_without_losing_pairs(spark):
    anagrams = ["counterr" + "".join(suffix) for suffix in permutations("abcdefg")]
    settings = SpellingSettings(crowded_from=100)
    words_df = make_dataframe(
        spark, "word string, n long, vector long", [(word, 1, 0) for word in anagrams]
    )
    bucket_sizes_df = (
        spelling._segment_words(words_df, settings)
        .groupBy("before", "after", "width")
        .count()
    )
    assert max(row["count"] for row in bucket_sizes_df.collect()) <= 100

    variant = "counterrabcdef"
    expected = sorted(
        tuple(sorted((variant, word)))
        for word in anagrams
        if is_one_edit_apart(variant, word)
    )
    assert (
        len(expected) == 7
        and collect_near_pairs(spark, [*anagrams, variant], settings) == expected
    )


def test_forms_tie_breaks_and_roots_match_hand_computed_values(spark):
    counts = {
        "separate": 2_000,
        "seperate": 200,
        "seperat": 20,
        "seperot": 2,
        "separete": 201,
        "harbour": 20,
        "harbóur": 20,
        "harbxur": 2,
        "harbourx": 1,
        "harbor": 900,
        "unrelated": 2,
        None: 5,
    }
    occurrences_df = make_dataframe(
        spark, "word string, n int", [(word, 7) for word in Counter(counts).elements()]
    )
    assert {row.word: row[1:] for row in group_variants(occurrences_df).collect()} == {
        "separate": (None, "separate", 2_000, 2, None),
        "seperate": ("separate", "separate", 200, 2, 2_000),
        "seperat": ("seperate", "separate", 20, 2, 200),
        "seperot": ("seperat", "separate", 2, 1, 20),
        "separete": (None, "separete", 201, 1, None),
        "harbour": (None, "harbour", 20, 2, None),
        "harbóur": (None, "harbóur", 20, 2, None),
        "harbxur": ("harbour", "harbour", 2, 2, 20),
        "unrelated": (None, "unrelated", 2, 0, None),
    }


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    expected = run_corpus_sql(jobs_sql.GROUP_SPELLINGS, sample_dir)
    assert expected["form"].null_count < expected.num_rows
    assert_same_rows(jobs.group_spellings(spark, sample_dir).toArrow(), expected)


def test_handles_edge_cases_long_texts_and_duplicates(spark, tmp_path):
    long_word = "ab" * 10_000
    texts = [
        *EDGE_CASE_TEXTS,
        "WINDOWS ÉCLAIRS éclairs",
        "so " * 10**5 + "windowz",
        f"{long_word} {long_word}c",
    ]
    docs = [(i or None, text, None, None) for i, text in enumerate(texts)] * 2
    rows = jobs.group_spellings(spark, write_tables(tmp_path, documents=docs)).collect()
    paired_words = [
        "windows",
        "windowz",
        "Éclairs",
        "éclairs",
        long_word,
        long_word + "c",
    ]
    assert {row.word: row.n_near for row in rows} == dict.fromkeys(paired_words, 1) | {
        "stanbul": 0
    }
    assert {(row.n, row.form) for row in rows} == {(2, None)}


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.group_spellings(spark, write_tables(tmp_path)).collect() == []
