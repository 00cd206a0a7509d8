import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reviewtone.llm import jobs, simhash
from reviewtone.llm.components import connected_components
from reviewtone.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    segment_counts,
    find_spanning_edges,
)
from reviewtone.operators.frames import literal_table
from tests.brute_force import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose, write_tables

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [words[i : i + width] for i in range(max(len(words) - width, 0) + 1)]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles if shingle
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_edges(keys, fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(keys[i], keys[j]) for i, j in near_pairs if i < j]


def assert_groups_match_brute_force(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = reference_connected_components(
        fingerprints, brute_force_edges(list(fingerprints), list(fingerprints.values()))
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id, _ in docs
    )
    assert sorted(jobs.find_near_copies(spark, data_dir).collect()) == expected


def flip_random_bits(rng, bits, n_bits, among=64):
    return bits ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    assert_groups_match_brute_force(spark, sample_dir)


def test_handles_edge_cases_long_texts_duplicates_and_skew(spark, tmp_path):
    rng = random.Random(0)
    long_text = prose(rng, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0bB\x0c",
        "É é",
        "a\x1cb",
        long_text,
        long_text + " more",
        long_text[:999],
    ]
    docs = [
        (2**40 - i, text, None, None)
        for i, text in enumerate(texts + ["Buy it now"] * 400)
    ]
    assert_groups_match_brute_force(
        spark, write_tables(tmp_path, documents=docs + docs[:3])
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.find_near_copies(spark, write_tables(tmp_path)).collect() == []


def test_fingerprint_with_custom_shingle_length(spark):
    texts = [prose(random.Random(n), n) for n in range(1, 9)]
    fingerprints = (
        literal_table(spark, text=texts).select(fingerprint(F.col("text"), 5)).collect()
    )
    assert [bits % 2**64 for (bits,) in fingerprints] == [
        reference_fingerprint(text, 5) for text in texts
    ]


@pytest.mark.parametrize("width", [2, 8])
def test_point_hamming_distance_equals_segment_count_manhattan_distance(spark, width):
    fingerprints = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    points_df = literal_table(spark, bits=fingerprints.view(np.int64)).select(
        segment_counts("bits", width)
    )
    points = points_df.toArrow()[0].to_numpy().view(np.uint64)
    counts = (
        np.unpackbits(fingerprints.view(np.uint8))
        .reshape(200, -1, width)
        .sum(axis=2, dtype=int)
    )
    manhattan = np.abs(counts[:, None] - counts).sum(axis=2)
    assert (np.bitwise_count(points[:, None] ^ points) == manhattan).all()
    assert (manhattan <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)).all()


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_cell_points=40),
        SimHashSettings(max_distance=5, segment_bits=4, divided_groups=2),
        SimHashSettings(max_distance=0),
    ],
)
def test_range_join_preserves_connectivity_in_dense_cluster(spark, settings):
    rng = random.Random(1)
    originals = [rng.getrandbits(64) for _ in range(800)] + [0, 2**63, 2**64 - 1]
    near_duplicates = [
        flip_random_bits(rng, bits, rng.randrange(1, 7)) for bits in originals
    ]
    dense_cluster = [
        flip_random_bits(rng, originals[0], rng.randrange(7), among=20)
        for _ in range(800)
    ]
    fingerprints = np.array(
        sorted({*originals, *near_duplicates, *dense_cluster}), np.uint64
    )
    nodes = fingerprints.view(np.int64).tolist()
    actual = (
        find_spanning_edges(literal_table(spark, fingerprint=nodes), settings)
        .distinct()
        .collect()
    )
    expected = brute_force_edges(nodes, fingerprints, settings.max_distance)
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)


def test_splits_skewed_cells_of_colliding_fingerprints_without_replication(spark):
    rng = random.Random(3)
    settings = SimHashSettings(max_cell_points=64)
    originals = [
        sum(rng.choice((1, 2)) << shift for shift in range(0, 64, 2))
        for _ in range(1_500)
    ]
    near_duplicates = [
        flip_random_bits(rng, bits ^ 3 << 2 * rng.randrange(32), 1)
        for bits in originals
    ]
    fingerprints = np.array(sorted({*originals, *near_duplicates}), np.uint64)
    nodes = fingerprints.view(np.int64).tolist()
    fingerprints_df = literal_table(spark, fingerprint=nodes)

    cell_sizes_df = (
        simhash._split_skewed_cells(fingerprints_df, settings).groupBy("cell").count()
    )
    n_rows, max_cell_size = cell_sizes_df.agg(F.sum("count"), F.max("count")).first()
    assert n_rows == len(nodes) * len(settings.grid_masks()) and max_cell_size <= 64
    actual = find_spanning_edges(fingerprints_df, settings).distinct().collect()
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, brute_force_edges(nodes, fingerprints))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 140), 40)
    star_edges = [(5_000, leaf) for leaf in range(1_000, 1_600)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 8), (8, 7)]
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(
        make_dataframe(spark, "a long, b long", edges + [(9, 9), (None, 7)])
    )
    assert dict(components_df.collect()) == reference_connected_components(nodes, edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "one and the same", "kept"),
        (3, "one and the same", "kept"),
        (5, "ONE and  the same", "a copy"),
        (5, "another text under that id", "kept"),
        (None, "one and the same", "a copy"),
        (None, "a text without an id", "kept"),
        (8, None, "kept"),
        (9, "", "a copy"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, "doc_id long, text string, row string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row"]
    assert sorted(deduplicated_df.collect(), key=str) == [
        rows[0],
        rows[3],
        rows[6],
        rows[5],
    ]
