import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from reviewtone.llm import jobs
from reviewtone.llm.mixing import MixSettings, apply_mix, pivotal_round, plan_mix
from tests.brute_force import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, write_tables

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget
            * weights[s]
            / sum(weights[source] for source in uncapped)
            for s in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_sizes_near_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        sampled_size = sum(row["size"] * row.copies for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        rate = rows[0].target / (rows[0].source_size or 1)
        assert {row.copies for row in rows if row["size"]} <= {
            math.floor(rate),
            math.ceil(rate),
        }


def assert_valid_mixture(spark, data_dir):
    docs = read_rows(data_dir, "documents")
    sizes = {
        d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
        for d in docs
    }
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += sizes[doc["doc_id"]]
    targets = reference_targets(source_sizes)
    plan = jobs.mix_sources(spark, data_dir).collect()
    assert sorted(row[:2] for row in plan) == sorted(sizes.items())
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert row.taken == row.copies * row["size"] <= 2 * row["size"]
    assert_sizes_near_targets(plan)


def test_sample_documents(spark, sample_dir):
    assert_valid_mixture(spark, sample_dir)


def test_edge_case_texts_and_sources(spark, tmp_path):
    sources = [None, "", "B", "a", "\uffff", "🎬", "hot", "hot", "hot"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\x0bb\x1cc",
        *("word " * (i % 40) for i in range(400)),
        "w " * 200_000,
    ]
    docs = [(i, text, None, sources[i % 9]) for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=docs + [(-1, None, None, "wordless")])
    assert_valid_mixture(spark, data_dir)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.mix_sources(spark, write_tables(tmp_path)).collect() == []


def test_pivotal_rounding_preserves_sum_and_expected_values():
    sizes = np.array([9, 7, 4, 4, 2, 1, 5])
    residuals = np.array([2.7, 6.3, 2, 0, 1.5, 0.1, 5])
    draws = np.random.default_rng(0).random((20_000, 7))
    outcomes = np.array(
        [pivotal_round(sizes.tolist(), residuals.tolist(), row) for row in draws]
    )
    np.testing.assert_allclose(outcomes.sum(axis=1), residuals.sum())
    np.testing.assert_allclose(outcomes.mean(axis=0), residuals, atol=0.08)
    assert ((0 < outcomes) & (outcomes < sizes)).sum(axis=1).max() == 1


def test_deep_reduction_tree_meets_targets_regardless_of_order_and_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 9), "abbb"[i % 4]) for i in range(600)]
    settings = MixSettings(weights=(1, 2), volume=0.9, fan_in=6)
    plan = sorted(
        plan_mix(make_dataframe(spark, DOCS_SCHEMA, rows), settings).collect()
    )
    assert_sizes_near_targets(plan)
    shuffled_df = make_dataframe(spark, DOCS_SCHEMA, rows[::-1]).repartition(5)
    assert sorted(plan_mix(shuffled_df, settings).collect()) == plan


def test_apply_mix_with_named_weights_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b", "x", "own"), (1, "a b", "x", "own"), (None, "c", None, "own")]
    docs_df = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, copies string",
        rows + [(2, "d", "y", ""), (3, "", "x", "")],
    )
    plan_df = plan_mix(
        docs_df, MixSettings(weights={"x": 1, None: 1}, volume=10, max_copies=3)
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(map(tuple, mixed_df.collect())) == Counter(rows * 3)


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": (1, -1)}, {"fan_in": 1}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        MixSettings(**options)
