import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reviewtone.llm import jobs
from reviewtone.sources.storage import current_release
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    insert_insults,
    prose,
    write_tables,
)

CLEAN = range(300)
TOXIC = range(300, 400)
COPIES = range(400, 600)
LETTERLESS = range(600, 605)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(0)
    langs = list(VOCABULARY) * 121
    texts = [prose(rng, 30_000 if i == 5 else 80, langs[i]) for i in CLEAN]
    texts += [insert_insults(rng, prose(rng, 80, langs[i])) for i in TOXIC]
    texts += [
        texts[5] + " again",
        *[texts[0].upper()] * (len(COPIES) - 1),
        *EDGE_CASE_TEXTS[:5],
    ]
    docs = [
        (i, text, langs[i] if i < 400 else None, ["a", "b", "b", None][i % 4])
        for i, text in enumerate(texts)
    ]
    labels = [(i, None, int(i in TOXIC)) for i in (*CLEAN, *TOXIC)]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs + docs[:9], labels=labels
    )


@pytest.fixture(scope="module")
def stage_dir(spark, corpus_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, corpus_dir, output_dir)
    return output_dir


def read_documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_stage_output(spark, stage_dir, name):
    return current_release(spark, f"{stage_dir}/{name}").read("documents")


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [*CLEAN, *COPIES, *LETTERLESS, *range(9)]),
        ("language_id", [*CLEAN, *COPIES, *range(9)]),
        ("simhash_dedup", CLEAN),
    ],
)
def test_filter_stage_keeps_only_expected_rows_unchanged(
    spark, corpus_dir, stage_dir, name, kept
):
    input_by_id = {
        row.doc_id: row for row in read_documents(spark, corpus_dir).collect()
    }
    rows = read_stage_output(spark, stage_dir, name).collect()
    assert Counter(rows) == Counter(input_by_id[doc_id] for doc_id in kept)
    assert rows[0].asDict() == input_by_id[rows[0].doc_id].asDict()


def test_mix_uses_filtered_documents_and_is_encoded_losslessly(spark, stage_dir):
    mixed_df = read_stage_output(spark, stage_dir, "source_mixing")
    assert mixed_df.columns == read_stage_output(spark, stage_dir, "toxicity").columns
    doc_counts = Counter((row.doc_id, row.text.encode()) for row in mixed_df.collect())
    assert {doc_id for doc_id, _ in doc_counts} <= set(CLEAN) and set(
        doc_counts.values()
    ) == {1, 2}

    encoded = read_stage_output(spark, stage_dir, "bpe_encoding").collect()
    token_ids = [np.frombuffer(row.token_ids, "<i4") for row in encoded]
    decoded = jobs.read_vocabulary().decode_batch(pa.array(token_ids)).to_pylist()
    assert Counter(zip((row.doc_id for row in encoded), decoded)) == doc_counts
    assert all(
        row.round_trips and row.n_tokens == len(ids)
        for row, ids in zip(encoded, token_ids)
    )


def test_rerun_skips_completed_stages(spark, corpus_dir, stage_dir, monkeypatch):
    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    rerun_df = corpus_pipeline.run(spark, corpus_dir, stage_dir)
    assert set(rerun_df.inputFiles()) == set(
        read_stage_output(spark, stage_dir, "bpe_encoding").inputFiles()
    )


def test_rerun_recomputes_when_input_changes(spark, tmp_path, output_dir, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    for release_number, (text, toxic) in enumerate(
        [("old", 0), ("new", 0), ("new", 1)]
    ):
        tables = {"documents": [(1, text, None, None)], "labels": [(1, None, toxic)]}
        result_df = corpus_pipeline.run(
            spark, write_tables(tmp_path / "data", **tables), output_dir
        )
        assert result_df.first().text == text
        assert current_release(spark, f"{output_dir}/copy").number == release_number


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    data_dir = write_tables(tmp_path)
    assert stage(spark, read_documents(spark, data_dir), data_dir).collect() == []


@pytest.mark.parametrize(
    "stage, n_rows",
    [
        (corpus_pipeline.drop_toxic, 2),
        (corpus_pipeline.drop_unidentified, 0),
        (corpus_pipeline.drop_near_copies, 1),
        (corpus_pipeline.mix_sources, 0),
        (corpus_pipeline.encode_texts, 2),
    ],
)
def test_stage_handles_null_rows(spark, tmp_path, stage, n_rows):
    data_dir = write_tables(tmp_path, documents=[(None, None, None, None)] * 2)
    assert (
        len(stage(spark, read_documents(spark, data_dir), data_dir).collect()) == n_rows
    )
