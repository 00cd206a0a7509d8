import math
import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtone.llm import jobs, toxicity
from reviewtone.llm.calibration import Calibration
from reviewtone.llm.toxicity import Dictionaries, ToxicityModel, ToxicitySettings
from tests.brute_force import auc, read_rows
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    insert_insults,
    make_dataframe,
    is_held_out,
    prose,
    write_tables,
)


def make_labelled_texts(count):
    rng = random.Random(0)
    texts = [prose(rng, rng.randrange(20, 200)) for _ in range(count)]
    return [
        (insert_insults(rng, text), 1) if i % 3 == 0 else (text, 0)
        for i, text in enumerate(texts)
    ]


def score_texts(spark, model, texts):
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    return [score for (score,) in df.select(model.score(F.col("text"))).collect()]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_texts(600) + [(text, 1) for text in EDGE_CASE_TEXTS]
    examples += [("Pineapple quokka, you nincompoop", 1)] * 300 + [
        ("a zebra", 7),
        ("a yak", None),
    ]
    docs = [(i, text) for i, (text, _) in enumerate(examples)] + [(None, "no id")]
    labels = [(i, label) for i, (_, label) in enumerate(examples)] + [
        (None, 1),
        (-1, 1),
    ]
    return ToxicityModel.fit(
        make_dataframe(spark, "doc_id long, text string", docs * 2),
        make_dataframe(spark, "doc_id long, label int", labels * 2),
        ToxicitySettings(max_examples=350),
    )


def test_dictionaries_separate_toxic_and_non_toxic_words(model):
    assert all(insult.encode() in model.dictionaries.toxic for insult in INSULTS)
    assert not any(insult.encode() in model.dictionaries.ordinary for insult in INSULTS)
    assert b"garden" not in model.dictionaries.toxic


def test_duplicate_texts_do_not_bias_toxic_dictionary(model):
    assert b"quokka" not in model.dictionaries.toxic


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    clean_texts = [prose(rng, rng.randrange(5, 400)) for _ in range(50)]
    scores = score_texts(
        spark,
        model,
        clean_texts + [insert_insults(rng, text).upper() for text in clean_texts],
    )
    assert max(scores[:50]) < 0.5 <= min(scores[50:])


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = prose(random.Random(2), 200_000)
    scores = score_texts(
        spark,
        model,
        [
            clean_text,
            clean_text + " " + insert_insults(random.Random(3), clean_text[:6000]),
        ],
    )
    assert scores[0] < 0.5 <= scores[1]


def test_ignores_isolated_hits_but_detects_short_toxic_passage(spark):
    rng = random.Random(4)

    def make_text_with_isolated_insults(n_words, n_insults):
        segments = [
            prose(rng, n_words // (n_insults + 1)) for _ in range(n_insults + 1)
        ]
        return f" {INSULTS[0]} ".join(segments)

    examples = make_labelled_texts(600) + [
        (make_text_with_isolated_insults(100, 1), 0) for _ in range(5)
    ]
    rows = [(i, *example) for i, example in enumerate(examples)]
    train_df = make_dataframe(spark, "doc_id long, text string, label int", rows)
    clean_text = make_text_with_isolated_insults(40_000, 12)
    toxic_passage = insert_insults(rng, prose(rng, 100))
    texts = [
        clean_text,
        f"{toxic_passage} {clean_text}",
        f"{prose(rng, 200_000)} {toxic_passage}",
    ]
    scores = score_texts(spark, ToxicityModel.fit(train_df, train_df), texts)
    assert scores[0] < 0.5 <= min(scores[1:])


def test_scores_match_sliding_window_reference(spark, model):
    dictionaries = model.dictionaries
    detector = model.alarm
    compress_toxic, compress_ordinary = map(
        toxicity._build_compressor, (dictionaries.toxic, dictionaries.ordinary)
    )

    def reference_score(text):
        words = [word.encode() for word in re.findall(r"[a-z]+", text.lower())]
        groups = [
            [b"", *words[i : i + 4], b"\x01" * 32] for i in range(0, len(words), 4)
        ]
        savings = [
            len(compress_ordinary(chunk)) - len(compress_toxic(chunk))
            for chunk in map(b"    ".join, groups)
        ]
        hits = [saving >= detector.min_saving for saving in savings]
        max_excess = 0
        for window_size in {min(len(hits), 32 * 4**power) for power in range(6)}:
            max_hits = max(sum(hits[i : i + window_size]) for i in range(len(hits)))
            log_odds = max_hits * math.log(detector.toxic_rate / detector.ordinary_rate)
            log_odds -= window_size * (detector.toxic_rate - detector.ordinary_rate)
            log_odds -= math.log(len(hits) / window_size)
            max_excess = max(
                max_excess,
                log_odds / math.log(detector.toxic_rate / detector.ordinary_rate),
            )
        return max_excess / 1_000

    rng = random.Random(5)
    clean_texts = [prose(rng, n_words) for n_words in (1, 7, 130, 600, 3_000)]
    texts = [
        *clean_texts,
        *(insert_insults(rng, text) for text in clean_texts),
        "What a total blockhead. " * 500,
    ]
    linear_model = replace(model, calibration=Calibration((0.0, 1_000.0), (0.0, 1.0)))
    assert score_texts(spark, linear_model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )
    assert 450 < 1_000 * reference_score(texts[-1]) < 500


def test_learns_long_toxic_words_without_truncation(spark):
    insult = "flibbertigibbeting" * 3 + "fool"
    rows = [
        (i, re.sub("|".join(INSULTS), insult, text), label)
        for i, (text, label) in enumerate(
            [*make_labelled_texts(150), ("z" * 200_000, 1)]
        )
    ]
    train_df = make_dataframe(spark, "doc_id long, text string, label int", rows)
    toxic_dictionary = ToxicityModel.fit(train_df, train_df).dictionaries.toxic
    assert (
        insult[:32].encode() in toxic_dictionary
        and insult[32:].encode() in toxic_dictionary
    )


def test_blank_texts_score_zero_and_edge_case_scores_are_valid(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert scores[:3] == [0, 0, 0] and scores[: len(EDGE_CASE_TEXTS)] * 2 == scores
    assert all(0 <= score <= 1 for score in scores)


def test_shared_prefix_in_non_toxic_dictionary_cancels_compression_saving():
    def max_saving(ordinary_entry, word):
        contents = [
            entry.center(40, b"\0") for entry in (b"  blockhead  ", ordinary_entry)
        ]
        measure_savings = Dictionaries(*contents).meter(4)
        return np.flatnonzero(measure_savings([b"some", word, b"here"])[-1]).max()

    assert (
        max_saving(b"", b"blockheater") > max_saving(b"  blockhea", b"blockheater") == 0
    )
    assert max_saving(b"  blockhea", b"blockhead") >= 2


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.score_toxicity(spark, write_tables(tmp_path)).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    examples = list(enumerate(make_labelled_texts(300)))
    data_dir = write_tables(
        tmp_path,
        documents=[(i, text, None, None) for i, (text, _) in examples],
        labels=[(i, None, label * is_held_out(i)) for i, (_, label) in examples],
    )
    rows = jobs.score_toxicity(spark, data_dir).collect()
    assert sorted(rows) == [(i, is_held_out(i), 0.0, 0) for i in range(300)]


def test_held_out_accuracy(spark, large_sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.score_toxicity(spark, large_sample_dir).collect()
    }
    labels = [
        row
        for row in read_rows(large_sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    y = np.array([row["toxic"] for row in labels])
    _, _, scores, y_pred = np.array([rows_by_id[row["doc_id"]] for row in labels]).T
    assert len(rows_by_id) == 10_000 and (y_pred == (scores >= 0.5)).all()
    assert (
        auc(scores, y) > 0.93
        and 2 * (y_pred * y).sum() / (y_pred.sum() + y.sum()) > 0.9
    )


def test_tolerates_ten_percent_noise_in_toxic_labels(spark, large_sample_dir):
    labels = [
        (row["doc_id"], row["toxic"]) for row in read_rows(large_sample_dir, "labels")
    ]
    train_labels = [
        (doc_id, label) for doc_id, label in labels if not is_held_out(doc_id)
    ]
    flipped_ids = set([doc_id for doc_id, label in train_labels if label][::10])
    noisy_labels = [
        (doc_id, 0 if doc_id in flipped_ids else label)
        for doc_id, label in train_labels
    ]
    docs_df = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    noisy_model = ToxicityModel.fit(
        docs_df, make_dataframe(spark, "doc_id long, label int", noisy_labels)
    )

    held_out_df = make_dataframe(
        spark, "doc_id long, label int", sorted(set(labels) - set(train_labels))
    )
    predictions_df = docs_df.join(held_out_df, "doc_id").select(
        "label", noisy_model.score(F.col("text")) >= 0.5
    )
    y, y_pred = np.array(predictions_df.collect()).T
    assert y_pred[y == 1].mean() > 0.8 and y_pred[y == 0].mean() < 0.02
