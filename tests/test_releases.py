"""Test that model store releases are atomic and publishing recovers from interruptions."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from reviewtone.models.store import ModelStore
from reviewtone.operators.frames import literal_table
from reviewtone.plans import inputs
from tests.test_restarts import inject_failure_after_write


def get_file_mtimes(release):
    return {path: path.stat().st_mtime_ns for path in Path(release.path).rglob("*")}


def test_store_switches_only_between_committed_releases(
    spark, odd_dir, output_dir, monkeypatch
):
    store = ModelStore(spark, output_dir)
    texts = literal_table(spark, review=["Not good"])
    with pytest.raises(FileNotFoundError, match="no live release"):
        store.score(texts)
    sparse, dense = inputs.load_models(spark, odd_dir)
    assert [store.publish(sparse), store.publish(dense)] == [1, 2]
    original_mtimes = get_file_mtimes(store.release(1))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        inject_failure_after_write(patched, "classifier")
        store.publish(sparse)
    with pytest.raises(FileNotFoundError, match="no release 3"):
        store.make_live(3)
    with pytest.raises(FileExistsError):
        store.add(1, dense)
    assert store.score(texts).first() == (*dense.score(texts).first(), 2)

    store.make_live(1)
    assert store.score(texts).first() == (*sparse.score(texts).first(), 1)
    assert store.publish(replace(sparse, cleaner=None)) == 3
    assert (
        store.history() == [1, 2, 1, 3]
        and get_file_mtimes(store.release(1)) == original_mtimes
    )
