from dataclasses import replace
from pathlib import Path

import pytest

from reviewtone.__main__ import discover_jobs, main
from reviewtone.sources.storage import current_release


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("reviewtone.__main__.build_session", lambda name: spark)


def test_cli_prints_and_publishes_report(spark, odd_dir, output_dir, capsys):
    main(["score_calibration", odd_dir, "--output", output_dir, "--set", "bins=2"])
    assert "positive_share" in capsys.readouterr().out
    report = current_release(spark, output_dir).read("score_calibration")
    assert {row.bin for row in report.collect()} == {0, 1}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
