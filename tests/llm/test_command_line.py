from pathlib import Path

from reviewtone.__main__ import discover_jobs, main
from reviewtone.llm import jobs
from reviewtone.sources.storage import current_release


def test_job_runs_with_setting_overrides(spark, sample_dir, output_dir, monkeypatch):
    monkeypatch.setattr("reviewtone.__main__.build_session", lambda name: spark)
    main(
        ["exact_top_k", sample_dir, "--output", output_dir, "--set", "k=2"],
        modules=[jobs],
    )
    assert current_release(spark, output_dir).read("exact_top_k").count() == 2 * 25


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert [f"`{name}`" in readme for name in discover_jobs([jobs])] == [True] * 13
