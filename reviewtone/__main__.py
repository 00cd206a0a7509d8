"""Run a job from the command line: ``python -m reviewtone JOB DATA_DIR``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame

from reviewtone.plans import (
    backfill,
    classifiers,
    corpus,
    embeddings,
    estimates,
    evaluation,
    experiments,
    explanations,
    phrases,
    promotion,
    releases,
    scoring,
    terms,
    text,
    training,
)
from reviewtone.session import build_session
from reviewtone.sources.storage import publish
from reviewtone.streaming import jobs as streams

_JOB_MODULES = (
    corpus,
    text,
    terms,
    phrases,
    embeddings,
    classifiers,
    training,
    promotion,
    releases,
    experiments,
    scoring,
    backfill,
    explanations,
    evaluation,
    estimates,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(job).return_annotation is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command line, run the job and show the first rows of its result."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = _apply_overrides(job, args.set)
    except (KeyError, TypeError) as error:
        parser.error(f"{args.job} has no such setting: {error}")

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("reviewtone").setLevel(logging.INFO)
    spark = build_session(args.job)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, args.output, **options)
    else:
        result = job(spark, args.data_dir, **options)
        if args.output:
            with publish(spark, args.output) as release:
                result = release.write(args.job, result)
    result.show(args.show, truncate=60)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewtone", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("--output", help="folder to publish the results in")
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"change a setting; the defaults are {_get_default_settings(job)}",
        )
    return parser


def _get_default_settings(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _apply_overrides(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Apply ``name=value`` or nested ``group.name=value`` overrides to the job's defaults."""
    options = _get_default_settings(job)
    for override in overrides:
        path, _, raw_value = override.partition("=")
        name, _, field = path.partition(".")
        current = options[name]
        value = _parse_literal(raw_value)
        options[name] = replace(current, **{field: value}) if field else value
    return options


def _parse_literal(raw_value: str) -> object:
    try:
        return ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        return raw_value


if __name__ == "__main__":
    main()
