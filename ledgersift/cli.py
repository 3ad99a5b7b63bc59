"""Command-line interface: ``python -m ledgersift JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans import (
    detection,
    ingestion,
    monitoring,
    preparation,
    profiling,
    scoring,
    screening,
    serving,
    training,
)
from ledgersift.session import build_session
from ledgersift.sources.results import ResultFolder
from ledgersift.streaming import jobs as streaming

_JOB_MODULES = (
    detection,
    ingestion,
    profiling,
    screening,
    preparation,
    training,
    serving,
    scoring,
    monitoring,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``job(spark, data_dir)`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_settings(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return a job's default settings, keyed by dotted path such as ``settings.forest.trees``."""

    def flatten(name: str, value: Any) -> dict[str, Any]:
        if not dataclasses.is_dataclass(value):
            return {name: value}
        children = (
            flatten(f"{name}.{field}", field_value)
            for field, field_value in vars(value).items()
        )
        return {path: leaf for child in children for path, leaf in child.items()}

    return {
        path: leaf
        for name, value in _get_default_arguments(job).items()
        for path, leaf in flatten(name, value).items()
    }


def build_job_arguments(
    job: Callable[..., DataFrame], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Apply ``overrides`` to the job's default arguments. A key may be any unambiguous suffix of a dotted path."""

    def replace_nested(value: Any, fields: list[str], new_value: Any) -> Any:
        if not fields:
            return new_value
        return dataclasses.replace(
            value,
            **{
                fields[0]: replace_nested(
                    getattr(value, fields[0]), fields[1:], new_value
                )
            },
        )

    arguments = _get_default_arguments(job)
    settings = get_job_settings(job)
    for name, new_value in overrides.items():
        matches = [path for path in settings if f".{path}".endswith(f".{name}")]
        if len(matches) != 1:
            raise ValueError(
                f"{name} must name exactly one of these settings: {', '.join(matches or settings) or 'none'}"
            )
        argument, *fields = matches[0].split(".")
        arguments[argument] = replace_nested(arguments[argument], fields, new_value)
    return arguments


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str,
    **arguments: Any,
) -> DataFrame:
    """Run a job, writing to ``output_dir``. If it takes no ``output_dir``, save its result under the job name."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **arguments)
    return ResultFolder(spark, output_dir).write(
        job.__name__, job(spark, data_dir, **arguments)
    )


def main(
    arguments: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    program: str = "ledgersift",
) -> None:
    """Parse the command line, run the selected job from ``modules`` and show the first rows of its result."""
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one job over the tables of a data folder.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="the folder to save results in"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "--conf", help="a Spark setting; repeatable", **key_value_kwargs
    )
    parser.add_argument(
        "--set",
        help="a setting of the job, such as zscore_threshold=3; repeatable",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--show-settings",
        action="store_true",
        help="list the job's settings instead of running it",
    )
    options = parser.parse_args(arguments)
    if options.show_settings:
        print(
            "\n".join(
                f"{name}={default!r}"
                for name, default in get_job_settings(jobs[options.job]).items()
            )
        )
        return
    try:
        job_arguments = build_job_arguments(
            jobs[options.job], {name: _parse_value(text) for name, text in options.set}
        )
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(options.master, dict(options.conf))
    run_job(
        spark, jobs[options.job], options.data_dir, options.output_dir, **job_arguments
    ).show(truncate=40)


def _get_default_arguments(job: Callable[..., DataFrame]) -> dict[str, Any]:
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty and param.name != "output_dir"
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return name, value


def _parse_value(text: str) -> Any:
    """Parse a Python literal such as a number, None or a tuple, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text
