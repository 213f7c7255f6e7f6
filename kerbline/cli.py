"""Command-line interface for running any job or report by name."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from kerbline import plans
from kerbline.session import build_session
from kerbline.sources.csv_files import write_csv

_BOOLEAN_VALUES = {"true": True, "false": False}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``kerbline.plans``, keyed by name."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(
        *(
            importlib.import_module(info.name)
            for info in submodules
            if not info.name.endswith("_sql")
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {argument!r}")
    return name, value


def _build_parser(named_jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    assignment_kwargs = {"type": _assignment, "action": "append", "default": []}
    for name, job in named_jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("input_dir", help="folder with the input tables")
        job_params = inspect.signature(job).parameters
        if "output_dir" in job_params:
            command.add_argument(
                "output_dir",
                help="folder for what this job saves, and what earlier jobs saved",
            )
        if "roles" in job_params:
            command.add_argument(
                "--role",
                **assignment_kwargs,
                metavar="ROLE=COLUMN",
                help="name a key column",
            )
        if "time_formats" in job_params:
            pattern_kwargs = {"action": "append", "default": [], "metavar": "PATTERN"}
            command.add_argument(
                "--time-format",
                **pattern_kwargs,
                help="also read times written like d/M/yyyy HH:mm",
            )
        if "files" in job_params:
            command.add_argument(
                "--files", metavar="PATH", help="the CSV file or folder to work on"
            )
        if "settings" in job_params:
            command.add_argument(
                "--set",
                **assignment_kwargs,
                metavar="NAME=VALUE",
                help="change a training setting",
            )
        command.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to show (default 20)",
        )
    return parser


def _apply_overrides(settings, overrides: Sequence[tuple[str, str]]):
    config = dataclasses.asdict(settings)
    for name, value in overrides:
        if name not in config:
            raise ValueError(f"unknown setting {name}; choose from {', '.join(config)}")
        if isinstance(config[name], bool) and value not in _BOOLEAN_VALUES:
            raise ValueError(f"{name} must be true or false")
        config[name] = (
            _BOOLEAN_VALUES[value]
            if isinstance(config[name], bool)
            else type(config[name])(value)
        )
    return type(settings)(**config)


def main(
    argv: Sequence[str] | None = None, named_jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. Cluster configuration comes from ``spark-submit``."""
    parser = _build_parser(named_jobs or jobs())
    args = parser.parse_args(argv)
    options = {
        name: getattr(args, name) for name in ("output_dir", "files") if name in args
    }
    if "role" in args:
        options["roles"] = dict(args.role)
    if "time_format" in args:
        options["time_formats"] = args.time_format
    if "set" in args:
        try:
            options["settings"] = _apply_overrides(
                inspect.signature(args.job).parameters["settings"].default, args.set
            )
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    result = args.job(build_session(), args.input_dir, **options)
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(args.show, truncate=60)
