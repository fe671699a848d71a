"""Command-line interface: ``python -m barriometer JOB ARGUMENTS``. Arguments are derived from each job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from barriometer import plans, streaming
from barriometer.session import build_session
from barriometer.sources.parquet import write_table


def get_all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions that take ``spark`` first and return a DataFrame or None."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line and show or save its result."""
    args = vars(_build_parser(available or get_all_jobs()).parse_args(argv))
    job = args.pop("job")
    output_table = args.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("barriometer").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_df is None:
        return
    if output_table:
        write_table(result_df, output_table)
    else:
        result_df.show(truncate=40)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return list(signature.parameters)[:1] == [
        "spark"
    ] and signature.return_annotation in ("DataFrame", "None")


def _build_parser(available: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barriometer", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in available.items():
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_type = str if parameter.annotation.startswith("str") else json.loads
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name, type=arg_type)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                metavar = "TEXT" if arg_type is str else "JSON"
                job_parser.add_argument(
                    flag,
                    type=arg_type,
                    default=parameter.default,
                    metavar=metavar,
                    help="default: %(default)s",
                )
        job_parser.add_argument(
            "--save",
            metavar="TABLE",
            help="write the result there instead of showing its first rows",
        )
    return parser
