"""Command-line interface: list the jobs, or run one on a data directory and write its result."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from creditloom import plans, streaming
from creditloom.session import build_session
from creditloom.sources.storage import Outputs

LOAN_JOBS = (plans, streaming)


def find_jobs(
    packages: Sequence[ModuleType] = LOAN_JOBS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in `packages` by name: functions that take `spark` and `data_dir` first."""
    jobs = {}
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def parse_job_kwargs(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse overrides such as `limit=0.5` or `schedule.epochs=30` into job keyword arguments."""
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for override in overrides:
        key, _, raw_value = override.partition("=")
        name, _, field = key.partition(".")
        if name not in parameters:
            raise ValueError(f"{job.__name__} has no setting {name}")
        value = (
            raw_value
            if isinstance(parameters[name].default, str)
            else ast.literal_eval(raw_value)
        )
        current = kwargs.get(name, parameters[name].default)
        kwargs[name] = replace(current, **{field: value}) if field else value
    return kwargs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = LOAN_JOBS
) -> None:
    """Run the CLI for the jobs defined in `packages`."""
    jobs = find_jobs(packages)
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="folder with the input tables")
    run_parser.add_argument(
        "out_dir", help="folder for tables, fitted state, reports and the result"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    job = jobs[args.job]
    job_kwargs = parse_job_kwargs(job, args.set)
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = args.out_dir
    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    Outputs.at(spark, args.out_dir).write_table(f"results/{args.job}", result_df)
