"""Run any job by name. A job's keyword parameters are its command-line options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reqsift import plans, streaming
from reqsift.session import build_session
from reqsift.sources.csv_files import write_csv

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take ``(spark, data_dir, ...)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Job]:
    """Collect the jobs from every module in ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, default) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        parser.add_argument(
            flag, nargs="*", type=arg_type, default=default, help=help_text
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)


def _get_option_value(args: argparse.Namespace, option: inspect.Parameter):
    if dataclasses.is_dataclass(option.default):
        fields = {
            field: getattr(args, field) for field in dataclasses.asdict(option.default)
        }
        return dataclasses.replace(option.default, **fields)
    return getattr(args, option.name)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reqsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument(
            "--save-to", help="new folder for the result; else a preview"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.default)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line, run the job, and save or preview its result."""
    parser = _build_parser(offered or discover_jobs())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reqsift").setLevel(logging.INFO)
    options = {
        option.name: _get_option_value(args, option)
        for option in _get_job_options(args.job)
    }
    try:
        result_df = args.job(build_session(), args.data_dir, **options)
    except FileNotFoundError as exc:
        parser.exit(1, f"{exc}\n")
    if not args.save_to:
        result_df.show(50, truncate=60)
    elif args.format == "csv":
        write_csv(result_df, args.save_to)
    else:
        result_df.write.parquet(args.save_to)
