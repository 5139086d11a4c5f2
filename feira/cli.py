"""Command-line interface: ``feira <job> --source <folder> [options]``.

A job is a public function under ``plans`` or ``streaming`` whose first parameters are ``spark`` and
``source``. Its other parameters become options if their type is supported, and its docstring is the help text.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from feira import plans, streaming
from feira.session import build_session, configure_shuffle_partitions
from feira.sources.csv_files import write_csv
from feira.sources.filesystem import FileSystem
from feira.sources.tables import Source, catalog_source, csv_source

Job = Callable[..., DataFrame]

# argparse settings by type annotation. Parameters of other types are only available to Python callers.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def get_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feira", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder or catalog namespace of the raw tables",
        )
        subparser.add_argument(
            "--source-kind", choices=("parquet", "csv", "catalog"), default="parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--output-format", choices=("parquet", "csv"), default="parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show or write its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    output_format = options.pop("output_format")
    spark = SparkSession.getActiveSession() or build_session()
    source = _open_source(spark, options.pop("source_kind"), options.pop("source"))
    result_df = job(spark, source, **options)
    if output is None:
        result_df.show(truncate=40)
    elif output_format == "csv":
        write_csv(result_df, output)
    else:
        result_df.write.parquet(output)


def _open_source(spark: SparkSession, source_kind: str, location: str) -> Source:
    if source_kind == "catalog":
        return catalog_source(spark, location)
    fs = FileSystem(spark, location)
    if not fs.exists(location):
        raise SystemExit(f"feira: there is nothing at {location}")
    configure_shuffle_partitions(spark, fs.size(location))
    return csv_source(spark, location) if source_kind == "csv" else location


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
        str(parameter.annotation).removesuffix(" | None")
    )
    if argparse_kwargs is None:
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **argparse_kwargs)
    else:
        parser.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **argparse_kwargs,
        )
