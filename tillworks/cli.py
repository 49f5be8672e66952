"""Command-line interface: `tillworks <job> <store_dir> [options]`.

Each job in `tillworks.plans` is a subcommand whose keyword arguments are exposed as options. Dates
and timestamps accept ISO 8601 values, or `today` and `now` respectively.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillworks import plans
from tillworks.plans.catalog import ManufacturerChoice
from tillworks.session import build_session
from tillworks.sources.csv_files import write_csv

Job = Callable[..., DataFrame]

_PARSERS = {
    date: lambda text: date.today() if text == "today" else date.fromisoformat(text),
    datetime: lambda text: (
        datetime.now() if text == "now" else datetime.fromisoformat(text)
    ),
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the `tillworks.plans` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if job.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = job
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its first rows or save the full result."""
    options = vars(build_parser().parse_args(argv))
    job, master, num_rows, csv_path, parquet_path = (
        options.pop(name)
        for name in ("job", "master", "show", "save_csv", "save_parquet")
    )
    result = job(build_session(master), **options)
    if csv_path:
        write_csv(result, csv_path)
    elif parquet_path:
        result.write.parquet(parquet_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a job on a store."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("store_dir", help="the folder with the store's tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master, if not run by spark-submit"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        output_group.add_argument(
            "--save-csv", metavar="PATH", help="write the result as CSV"
        )
        output_group.add_argument(
            "--save-parquet", metavar="PATH", help="write the result as Parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    kwargs = {"default": parameter.default}
    if parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    if annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif annotation == ManufacturerChoice:
        kwargs |= {"type": _manufacturer, "metavar": "ID|first|all"}
    else:
        value_type = (get_args(annotation) or [annotation])[0]
        kwargs["type"] = _PARSERS.get(value_type, value_type)
        if get_origin(annotation) is Sequence:
            kwargs["nargs"] = "+"
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _manufacturer(text: str) -> ManufacturerChoice:
    keywords = {"first": "first", "all": None}
    return keywords[text] if text in keywords else int(text)
