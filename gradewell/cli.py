"""Run any job from the command line: ``python -m gradewell <job> <data_dir> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from gradewell import plans, streaming
from gradewell.session import build_session
from gradewell.sources.files import save_table

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return a module's public functions whose first parameter is ``spark``, excluding ``read_*`` helpers."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
        and not name.startswith(("_", "read_"))
    }


def find_jobs() -> JobRegistry:
    """Discover all batch and streaming jobs."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    arg_type = (
        typing.get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
    )
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"nargs": "+"} if typing.get_origin(arg_type) else {"type": arg_type}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser(
    jobs: JobRegistry | None = None,
    program: str = "gradewell",
    description: str = "Grade clients against a public hospital registry.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also save the result as a Parquet table in this folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: %(default)s",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gradewell").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if save_dir:
        result_df = save_table(
            result_df, f"{save_dir.rstrip('/')}/{job.__name__}.parquet"
        )
    if show_rows:
        result_df.show(show_rows, truncate=40)
