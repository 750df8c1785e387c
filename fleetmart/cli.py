"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleetmart import plans, streaming
from fleetmart.session import build_session, new_scratch_path

Job = Callable[..., DataFrame]

COMMON_OPTIONS = {
    "output": "where tables are stored (default: a new place in the shared folder)",
    "run_id": "a name for this run; a restart under it keeps the tables already written",
    "first_month": "the first month to report on, as yyyy-MM",
    "last_month": "the last month to report on, as yyyy-MM",
    "changes": "the folder that holds the change log (default: the source)",
}


def find_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions whose first parameters are ``(spark, source)``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        "fleetmart", description="Run a warehouse job or report."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="usually a folder of extracts or a warehouse"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_cli_option(subparser, parameter)
        subparser.add_argument("--save-to", help="write the result to this new folder")
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, save_path, file_format = (
        options.pop(name) for name in ("job", "save_to", "format")
    )
    spark = build_session()
    if "output" in options and not options["output"]:
        options["output"] = new_scratch_path(spark, "warehouse")
        print(f"Storing tables in {options['output']}")
    result_df = job(spark, **options)
    if save_path:
        result_df.write.save(save_path, format=file_format, header=True)
    else:
        result_df.show(truncate=False)


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        type=type(default) if isinstance(default, int | float) else str,
        nargs="*" if isinstance(default, tuple) else None,
        help=(
            COMMON_OPTIONS.get(parameter.name)
            if default is None
            else "default: %(default)s"
        ),
    )
