"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyvault.errors import JobError
from tallyvault.plans import (
    csv_jobs,
    estimates,
    features,
    history,
    learning,
    merges,
    nightly,
    quality,
    report,
    warehouse,
)
from tallyvault.session import get_session, timed
from tallyvault.sources.files import Location
from tallyvault.sources.tables import publish_table
from tallyvault.streaming import alerts, dimensions, ingest, reports, transactions

log = logging.getLogger(__name__)

BATCH_MODULES = (
    nightly,
    warehouse,
    report,
    csv_jobs,
    features,
    history,
    quality,
    merges,
    estimates,
    learning,
)
STREAM_MODULES = (ingest, reports, transactions, dimensions, alerts)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in BATCH_MODULES + STREAM_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyvault", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    base_dir = os.environ.get("BASE_DIR")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag = "--" + parameter.name.replace("_", "-")
            type_options = _argparse_options(parameter.annotation)
            if parameter.name == "data_dir":
                input_options = {
                    "dest": "data_dir",
                    "default": base_dir,
                    "required": not base_dir,
                }
                subparser.add_argument(
                    "--input", help="input folder, else $BASE_DIR", **input_options
                )
                subparser.add_argument(
                    "--output", dest="output_dir", required=True, help="output folder"
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **type_options)
            elif parameter.name != "output_dir":
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_options
                )
    return parser


def _argparse_options(annotation: object) -> dict[str, object]:
    """Return the `add_argument` options for a parameter annotated as `T`, `T | None` or `Sequence[T]`."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type, *_ = typing.get_args(annotation) or (annotation,)
    is_sequence = typing.get_origin(annotation) is Sequence
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if is_sequence else None,
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run a job and return the exit code.

    If the job does not write its own output, its result is published as a table named after the job.
    If there is no output directory, the job's summary is printed.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_session(job.__name__)
    try:
        with timed(job.__name__):
            if output_dir is None:
                job(spark, **options).show(truncate=False)
            elif "output_dir" in inspect.signature(job).parameters:
                job(spark, output_dir=output_dir, **options)
            else:
                publish_table(
                    Location(spark, output_dir) / job.__name__, job(spark, **options)
                )
    except JobError as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    return 0
