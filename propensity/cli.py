"""Command-line interface: ``propensity JOB DATA_DIR [options]``.

Options are generated from each job's keyword arguments, which keeps the CLI and Python API in sync.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from propensity.errors import PropensityError
from propensity.plans import (
    bayes,
    calibration,
    evaluation,
    experiments,
    exploration,
    ingestion,
    monitoring,
    preparation,
    retraining,
    scoring,
    studies,
    training,
)
from propensity.streaming import ingestion as live_ingestion
from propensity.streaming import learning as live_learning
from propensity.streaming import monitoring as live_monitoring
from propensity.streaming import scoring as live_scoring
from propensity.streaming.runner import Pace

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    training,
    bayes,
    evaluation,
    calibration,
    experiments,
    studies,
    scoring,
    monitoring,
    retraining,
    live_ingestion,
    live_scoring,
    live_monitoring,
    live_learning,
)


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="propensity", description="Run a propensity job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--write", metavar="PATH", help="store the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or else, rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is Pace:
                for field in dataclasses.fields(Pace):
                    _add_option(subparser, field.name, field.type, field.default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one of the jobs defined in ``modules`` and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("write")
    n_rows_to_show = options.pop("show")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(
            *(options.pop(field.name) for field in dataclasses.fields(Pace))
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("propensity").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"propensity {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, **options)
    except PropensityError as error:
        print(f"propensity: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows_to_show, truncate=60)
    return 0


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    positional_names = [
        p.name for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    ]
    return (
        not func.__name__.startswith("_")
        and positional_names == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add ``--name`` as a boolean flag or an option of type ``X``, ``X | None`` or ``Sequence[X]``."""
    flag = f"--{name.replace('_', '-')}"
    required = default is inspect.Parameter.empty
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    parser.add_argument(
        flag,
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        required=required,
        default=None if required else default,
        help=None if required or default is None else "default: %(default)s",
    )
