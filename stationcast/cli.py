"""Run any job from the command line: ``python -m stationcast JOB --input DIR --output DIR``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stationcast import plans
from stationcast.grains import GRAINS, Grain
from stationcast.runtime.scratch import temporary_tables
from stationcast.runtime.session import get_session
from stationcast.sources.tables import Output

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by the modules in :mod:`stationcast.plans`, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _parse_value(raw_value: str, default: Any) -> Any:
    """Parse ``raw_value`` according to the type of ``default``."""
    if isinstance(default, Grain):
        return {grain.name: grain for grain in GRAINS}[raw_value]
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    if isinstance(default, tuple):
        return tuple(raw_value.split(","))
    if isinstance(default, str) or (default is None and not raw_value.isdigit()):
        return raw_value
    return json.loads(raw_value)


def parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse overrides such as ``horizon=1`` or ``settings.epochs=50`` (a dataclass field) into keyword arguments."""
    optional_params = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    )
    defaults = {param.name: param.default for param in optional_params}
    kwargs: dict[str, Any] = {}
    for override in overrides:
        key, _, raw_value = override.partition("=")
        name, _, field = key.partition(".")
        current = (defaults | kwargs).get(name)
        if name not in defaults or (
            field and not (is_dataclass(current) and hasattr(current, field))
        ):
            raise ValueError(
                f"{job.__name__} has no parameter {key}; it has {', '.join(defaults) or 'none'}"
            )
        if field:
            kwargs[name] = replace(
                current, **{field: _parse_value(raw_value, getattr(current, field))}
            )
        else:
            kwargs[name] = _parse_value(raw_value, current)
    return kwargs


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationcast", description="Run one station data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the result and all that the job stores",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job parameter",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of the result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``<output>/results/<job>``, and print the first rows."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set)
    except (KeyError, ValueError) as exc:
        parser.error(f"unusable --set: {exc}")
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    result_path = Output(spark, args.output).path("results", args.job)
    with temporary_tables(spark):
        result_df = job(spark, args.input, **job_kwargs)
        result_df.write.save(result_path, args.format, "overwrite", header=True)
    if args.show:
        spark.read.load(result_path, args.format, result_df.schema, header=True).show(
            args.show
        )
