"""Command-line interface: ``spendlens <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from spendlens.config import DEFAULTS, Config
from spendlens.period import Period
from spendlens.plans.catalogue import all_jobs
from spendlens.session import build_session


def _load_config(path: str) -> Config:
    return DEFAULTS.changed(**json.loads(Path(path).read_text()))


# Maps each job parameter to the (type converter, help text) of the CLI option with the same name.
_OPTIONS = {
    "output_dir": (
        str,
        "folder for the job's tables (default: a new one in spark.checkpoint.dir)",
    ),
    "config": (
        _load_config,
        'JSON file with changed assumptions, such as {"finance": {"tax_rate": 0.3}}',
    ),
    "budget": (
        float,
        "total budget to allocate; in a full analysis 0 skips the allocation",
    ),
    "horizon": (int, "days to forecast"),
    "platform": (
        lambda name: None if name == "all" else name,
        "one platform, or 'all'",
    ),
    "as_of": (date.fromisoformat, "date from which ages are counted"),
    "batches": (int, "number of batches to load in"),
    "refile_into": (
        int,
        "micro-batches to copy the source into before streaming it; 0 streams its files in place",
    ),
    "target": (str, "predict only this: sales, roas or acos"),
    "model_name": (str, "predict only with this regressor"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="spendlens", description="Advertising analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then save or print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    result_df = args.job(
        build_session(args.master), args.data_dir, **_get_job_parameters(args)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "data_dir",
        help="folder with the source tables; for an analysis, also a warehouse",
    )
    parameters = inspect.signature(job).parameters
    for name, (converter, help_text) in _OPTIONS.items():
        if name in parameters:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    if "period" in parameters:
        subparser.add_argument(
            "--start", type=date.fromisoformat, help="first date of the period"
        )
        subparser.add_argument(
            "--end", type=date.fromisoformat, help="last date of the period"
        )
    subparser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print otherwise"
    )


def _get_job_parameters(args: argparse.Namespace) -> dict[str, Any]:
    parameters = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "start" in args:
        parameters["period"] = Period(args.start, args.end)
    return parameters
