"""Command-line interface. See ``python -m hitcurve --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hitcurve.catalog import build_catalog
from hitcurve.features.rules import STANDARD_RULES
from hitcurve.learning.classifiers import STANDARD_GRIDS, STANDARD_MODELS, LinearSvm
from hitcurve.learning.schemes import SCHEMES
from hitcurve.plans.explore import run_exploration
from hitcurve.plans.prepare import run_preparation
from hitcurve.plans.study import run_chart_study
from hitcurve.plans.train import run_training
from hitcurve.plans.tune import run_tuning
from hitcurve.session import build_session
from hitcurve.sources.prepared import read_prepared

_MODELS = STANDARD_MODELS | {"linear_svm": LinearSvm()}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, function in build_catalog().items():
            print(f"{name:34} {inspect.getdoc(function).splitlines()[0]}")
        return
    if (
        arguments.command == "run"
        and arguments.output
        and not _takes_output(arguments.name)
    ):
        parser.error(
            f"{arguments.name} writes no tables of its own; use --save to keep its result"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hitcurve").setLevel(logging.INFO)
    arguments.action(build_session(arguments.master), arguments).show(
        arguments.show, truncate=48
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitcurve", description="Music chart analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[..., DataFrame], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    subparsers.add_parser("list", help="List the jobs and queries that 'run' knows.")
    run_parser = add_command("run", _run)
    run_parser.add_argument("name", choices=build_catalog(), metavar="name")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="folder for the tables that a job writes; give it again to resume",
    )
    run_parser.add_argument("--save", help="new Parquet folder for the result")

    add_command("study", _study, "input_folder", "output")
    add_command("explore", _explore, "chart", "prepared", "output")
    prepare_parser = add_command("prepare", _prepare, "chart", "output")
    prepare_parser.add_argument(
        "--cutoff", type=date.fromisoformat, default=STANDARD_RULES.cutoff
    )

    train_parser = add_command("train", _train, "prepared", "output")
    train_parser.add_argument("--scheme", type=int, choices=SCHEMES, default=1)
    train_parser.add_argument(
        "--models", nargs="+", choices=_MODELS, default=list(STANDARD_MODELS)
    )
    train_parser.add_argument(
        "--by-days",
        action="store_true",
        help="cut folds by stretches of days and not by rows",
    )

    tune_parser = add_command("tune", _tune, "prepared", "output")
    tune_parser.add_argument("--scheme", type=int, choices=SCHEMES, default=1)
    tune_parser.add_argument(
        "--models", nargs="+", choices=STANDARD_GRIDS, default=list(STANDARD_GRIDS)
    )
    return parser


def _takes_output(name: str) -> bool:
    return "output" in inspect.signature(build_catalog()[name]).parameters


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a job or query by name on the tables of a data folder."""
    options = {"output": arguments.output} if arguments.output else {}
    result = build_catalog()[arguments.name](spark, arguments.data_dir, **options)
    if not arguments.save:
        return result
    result.write.parquet(arguments.save)
    return spark.read.parquet(arguments.save)


def _study(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run or resume the whole study, from export files to model report."""
    return run_chart_study(spark, arguments.input_folder, arguments.output)


def _prepare(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Turn a raw chart into the modelling table."""
    return read_prepared(
        spark,
        run_preparation(spark, arguments.chart, arguments.output, arguments.cutoff),
    )


def _explore(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write all exploratory analysis tables."""
    return run_exploration(spark, arguments.chart, arguments.prepared, arguments.output)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Train and test classifiers on five expanding-window folds."""
    scheme = SCHEMES[arguments.scheme]
    models = {name: _MODELS[name] for name in arguments.models}
    report = run_training(
        spark, arguments.prepared, arguments.output, scheme, models, arguments.by_days
    )
    return report.orderBy("fold", "model_name")


def _tune(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Grid-search each classifier within each fold and show the hyperparameters selected in the last fold."""
    grids = {name: STANDARD_GRIDS[name] for name in arguments.models}
    return run_tuning(
        spark, arguments.prepared, arguments.output, SCHEMES[arguments.scheme], grids
    ).filter("reported")
