"""Command-line interface for the corpus queries: ``python -m hitcurve.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from hitcurve.catalog import discover_runnables
from hitcurve.llm import queries
from hitcurve.session import build_session
from hitcurve.sources.files import list_names
from hitcurve.workspace import scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a data directory and write its result to a new or empty directory."""
    parser = argparse.ArgumentParser(
        prog="hitcurve.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, query in discover_runnables(queries).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument(
            "output", help="new or empty folder for the resulting Parquet table"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    if list_names(spark, args.output):
        parser.error(f"{args.output} is not empty")
    with scratch(spark):
        args.query(spark, args.data_dir).write.parquet(args.output, mode="append")


if __name__ == "__main__":
    main()
