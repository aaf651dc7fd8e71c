"""Run one corpus operator, with its production settings, on a directory of Parquet tables."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import PySparkException

from labelmill.cluster import get_session
from labelmill.llm import queries
from labelmill.llm.frames import store
from labelmill.sources import files


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query and return the exit code, which is 1 for invalid input or output."""
    args = _build_parser().parse_args(argv)
    spark = get_session(f"labelmill {args.name}")
    try:
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already")
        store(args.query(spark, args.tables), args.output)
    except (OSError, ValueError, PySparkException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m labelmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("tables", help="folder of Parquet tables")
            subparser.add_argument("output", help="Parquet folder to create")
            subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    sys.exit(main())
