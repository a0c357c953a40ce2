"""The corpus queries as commands: ``python -m vitrine.llm <query> --data <tables> --out <new folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vitrine.llm import queries
from vitrine.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name in queries.__all__:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(getattr(queries, name))
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder that holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    getattr(queries, args.query)(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
