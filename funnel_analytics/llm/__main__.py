"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from funnel_analytics.llm import queries
from funnel_analytics.session import create_session
from funnel_analytics.sources.scratch import tidy_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="funnel_analytics.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "input", help="folder of input tables, each as NAME.parquet"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = create_session()
    with tidy_scratch(spark):
        args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
